"""Suffix array over one document shard, with vectorised search for batches of test suffixes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SYMBOLS_PER_BATCH = 1 << 20


class SearchResult(NamedTuple):
    """Each query's rank in the suffix array, and the length and position of its longest match."""

    rank: np.ndarray
    length: np.ndarray
    position: np.ndarray


class SuffixArray:
    """Suffix array over non-negative ``symbols``, which must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.positions = _sort_suffixes(symbols)
        self._first_ranks = np.append(0, np.cumsum(np.bincount(symbols)))

    def search(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        upper_bound: bool = False,
    ) -> SearchResult:
        """Binary-search each sequence ``query[start:start + length]``.

        The returned rank is the lower bound: the first suffix that starts with the sequence or
        sorts after it. With ``upper_bound``, it is the first suffix after all those that start with
        it. Sequences must be non-empty and must not contain the sentinel. Each search is limited to
        suffixes with the same first symbol, and comparisons skip the longest common prefix (LCP)
        the sequence is known to share with both ends of the range (Manber and Myers, 1993).
        """
        first_symbols = query[starts].astype(np.int64)
        low = self._first_ranks.take(first_symbols, mode="clip") - 1
        high = self._first_ranks.take(first_symbols + 1, mode="clip")
        low_lcp, high_lcp = np.zeros((2, len(starts)), np.int64)
        while len(rows := np.flatnonzero(high - low > 1)):
            mid = (low[rows] + high[rows]) // 2
            suffix_starts = self.positions[mid]
            known_lcp = np.minimum(low_lcp[rows], high_lcp[rows])
            lcp = self._extend(
                suffix_starts, query, starts[rows], known_lcp, lengths[rows]
            )
            go_right = self.symbols[suffix_starts + lcp] < query.take(
                starts[rows] + lcp, mode="clip"
            )
            go_right[lcp == lengths[rows]] = upper_bound
            low[rows[go_right]], low_lcp[rows[go_right]] = mid[go_right], lcp[go_right]
            high[rows[~go_right]], high_lcp[rows[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        best_rank = np.where(high_lcp >= low_lcp, high, low)
        max_lcp = np.maximum(low_lcp, high_lcp)
        return SearchResult(high, max_lcp, self.positions.take(best_rank, mode="clip"))

    def _extend(
        self,
        suffix_starts: np.ndarray,
        query: np.ndarray,
        query_starts: np.ndarray,
        lcp: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Extend ``lcp`` in place to the first mismatch or length limit, in growing strides."""
        rows = np.flatnonzero(lcp < max_lengths)
        stride = 1
        while len(rows):
            offsets = lcp[rows, None] + np.arange(stride)
            suffix_symbols = self.symbols.take(
                suffix_starts[rows, None] + offsets, mode="clip"
            )
            query_symbols = query.take(query_starts[rows, None] + offsets, mode="clip")
            matches = (suffix_symbols == query_symbols) & (
                offsets < max_lengths[rows, None]
            )
            all_match = matches.all(axis=1)
            lcp[rows] += np.where(all_match, stride, matches.argmin(axis=1))
            rows = rows[all_match]
            stride = min(4 * stride, _SYMBOLS_PER_BATCH // (len(rows) + 1) + 1)
        return lcp


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    positions = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks, prefix_length = symbols.astype(np.int64), 1
    radix = max(len(symbols), symbols.max() + 1)
    while len(tied):
        suffixes = positions[tied]
        keys = ranks[suffixes] * radix + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        positions[tied] = suffixes = suffixes[order]
        is_group_start = np.append(True, np.diff(keys[order]) > 0)
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return positions
