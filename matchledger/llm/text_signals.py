"""Feature extraction for the quality classifier: interpretable signals and hashed features."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchledger.llm.words import WHITESPACE_TRANSLATION, as_bytes, split_words

N_FEATURES = 1 << 18

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from in is it of on or that the this to was with
    au avec dans de des du en est et la le les par pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    con del el es las lo los no para por se su una y
    """.split())

# Word categories as regexes over word shapes. In a shape, "a" is a run of lowercase or caseless
# letters, "A" is one uppercase letter, "AA" is several, and "0" is a run of digits. All other
# characters are unchanged.
_WORD_SHAPE_PATTERNS = {
    "plain": r"""^["'(«“„¿¡]?A?a?((?<=[aA])[-'’，。、]A?a)*(?<=[aA])["')»”]?[.,;:!?。！？]?["')»”]?$""",
    "letterless": r"^[^aA]*$",
    "shouted": r"AA",
    "symbolic": r"[#$%&*<=>\\^{|}~]",
    "emphatic": r"([^aA0.])\1",
    "sentence_end": r"""[aA0]["')»”]?[.!?。！？]["')»”]?$""",
}
_RATIO_SIGNALS = (
    *_WORD_SHAPE_PATTERNS,
    "stop_words",
    "top_word",
    "distinct",
    "stutter",
    "repeated",
)
SIGNALS = pa.struct(
    {"n_words": pa.int64(), **dict.fromkeys(_RATIO_SIGNALS, pa.float64())}
)

# Smoothing term added to each word count, so a few unusual words do not dominate a short text.
_PADDING_WORDS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedChunk:
    """A chunk of texts split on ASCII whitespace, with per-word shapes and repetition flags."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(as_bytes(texts), WHITESPACE_TRANSLATION)
        self.owners = self.words.owners
        vocabulary = as_bytes(self.words.vocabulary)
        self.hashes = _hash_strings(vocabulary, seed=1)[self.words.ids]
        shapes = split_words(
            [_to_word_shapes(b" ".join(vocabulary))], WHITESPACE_TRANSLATION
        )
        self.shapes, self.shape_ids = (
            as_bytes(shapes.vocabulary),
            shapes.ids[self.words.ids],
        )

        previous = self._previous(self.hashes)
        self.stutter = self.hashes == previous
        trigrams = _combine_hashes(
            self.owners, self._previous(previous), previous, self.hashes
        )
        self.repeated = np.ones(len(trigrams), bool)
        self.repeated[np.unique(trigrams, return_index=True)[1]] = False

    def signals(self) -> pa.Array:
        """Compute ``SIGNALS`` for each text: ``n_words`` and the fraction of words per category.

        ``top_word`` counts the text's most frequent word, ``distinct`` counts unique words,
        ``stutter`` counts words equal to the previous word, and ``repeated`` counts words that end
        a trigram already seen in the text.
        """
        is_stop = np.array(
            pc.is_in(self.words.vocabulary, pa.array(STOP_WORDS, pa.binary()))
        )
        flags = dict(
            stop_words=is_stop[self.words.ids],
            stutter=self.stutter,
            repeated=self.repeated,
        )
        for category, pattern in _WORD_SHAPE_PATTERNS.items():
            matches = [
                bool(re.search(pattern, shape.decode())) for shape in self.shapes
            ]
            flags[category] = np.array(matches, bool)[self.shape_ids]
        counts = {name: self._sum_by_text(flag) for name, flag in flags.items()}
        counts["top_word"], counts["distinct"] = self._word_counts()
        n_words = self.words.lengths
        ratios = (counts[name] / np.maximum(n_words, 1) for name in _RATIO_SIGNALS)
        return pa.StructArray.from_arrays([n_words, *ratios], type=SIGNALS)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in sorted COO format: text indices, feature indices, values."""
        keys = np.concatenate(
            [self.owners * N_FEATURES + column for column in self._columns()]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_idx, feature_idx = np.divmod(keys, N_FEATURES)
        return (
            text_idx,
            feature_idx,
            counts / (self.words.lengths[text_idx] + _PADDING_WORDS),
        )

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by ``weights`` without materialising the matrix."""
        word_scores = sum(weights[column] for column in self._columns())
        return self._sum_by_text(word_scores) / (self.words.lengths + _PADDING_WORDS)

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield hashed feature indices for each word, its shape, shape bigram and repeat flags."""
        shapes = _hash_strings(self.shapes, seed=2)[self.shape_ids]
        repeats = _combine_hashes(1 + self.stutter + 2 * self.repeated)
        for hashes in (
            self.hashes,
            shapes,
            _combine_hashes(self._previous(shapes), shapes),
            repeats,
        ):
            yield ((hashes >> 32) % N_FEATURES).astype(np.int64)

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with zero at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.words.bounds[:-1][self.words.lengths > 0]] = 0
        return shifted

    def _sum_by_text(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.words.lengths))
        has_words = self.words.lengths > 0
        sums[has_words] = np.add.reduceat(values, self.words.bounds[:-1][has_words])
        return sums

    def _word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum word frequency and distinct word count."""
        radix = len(self.words.vocabulary) + 1
        keys, counts = np.unique(
            self.owners * radix + self.words.ids, return_counts=True
        )
        max_counts = np.zeros(len(self.words.lengths), np.int64)
        np.maximum.at(max_counts, keys // radix, counts)
        return max_counts, np.bincount(keys // radix, minlength=len(max_counts))


def _hash_strings(strings: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings, repeat(seed)), np.uint64)


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.uint64(0)
    for part in parts:
        combined = (combined + part.astype(np.uint64)) * _HASH_MULTIPLIER
    return combined


def _to_word_shapes(text: bytes) -> bytes:
    """Replace each word in ``text`` with its word shape."""
    code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    classes = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    for code_point in np.flatnonzero(np.bincount(code_points)):
        category = unicodedata.category(chr(code_point))
        if category[0] in "LMN":
            classes[code_point] = ord(
                "A" if category == "Lu" else "0" if category[0] == "N" else "a"
            )
    shape = classes[code_points]
    is_repeat = np.diff(shape, prepend=ord(" ")) == 0
    collapsible = (
        (shape == ord("a"))
        | (shape == ord("0"))
        | ((shape == ord("A")) & np.roll(is_repeat, 1))
    )
    return shape[~(is_repeat & collapsible)].tobytes().decode("utf-32-le").encode()
