"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and
binary-searches it for every suffix of every benchmark item. Words are compared exactly, not by
hash, and the search needs no shuffle. A word is a run of a-z, 0-9 and non-ASCII characters, after
lowercasing A-Z. Positions are zero-based word offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from matchledger.llm.batches import group_values, map_texts, text_chunks, sanitize_text
from matchledger.llm.frames import join_lookup, document_key, unique_column_name
from matchledger.llm.suffix_array import SuffixArray
from matchledger.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    as_bytes,
    merge_windows,
    split_words,
)
from matchledger.session import checkpoint_as_table

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 22
BLOCK_BYTES = 1 << 22

_BUCKETS_PER_BLOCK = 16
_ITEM_OVERHEAD = 8


class _BenchmarkItems(NamedTuple):
    ids: pa.Array
    words: TokenizedTexts


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the spans they share with ``benchmark`` (``item_id``, ``text``).

    A match must have at least ``window_words`` words or cover an entire shorter item. ``matches``
    lists the maximal spans covered by each item's matches: ``start``, exclusive ``end`` and
    ``item_id``. ``n_hit`` counts the covered words out of ``n_words``, ``item_ids`` lists the
    distinct matched items, and ``contaminated`` flags documents with any match.

    The benchmark is broadcast in blocks from ``split_benchmark``, with one corpus scan per block.
    Only matches are materialised between scans, never texts.

    Texts without words and empty benchmarks produce no matches. Duplicate documents are each
    annotated, while duplicate items count once. An item with a null id can match but is omitted
    from ``item_ids``.
    """
    result_col = unique_column_name(docs, "found")
    matches_col = unique_column_name(docs, "all_matches")
    first_block, *other_blocks = split_benchmark(benchmark, block_bytes)
    annotated, lookup_cols = docs, []
    if other_blocks:
        annotated, *lookup_cols = join_lookup(
            docs, document_key(), _materialize_matches(docs, other_blocks, window_words)
        )
    annotated = annotated.withColumn(
        result_col, _match_block(_broadcast_block(first_block), window_words)
    )
    all_matches = flatten(array_compact(array(f"{result_col}.matches", *lookup_cols)))
    annotated = annotated.withColumn(matches_col, sort_array(all_matches))
    output_cols = {
        "n_words": col(result_col)["n_words"],
        "n_hit": _count_covered_words(col(matches_col)),
        "item_ids": sort_array(
            array_distinct(array_compact(col(matches_col)["item_id"]))
        ),
        "matches": col(matches_col),
        "contaminated": F.size(matches_col) > 0,
    }
    return annotated.withColumns(output_cols).drop(
        result_col, matches_col, *lookup_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents flagged by ``mark_contamination`` and return the rest unchanged."""
    packed = docs.select(struct("*").alias("row"), "text")
    annotated = mark_contamination(packed, benchmark, window_words)
    return annotated.filter("NOT contaminated").select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest prefix match in the corpus for each suffix of each benchmark item.

    Each row identifies a suffix by ``item_id`` and ``item_start``, and gives the ``length`` of its
    longest exact match in any shard, with the ``doc_id`` and ``doc_start`` of one such match.
    Suffixes whose first word appears in no document are omitted.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    item_type = dict(benchmark.dtypes)["item_id"]
    doc_type = dict(texts.dtypes)["doc_id"]
    schema = f"item_id {item_type}, item_start long, length long, doc_id {doc_type}, doc_start long"

    def search_block(block: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in text_chunks(batch["text"], SHARD_BYTES):
                    yield _ShardIndex(batch["text"][shard], block.value).longest(
                        batch["doc_id"][shard]
                    )

        return texts.mapInArrow(search_shards, schema)

    blocks = map(_broadcast_block, split_benchmark(benchmark, block_bytes))
    matches = reduce(DataFrame.union, map(search_block, blocks))
    suffix_key = ["item_id", "item_start"]
    longest_match = F.max(struct("length", "doc_id", "doc_start"))
    return (
        matches.groupBy(suffix_key)
        .agg(longest_match.alias("best"))
        .select(*suffix_key, "best.*")
    )


def split_benchmark(
    benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> list[DataFrame]:
    """Deduplicate benchmark items and split them into blocks of at most ``block_bytes``.

    Each block costs a corpus scan, so blocks are tightly packed. Short items are hashed into small
    buckets, each long item gets its own bucket, and only bucket sizes are collected for bin
    packing. An oversized item gets its own block, and an empty benchmark produces one empty block.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    size = octet_length("text") + _ITEM_OVERHEAD
    item_hash = xxhash64("item_id", "text")
    n_buckets = (
        _BUCKETS_PER_BLOCK * (items.select(F.sum(size)).first()[0] or 0) // block_bytes
        + 1
    )
    if n_buckets <= _BUCKETS_PER_BLOCK:
        return [items]
    while True:
        bucket = when(size > block_bytes / _BUCKETS_PER_BLOCK, item_hash).otherwise(
            pmod(item_hash, n_buckets)
        )
        bucket_stats = sorted(
            items.groupBy(bucket).agg(F.sum(size), count("*")).collect()
        )
        if all(
            n_bytes <= block_bytes or n_items == 1
            for _, n_bytes, n_items in bucket_stats
        ):
            break
        n_buckets *= 2

    blocks, remaining_bytes = [], 0
    for bucket_id, n_bytes, _ in bucket_stats:
        if n_bytes > remaining_bytes:
            blocks.append([])
            remaining_bytes = block_bytes
        blocks[-1].append(bucket_id)
        remaining_bytes -= n_bytes
    return [items.filter(bucket.isin(bucket_ids)) for bucket_ids in blocks]


class _ShardIndex:
    """Suffix array over a document shard, with the longest match for each suffix of ``items``."""

    def __init__(self, texts: pa.Array, items: _BenchmarkItems):
        self.items, self.words = items, _tokenize(texts)
        # Terminate each text with a unique sentinel so matches cannot cross document boundaries.
        sentinels = np.arange(len(texts))
        self.text_starts = self.words.bounds[:-1] + sentinels
        self.index = SuffixArray(
            np.insert(self.words.ids + len(sentinels), self.words.bounds[1:], sentinels)
        )
        shard_word_ids = pc.index_in(items.words.vocabulary, self.words.vocabulary)
        self.query = (
            pc.add(shard_word_ids, len(sentinels))
            .fill_null(-1)
            .to_numpy()[items.words.ids]
        )
        suffixes = np.arange(len(self.query))
        self.found = self.index.search(self.query, suffixes, items.words.remaining)

    def longest(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return a ``find_longest_matches`` row for each suffix with a match in this shard."""
        suffixes = np.flatnonzero(self.found.length)
        item_indices = self.items.words.owners[suffixes]
        doc_indices, doc_starts = self._locate(self.found.position[suffixes])
        return pa.record_batch(
            {
                "item_id": self.items.ids.take(item_indices),
                "item_start": suffixes - self.items.words.bounds[item_indices],
                "length": self.found.length[suffixes],
                "doc_id": doc_ids.take(doc_indices),
                "doc_start": doc_starts,
            }
        )

    def matches(self, window_words: int) -> pa.Array:
        """Return each document's word count and the spans covered by matching windows."""
        starts, ends, item_indices = np.hstack(
            [np.empty((3, 0), np.int64), *self._runs(window_words)]
        )
        order = np.argsort(starts)
        doc_indices, offsets = self._locate(starts[order])
        spans = pa.StructArray.from_arrays(
            [
                offsets,
                offsets + (ends - starts)[order],
                self.items.ids.take(item_indices[order]),
            ],
            ["start", "end", "item_id"],
        )
        spans_by_doc = group_values(doc_indices, len(self.text_starts), spans)
        return pa.StructArray.from_arrays(
            [self.words.lengths, spans_by_doc], ["n_words", "matches"]
        )

    def _runs(self, window_words: int) -> Iterator[np.ndarray]:
        """Yield merged spans (starts, ends, item indices) for each item with a qualifying match."""
        item_indices = self.items.words.owners
        window_sizes = np.minimum(self.items.words.lengths, window_words)
        hits = np.flatnonzero(self.found.length >= window_sizes[item_indices])
        lower_bounds, upper_bounds = (
            self.index.search(
                self.query, hits, window_sizes[item_indices[hits]], is_upper_bound
            ).rank.tolist()
            for is_upper_bound in (False, True)
        )
        ranges_by_item = {}
        for item_index, *ranks in zip(
            item_indices[hits].tolist(), lower_bounds, upper_bounds
        ):
            ranges_by_item.setdefault(item_index, set()).add(tuple(ranks))
        for item_index, ranges in ranges_by_item.items():
            positions = np.concatenate(
                [self.index.positions[lo:hi] for lo, hi in ranges]
            )
            starts, ends = merge_windows(np.sort(positions), window_sizes[item_index])
            yield np.array([starts, ends, np.full(len(starts), item_index)])

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_indices = np.searchsorted(self.text_starts, positions, "right") - 1
        return doc_indices, positions - self.text_starts[doc_indices]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(as_bytes(texts), PUNCTUATION_TRANSLATION)


def _broadcast_block(block: DataFrame) -> Broadcast:
    """Tokenise and broadcast a block whose size ``split_benchmark`` has already checked."""
    ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    return block.sparkSession.sparkContext.broadcast(
        _BenchmarkItems(ids, _tokenize(texts))
    )


def _materialize_matches(
    docs: DataFrame, blocks: list[DataFrame], window_words: int
) -> DataFrame:
    """Checkpoint the matches for each block and return them grouped by document key."""

    def search_block(block: DataFrame) -> DataFrame:
        broadcast = _broadcast_block(block)
        results = docs.select(
            document_key(), _match_block(broadcast, window_words)
        ).toDF("key", "own")
        checkpointed = checkpoint_as_table(
            results.selectExpr("key", "explode(own.matches) AS run")
        )
        broadcast.unpersist()
        return checkpointed

    return (
        reduce(DataFrame.union, map(search_block, blocks))
        .groupBy("key")
        .agg(collect_set("run"))
    )


def _match_block(block: Broadcast, window_words: int) -> Column:
    match_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "item_id": block.value.ids.type}
    )
    result_type = pa.struct({"n_words": pa.int64(), "matches": pa.list_(match_type)})

    def find_matches(texts: pa.Array) -> pa.Array:
        return _ShardIndex(texts, block.value).matches(window_words)

    return map_texts(lambda: find_matches, result_type, SHARD_BYTES)


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the matched spans, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        covered = acc["covered"] + max_end - greatest(acc["reach"], span["start"])
        return struct(covered.alias("covered"), max_end.alias("reach"))

    return aggregate(matches, expr("struct(0L AS covered, 0L AS reach)"), merge_span)[
        "covered"
    ]
