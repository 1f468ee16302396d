"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances
to any third differ by at most ``d``. Each fingerprint's distances to fixed pivots are precomputed,
pairs that differ by more than ``d`` on any pivot are pruned, and the remaining candidates are
verified (Micó, Oncina and Vidal, 1994). To avoid an all-pairs comparison, Spark buckets the
fingerprints by bit blocks, some of which must match for near duplicates (Manku, Jain and Das Sarma,
2007). Neither step introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from matchledger.llm.batches import map_texts
from matchledger.llm.frames import (
    document_key,
    partition_by_row_count,
    unique_column_name,
)
from matchledger.llm.links import UnionFind, with_components, with_tile_pairs
from matchledger.llm.words import as_bytes
from matchledger.operators.skew import lookup, repartition_by_hash
from matchledger.session import checkpoint_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
N_PIVOTS = 32
TILE_ROWS = 1024

_BITS = 64
_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_BUCKET = 64


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half the shingles. Text with fewer than ``shingle_words`` words forms
    a single shingle, and text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in as_bytes(texts)), pa.int64()
        )

    return map_texts(lambda: compute_fingerprints, pa.int64())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is
    identified by its smallest ``doc_id``. Fingerprints are deduplicated before the search. Buckets
    larger than ``tile_rows`` are split into tiles, and the tile pairs are distributed across tasks.

    Texts with no words have fingerprint zero and are matched like any others. The output has one
    row per input row. ``component_id`` is null only if every id in the component is null.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, tile_rows)
    return grouped.selectExpr(
        "key.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per group from ``find_near_duplicate_groups``.

    Texts pass through one join, which Spark can split for skew. Rows that share a representative's
    id and text are deduplicated within each task before the final shuffle, so each task emits one
    copy however often the row is repeated.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, TILE_ROWS)
    key_col = unique_column_name(docs, "key")
    representatives = checkpoint_as_table(
        grouped.filter("key = leader").groupBy(col("key").alias(key_col)).count()
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    duplicate_keys = representatives.filter("count > 1")
    deduplicated = lookup(
        keyed_docs, representatives.filter("count = 1"), [key_col], "left_semi"
    )
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            lookup(keyed_docs, duplicate_keys, [key_col], "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in the ``node`` column.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    masks = _bucket_masks(fingerprints.count(), max_distance)
    buckets = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    bucketed = fingerprints.select("node", explode(array(buckets)).alias("bucket"))
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("n_tiles")
    )
    with_tile_counts = lookup(
        bucketed, tile_counts.filter("n_tiles > 1"), ["bucket"], "left"
    )
    tiled = with_tile_pairs(with_tile_counts, "node", coalesce("n_tiles", lit(1)))
    cells = tiled.select(xxhash64("bucket", "pair").alias("cell"), "node")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, nodes in _rebatch_by_cell(batches):
            yield pa.record_batch(
                list(_build_spanning_forest(cell_ids, nodes, max_distance)), ["a", "b"]
            )

    return (
        repartition_by_hash(cells, ["cell"])
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a long, b long")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SHINGLE_SEED)
    )
    bit_votes = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(bit_votes > 0, bitorder="little").view("<i8")[0])


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each document's ``key``, fingerprint (``node``) and representative key (``leader``)."""
    fingerprinted = checkpoint_as_table(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("node")
        )
    )
    nulls_last = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    min_keys = fingerprinted.groupBy("node").agg(F.min(nulls_last).alias("first"))
    nodes = checkpoint_as_table(partition_by_row_count(min_keys, fingerprinted.count()))
    groups = with_components(
        nodes, build_fingerprint_edges(nodes, max_distance, tile_rows)
    )
    return lookup(
        fingerprinted, groups.selectExpr("node", "first.key AS leader"), ["node"]
    )


def _bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two near-duplicate fingerprints match under at least one.

    With ``max_distance + n_shared`` bit blocks, at least ``n_shared`` must be identical. Larger
    inputs use more and wider masks to keep random collisions per bucket low.
    """
    for n_shared in range(1, _BITS - max_distance + 1):
        n_blocks = max_distance + n_shared
        if n_fingerprints <= _ROWS_PER_BUCKET * 2 ** (_BITS * n_shared / n_blocks):
            break
    bits = np.left_shift(np.int64(1), np.arange(_BITS))
    block_masks = [int(block.sum()) for block in np.array_split(bits, n_blocks)]
    return [sum(subset) for subset in combinations(block_masks, n_shared)]


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input that is sorted by cell so that no cell spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(pending[0], pending[0, -1])
        yield pending[:, :last_cell_start]
        pending = pending[:, last_cell_start:]
    yield pending


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int8)


def _build_spanning_forest(
    cell_ids: np.ndarray, nodes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest over the near-duplicate pairs within each cell."""
    fingerprints, node_indices = np.unique(nodes, return_inverse=True)
    pivots = np.frombuffer(np.random.default_rng(0).bytes(8 * N_PIVOTS), np.int64)
    pivot_distances = _hamming_distance(pivots[:, None], fingerprints)

    # Sort each cell by distance to the first pivot, so a row's candidates directly follow it.
    order = np.lexsort((pivot_distances[0, node_indices], cell_ids))
    cell_ids = cell_ids[order]
    node_indices = node_indices[order]
    sort_keys = (
        np.searchsorted(cell_ids, cell_ids) * (2 * _BITS)
        + pivot_distances[0, node_indices]
    )
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

    forest = UnionFind(len(fingerprints))
    rows, offset = np.arange(len(node_indices)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        left = node_indices[rows]
        right = node_indices[rows + offset]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            _hamming_distance(fingerprints[left], fingerprints[right]) <= max_distance
        )
        forest.link(left[is_match], right[is_match])
        offset += 1
    has_parent = forest.roots != np.arange(len(fingerprints))
    return fingerprints[has_parent], fingerprints[forest.roots[has_parent]]
