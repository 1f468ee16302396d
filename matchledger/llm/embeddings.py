"""Exact near-duplicate detection for embeddings, using tiled int8 products with error bounds.

A unit vector is represented as ``scale * codes + error`` with int8 codes. If two vectors have error
norms ``e`` and ``f``, their cosine similarity is within ``e + f + e * f`` of their quantised dot
product, by the Cauchy-Schwarz inequality. Only candidate pairs that this bound cannot prune are
verified in double precision, so the links are identical to those of a brute-force search.

All pairs of tiles are compared, but using only the codes, at one byte per value. A full vector is
shuffled only to the tile pairs in which it has a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id, size

from matchledger.llm.frames import settle
from matchledger.llm.links import UnionFind, with_components, with_tile_pairs
from matchledger.operators.skew import lookup
from matchledger.session import checkpoint_as_table

SIMILARITY_THRESHOLD = 0.9
TILE_VALUES = 1 << 22

_MAX_CODE = 127
_PAIRS_PER_TASK = 32
_BLOCK_ROWS = 512
_VALUES_PER_BATCH = 1 << 18
# Exceeds the total rounding error of the few float32 operations that evaluate the bound.
_ROUNDING_TOLERANCE = 1e-5

_VALID_EMBEDDING_SQL = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""


class Quantised(NamedTuple):
    """Unit vectors quantised to int8 ``codes``, with a per-vector scale and error margin.

    The cosine similarity of two vectors differs from the scaled dot product of their codes by less
    than the sum of their margins.
    """

    codes: np.ndarray
    scales: np.ndarray
    margins: np.ndarray


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``.
    ``n_links`` is a row's degree, ``component_id`` is the smallest ``vec_id`` in its connected
    component, and ``kept`` flags the row with that id.

    Identical vectors are deduplicated before comparison. The distinct vectors are split into tiles
    of about ``tile_values`` values, and each task multiplies two tiles at a time. It emits a link
    count and one link per vector, so the full pair list is never materialised. The multiplication
    cost is quadratic in the input size.

    Null, empty and zero vectors, and those with null or non-finite values, are never linked. Nor
    are vectors of different dimensions linked to each other. Each input row produces one output
    row, and duplicate rows link to each other. A null id is used as the component id only if the
    component has no other id.
    """
    embeddings = vectors.select("vec_id", "embedding")
    distinct_vectors = checkpoint_as_table(
        embeddings.filter(_VALID_EMBEDDING_SQL)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = settle(_compare_tile_pairs(distinct_vectors, threshold, tile_values))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_components(
        distinct_vectors, links.filter("node != root").select("node", "root")
    )
    return (
        lookup(
            embeddings, components.join(degrees, "node", "left"), ["embedding"], "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(first, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def quantise(unit_vectors: np.ndarray) -> Quantised:
    """Quantise unit vectors to int8 codes using a per-vector scale."""
    scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    margins = errors + errors**2 / 2 + _ROUNDING_TOLERANCE
    return Quantised(codes, scales.astype(np.float32), margins.astype(np.float32))


def find_candidate_nodes(nodes: DataFrame, threshold: float, n_tiles: int) -> DataFrame:
    """Return each ``node`` and its ``tile``, once per tile ``pair`` where it has a candidate match.

    Each ``embedding`` must be finite and non-zero. It is quantised once, and only its codes are
    shuffled.
    """
    quantised = nodes.select(
        "node", "embedding", size("embedding").alias("width")
    ).mapInArrow(
        _quantise_batches,
        "node long, width int, codes binary, scale float, margin float",
    )
    return _map_tile_pairs(
        with_tile_pairs(quantised, "node", lit(n_tiles)),
        n_tiles,
        lambda tiles, left_tile, right_tile: _filter_candidates(
            tiles, left_tile, right_tile, threshold
        ),
        "node long, tile long, pair long",
    )


def _compare_tile_pairs(
    distinct_vectors: DataFrame, threshold: float, tile_values: int
) -> DataFrame:
    """Return each linked ``node`` with its ``n_links`` and ``root`` within each tile pair."""
    nodes = distinct_vectors.select(
        "node", "copies", "embedding", size("embedding").alias("width")
    )
    n_values = nodes.select(F.sum("width")).first()[0] or 0
    min_tiles = (
        math.isqrt(2 * distinct_vectors.sparkSession.sparkContext.defaultParallelism)
        + 1
    )
    n_tiles = max(math.ceil(n_values / tile_values), min_tiles)
    return _map_tile_pairs(
        lookup(
            settle(find_candidate_nodes(nodes, threshold, n_tiles)), nodes, ["node"]
        ),
        n_tiles,
        lambda tiles, left_tile, right_tile: _verify_candidates(
            tiles, left_tile, right_tile, threshold
        ),
        "node long, root long, n_links long",
    )


def _map_tile_pairs(
    df: DataFrame,
    n_tiles: int,
    compare: Callable[[pa.Table, range, range], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each (``pair``, ``width``) group, passing the row range of each tile.

    Pairs are assigned round-robin to balance the tasks, and the number of pairs per task stays
    bounded as the tile count grows.
    """

    def compare_pair(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by([("tile", "ascending"), ("node", "ascending")])
        tile_ids = tiles["tile"].to_numpy()
        pair = divmod(tiles["pair"][0].as_py(), n_tiles)
        return compare(
            tiles,
            *(
                range(*np.searchsorted(tile_ids, [tile_id, tile_id + 1]))
                for tile_id in pair
            ),
        )

    n_pairs = math.comb(n_tiles + 1, 2)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(min(n_pairs, n_partitions), math.ceil(n_pairs / _PAIRS_PER_TASK))
    low = f"(pair DIV {n_tiles})"
    high = f"(pair % {n_tiles})"
    return (
        df.withColumn(
            "task", expr(f"int(({high} * ({high} + 1) DIV 2 + {low}) % {n_tasks})")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("pair", "width", "task")
        .applyInArrow(compare_pair, schema)
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in pc.unique(batch["width"]):
            rows = batch.filter(pc.equal(batch["width"], width))
            codes, scales, margins = _quantise_rows(
                *_values_and_norms(rows["embedding"])
            )
            packed = pa.array(map(bytes, codes), pa.binary())
            columns = {"codes": packed, "scale": scales, "margin": margins}
            yield pa.record_batch(
                {"node": rows["node"], "width": rows["width"], **columns}
            )


def _filter_candidates(
    tiles: pa.Table, left_tile: range, right_tile: range, threshold: float
) -> pa.Table:
    """Return the rows of two quantised tiles that belong to at least one candidate pair."""
    codes = np.frombuffer(b"".join(tiles["codes"].to_numpy()), np.int8).reshape(
        len(tiles), -1
    )
    quantised = Quantised(codes, tiles["scale"].to_numpy(), tiles["margin"].to_numpy())
    is_candidate = np.zeros(len(tiles), bool)
    for rows, columns, candidate_mask in _iter_candidate_blocks(
        quantised, left_tile, right_tile, threshold
    ):
        is_candidate[rows] |= candidate_mask.any(axis=1)
        is_candidate[columns] |= candidate_mask.any(axis=0)
    return tiles.select(["node", "tile", "pair"]).filter(is_candidate)


def _verify_candidates(
    tiles: pa.Table, left_tile: range, right_tile: range, threshold: float
) -> pa.Table:
    """Verify candidate pairs at full precision and return each linked row's root and link count."""
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    values, norms = _values_and_norms(tiles["embedding"].combine_chunks())
    union_find = UnionFind(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right in _iter_candidate_pairs(
        _quantise_rows(values, norms), left_tile, right_tile, threshold
    ):
        cosines = np.einsum("ij,ij->i", values[left], values[right]) / (
            norms[left] * norms[right]
        )
        left = left[cosines >= threshold]
        right = right[cosines >= threshold]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.link(left, right)
    links = pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "n_links": n_links}
    )
    return links.filter(n_links > 0)


def _values_and_norms(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return same-dimension embeddings as a rescaled float64 matrix, with each row's L2 norm."""
    values = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    # Scaling by a power of two preserves cosine similarity and keeps squares within float64 range.
    values = np.ldexp(
        values, -np.frexp(np.abs(values).max(axis=1))[1][:, None], dtype=np.float64
    )
    return values, np.sqrt(np.einsum("ij,ij->i", values, values))


def _quantise_rows(values: np.ndarray, norms: np.ndarray) -> Quantised:
    """Normalise and quantise rows in blocks to avoid another full copy of ``values``."""
    blocks = (
        slice(start, start + _BLOCK_ROWS)
        for start in range(0, len(values), _BLOCK_ROWS)
    )
    quantised_blocks = (quantise(values[rows] / norms[rows, None]) for rows in blocks)
    return Quantised(*map(np.concatenate, zip(*quantised_blocks)))


def _iter_candidate_blocks(
    quantised: Quantised, left_tile: range, right_tile: range, threshold: float
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the row slice, column slice and candidate mask of each block that has candidates.

    Rows in ``left_tile`` are compared only with later rows in ``right_tile``.
    """
    codes, scales, margins = quantised
    # NumPy matrix multiplication is fast only for floats. These dtypes keep all integer sums exact.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
    )
    for row_start in left_tile[::_BLOCK_ROWS]:
        rows = slice(row_start, min(row_start + _BLOCK_ROWS, left_tile.stop))
        for col_start in range(
            max(row_start, right_tile.start), right_tile.stop, _BLOCK_ROWS
        ):
            columns = slice(col_start, col_start + _BLOCK_ROWS)
            bounds = codes[rows] @ codes[columns].T
            bounds *= scales[rows, None]
            bounds *= scales[columns]
            bounds += margins[columns]
            candidate_mask = bounds >= threshold - margins[rows, None]
            if col_start == row_start:
                candidate_mask = np.triu(candidate_mask, 1)
            if candidate_mask.any():
                yield rows, columns, candidate_mask


def _iter_candidate_pairs(
    quantised: Quantised, left_tile: range, right_tile: range, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of candidate pairs, in batches to limit memory use."""
    batch_size = max(1, _VALUES_PER_BATCH // quantised.codes.shape[1])
    for rows, columns, candidate_mask in _iter_candidate_blocks(
        quantised, left_tile, right_tile, threshold
    ):
        flat_indices = np.flatnonzero(candidate_mask)
        for start in range(0, len(flat_indices), batch_size):
            left, right = np.divmod(
                flat_indices[start : start + batch_size], candidate_mask.shape[1]
            )
            yield rows.start + left, columns.start + right
