"""Exact k-nearest-neighbour search within groups of any size.

Each group is split at quantiles into cells of bounded size. A point's own cell is searched first.
The distance to its k-th neighbour there is its search radius (``reach``), and only other cells
within that radius are searched. Within a task, a spatial index prunes distant parts of each cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    sequence,
    var_pop,
    xxhash64,
)

from matchledger.operators.ordering import with_rank
from matchledger.operators.skew import lookup, repartition_by_hash
from matchledger.session import checkpoint, checkpoint_as_table

POINTS_PER_CELL = 25_000

_FAN_OUT = 8
_POINTS_PER_LEAF = 64

# Duplicate points can only be split on a synthetic axis. Its range is tiny, so it is chosen last.
_COPY_AXIS_LENGTH = 1e-7

_SearchResult = tuple[np.ndarray, np.ndarray]


def find_nearest_neighbours(
    points: DataFrame,
    features: Sequence[str],
    count: int,
    cell_size: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours within its group by Euclidean distance.

    Args:
        points: A unique bigint ``id``, a string ``group`` and standardised ``features``; no nulls.

    Returns:
        ``id``, ``neighbour_id``, ``distance`` and ``place``, where 1 is the nearest neighbour.
    """
    points = points.select("id", concat("group", lit("/")).alias("cell"), *features)
    partitioned, split_levels = _partition_into_cells(points, features, cell_size)

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_own_cell(cell, features, count)

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in partitioned.dtypes)
    result_schema = "reach double, neighbour_id array<bigint>, distance array<double>"
    cells = repartition_by_hash(partitioned, ["cell"]).groupBy("cell")
    local_results = checkpoint(
        cells.applyInArrow(search_cell, f"{input_schema}, {result_schema}")
    )
    candidates = local_results.select(
        "id", inline(arrays_zip("neighbour_id", "distance"))
    )

    if split_levels:
        index_points = local_results.select(
            "id", "cell", *features, lit(None).alias("reach")
        )
        candidates = candidates.union(
            repartition_by_hash(
                index_points.union(
                    _route_to_candidate_cells(local_results, features, split_levels)
                ),
                ["cell"],
            )
            .sortWithinPartitions("cell", col("reach").isNotNull())
            .mapInArrow(
                partial(_search_candidate_cell, features=features, count=count),
                "id bigint, neighbour_id bigint, distance double",
            )
        )
    ranked = with_rank(candidates, ["id"], ["distance", "neighbour_id"])
    return ranked.filter(col("place") <= count)


def _partition_into_cells(
    points: DataFrame, features: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized cells on their highest-variance axis; return points and splits per level.

    Splits are stored as tables so that Spark has size statistics and avoids shuffling the points.
    """
    synthetic_axis = pmod(xxhash64("id"), lit(2**50)) * (_COPY_AXIS_LENGTH / 2**50)
    axes = [*map(col, features), synthetic_axis]
    variances = array(*map(var_pop, axes))
    split_axis = (
        (array_position(variances, array_max(variances)) - 1).cast("int").alias("axis")
    )
    coordinate = get(array(*axes), "axis")
    quantiles = percentile_approx(
        coordinate, [n / _FAN_OUT for n in range(1, _FAN_OUT)], 1_000
    )
    # A value spanning several quantiles gets its own bucket, which can be split on another axis.
    split_sql = "if(x = get(q, i + 1), x - (1 + abs(x)) * 1e-15, x)"
    splits = expr(f"array_distinct(transform(q, (x, i) -> {split_sql}))")

    split_levels = []
    while True:
        cell_stats = points.groupBy("cell").agg(F.count("*").alias("size"), split_axis)
        oversized = checkpoint_as_table(cell_stats.filter(col("size") > cell_size))
        if oversized.isEmpty():
            return points, split_levels
        cell_quantiles = (
            lookup(points, oversized, ["cell"])
            .groupBy("cell", "axis")
            .agg(quantiles.alias("q"))
        )
        split_levels.append(
            checkpoint_as_table(
                cell_quantiles.select("cell", "axis", splits.alias("cuts"))
            )
        )
        joined = lookup(points, split_levels[-1], ["cell"], "left")
        points = checkpoint_as_table(
            joined.select("id", _child_cell_id(_slice(coordinate)), *features)
        )


def _route_to_candidate_cells(
    local_results: DataFrame, features: Sequence[str], split_levels: Sequence[DataFrame]
) -> DataFrame:
    """Traverse the splits to replicate each point to every other cell within its search radius."""
    root_cell = regexp_replace("cell", r"[0-9]+\z", "")
    queries = local_results.filter("reach > 0").withColumns(
        {"home": col("cell"), "cell": root_cell}
    )
    coordinate = get(array(*features), "axis")
    radius = col("reach")
    # The coordinate is null on the synthetic axis, so the point is routed to every bucket.
    last_bucket = _slice(coalesce(coordinate + radius, lit(np.inf)))
    for splits in split_levels:
        queries = (
            lookup(queries, splits, ["cell"], "left")
            .withColumn(
                "slice",
                explode_outer(sequence(_slice(coordinate - radius), last_bucket)),
            )
            .select("id", _child_cell_id(col("slice")), *features, "reach", "home")
        )
    return queries.filter("cell != home").drop("home")


def _slice(coordinate: Column) -> Column:
    """Return the bucket index: the number of ``cuts`` below ``coordinate``, or null if unsplit."""
    return array_size(F.filter("cuts", lambda boundary: boundary < coordinate))


def _child_cell_id(bucket_index: Column) -> Column:
    return concat_ws("", "cell", bucket_index.cast("string")).alias("cell")


class _CellIndex:
    """In-memory spatial index of a cell's points, with small leaves pruned by bounding box."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, features: Sequence[str]):
        self.ids = rows["id"].to_numpy()
        self.vectors = np.column_stack(
            [rows[feature].to_numpy() for feature in features]
        )
        self.leaves = self._halve(np.argsort(self.ids))
        self._low = np.array([self.vectors[leaf].min(axis=0) for leaf in self.leaves])
        self._high = np.array([self.vectors[leaf].max(axis=0) for leaf in self.leaves])

    def within(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the point indices of all leaves closer to any query than its search radius."""
        box_gaps = np.maximum(
            self._low - queries.max(axis=0), queries.min(axis=0) - self._high
        )
        leaf_indices = np.flatnonzero(
            np.linalg.norm(box_gaps.clip(0), axis=1) < radii.max()
        )
        query_gaps = np.maximum(
            self._low[leaf_indices, None] - queries,
            queries - self._high[leaf_indices, None],
        )
        leaf_indices = leaf_indices[
            (np.linalg.norm(query_gaps.clip(0), axis=2) < radii).any(axis=1)
        ]
        return np.concatenate(
            [np.empty(0, int), *(self.leaves[i] for i in leaf_indices)]
        )

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        count: int,
    ) -> _SearchResult:
        """Return ids and distances of each query's ``count`` nearest candidates, excluding itself."""
        centroid = queries.mean(axis=0)
        targets = self.vectors[candidates] - centroid
        scores = (queries - centroid) @ (-2 * targets.T) + (targets**2).sum(axis=1)
        scores[query_ids[:, None] == self.ids[candidates]] = np.inf
        top_k = candidates[np.argpartition(scores, count - 1, axis=1)[:, :count]]
        return self.ids[top_k], np.linalg.norm(
            queries[:, None] - self.vectors[top_k], axis=2
        )

    def _halve(self, indices: np.ndarray) -> list[np.ndarray]:
        if len(indices) <= _POINTS_PER_LEAF:
            return [indices]
        vectors = self.vectors[indices]
        sorted_indices = indices[
            np.argsort(vectors[:, vectors.var(axis=0).argmax()], kind="stable")
        ]
        return [
            leaf
            for half in np.array_split(sorted_indices, 2)
            for leaf in self._halve(half)
        ]


def _search_own_cell(rows: pa.Table, features: Sequence[str], count: int) -> pa.Table:
    """Add each point's nearest neighbours within its cell, and its search radius as ``reach``."""
    index = _CellIndex(rows, features)
    k = min(count, len(rows) - 1)
    neighbours = np.empty((len(rows), k), np.int64)
    distances = np.empty((len(rows), k))
    for leaf in index.leaves:
        ids = index.ids[leaf]
        queries = index.vectors[leaf]
        radii = np.full(len(leaf), np.inf)
        if len(leaf) > count:
            radii = index.nearest(ids, queries, leaf, count)[1].max(axis=1)
        candidates = np.union1d(leaf, index.within(queries, radii))
        neighbours[leaf], distances[leaf] = index.nearest(ids, queries, candidates, k)
    radii = distances.max(axis=1) if k == count else np.full(len(rows), np.inf)
    offsets = pa.array(np.arange(len(rows) + 1) * k, pa.int32())
    return (
        rows.append_column("reach", pa.array(radii))
        .append_column(
            "neighbour_id", pa.ListArray.from_arrays(offsets, neighbours.ravel())
        )
        .append_column("distance", pa.ListArray.from_arrays(offsets, distances.ravel()))
    )


def _search_candidate_cell(
    batches: Iterator[pa.RecordBatch], features: Sequence[str], count: int
) -> Iterator[pa.RecordBatch]:
    """Index each cell's own points, which must come first, then stream queries against them."""
    for _, runs in groupby(_runs(batches), itemgetter(0)):
        index_batches, index = [], None
        for _, rows in runs:
            num_index_rows = rows["reach"].null_count
            if num_index_rows:
                index_batches.append(rows.slice(0, num_index_rows))
            if index_batches and num_index_rows < len(rows):
                index = index or _CellIndex(
                    pa.Table.from_batches(index_batches), features
                )
                yield _find_closer_neighbours(
                    index, rows.slice(num_index_rows), features, count
                )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with the same cell id."""
    for batch in batches:
        runs = pc.run_end_encode(batch["cell"])
        ends = runs.run_ends.to_pylist()
        for cell, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield cell, batch.slice(start, end - start)


def _find_closer_neighbours(
    index: _CellIndex, rows: pa.RecordBatch, features: Sequence[str], count: int
) -> pa.RecordBatch:
    """Return each query's nearest indexed points that are strictly within its search radius."""
    query_index = _CellIndex(rows, features)
    radii = rows["reach"].to_numpy()
    shape = (len(rows), count)
    neighbours = np.zeros(shape, np.int64)
    distances = np.full(shape, np.inf)
    for leaf in query_index.leaves:
        ids = query_index.ids[leaf]
        queries = query_index.vectors[leaf]
        candidates = index.within(queries, radii[leaf])
        if k := min(count, len(candidates)):
            neighbours[leaf, :k], distances[leaf, :k] = index.nearest(
                ids, queries, candidates, k
            )
    in_radius = np.nonzero(distances < radii[:, None])
    columns = [
        query_index.ids[in_radius[0]],
        neighbours[in_radius],
        distances[in_radius],
    ]
    return pa.record_batch(columns, names=["id", "neighbour_id", "distance"])
