"""Tiled pairwise comparison and connected components for similarity graphs."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matchledger.llm.frames import partition_by_row_count
from matchledger.operators.skew import lookup
from matchledger.session import checkpoint_as_table, checkpoint_with_metrics

_PASSES_PER_TABLE = 8


def with_tile_pairs(df: DataFrame, key: str, n_tiles: Column) -> DataFrame:
    """Assign each row a ``tile`` by hashing ``key``, and replicate it to each ``pair`` with that tile.

    Any two rows share a pair, and each pair holds at most two tiles regardless of ``n_tiles``.
    """
    tile, other_tile = col("tile"), col("other")
    return (
        df.withColumn("tile", pmod(xxhash64(key), n_tiles))
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn(
            "pair", least(tile, other_tile) * n_tiles + greatest(tile, other_tile)
        )
        .drop("other")
    )


class UnionFind:
    """Union-find over one task's rows, so that the task emits at most one edge per row."""

    def __init__(self, n_rows: int):
        self.roots = np.arange(n_rows)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each row pair, then point every row at its set's smallest index."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_connected_components(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its ``component``.

    ``n_nodes`` is the approximate node count, used to size partitions.

    A node's parent is its smallest neighbour. Each iteration points every node at its grandparent
    and moves all other edges to the parents of their endpoints, until only star graphs remain
    (based on Liu and Tarjan, 2019). Upstream tasks already emit stars, so this usually converges in
    a few iterations. The edges of a high-degree node are only co-located in a join that Spark can
    split for skew, and duplicate edges are combined before the shuffle.
    """
    current_edges = edges.toDF("a", "b").withColumn("moved", lit(True))
    for iteration in count(1):
        distinct_edges = (
            partition_by_row_count(current_edges.filter("a != b"), n_nodes)
            .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("lower"))
            .agg(F.max("moved").alias("moved"))
        )
        parent = F.min("lower").over(Window.partitionBy("node"))
        state, metrics = checkpoint_with_metrics(
            partition_by_row_count(
                partition_by_row_count(distinct_edges, n_nodes).withColumn(
                    "parent", parent
                ),
                n_nodes,
            ),
            moved=count_if("moved"),
        )
        if not metrics["moved"]:
            roots = state.select("parent", "lower").distinct()
            labels = state.select("node", "parent").union(
                partition_by_row_count(roots, n_nodes)
            )
            return checkpoint_as_table(labels.toDF("node", "component"))
        if iteration % _PASSES_PER_TABLE == 0:
            state = checkpoint_as_table(state)
        parents = state.filter("lower = parent").selectExpr(
            "node AS lower", "parent AS above"
        )
        current_edges = lookup(state, parents, ["lower"], "left").selectExpr(
            "if(lower = parent, node, parent) AS a",
            "coalesce(above, lower) AS b",
            "lower != parent OR above IS NOT NULL AS moved",
        )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first`` with the minimum ``first`` in its connected component.

    ``edges`` has two columns, both referencing the ``node`` column of ``nodes``.
    """
    n_nodes = nodes.count()
    labels = find_connected_components(edges, n_nodes)
    members = partition_by_row_count(nodes.join(labels, "node"), n_nodes)
    min_by_component = partition_by_row_count(
        members.groupBy("component").agg(F.min("first").alias("reached")), n_nodes
    )
    min_by_node = partition_by_row_count(
        lookup(labels, min_by_component, ["component"]).drop("component"), n_nodes
    )
    joined = nodes.join(checkpoint_as_table(min_by_node), "node", "left")
    return joined.withColumn("first", coalesce("reached", "first")).drop("reached")
