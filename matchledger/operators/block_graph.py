"""A block-partitioned weighted graph for iterative algorithms.

Clubs mostly play within their own competition, so each task can solve a block of neighbouring
nodes locally, and only cross-block edges need message passing through Spark. This converges in
fewer iterations than propagating every value one hop at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from matchledger.operators.skew import MAX_GROUP_ROWS, lookup, repartition_by_hash
from matchledger.session import checkpoint, checkpoint_with_metrics


class Block:
    """Task-local view of one block: its node columns as arrays and its intra-block edges."""

    def __init__(self, nodes: pa.Table, edges: pa.Table):
        self.nodes = nodes.sort_by("node")
        self._source = np.searchsorted(self["node"], edges["node"].to_numpy())
        self._target = np.searchsorted(self["node"], edges["target"].to_numpy())
        self._weight = edges["weight"].to_numpy()

    def __getitem__(self, column: str) -> np.ndarray:
        return self.nodes[column].to_numpy()

    def send(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of ``values`` over each node's incoming intra-block edges."""
        return np.bincount(
            self._target, self._weight * values[self._source], len(values)
        )


class BlockGraph:
    """A graph whose nodes are hash-partitioned by ``near`` into one block per shuffle partition.

    Skewed blocks are split further, so that no block has more than three times ``max_edges``
    edges.

    Iterative algorithms maintain a *state* DataFrame: the ``node`` and ``block`` columns of
    ``nodes``, plus their own double columns. Alternate ``settle`` and ``send`` inside a ``with``
    statement, which keeps the intra-block edges cached and partitioned by block.

    Args:
        nodes: One row per ``key``, with ``degree``, its number of neighbours.
        edges: ``source`` and ``target`` keys with a ``weight``. Must not contain self-loops.
        apart: Node columns whose values always match at both ends of an edge.
        near: The partition key, a node column whose value most neighbours share.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        apart: Sequence[str],
        near: str,
        max_edges: int = MAX_GROUP_ROWS,
    ):
        n_blocks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        indexed = nodes.sortWithinPartitions("key").withColumns(
            {
                "node": monotonically_increasing_id(),
                "block": pmod(xxhash64(near), n_blocks),
            }
        )
        self.nodes = _split_large_blocks(
            checkpoint(indexed), (near, *apart, "key"), max_edges
        )
        node_index = self.nodes.select("key", "node", "block")
        joined = lookup(edges, node_index.toDF("source", "node", "block"), ["source"])
        joined = lookup(
            joined, node_index.toDF("target", "target_node", "target_block"), ["target"]
        )
        joined = checkpoint(
            joined.selectExpr(
                "node",
                "target_node AS target",
                "double(weight) AS weight",
                "if(block = target_block, block, NULL) AS block",
            )
        )
        self_loops = self.nodes.selectExpr("node", "node AS target", "0D AS weight")
        intra_block = joined.filter("block IS NOT NULL")
        self._inner = repartition_by_hash(intra_block, ["block"]).sortWithinPartitions(
            "block"
        )
        self._outer = joined.filter("block IS NULL").drop("block").union(self_loops)

    def __enter__(self) -> BlockGraph:
        self._inner.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._inner.unpersist()

    def settle(
        self, state: DataFrame, solve: Callable[[Block], Mapping[str, np.ndarray]]
    ) -> DataFrame:
        """Apply ``solve`` to each block and update ``state`` with the columns it returns."""

        def solve_block(nodes: pa.Table, edges: pa.Table) -> pa.Table:
            block = Block(nodes, edges)
            return pa.table(
                {**{name: block[name] for name in nodes.column_names}, **solve(block)}
            )

        blocks = state.groupBy("block").cogroup(self._inner.groupBy("block"))
        return blocks.applyInArrow(solve_block, state.schema.toNullable())

    def send(self, state: DataFrame, value: Column) -> DataFrame:
        """Add ``received``: the weighted sum of ``value`` over a node's incoming cross-block edges.

        Self-loops pass each node's columns through, so ``state`` is evaluated only once.
        """
        passthrough_columns = (
            expr(f"max({name}) FILTER (WHERE node = target) AS {name}")
            for name in state.drop("node").columns
        )
        return (
            lookup(self._outer, state.withColumn("sent", value), ["node"])
            .groupBy(col("target").alias("node"))
            .agg(*passthrough_columns, expr("sum(weight * sent) AS received"))
        )


def _split_large_blocks(
    nodes: DataFrame, split_columns: Sequence[str], max_edges: int
) -> DataFrame:
    """Split oversized blocks into half-full ones by hashing each of ``split_columns`` in turn.

    Degrees are capped at that of a node in the largest clique that fits in a block. A hub's edges
    are mostly cross-block, so counting them all would split its neighbourhood unnecessarily.
    """
    capped_degree = least("degree", lit(math.isqrt(max_edges)))
    for column in split_columns:
        sizes = nodes.groupBy("block").agg(F.sum(capped_degree).alias("edges"))
        oversized, metrics = checkpoint_with_metrics(
            sizes.filter(col("edges") > max_edges), blocks=count("*")
        )
        if not metrics["blocks"]:
            break
        bucket = pmod(xxhash64(column), ceil(2 * col("edges") / max_edges))
        joined = lookup(nodes, oversized, ["block"], "left")
        nodes = checkpoint(
            joined.withColumn("block", xxhash64("block", bucket)).drop("edges")
        )
    return nodes
