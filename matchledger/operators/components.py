"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from matchledger.operators.skew import lookup
from matchledger.session import checkpoint_as_table, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``a`` and ``b``.

    Each iteration contracts every node into its lowest-hashed neighbour and keeps only the edges
    between the merged groups, so the graph shrinks geometrically (Bögeholz et al., "In-database
    connected component analysis", 2018). Each hash is used for two iterations, as a hub needs two
    to merge with all its neighbours. The label is one of the component's nodes.
    """

    def simplify_edges(df: DataFrame) -> tuple[DataFrame, int]:
        deduped, metrics = checkpoint_with_metrics(
            df.filter("a != b").distinct(), n=count("*")
        )
        return deduped, metrics["n"]

    active_edges, n_edges = simplify_edges(
        edges.selectExpr("inline(array((a, b), (b AS a, a AS b)))")
    )
    mappings = []
    while n_edges:
        hash_a, hash_b = (
            xxhash64(node, lit(len(mappings) // 2)) for node in ("a", "b")
        )
        parent = when(F.min(hash_b) < F.min(hash_a), min_by("b", hash_b)).otherwise(
            col("a")
        )
        parents = checkpoint_as_table(
            active_edges.groupBy("a").agg(parent.alias("component"))
        )
        mappings.append(parents.toDF("node", "component"))
        contracted = lookup(active_edges, parents.toDF("a", "new_a"), ["a"])
        contracted = lookup(contracted, parents.toDF("b", "new_b"), ["b"])
        active_edges, n_edges = simplify_edges(
            contracted.selectExpr("new_a AS a", "new_b AS b")
        )

    labels = mappings.pop() if mappings else active_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = lookup(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels
