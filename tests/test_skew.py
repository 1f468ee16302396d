"""Skew handling splits hot keys without changing results."""

import random

import pytest
from pyspark.sql.functions import count_distinct, desc, spark_partition_id

from matchledger.operators import quality, teams
from matchledger.operators.block_graph import BlockGraph
from matchledger.operators.components import connected_components
from matchledger.operators.ordering import with_global_row_number
from matchledger.operators.skew import lookup, split_by_size
from matchledger.plans.current_rows import read_matches
from matchledger.sources import inputs
from tests.support.builders import make_df, match
from tests.support.compare import assert_same_rows, collect_rows

SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_two_aggregations(spark, configure, capsys, how):
    configure(SMALL_CLUSTER_SETTINGS)
    skewed_df = spark.range(120_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key"
    )
    lookup_df = spark.range(1_000).selectExpr("id % 500 AS key").distinct()
    totals_df = lookup(skewed_df, lookup_df, ["key"], how).groupBy("key").sum("id")
    totals_df.collect()
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_is_null_safe(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup(df, lookup_df, ["key"], "left"), [("a", None), ("", 1), (None, 2)]
    )


def test_split_by_size(spark):
    df = spark.range(10).selectExpr("id", "if(id < 6, NULL, id % 2) AS key")
    regular_df, oversized_df = split_by_size(df, ["key"], max_rows=2)
    assert (regular_df.count(), oversized_df.count()) == (4, 6)
    assert split_by_size(df, ["key"], max_rows=6) == (df, None)


def test_global_row_number_across_many_partitions(spark, configure):
    configure(SMALL_CLUSTER_SETTINGS)
    df = spark.range(5_000).selectExpr("id", "if(id % 3 = 0, 5, id % 11) AS day")
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    expected = [(*row, seq) for seq, row in enumerate(sorted_rows, 1)]
    assert_same_rows(with_global_row_number(df, [desc("day"), "id"], "seq"), expected)


def test_salted_schedule_check_matches_unsalted_result(spark, sample):
    raw_df = inputs.raw_matches(spark, sample)
    salted_df = quality.check_schedule_completeness(raw_df, part_size=20)
    assert_same_rows(salted_df, quality.check_schedule_completeness(raw_df))


def test_schedule_check_splits_large_league_across_partitions(spark):
    raw_df = make_df(
        spark, "raw_matches", [match(f"Club {n}", "1-0", "Hub") for n in range(200)]
    )
    fixtures_df = quality.check_schedule_completeness(raw_df, part_size=1_000)
    partition_sizes = [
        size
        for _, size in collect_rows(fixtures_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 200 * 200
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    components = chain, star, pair = (
        range(20_000),
        range(-1_400, -1_000),
        range(-2_002, -2_000),
    )
    edges = (
        [(n, n + 1) for n in chain[:-1]]
        + [(n, -1_200) for n in star]
        + [(pair[1], pair[0])]
    )
    random.Random(0).shuffle(edges)
    labels = dict(
        collect_rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
    )
    for component in components:
        (label,) = {labels[node] for node in component}
        assert label in component


def test_block_graph_colocates_small_leagues_and_splits_large_league(spark):
    league_expr = "if(id < 300, -1, id div 10) AS league"
    nodes_df = spark.range(900).selectExpr("id AS key", league_expr, "1 AS degree")
    edges_df = spark.range(900).selectExpr(
        "id AS source", "id ^ 1 AS target", "1 AS weight"
    )
    node_blocks_df = BlockGraph(
        nodes_df, edges_df, apart=[], near="league", max_edges=100
    ).nodes
    assert (
        max(size for _, size in collect_rows(node_blocks_df.groupBy("block").count()))
        <= 100
    )
    blocks_per_league = dict(
        collect_rows(node_blocks_df.groupBy("league").agg(count_distinct("block")))
    )
    assert blocks_per_league.pop(-1) >= 3
    assert list(blocks_per_league.values()).count(1) >= 0.8 * len(blocks_per_league)
