"""Statistics rows are range-partitioned into bounded partitions without redundant shuffles."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id
from matchledger.operators import constraints, neighbours, players, skew, star_schema
from matchledger.plans.registry import discover_queries
from matchledger.schemas import LIVE_PLAYER_TOTALS, PLAYER_MEASURES, RAW_PLAYER_STATS
from matchledger.sources import inputs, shards
from matchledger.sources.tables import materialize
from matchledger.streaming.arrivals import watch_folder
from matchledger.streaming.totals import start_player_totals
from tests.support.builders import write_inputs
from tests.support.compare import assert_same_rows, collect_rows

QUERIES = discover_queries()


@pytest.fixture
def stored_plans(spark, capsys, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    return lambda: capsys.readouterr().out


def filter_keys_containing(keys, *columns):
    return [key for key in keys if key.issuperset(columns)]


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_range_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 1_000)
    df = spark.range(size).selectExpr("id div 10 AS key")
    partitioned_df = skew.RangePartitioning.of(df, ["key"]).gather(df)
    partition_sizes = [
        count
        for _, count in collect_rows(
            partitioned_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 1_500


@pytest.mark.parametrize(("max_rows", "is_gathered"), [(3, True), (2, False)])
def test_gather_with_joins_minimum_matching_value(
    spark, monkeypatch, max_rows, is_gathered
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", max_rows)
    df = spark.createDataFrame([("a",)] * 3 + [("",), (None,)], "key string")
    lookup_rows = [("a", 5), ("a", 4), (None, 2), ("unused", 1)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    partitioning = skew.RangePartitioning.of(df, ["key"])
    assert bool(partitioning.count) == is_gathered
    expected = [("a", 4)] * 3 + [("", None), (None, 2)]
    assert_same_rows(partitioning.gather_with(df, lookup_df, ["key"]), expected)


def test_nearest_neighbours_broadcasts_cell_boundaries(spark, configure, stored_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    points_df = spark.range(4_000).selectExpr(
        "id", "string(id % 2) AS group", "double(id) AS x"
    )
    neighbours.find_nearest_neighbours(points_df, ["x"], count=1, cell_size=1_000)
    plans = stored_plans()
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans


def get_shuffle_types(plan):
    return re.findall("Exchange (hash|range)partitioning", plan)


def measure_shuffle_bytes(df):
    """Execute ``df`` and return the total shuffle bytes written."""

    def sum_shuffle_bytes(plan):
        leaves = plan.collectLeaves()
        metric = plan.metrics().get("shuffleBytesWritten")
        leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
        upstream_bytes = sum(
            sum_shuffle_bytes(node.plan())
            for node in leaf_nodes
            if "QueryStage" in node.nodeName()
        )
        return upstream_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def check_primary_key(df):
    return constraints.check_constraints(
        {"facts": df}, [constraints.primary_key("facts", "id")]
    )


def test_primary_key_check_shuffles_under_one_byte_per_sequential_id(spark):
    assert 0 < measure_shuffle_bytes(check_primary_key(spark.range(200_000))) < 200_000


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_primary_key_check_counts_duplicate_and_null_ids(spark, kind):
    distinct_ids = [*range(-130, 130), 2**32, 2**40, 2**63 - 1, -(2**63)]
    invalid_ids = [None, None, -1, 0, 0, 31, 32, 63, 64, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame(
        [(value,) for value in distinct_ids + invalid_ids], "id bigint"
    )
    violations_df = check_primary_key(df.select(col("id").cast(kind)))
    assert_same_rows(violations_df, [("facts", "primary_key", len(invalid_ids))])


def test_player_lookup_enriches_facts_in_bounded_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 1_000)
    facts_df = spark.range(22_000).selectExpr("id % 2200 AS player_id")
    players_df = spark.range(2_000).selectExpr(
        "id AS player_id",
        "string(nullif(id, 0)) AS player_name",
        "id AS team_id",
        "'GK' position",
    )
    teams_df = spark.createDataFrame([(1, "A")], "team_id bigint, team_name string")
    enriched_df = star_schema.lookup_player_details(facts_df, players_df, teams_df)
    expected = [
        (n, str(n) if n else None, "A" if n == 1 else None, "GK") for n in range(2_000)
    ]
    assert_same_rows(enriched_df, expected * 10)
    assert (
        max(
            count
            for _, count in collect_rows(
                enriched_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1_500
    )


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_tables_use_zstd_unless_session_sets_a_codec(spark, tmp_path, configure, codec):
    configure({"spark.sql.parquet.compression.codec": codec} if codec else {})
    assert materialize(spark.range(10), str(tmp_path), "ids").count() == 10
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {
        f".{codec or 'zstd'}"
    }


def test_position_profile_does_not_shuffle_per_player_measures(spark):
    def measure_profile_shuffle(measure_template):
        key_exprs = (
            "'2023' AS season",
            "'A' AS team",
            "string(id) AS player_name",
            "'GK' AS position",
        )
        measure_exprs = (
            f"{measure_template.format(name)} AS {name}" for name in PLAYER_MEASURES
        )
        stats_df = spark.range(50_000).selectExpr(*key_exprs, *measure_exprs)
        return measure_shuffle_bytes(players.position_profile(stats_df))

    assert (
        0
        < measure_profile_shuffle("pmod(hash(id, '{}'), 1000) + 1")
        < 1.2 * measure_profile_shuffle("1")
    )


@pytest.fixture
def stream_odd_rows(spark, tmp_path):
    """Return a callable that streams edge cases in three micro-batches and checks the totals.

    The input includes duplicates, a late-arriving older version and null keys.
    """
    columns = ("id", "competition_id", "team", "player_name", "goals")
    rows = [
        *[(5, 1, "A", "P", 1)] * 3,
        (6, 2, "A", "P", 2),
        (1, 1, "A", "P", 9),
        (7, 64, "B", None, 3),
        (8, 65, "B", "Q", 4),
        (9, 66, "B", "Q", 5),
        (10, 64, "B", None, None),
        (11, 1, None, "P", 7),
        (12, None, "A", "P", 8),
        (13, 2, "A", "P", 6),
    ]
    data_dir = write_inputs(
        tmp_path, raw_player_stats=[dict(zip(columns, row)) for row in rows]
    )
    expected = [(*row[1:], 1) for row in set(rows) if row[0] in (5, 8, 9, 10, 13)]

    def run_and_check_totals():
        totals_df = QUERIES["stream_player_totals"](spark, data_dir)
        assert_same_rows(totals_df.select(*columns[1:], "n_rows"), expected)

    return run_and_check_totals


def test_streamed_versions_are_merged_and_written_in_one_shuffle(
    spark, stream_odd_rows, stored_plans
):
    stream_odd_rows()
    merge_plans = [
        plan for plan in stored_plans().split("== Physical Plan ==") if "max_by" in plan
    ]
    assert merge_plans
    for plan in merge_plans:
        assert get_shuffle_types(plan) == ["hash"]
        assert "HashAggregate" not in plan and plan.count("Sort [") == 1
    assert spark.conf.get("spark.sql.execution.replaceHashWithSortAgg", None) is None


def test_large_and_hot_shards_give_the_same_totals(stream_odd_rows, monkeypatch):
    monkeypatch.setattr(shards, "MAX_PART_ROWS", 2)
    stream_odd_rows()


def test_large_shard_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_PART_ROWS", 1_000)
    df = spark.range(6_400).selectExpr("id % 64 AS competition_id", "'2023' AS season")
    shard_sizes = shards.count_rows_by_shard(df)
    assert list(shard_sizes.values()) == [6_400] and not shards.find_hot_shards(
        df, shard_sizes
    )
    partition_sizes_df = (
        shards.gather_shards(df, shard_sizes).groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in collect_rows(partition_sizes_df)) < 1_500


def test_totals_recover_from_failure_after_hot_shard_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_PART_ROWS", 2)
    columns = ("id", "competition_id", "team", "player_name", "goals")
    rows = [
        (1, 1, "A", "P", 9),
        (2, 1, "A", "P", 1),
        (3, 1, "A", "Q", 2),
        (4, 64, "B", "P", 3),
    ]
    data_dir = write_inputs(
        tmp_path, raw_player_stats=[dict(zip(columns, row)) for row in rows]
    )
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "live")
    inputs.raw_player_stats(spark, data_dir).coalesce(1).write.parquet(landing_dir)
    stream_df = watch_folder(spark, landing_dir, RAW_PLAYER_STATS, files_per_batch=1)

    def fail(*_):
        raise OSError("only the hot shard is stored")

    with monkeypatch.context() as patch:
        patch.setattr("matchledger.streaming.totals.gather_shards", fail)
        with pytest.raises(
            StreamingQueryException, match="only the hot shard is stored"
        ):
            start_player_totals(stream_df, output_dir).awaitTermination()
    versions_df = spark.read.parquet(
        f"{output_dir}/{LIVE_PLAYER_TOTALS.name}_versions/load=1"
    )
    assert_same_rows(versions_df.select("id"), [(2,), (3,)])

    start_player_totals(stream_df, output_dir).awaitTermination()
    totals_df = shards.ShardedTable(spark, output_dir, LIVE_PLAYER_TOTALS).read()
    assert_same_rows(
        totals_df.select(*columns[1:], "n_rows"), [(*row[1:], 1) for row in rows[1:]]
    )
