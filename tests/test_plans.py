"""Test that physical query plans remain scalable on a large cluster."""

import re

import pytest
from matchledger.operators.changes import filter_by_batch_keys
from matchledger.plans.registry import discover_queries
from matchledger.schemas import LEAGUE_SEASON, RAW_MATCHES
from matchledger.sources.tables import Table
from tests.support.builders import make_df, match

QUERIES = discover_queries()
REPORT_AREAS = ("league", "results", "teams", "players")
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2] in REPORT_AREAS
]


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, empty, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, empty))
    assert not re.search("Broadcast|CartesianProduct|Python|InArrow|InPandas", plan)


def test_batch_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, plan_of
):
    df = make_df(
        spark,
        "raw_matches",
        [match("A", "1-0", "B", season=s) for s in ("2022", "2023")],
    )
    table = Table(spark, str(tmp_path), RAW_MATCHES)
    table.overwrite(df)
    batch_df = df.where("season = '2023'")
    plan = plan_of(
        filter_by_batch_keys(table.read(seasons_of=batch_df), batch_df, LEAGUE_SEASON)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2023", plan)
    assert "EqualTo(competition_id,1)" in plan
