"""Test that loads and constraint checks avoid redundant table scans."""

import re

import pytest

from matchledger.jobs.warehouse import RawTables, Warehouse
from matchledger.operators import constraints, skew
from matchledger.plans.warehouse.queries import load_fact_player_stats
from tests.support.builders import match, write_inputs
from tests.support.compare import assert_same_rows
from tests.support.faults import inject_write_failures


def test_shared_scan_counts_violations_per_constraint(spark):
    rows = [
        (0, 0),
        (0, 0),
        (1, None),
        (None, 7),
        (None, None),
        (63, 7),
        (64, -1),
        (-1, 8),
    ]
    facts_df = spark.createDataFrame(rows, "id bigint, team_id bigint")
    teams_df = spark.createDataFrame([(0,), (0,), (None,), (-1,)], "id bigint")
    rules = [
        constraints.primary_key("facts", "id"),
        constraints.not_null("facts", ["team_id"]),
        constraints.unique("facts", ["team_id"]),
        constraints.foreign_key("facts", "team_id", "teams", ["id"], "team_reference"),
    ]
    for tables, violation_counts in (
        ({"facts": facts_df, "teams": teams_df}, (3, 2, 3, 3)),
        ({"facts": facts_df, "teams": teams_df.limit(0)}, (3, 2, 3, 6)),
        ({"facts": facts_df.limit(0), "teams": teams_df}, (0, 0, 0, 0)),
    ):
        expected = [
            ("facts", rule.name, count) for rule, count in zip(rules, violation_counts)
        ]
        assert_same_rows(constraints.check_constraints(tables, rules), expected)


@pytest.fixture
def odd_players(tmp_path):
    """Write player stats with a duplicate, a correction, a null name and null or unknown teams."""
    rows = [(1, "P", "A"), (1, "P", "A"), (2, "P", "A"), (3, None, "A"), (4, "P", None)]
    players = [
        dict(zip(("id", "player_name", "team"), row)) for row in [*rows, (5, "P", "X")]
    ]
    return write_inputs(
        tmp_path, raw_matches=[match("A", "1-0", "B")], raw_player_stats=players
    )


def test_player_fact_load_avoids_recount_and_range_partitioning(
    spark, odd_players, monkeypatch, capsys
):
    monkeypatch.setattr(
        skew.GroupSizes, "of", lambda *_: pytest.fail("rows were counted again")
    )
    facts_df = load_fact_player_stats(spark, odd_players)
    facts_df.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    assert_same_rows(
        facts_df.select("raw_id", "player_name", "team"),
        [(2, "P", "A"), (3, None, "A")],
    )


def test_retry_or_rerun_does_not_inflate_group_sizes_or_duplicate_facts(
    spark, odd_players, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    raw = RawTables.open(spark, odd_players)
    inject_write_failures(monkeypatch, "dim_players", times=1)
    assert warehouse.load_player_star(raw) == skew.GroupSizes(
        total=6, largest=3, typical=2
    )
    warehouse.load_player_star(raw)
    assert_same_rows(
        warehouse.player_stats.read().select("stat_id", "raw_id"), [(1, 2), (3, 3)]
    )


@pytest.mark.parametrize(("group_rows", "hashed"), [(10, True), (5_000, False)])
def test_only_small_groups_are_hash_partitioned(spark, group_rows, hashed):
    df = spark.range(20_000).selectExpr(f"id div {group_rows} AS key")
    assert skew.RangePartitioning.of(df, ["key"], consecutive=False).hashed == hashed
