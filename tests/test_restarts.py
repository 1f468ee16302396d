"""Test that loads are idempotent across reruns, retries and restarts."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from matchledger import schemas
from matchledger.jobs import incremental, raw_layer
from matchledger.jobs.raw_layer import LoadCounts
from matchledger.jobs.warehouse import ConstraintError, RawTables, Warehouse
from matchledger.operators.keys import with_surrogate_key
from matchledger.sources.tables import Table
from tests.support import mini_league
from tests.support.builders import fixture_row, make_df, match, schedule_page
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import Stopped, simulate_executor_loss, inject_write_failures


def list_load_markers(directory):
    return sorted(Path(directory).rglob("_load-*"))


def test_loaded_page_is_not_reparsed(spark, tmp_path):
    pages_df = make_df(spark, "saved_pages", [schedule_page(1, *mini_league.SCHEDULE)])
    counts = [
        raw_layer.write_raw(raw_layer.MATCHES, pages_df, str(tmp_path))
        for _ in range(2)
    ]
    assert counts == [LoadCounts(12, 7, 2, saved=7), LoadCounts(0, 0, 0, saved=0)]
    tables = [marker.parent.name for marker in list_load_markers(tmp_path)]
    assert tables == ["loaded_pages", "raw_matches", "rejected_matches"]


def test_ids_increase_with_page_id_and_row_position(spark, tmp_path):
    rows = [fixture_row("A", "1–0", "B"), fixture_row("B", "1–0", "A")]
    for page_ids in ([9, 2**60, 3], [2**61], [5]):
        pages_df = make_df(
            spark, "saved_pages", [schedule_page(n, *rows) for n in page_ids]
        )
        raw_layer.write_raw(raw_layer.MATCHES, pages_df, str(tmp_path))
    table = Table(spark, str(tmp_path), schemas.RAW_MATCHES)
    stored_df = table.read().select("id", "page_id", "row_pos")
    source_positions = [row[1:] for row in sorted(collect_rows(stored_df))]
    assert len(source_positions) == 10 and source_positions == sorted(source_positions)


def test_empty_batch_is_noop_and_empty_page_is_only_marked_loaded(spark, tmp_path):
    pages_df = make_df(spark, "saved_pages", [schedule_page(1)])
    for batch_df, expected_tables in (
        (pages_df.limit(0), []),
        (pages_df, ["loaded_pages"]),
    ):
        assert set(raw_layer.load_all(batch_df, str(tmp_path)).values()) == {
            LoadCounts(0, 0, 0, 0)
        }
        assert [table_dir.name for table_dir in tmp_path.iterdir()] == expected_tables


def test_season_is_replaced_only_by_newer_page_with_valid_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.RAW_MATCHES)
    existing_rows = [match("A", "0-0", "B"), match("C", "0-0", "D", competition_id=2)]
    table.overwrite(make_df(spark, "raw_matches", existing_rows))
    saved_counts = []
    for page_id, score in [(5, "5–0"), (5, "5–0"), (4, "4–0"), (6, "x–0")]:
        pages_df = make_df(
            spark, "saved_pages", [schedule_page(page_id, fixture_row("A", score, "B"))]
        )
        saved_counts.append(raw_layer.replace_seasons(pages_df, str(tmp_path)).saved)
    assert saved_counts == [1, 0, 0, 0]
    assert_same_rows(
        table.read().select("home_team", "home_goals"), [("A", 5), ("C", 0)]
    )


def test_failed_load_is_retried_once(spark, tmp_path, monkeypatch):
    pages = mini_league.save_pages(tmp_path / "pages")
    inject_write_failures(monkeypatch, "raw_matches", times=1)
    counts_df = raw_layer.run_raw_layer(spark, pages, str(tmp_path / "raw"))
    assert counts_df.filter("table_name = 'matches'").first()[3:] == (7, 2)


def test_foreign_key_violation_raises_constraint_error(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_match_star(make_df(spark, "raw_matches", [match("A", "1-0", "B")]))
    warehouse.teams.overwrite(warehouse.teams.read().filter("team_name = 'A'"))
    with pytest.raises(
        ConstraintError, match="^fact_matches away_team_reference: 1 rows$"
    ):
        warehouse.require_constraints()


def test_merge_upserts_corrections_and_is_safe_to_retry(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), schemas.MATCH_RESULTS)
    existing_rows = [
        match(home, "1-0", "Z", id=10 + n, attendance=5)
        for n, home in enumerate("ABCD")
    ]
    incremental.build_match_results(table, make_df(spark, "raw_matches", existing_rows))
    batch = [
        match("B", "1-0", "Z", id=20),
        match("C", "1-0", "Z", id=21, attendance=5),
        match("D", "9-9", "Z", id=1),
        match("E", "0-1", "Z", id=22),
    ]
    inject_write_failures(monkeypatch, "match_results", times=1)
    with pytest.raises(Stopped):
        incremental.merge_match_results(table, make_df(spark, "raw_matches", batch))
    assert collect_rows(table.read().select("action")) == [("kept",)] * 4

    batch_df = make_df(spark, "raw_matches", batch)
    merge_counts = [incremental.merge_match_results(table, batch_df) for _ in range(2)]
    assert merge_counts == [4, 0]
    assert_same_rows(
        table.read().select("home_team", "raw_id", "attendance", "action"),
        [
            ("A", 10, 5, "kept"),
            ("B", 20, None, "updated"),
            ("C", 21, 5, "unchanged"),
            ("D", 13, 5, "unchanged"),
            ("E", 22, None, "inserted"),
        ],
    )


def test_refresh_writes_only_affected_seasons_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.LEAGUE_TABLE)
    unaffected_match = match("C", "1-1", "D", competition_id=2)
    rows = [unaffected_match, match("A", "1-0", "B"), match("A", "0-1", "B")]
    raw_df = make_df(spark, "raw_matches", rows)
    is_new = col("id") == 3
    incremental.build_league_table(table, raw_df.filter(~is_new))
    for _ in range(2):
        assert (
            incremental.refresh_league_table(table, raw_df, raw_df.filter(is_new)) == 2
        )
        assert_same_rows(
            table.read().select("team", "points", "points_before", "refreshed"),
            [
                ("A", 0, 3, True),
                ("B", 3, 0, True),
                ("C", 1, 1, False),
                ("D", 1, 1, False),
            ],
        )


def test_warehouse_refresh_backfills_stats_for_late_arriving_team(spark, tmp_path):
    new_team_match = match(
        "A", "0-1", "New", competition_id=2, scraped_at=datetime(2024, 2, 1)
    )
    players = [
        {"player_name": "Regular", "team": "A"},
        {"player_name": "Waiting", "team": "New", "competition_id": 3},
    ]
    raw = RawTables(
        make_df(spark, "raw_matches", [match("A", "1-0", "B"), new_team_match]),
        make_df(spark, "raw_player_stats", players),
        make_df(spark, "raw_advanced_stats", []),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_all(raw._replace(matches=raw.matches.filter("id = 1")))
    (existing_fact,) = collect_rows(warehouse.player_stats.read())

    for _ in range(2):
        rebuilt_seasons = incremental.refresh_warehouse(
            raw, str(tmp_path), since=date(2024, 1, 1)
        )
        assert_same_rows(rebuilt_seasons, [(2, "2023"), (3, "2023")])
    facts = collect_rows(warehouse.player_stats.read())
    assert len(facts) == 2 and existing_fact in facts
    assert warehouse.matches.read().count() == 2
    warehouse.require_constraints()


def test_refresh_clears_league_season_when_last_result_is_withdrawn(spark, tmp_path):
    unaffected_match = match("C", "2-0", "D", competition_id=2)
    withdrawn_match = match("A", None, "B", id=4, scraped_at=datetime(2024, 2, 1))
    initial_rows = [unaffected_match, match("A", "1-0", "B"), match("A", "1-0", "A")]
    stats_dfs = (
        make_df(spark, name, []) for name in ("raw_player_stats", "raw_advanced_stats")
    )
    reloaded = RawTables(
        make_df(spark, "raw_matches", [unaffected_match, withdrawn_match]), *stats_dfs
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_match_star(make_df(spark, "raw_matches", initial_rows))

    incremental.refresh_warehouse(reloaded, str(tmp_path), since=date(2024, 1, 1))
    refreshed_rows = collect_rows(warehouse.matches.read().drop("created_at"))
    assert len(refreshed_rows) == 1 and warehouse.invalid_fixtures.read().isEmpty()
    warehouse.load_match_facts(reloaded.matches)
    assert_same_rows(warehouse.matches.read().drop("created_at"), refreshed_rows)


def test_surrogate_keys_are_stable_after_executor_loss(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names_df = spark.range(5_000).selectExpr("string(hash(id)) AS name").distinct()
    keyed_df = with_surrogate_key(names_df, "id", ["name"])
    expected = collect_rows(keyed_df)
    simulate_executor_loss(spark)
    assert_same_rows(keyed_df, expected)
