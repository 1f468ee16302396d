"""Test dimension merges: existing rows take precedence; surrogate keys are unique and stable."""

from matchledger.jobs.warehouse import Warehouse
from matchledger.plans.streams.queries import stream_new_teams
from matchledger.plans.warehouse import queries
from tests.support.builders import make_df, match
from tests.support.compare import assert_same_rows, collect_rows


def assert_unique_ids(ids):
    assert None not in ids and len(set(ids)) == len(ids)


def test_duplicate_player_dimension_rows_do_not_duplicate_facts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.teams.overwrite(
        make_df(spark, "stored_teams", [{"team_id": 5, "team_name": "A"}])
    )
    duplicates_df = make_df(
        spark, "stored_players", [{"player_name": "P", "team_id": 5}] * 2
    )
    warehouse.players.overwrite(duplicates_df)
    raw_df = make_df(spark, "raw_player_stats", [{"player_name": "P", "team": "A"}])
    assert (warehouse.load_players(raw_df), warehouse.load_player_facts(raw_df)) == (
        0,
        1,
    )
    assert warehouse.player_stats.read().first().player_id == 1


def test_match_id_is_stable_after_score_correction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    versions = [match("A", "1-0", "B"), match("A", "1-2", "B"), match("A", None, "B")]
    actual = []
    for n_versions in (1, 3):
        warehouse.load_match_star(make_df(spark, "raw_matches", versions[:n_versions]))
        actual += collect_rows(
            warehouse.matches.read().select("match_id", "raw_id", "result")
        )
    assert actual == [(1, 1, "HOME_WIN"), (1, 2, "AWAY_WIN")]


def test_rows_without_two_distinct_teams_are_quarantined(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [match("A", "1-0", "A"), match(None, "1-0", "B"), match("A", "1-0", "")]
    warehouse.load_match_star(make_df(spark, "raw_matches", rows))
    quarantined_df = warehouse.invalid_fixtures.read().select("id", "reason")
    assert_same_rows(quarantined_df, [(1, "same_team"), (2, "missing_team")])
    assert warehouse.matches.read().count() == 1
