"""Report tests on a small synthetic league with hand-calculated expected results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from matchledger.plans.registry import discover_queries
from tests.support.builders import match, write_inputs
from tests.support.compare import assert_same_rows

SATURDAY, TUESDAY, NEXT_SATURDAY = (date(2023, 4, day) for day in (1, 4, 8))
LAST_YEAR = date(2022, 4, 2)

FIRST_LEG = dict(round="1", match_url="m1", attendance=100, venue="Park", referee="R")
SECOND_LEG = dict(round="03", match_url="m2", attendance=300, venue="Park", referee="R")
MATCHES = [
    match("A", "0-0", "B", **FIRST_LEG),
    match("A", "2-1", "B", **FIRST_LEG, home_xg=1, away_xg=0),
    match("B", "1-1", "A", 3, **SECOND_LEG, home_xg=0, away_xg=0),
    match(
        "C",
        None,
        "A",
        7,
        home_goals=3,
        round="2",
        attendance=0,
        venue="Park",
        referee="",
    ),
    match(
        "D",
        "0-1",
        "B",
        -364,
        season="2022",
        round="Play-off",
        attendance=300,
        venue="Park",
    ),
]


def player(name, team, position, match_url, minutes, goals, assists, **more):
    base_fields = dict(
        player_name=name, team=team, position=position, match_url=match_url
    )
    return dict(
        base_fields, minutes_played=minutes, goals=goals, assists=assists, **more
    )


PASSING = dict(passes_completed=8, passes_attempted=10, pass_accuracy="80.05")
PLAYERS = [
    player("Ana", "A", "FW", "m1", 90, 9, 0),
    player(
        "Ana",
        "A",
        "FW",
        "m1",
        90,
        2,
        0,
        shots=4,
        yellow_cards=1,
        red_cards=1,
        **PASSING,
    ),
    player("Ana", "A", "FW", "m2", 0, None, None),
    player(
        "Bo", "A", "FW,MF", "m2", 45, 2, 1, shots=1, shots_on_target=2, yellow_cards=2
    ),
    player("Ana", "B", None, "m1", 90, 0, 0),
    player("Bo", "B", "DF", None, 180, 1, None, season="2022"),
    player("Cy", "A", "GK", None, None, -1, 0, season="2022"),
]
TEAM_STATS = [
    dict(team="A", possession=50, shots=160, shots_on_target=23, fouls=7),
    dict(team="A", possession="50.01", season="2022"),
    dict(team="B", shots=0, shots_on_target=0, fouls=7),
    dict(
        team="A", match_url="m1", possession=60, shots=8, shots_on_target=2, corners=3
    ),
    dict(team="C", shots=80, fouls=7),
]


def to_decimal(number):
    return Decimal(f"{number:.2f}")


# For these larger reports, compare only the rows that match the filter.
ROW_FILTERS = {
    "cohort_leaderboards": "metric IN ('goals_scored', 'shot_accuracy')",
    "correlation_matrix": "metric_a = 'points' AND metric_b RLIKE 'scored|shots$|fouls|possession'",
    "dashboard_cube": "rollup_level >= 6",
    "measure_coverage": "measure IN ('goals', 'away_xg')",
    "team_form": "team IN ('A', 'B')",
    "win_factor_summary": "season = '2023'",
}

# Expected rows for each report, excluding the competition_id column.
EXPECTED_ROWS = {
    "all_time_table": [
        ("A", 1, 1, 3, 5, 1, 1, 3, to_decimal(50.01)),
        ("B", 2, 2, 3, 4, 1, 0, 3, None),
        ("C", 3, 1, 1, 1, 0, None, 3, None),
        ("D", 4, 1, 1, 0, 0, -1, 0, None),
    ],
    "attendance_by_venue": [("Park", 3, 700, 300.0, 300, LAST_YEAR, 200.0, 300.0)],
    "cohort_leaderboards": [
        ("2023", "goals_scored", "A", to_decimal(3), 1, 5),
        ("2023", "goals_scored", "C", to_decimal(3), 2, None),
        ("2023", "goals_scored", "B", to_decimal(2), 3, 3),
        ("2023", "shot_accuracy", "A", to_decimal(14.38), 1, None),
        ("2023", "shot_accuracy", "B", None, 2, None),
        ("2023", "shot_accuracy", "C", None, 3, None),
    ],
    "correlation_matrix": [
        ("2023", "points", "goals_scored", 0.5, 3),
        ("2023", "points", "shots", 0.866025, 3),
        ("2023", "points", "fouls", None, 3),
        ("2023", "points", "avg_possession", None, 1),
    ],
    "dashboard_cube": [
        (7, None, None, 4, 1, 2, 1, 4, 2.0, 175.0),
        (6, None, True, 3, 1, 1, 1, 4, 2.0, 400 / 3),
        (6, None, False, 1, 0, 1, 0, 2, 2.0, 300.0),
    ],
    "frequent_names": [
        ("player_name", "Ana", 4, 7),
        ("player_name", "Bo", 2, 7),
        ("player_name", "Cy", 1, 7),
        ("team", "A", 5, 7),
        ("team", "B", 2, 7),
    ],
    "goals_reconciliation": [
        (2, "A", 1, 2, 2, "equal", 4, 8, 4),
        (2, "B", 1, 0, 1, "fewer", None, None, None),
        (3, "A", 2, 2, 1, "more", 1, None, None),
    ],
    "head_to_head": [
        ("A", "B", 2, 1, 1, 0, 3, 2, TUESDAY, None),
        ("B", "D", 1, 1, 0, 0, 1, 0, LAST_YEAR, "B"),
    ],
    "home_away_goals": [("2023", 3, 2.0, 1.0), ("2022", 1, 0.0, 1.0)],
    "home_away_win_rates": [
        ("2023", "B", 1, 0, 0.0, 1, 0, 0.0, 1),
        ("2023", "A", 1, 1, 100.0, 2, 0, 0.0, 2),
    ],
    "implausible_statistics": [
        ("raw_player_stats", 4, "2023", "A", "shots"),
        ("raw_player_stats", 7, "2022", "A", "negative"),
    ],
    "match_corrections": [
        (2, 1, "2023", SATURDAY, "A", "B")
        + ("home_goals,away_goals,home_xg,away_xg", "DRAW", "HOME_WIN")
    ],
    "measure_coverage": [
        ("raw_player_stats", "2023", "goals", 5, 4, 0, to_decimal(0), to_decimal(9)),
        ("raw_player_stats", "2022", "goals", 2, 2, 1, to_decimal(-1), to_decimal(1)),
        ("raw_matches", "2023", "away_xg", 4, 2, 0, to_decimal(0), to_decimal(0)),
        ("raw_matches", "2022", "away_xg", 1, 0, 0, None, None),
    ],
    "player_impact_by_name": [
        ("Ana", "A", "FW", 2, 3, 2, 0, to_decimal(14.01)),
        ("Ana", "B", None, 2, 3, 2, 0, to_decimal(14.01)),
        ("Bo", "A", "FW,MF", 2, 2, 3, 1, to_decimal(11)),
        ("Bo", "B", "DF", 2, 2, 3, 1, to_decimal(11)),
        ("Cy", "A", "GK", 1, 1, -1, 0, to_decimal(-3)),
    ],
    "player_win_rate": [
        ("2023", "A", "Ana", 1, 1, to_decimal(100), to_decimal(0)),
        ("2023", "A", "Bo", 1, 1, to_decimal(0), to_decimal(100)),
        ("2023", "B", "Ana", 1, 0, to_decimal(0), None),
    ],
    "position_profile": [
        ("2023", "FW", 2, 135, 8 / 3, 2 / 3, 10 / 3, 2.0, 80.0),
        ("2023", "UNKNOWN", 1, 90, 0.0, 0.0, None, None, None),
        ("2022", "DF", 1, 180, 0.5, None, None, None, None),
    ],
    "referee_profile": [("R", 2, 50.0, 2, 1, 2, 1)],
    "result_distribution": [
        ("2023", "DRAW", 2, 200 / 3, 1),
        ("2023", "HOME_WIN", 1, 100 / 3, 2),
        ("2022", "AWAY_WIN", 1, 100.0, 1),
    ],
    "season_over_season": [
        ("2023", "A", "2022", "entered", 5 / 3, None, None),
        ("2023", "B", "2022", "stayed", 0.5, 3.0, "down"),
        ("2023", "C", "2022", "entered", 1.0, None, None),
        ("2023", "D", "2022", "left", None, 0.0, None),
    ],
    "season_totals_reconciliation": [
        ("2023", "A", "shots", 160, 8, 1, 152),
        ("2023", "A", "shots_on_target", 23, 2, 1, 21),
    ],
    "squad_turnover": [
        ("2023", "A", "2022", 2, 0, 2, 1, 1),
        ("2023", "B", "2022", 1, 0, 1, 1, 0),
    ],
    "standings_by_round": [
        ("2023", 1, "A", 1, 1, 3, 1, 2, 1, None),
        ("2023", 1, "B", 1, 0, 0, -1, 1, 2, None),
        ("2023", 3, "A", 2, 1, 4, 1, 3, 1, 0),
        ("2023", 3, "B", 2, 0, 1, -1, 2, 2, 0),
    ],
    "team_form": [
        (2, "A", SATURDAY, "", 0, None, None),
        (3, "A", TUESDAY, "W", 3, 1.0, 3),
        (4, "A", NEXT_SATURDAY, "WD", 4, 0.5, 4),
        (5, "B", LAST_YEAR, "", 0, None, None),
        (2, "B", SATURDAY, "W", 3, None, 364),
        (3, "B", TUESDAY, "WL", 3, -1.0, 3),
    ],
    "team_streaks": [
        ("A", "winning", 1, SATURDAY, SATURDAY, False),
        ("A", "unbeaten", 3, SATURDAY, NEXT_SATURDAY, True),
        ("B", "winning", 1, LAST_YEAR, LAST_YEAR, False),
        ("B", "unbeaten", 1, LAST_YEAR, LAST_YEAR, False),
        ("B", "losing", 1, SATURDAY, SATURDAY, False),
        ("C", "unbeaten", 1, NEXT_SATURDAY, NEXT_SATURDAY, True),
        ("D", "losing", 1, LAST_YEAR, LAST_YEAR, True),
    ],
    "top_players_per_team": [
        ("A", 1, "Ana", "FW", 2, 0, to_decimal(14.01)),
        ("A", 2, "Bo", "FW,MF", 2, 1, to_decimal(8)),
        ("A", 3, "Cy", "GK", -1, 0, to_decimal(-3)),
        ("B", 1, "Ana", None, 0, 0, to_decimal(0)),
    ],
    "win_factor_summary": [
        ("2023", True, "WIN", 1, 1, 1.0, 60.0, None, 3.0, None, 25.0),
        ("2023", False, "LOSS", 1, 0, -1.0, *[None] * 5),
        ("2023", True, "DRAW", 2, 0, 0.0, *[None] * 5),
        ("2023", False, "DRAW", 2, 0, 0.0, *[None] * 5),
    ],
    "xg_performance": [
        ("2023", "A", 2, 3, to_decimal(1), to_decimal(2), 4, 4 - 2 / math.e),
        ("2023", "B", 2, 2, to_decimal(0), to_decimal(2), 1, 1 + 1 / math.e),
    ],
}


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    tables = dict(
        raw_matches=MATCHES, raw_player_stats=PLAYERS, raw_advanced_stats=TEAM_STATS
    )
    return write_inputs(tmp_path_factory.mktemp("league"), **tables)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, league, name):
    result_df = discover_queries()[name](spark, league).filter(
        ROW_FILTERS.get(name, "true")
    )
    assert_same_rows(result_df.drop("competition_id"), EXPECTED_ROWS[name])
