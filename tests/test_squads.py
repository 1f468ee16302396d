"""Squad list tests with hand-calculated expected results. All personal data is fictional."""

from datetime import date

import pytest

from matchledger.operators import squads
from tests.support.builders import make_df, match, matches
from tests.support.compare import assert_same_rows

ELDER = date(1992, 4, 1)
YOUNGER = date(2000, 4, 2)
MISTYPED = date(1992, 5, 1)
REGISTRATION_ROWS = [
    ("2023", "A", "FW", MISTYPED, "Porto"),
    ("2023", "A", "FW", ELDER, "Porto"),
    ("2023", "A", "FW", None, "Porto"),
    ("2023", "A", "FW", YOUNGER, "Lima"),
    ("2023", "A", "GK", None, None),
    ("2022", "B", "FW", ELDER, None),
    ("2021", "C", "FW", None, "Lima"),
    ("2020", "D", "MF", ELDER, "Porto"),
    ("2019", "D", "MF", None, None),
    ("2019", None, "MF", None, None),
]


@pytest.fixture(scope="module")
def lists(spark):
    columns = ("season", "team", "position", *squads.BIRTH_COLUMNS)
    rows = [
        {"player_name": "Alfa", **dict(zip(columns, row))} for row in REGISTRATION_ROWS
    ]
    return squads.build_squad_lists(make_df(spark, "player_registrations", rows))


def test_applies_corrections_and_fills_only_unambiguous_nulls(lists):
    expected = [
        ("2023", "A", ELDER, "Porto"),
        ("2023", "A", YOUNGER, "Lima"),
        ("2023", "A", None, None),
        ("2022", "B", ELDER, "Porto"),
        ("2021", "C", YOUNGER, "Lima"),
        ("2020", "D", ELDER, "Porto"),
        ("2019", "D", ELDER, "Porto"),
        ("2019", None, None, None),
    ]
    assert_same_rows(lists.select("season", "team", *squads.BIRTH_COLUMNS), expected)


def test_careers_span_transfers_and_distinguish_players_with_same_name(lists):
    expected = [
        (ELDER, "Porto", "2019", "2023", 4, 3),
        (YOUNGER, "Lima", "2021", "2023", 2, 2),
    ]
    assert_same_rows(
        squads.summarise_registered_careers(lists).drop("player_name"), expected
    )


def test_ages_are_completed_years_at_season_start(spark, lists):
    matches_df = matches(spark, [match("B", "1-0", "C"), match("A", "0-0", "B", day=7)])
    profile_df = squads.compute_squad_age_profile(lists, matches_df).filter(
        "season >= '2022'"
    )
    expected = [(1, "2023", "A", 3, 2, 26.5, 1, 1), (1, "2022", "B", 1, 0, None, 0, 0)]
    assert_same_rows(profile_df, expected)
