"""Test fuzzy team name matching and player identity resolution."""

import itertools
import random
import unicodedata
from collections import defaultdict

import duckdb
import pytest

from matchledger.operators.spelling import fuzzy_join
from matchledger.plans.models.queries import resolve_player_identities
from matchledger.plans.quality.queries import club_name_variants, unmatched_team_names
from matchledger.schemas import PLAYER_SEASON
from tests.support.builders import match, write_inputs
from tests.support.compare import assert_same_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def normalise_name(name):
    decomposed = unicodedata.normalize("NFKD", name)
    return (
        "".join(c for c in decomposed if not unicodedata.combining(c)).lower().strip()
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_max_edits(spark, max_edits):
    words = [
        "".join(w) for n in range(8) for w in itertools.product("a\U0001f41f", repeat=n)
    ]
    df = spark.createDataFrame(
        [(word, word) for word in words], "word string, text string"
    )
    result = fuzzy_join(df, df.withColumnRenamed("word", "other"), [], max_edits)
    pairs = [(a, b, edit_distance(a, b)) for a in words for b in words]
    expected = [pair for pair in pairs if pair[2] <= max_edits]
    assert_same_rows(result.select("word", "other", "distance").distinct(), expected)


def test_identity_resolution_links_transfers_and_separates_same_name_players(
    spark, tmp_path
):
    clubs = {
        1: ["Boto", "Cervo", "Giant"],
        2: ["Boto", "Ema", "Giant"],
        3: ["Zebra", "Giant"],
    }
    schedule = [
        match(club, "0-0", "Guests", 365 * (year - 2023) + day)
        | {
            "competition_id": competition,
            "season": str(year),
            "match_url": f"day {day}",
        }
        for competition, names in clubs.items()
        for club, year, day in itertools.product(
            names, range(2016, 2024), (0, 60, 120, 180)
        )
    ]
    # Each inner list holds one player's rows: (name, club, competition, year, position, match day).
    careers = [
        [
            ("Mover", "Boto", 1, 2020, "FW", None),
            ("Mover", "Zebra", 3, 2021, "FW", None),
        ],
        [("Mover", "Ema", 2, 2016, "GK", None)],
        [("Mover", "Cervo", 1, 2016, "GK", None)],
        [("Midway", "Boto", 1, 2020, "FW", 0), ("Midway", "Cervo", 1, 2020, "FW", 120)],
        [("Twin", "Boto", 1, 2020, "FW", 0), ("Twin", "Boto", 1, 2020, "FW", 120)],
        [("Twin", "Cervo", 1, 2020, "FW", 60)],
        [("Twin", "Boto", 1, 2020, "GK", 0)],
        [("Junior", "Boto", 1, 2016, "DF", None)],
        [("Junior", "Cervo", 1, 2022, "DF", None)],
        [
            ("Loanee", club, 1, year, "FW", None)
            for year, club in [(2019, "Boto"), (2020, "Cervo"), (2021, "Boto")]
        ],
        [
            ("Returner", "Boto", 1, 2018, "DF", None),
            ("Returner", "Cervo", 1, 2021, None, None),
        ],
        [("Double", "Boto", 1, 2020, "MF", 0), ("Double", "Boto", 1, 2020, "MF", 120)],
        [("Double", "Cervo", 1, 2020, "MF", 60)],
        [("Cup", "Boto", 1, 2020, "MF", None), ("Cup", "Boto", 2, 2020, "MF", None)],
        [
            ("Sloppy", club, 1, 2020, position, 0)
            for club, position in [
                ("Cervo", "DF"),
                ("CERVO.", "DF"),
                (None, "DF"),
                ("Cervo", None),
                ("Cervo", ""),
            ]
        ],
        [
            ("Nick", "Giant", 1, 2020, "MF", None),
            ("Nick", "Cervo", 1, 2021, "MF", None),
        ],
        [
            ("Nick", "Giant", 2, 2020, "MF", None),
            ("Nick", "Giant", 2, 2021, "MF", None),
        ],
        [("Nick", "Zebra", 3, 2022, "MF", None)],
    ]
    stats = [
        {
            "player_name": name,
            "team": club,
            "competition_id": competition,
            "season": str(year),
            "position": position,
            "match_url": None if day is None else f"day {day}",
        }
        for name, club, competition, year, position, day in itertools.chain(*careers)
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_matches=schedule,
        raw_player_stats=stats,
        stored_teams=[{"team_id": 3, "team_name": "Boto"}],
        stored_players=[
            {"player_id": 77, "player_name": "Mover", "team_id": 3, "position": "FW"}
        ],
    )
    rows_by_person = defaultdict(set)
    for row in resolve_player_identities(spark, data_dir).collect():
        rows_by_person[row.person_id].add(
            (row.player_name, row.team, row[0], int(row.season), row.position)
        )
        assert row.stored_player_id == (77 if row[3:5] == ("Mover", "FW") else None)
    expected = [{row[:5] for row in career} for career in careers]
    assert [
        rows_by_person[person_id] for person_id in sorted(rows_by_person)
    ] == expected


def generate_careers(region):
    """Generate 150 synthetic careers in five competitions, mapping each season row to a person ID.

    Names repeat within and across regions, but position labels are unique to each region.
    """
    rng, person_by_row = random.Random(region), {}
    for person_id in range(150):
        name = f"Player {rng.randrange(200)}"
        position = f"{rng.choice('GDMF')}{region}"
        competition = rng.randrange(5)
        first_year = rng.randrange(2010, 2020)
        clubs = rng.sample(range(8), 8)
        for year in range(first_year, first_year + rng.randint(1, 5)):
            league = 5 * region + competition
            club = f"Club {league} {clubs[-1]}"
            person_by_row[league, str(year), club, name, position] = (region, person_id)
            if rng.random() < 0.4:
                clubs.pop()
                competition = rng.choice([competition, rng.randrange(5)])
    return person_by_row


def linked_pairs(person_by_row):
    careers = defaultdict(list)
    for row, person_id in sorted(person_by_row.items()):
        careers[person_id].append(row)
    pairs = (
        pair for rows in careers.values() for pair in itertools.combinations(rows, 2)
    )
    return {(left, right) for left, right in pairs if left[2] != right[2]}


def test_identity_resolution_accuracy_is_stable_as_dataset_grows(spark, tmp_path):
    previous_pairs = set()
    for num_regions in (1, 8):
        ground_truth = {
            row: person_id
            for n in range(num_regions)
            for row, person_id in generate_careers(n).items()
        }
        schedule = [
            match(club, "0-0", "Guests", 365 * (int(season) - 2023) + day)
            | {"competition_id": competition, "season": season}
            for competition, season, club, *_ in ground_truth
            for day in (0, 180)
        ]
        stats = [dict(zip(PLAYER_SEASON, row)) for row in ground_truth]
        data_dir = write_inputs(
            tmp_path / str(num_regions), raw_matches=schedule, raw_player_stats=stats
        )
        resolved = resolve_player_identities(spark, data_dir).collect()
        predicted, expected = linked_pairs(
            {r[:5]: r.person_id for r in resolved}
        ), linked_pairs(ground_truth)
        assert (
            len(predicted & expected) / len(predicted) > 0.9
            and len(predicted & expected) / len(expected) > 0.9
        )
        first_region_pairs = {pair for pair in predicted if pair[0][0] < 5}
        assert first_region_pairs == (previous_pairs or first_region_pairs)
        previous_pairs = first_region_pairs


def test_resolved_identities_match_held_out_birth_data(spark, large_sample):
    precision_recall_sql = f"""
        WITH listed AS (
            SELECT competition_id, season, team, player_name, position,
                   max_by((birth_date, birthplace), id) AS born
            FROM '{large_sample}/player_registrations.parquet'
            WHERE birth_date IS NOT NULL AND birthplace IS NOT NULL
            GROUP BY ALL HAVING count(DISTINCT birthplace) = 1
        ),
        known AS MATERIALIZED (
            SELECT *, row_number() OVER () AS n FROM resolved NATURAL JOIN listed
        ),
        pairs AS (
            SELECT a.team != b.team AS moved, a.person_id = b.person_id AS linked,
                   a.born = b.born AS same
            FROM known a JOIN known b ON a.player_name = b.player_name AND a.n < b.n
        )
        SELECT avg(same::INTEGER) FILTER (linked), avg(linked::INTEGER) FILTER (same)
        FROM pairs GROUP BY moved ORDER BY moved"""
    with duckdb.connect() as connection:
        connection.register(
            "resolved", resolve_player_identities(spark, large_sample).toArrow()
        )
        same_club_metrics, (precision, recall) = connection.execute(
            precision_recall_sql
        ).fetchall()
    assert min(same_club_metrics) > 0.98
    assert precision > 0.85 and recall > 0.95
