"""Test nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from matchledger.models.scouting import similar_players
from matchledger.operators.neighbours import find_nearest_neighbours
from matchledger.plans.current_rows import read_player_stats
from matchledger.plans.models import queries
from tests.support.compare import run_select, collect_rows

PROFILES_SQL = """
    SELECT min(id), position, player_name, team,
           90 * sum(COLUMNS('^(goals|assists|shots|passes_attempted|dribbles_attempted)$'))
              / sum(minutes_played)
    FROM player_rows
    WHERE minutes_played > 0
      AND COLUMNS('^(team|position|goals|assists|shots|passes_attempted|dribbles_attempted)$')
          IS NOT NULL
    GROUP BY competition_id, season, team, player_name, position
    HAVING sum(minutes_played) >= 450
"""


def assert_exact_neighbours(actual_rows, ids, groups, vectors, count=5):
    """Assert that (id, rank, neighbour, distance) rows match a brute-force search per group."""
    index_by_id = {point_id: i for i, point_id in enumerate(ids)}
    groups = np.array(groups)
    rows_by_id = {point_id: [] for point_id in ids}
    for point_id, *rest in sorted(actual_rows):
        rows_by_id[point_id].append(rest)
    for point_id, i in index_by_id.items():
        distances = np.linalg.norm(vectors - vectors[i], axis=1)
        distances[(groups != groups[i]) | (np.arange(len(ids)) == i)] = np.inf
        expected = np.sort(distances[np.isfinite(distances)])[:count]
        ranks, neighbours, actual = (
            zip(*rows_by_id[point_id]) if rows_by_id[point_id] else ((), (), ())
        )
        assert ranks == tuple(range(1, len(expected) + 1)) and len(
            set(neighbours)
        ) == len(ranks)
        assert np.allclose(actual, expected, rtol=0, atol=1e-7)
        assert np.allclose(
            actual, distances[[index_by_id[n] for n in neighbours]], rtol=0, atol=1e-9
        )


def assert_similar_players(result, data_dir):
    profiles = run_select(data_dir, PROFILES_SQL)
    rates = np.array([profile[4:] for profile in profiles])
    rows = collect_rows(result)
    assert {(row[0], *row[2:4]) for row in rows} <= {(p[0], *p[2:4]) for p in profiles}
    ids, positions, *_ = zip(*profiles)
    assert_exact_neighbours(
        [row[:2] + row[4:] for row in rows], ids, positions, rates / rates.std(axis=0)
    )


def test_similar_players_with_small_cell_size(spark, sample):
    assert_similar_players(
        similar_players(read_player_stats(spark, sample), cell_size=40), sample
    )


@pytest.mark.parametrize("cell_size", [4, 30])
def test_nearest_neighbours_with_duplicates_ties_and_small_groups(
    spark, configure, cell_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = np.random.default_rng(3)
    vectors = np.r_[
        np.zeros((150, 2)), rng.integers(-3, 3, (150, 2)), rng.normal(size=(104, 2))
    ]
    groups = ["a"] * 400 + ["a/1"] * 3 + [""]
    ids = list(range(-10, len(groups) - 10))
    points_df = spark.createDataFrame(
        [(*key, *vector) for *key, vector in zip(ids, groups, vectors.tolist())],
        "id bigint, group string, x double, y double",
    )
    result = find_nearest_neighbours(points_df, ["x", "y"], 5, cell_size)
    assert_exact_neighbours(
        collect_rows(result.select("id", "place", "neighbour_id", "distance")),
        ids,
        groups,
        vectors,
    )
