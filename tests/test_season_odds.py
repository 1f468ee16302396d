"""Test season forecasts against hand-computed standings and exhaustive outcome enumeration."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchledger.models.season_odds import GAMES_PER_BATCH, season_odds
from matchledger.models.strengths import attack_defence_strengths
from matchledger.plans.models import queries
from tests.support.builders import match, matches
from tests.support.compare import assert_same_rows

FIXTURES = list(itertools.permutations("ABCDE", 2))
UNPLAYED_FIXTURES = FIXTURES[::3]
PLAYED_MATCHES = [
    match(home, f"{n % 4}-{n % 5 // 2}", away)
    for n, (home, away) in enumerate(FIXTURES)
    if (home, away) not in UNPLAYED_FIXTURES
]


def outcome_probabilities(home_mean, away_mean):
    """Return the probability of each (home points, away points) outcome, assuming Poisson goals."""
    home_pmf, away_pmf = (
        [math.exp(-mean) * mean**goals / math.factorial(goals) for goals in range(40)]
        for mean in (home_mean, away_mean)
    )
    joint = np.outer(home_pmf, away_pmf)
    return {
        (3, 0): np.tril(joint, -1).sum(),
        (1, 1): joint.trace(),
        (0, 3): np.triu(joint, 1).sum(),
    }


def exact_odds(points, strengths):
    home_base, away_base = (
        np.mean([m[x] for m in PLAYED_MATCHES]) for x in ("home_goals", "away_goals")
    )
    outcomes = [
        outcome_probabilities(
            home_base * strengths[home].attack * strengths[away].defence,
            away_base * strengths[away].attack * strengths[home].defence,
        ).items()
        for home, away in UNPLAYED_FIXTURES
    ]
    odds = defaultdict(float)
    for scenario in itertools.product(*outcomes):
        standings = Counter(points)
        scenario_prob = math.prod(prob for _, prob in scenario)
        for fixture, (match_points, _) in zip(UNPLAYED_FIXTURES, scenario):
            standings.update(dict(zip(fixture, match_points)))
        sorted_totals = sorted(standings.values(), reverse=True)
        for team, total in standings.items():
            ranks = np.flatnonzero(np.equal(sorted_totals, total)) + 1
            finish_probs = np.mean(
                [ranks == 1, ranks <= 4, ranks == len(standings)], axis=1
            )
            odds[team] += scenario_prob * np.append(total, finish_probs)
    return odds


@pytest.mark.parametrize("games_per_batch", [GAMES_PER_BATCH, 10_000])
def test_odds_match_exhaustive_enumeration(spark, games_per_batch):
    played_df = matches(spark, PLAYED_MATCHES)
    rows = season_odds(played_df, games_per_batch=games_per_batch).collect()
    strengths = {row.team: row for row in attack_defence_strengths(played_df).collect()}
    expected = exact_odds({row.team: row.points for row in rows}, strengths)
    assert len(rows) == 5
    for row in rows:
        assert row.expected_points == pytest.approx(expected[row.team][0], abs=0.1)
        assert row[-3:] == pytest.approx(expected[row.team][1:], abs=0.02)

    reordered_df = matches(spark, PLAYED_MATCHES[::-1]).repartition(5)
    assert_same_rows(
        season_odds(reordered_df, games_per_batch=games_per_batch), rows, tolerance=0
    )


def test_decided_seasons_have_exact_odds_with_ties_split_evenly(spark):
    finished = [
        match("A", "2-0", "B"),
        match("B", "1-0", "A"),
        match("B", "1-0", "A", day=7),
    ]
    goalless = [
        match("A", "0-0", "B", season="2024") | {"away_goals": -3},
        match("A", "5-0", "C", season="2024") | {"away_goals": None},
    ]
    expected = [
        (1, "2023", "A", 3, 0, 3.0, 0.0, 1.0, 1.0),
        (1, "2023", "B", 6, 0, 6.0, 1.0, 1.0, 0.0),
        (1, "2024", "A", 1, 1, 2.0, 0.5, 1.0, 0.5),
        (1, "2024", "B", 1, 1, 2.0, 0.5, 1.0, 0.5),
    ]
    assert_same_rows(season_odds(matches(spark, finished + goalless)), expected)
