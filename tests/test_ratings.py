"""Test ratings against reference implementations, with and without splitting groups."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from matchledger.models import networks, strengths
from matchledger.operators.block_graph import BlockGraph
from matchledger.plans.current_rows import read_matches
from matchledger.plans.models import queries
from tests.support.builders import match, matches
from tests.support.compare import run_select, assert_same_rows
from tests.support.faults import Stopped

SCORES_SQL = """SELECT competition_id, season, home_team, away_team, home_goals, away_goals
            FROM matches WHERE away_goals IS NOT NULL"""


def reference_elo_ratings(data_dir):
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    played = Counter()
    ordered_matches_sql = """SELECT competition_id, home_team, away_team, result
                  FROM matches ORDER BY match_date, id"""
    for competition, home_team, away_team, result in run_select(
        data_dir, ordered_matches_sql
    ):
        home = (competition, home_team)
        away = (competition, away_team)
        expected = 1 / (1 + 10 ** ((rating[away] - rating[home] - 60) / 400))
        home_delta = 20 * (
            {"HOME_WIN": 1, "DRAW": 0.5, "AWAY_WIN": 0}[result] - expected
        )
        for team, delta in ((home, home_delta), (away, -home_delta)):
            rating[team] += delta
            peak[team] = max(peak[team], rating[team])
            played[team] += 1
    return [(*team, played[team], rating[team], peak[team]) for team in rating]


def reference_alternating_fit(data_dir, passes):
    leagues = defaultdict(list)
    for competition, season, home, away, *goals in run_select(data_dir, SCORES_SQL):
        leagues[competition, season].append(
            (home, away, *(max(0, count) for count in goals))
        )
    fitted = []
    for league, games in leagues.items():
        home_base, away_base = (
            np.mean([game[side] for game in games]) for side in (2, 3)
        )
        team_rows = [(h, a, goals, home_base) for h, a, goals, _ in games]
        team_rows += [(a, h, goals, away_base) for h, a, _, goals in games]
        attack = defence = {team: 1.0 for team, *_ in team_rows}
        for _ in range(passes):
            attack = {
                team: (1 + sum(goals for t, _, goals, _ in team_rows if t == team))
                / (
                    1
                    + sum(
                        base * defence[opponent]
                        for t, opponent, _, base in team_rows
                        if t == team
                    )
                )
                for team in attack
            }
            defence = {
                team: (1 + sum(goals for _, t, goals, _ in team_rows if t == team))
                / (
                    1
                    + sum(
                        base * attack[opponent]
                        for opponent, t, _, base in team_rows
                        if t == team
                    )
                )
                for team in attack
            }
        fitted += [(*league, team, attack[team], defence[team]) for team in attack]
    return fitted


def test_join_based_attack_defence_fit_matches_reference(spark, sample):
    result = strengths.attack_defence_strengths(
        read_matches(spark, sample), max_rows=100
    )
    assert_same_rows(result, reference_alternating_fit(sample, passes=10))


def reference_ridge_ratings(data_dir):
    games_by_season = defaultdict(list)
    for _, season, *game in run_select(data_dir, SCORES_SQL):
        games_by_season[season].append(game)
    ratings = []
    for season, games in games_by_season.items():
        teams = sorted({team for game in games for team in game[:2]})
        design = np.array(
            [[(t == home) - (t == away) for t in teams] for home, away, *_ in games]
        )
        margins = np.array(
            [home_goals - away_goals for *_, home_goals, away_goals in games], float
        )
        normal_matrix = design.T @ design + np.eye(len(teams))
        strength = np.linalg.solve(normal_matrix, design.T @ (margins - margins.mean()))
        match_counts = np.abs(design).sum(axis=0).tolist()
        ratings += [
            (season, *team) for team in zip(teams, match_counts, 100 + strength)
        ]
    return sorted(ratings)


def assert_ratings_within_a_thousandth(result, expected):
    rows = sorted(result.collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in expected], abs=1e-3
    )


def exact_scores(outcomes):
    teams = sorted({team for team, *_ in outcomes})
    adjacency = np.zeros((len(teams), len(teams)))
    for team, opponent, won in outcomes:
        adjacency[teams.index(team), teams.index(opponent)] += won
    weights = np.where(adjacency.any(axis=0), adjacency, 1)
    damped_transition = 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(teams)) - damped_transition, np.full(len(teams), 0.15)
    )
    return list(zip(teams, adjacency.sum(axis=1).astype(int).tolist(), scores))


def test_win_graph_pagerank_with_chain_cycle_and_hub_across_blocks(spark):
    wins = [(f"Link {n}", f"Link {n + 1}") for n in range(12)]
    wins += [("Yin", "Yang"), ("Yang", "Yin"), ("Yin", "Link 3")]
    wins += [(f"Link {n}", "Hub") for n in range(12)]
    matches_df = matches(spark, [match(winner, "1-0", loser) for winner, loser in wins])
    expected = exact_scores(
        [outcome for w, l in wins for outcome in ((w, l, 1), (l, w, 0))]
    )
    assert_same_rows(
        networks.win_graph_pagerank(matches_df, max_edges=4), expected, tolerance=1.5e-5
    )


@pytest.mark.parametrize(
    "query", [queries.win_graph_rank, queries.schedule_adjusted_ratings]
)
def test_small_graph_is_distributed_across_partitions(
    spark, sample, monkeypatch, query
):
    original_settle = BlockGraph.settle
    partition_sizes = []

    def record_sizes_and_stop(graph, state, solve):
        counts_df = (
            original_settle(graph, state, solve).groupBy(spark_partition_id()).count()
        )
        partition_sizes.extend(count for _, count in counts_df.collect())
        raise Stopped

    monkeypatch.setattr(BlockGraph, "settle", record_sizes_and_stop)
    with pytest.raises(Stopped):
        query(spark, sample)
    assert len(partition_sizes) >= 4 and max(partition_sizes) < sum(partition_sizes) / 2
