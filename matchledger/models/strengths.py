"""Opponent-adjusted attack and defence strengths for each league season."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from matchledger.operators.skew import MAX_GROUP_ROWS, lookup, split_by_size
from matchledger.schemas import LEAGUE_SEASON, TEAM_SEASON
from matchledger.session import checkpoint

N_ITERATIONS = 10

_STRENGTHS_SCHEMA = (
    "competition_id bigint, season string, team string, attack double, defence double"
)


def select_complete_scores(matches: DataFrame) -> DataFrame:
    """Select teams and goals from matches that have both scores, clamping negative goals to 0."""
    goals = [
        greatest(column, lit(0)).alias(column)
        for column in ("home_goals", "away_goals")
    ]
    complete = matches.dropna(subset="away_goals")
    return complete.select(*LEAGUE_SEASON, "home_team", "away_team", *goals)


def attack_defence_strengths(
    matches: DataFrame, n_iterations: int = N_ITERATIONS, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Estimate each team's ``attack`` and ``defence`` relative to 1; a lower defence is better.

    Expected goals are the league's mean home or away goals * the team's attack * the opponent's
    defence. Each iteration updates all attacks, then all defences, to (1 + actual goals) /
    (1 + expected goals for a team of strength 1 in the same matches).
    """
    return fit_strengths(
        checkpoint(select_complete_scores(matches)), n_iterations, max_rows
    )


def fit_strengths(
    scores: DataFrame, n_iterations: int = N_ITERATIONS, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute ``attack_defence_strengths`` from the output of ``select_complete_scores``.

    ``scores`` is read twice, so it should be materialized. League seasons with at most ``max_rows``
    matches are each fitted in a single task after one shuffle. Larger ones use distributed joins.
    """
    small, oversized = split_by_size(scores, LEAGUE_SEASON, max_rows)

    def fit_season(season: pa.Table) -> pa.Table:
        return _fit_in_task(season, n_iterations)

    strengths = small.groupBy(*LEAGUE_SEASON).applyInArrow(
        fit_season, _STRENGTHS_SCHEMA
    )
    return (
        strengths
        if oversized is None
        else strengths.union(_fit_by_joins(oversized, n_iterations))
    )


def _fit_in_task(season: pa.Table, n_iterations: int) -> pa.Table:
    """Fit one league season. Arrays list all home sides, then the away sides in the same order."""
    # Sort so that floating-point sums are bitwise reproducible.
    season = season.sort_by([("home_team", "ascending"), ("away_team", "ascending")])
    n_matches = season.num_rows
    sides = pa.concat_arrays(season["home_team"].chunks + season["away_team"].chunks)
    encoded = sides.dictionary_encode()
    team = encoded.indices.to_numpy()
    goals = np.array(
        [season["home_goals"].to_numpy(), season["away_goals"].to_numpy()], float
    )
    opponent = np.roll(team, n_matches)
    baseline = np.repeat(goals.mean(axis=1), n_matches)
    scored = np.bincount(team, goals.ravel())
    conceded = np.bincount(opponent, goals.ravel())
    attack = defence = np.ones(len(scored))
    for _ in range(n_iterations):
        attack = (1 + scored) / (1 + np.bincount(team, baseline * defence[opponent]))
        defence = (1 + conceded) / (1 + np.bincount(opponent, baseline * attack[team]))
    key = {
        column: pa.repeat(season[column][0], len(scored)) for column in LEAGUE_SEASON
    }
    return pa.table(
        {**key, "team": encoded.dictionary, "attack": attack, "defence": defence}
    )


def _fit_by_joins(scores: DataFrame, n_iterations: int) -> DataFrame:
    baselines = scores.groupBy(*LEAGUE_SEASON).agg(
        avg("home_goals").alias("home_base"), avg("away_goals").alias("away_base")
    )
    sides = lookup(scores, baselines, LEAGUE_SEASON).selectExpr(
        *LEAGUE_SEASON,
        """stack(2, home_team, away_team, home_goals, home_base,
                    away_team, home_team, away_goals, away_base)
           AS (attacker, defender, goals, base)""",
    )
    pairings = checkpoint(
        sides.groupBy(*LEAGUE_SEASON, "attacker", "defender").agg(
            F.sum("goals").alias("goals"), F.sum("base").alias("base")
        )
    )

    def refit(joined: DataFrame, role: str) -> DataFrame:
        strength = (1 + F.sum("goals")) / (1 + F.sum(col("base") * col("strength")))
        return checkpoint(
            joined.groupBy(*LEAGUE_SEASON, role).agg(strength.alias("strength"))
        )

    initial = pairings.select(
        *LEAGUE_SEASON, "defender", lit(1.0).alias("strength")
    ).distinct()
    attack = defence = initial
    for _ in range(n_iterations):
        attack = refit(
            lookup(pairings, defence, (*LEAGUE_SEASON, "defender")), "attacker"
        )
        defence = refit(
            lookup(pairings, attack, (*LEAGUE_SEASON, "attacker")), "defender"
        )
    defence = defence.toDF(*TEAM_SEASON, "defence")
    return attack.toDF(*TEAM_SEASON, "attack").join(defence, list(TEAM_SEASON))
