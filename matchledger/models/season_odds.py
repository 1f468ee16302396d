"""Monte Carlo simulation of the remaining fixtures to forecast final league standings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from matchledger.models.strengths import select_complete_scores, fit_strengths
from matchledger.operators.skew import lookup, repartition_by_hash
from matchledger.schemas import LEAGUE_SEASON, TEAM_SEASON
from matchledger.session import checkpoint

# Keeps the standard error of each estimated probability at or below 0.005.
N_SIMULATIONS = 10_000
GAMES_PER_BATCH = 4_000_000

_TOP_PLACES = 4
# NumPy limits the Poisson mean. At this magnitude, scaling both means down preserves the outcome.
_MAX_POISSON_MEAN = 1e18
_ESTIMATE_COLUMNS = ("expected_points", "p_title", "p_top_four", "p_last")
_PASSTHROUGH_COLUMNS = (*TEAM_SEASON, "points", "remaining")


def season_odds(
    matches: DataFrame,
    runs: int = N_SIMULATIONS,
    games_per_batch: int = GAMES_PER_BATCH,
) -> DataFrame:
    """Estimate each team's ``expected_points`` and title, top-four and last-place probabilities.

    Assumes a double round-robin. In the ``remaining`` fixtures, each side's goals are drawn from a
    Poisson distribution whose mean is derived from ``attack_defence_strengths``. Teams tied on
    points split their positions evenly, so the probabilities for a completed season are exact.

    Matches are aggregated to one row per team; remaining fixtures are never materialized as rows.
    Each league's ``runs`` are split into batches of about ``games_per_batch`` games to spread large
    leagues across tasks. Each batch has a fixed seed, so results are deterministic.
    """
    teams = checkpoint(_build_team_state(checkpoint(select_complete_scores(matches))))
    batches = (
        lookup(teams, _plan_league_batches(teams, runs, games_per_batch), LEAGUE_SEASON)
        .withColumn("remaining", expr("2 * (n_teams - 1) - size(hosted) - visited"))
        .withColumn("batch", explode(sequence(lit(1), "n_batches")))
        .withColumn("seed", shiftrightunsigned(xxhash64(*LEAGUE_SEASON, "batch"), 1))
    )
    batch_key = (*LEAGUE_SEASON, "batch")
    schema = batches.select(
        *_PASSTHROUGH_COLUMNS, *(lit(0.0).alias(name) for name in _ESTIMATE_COLUMNS)
    ).schema
    simulated = (
        repartition_by_hash(batches, batch_key)
        .groupBy(*batch_key)
        .applyInArrow(_simulate_batch, schema.toNullable())
    )
    # Average as decimals so the result does not depend on summation order.
    means = (
        expr(f"double(avg(CAST({x} AS decimal(28, 15)))) AS {x}")
        for x in _ESTIMATE_COLUMNS
    )
    return simulated.groupBy(*_PASSTHROUGH_COLUMNS).agg(*means)


def _build_team_state(scores: DataFrame) -> DataFrame:
    """Compute each team's points, strengths, home totals, home opponents and away opponent count."""
    sides = scores.selectExpr(
        *LEAGUE_SEASON,
        """stack(2, true, home_team, away_team, home_goals, away_goals,
                    false, away_team, home_team, away_goals, home_goals)
           AS (is_home, team, opponent, scored, conceded)""",
    )
    team_totals = sides.groupBy(*TEAM_SEASON).agg(
        expr("3 * count_if(scored > conceded) + count_if(scored = conceded) AS points"),
        expr("collect_set(if(is_home, opponent, NULL)) AS hosted"),
        expr("size(collect_set(if(is_home, NULL, opponent))) AS visited"),
        expr("count_if(is_home) AS home_matches"),
        expr("sum(if(is_home, scored, 0)) AS home_goals"),
        expr("sum(if(is_home, conceded, 0)) AS away_goals"),
    )
    return team_totals.join(fit_strengths(scores), list(TEAM_SEASON))


def _plan_league_batches(
    teams: DataFrame, runs: int, games_per_batch: int
) -> DataFrame:
    """Compute the mean goals, batch count and ``runs`` per batch for each league season."""
    leagues = teams.groupBy(*LEAGUE_SEASON).agg(
        expr("count(*) AS n_teams"),
        expr("count(*) * (count(*) - 1) - sum(size(hosted)) AS n_open"),
        expr("sum(home_goals) / sum(home_matches) AS home_base"),
        expr("sum(away_goals) / sum(home_matches) AS away_base"),
    )
    n_runs = when(col("n_open") > 0, runs).otherwise(1)
    n_batches = least(n_runs, ceil(expr("n_open + n_teams") / games_per_batch * n_runs))
    return leagues.withColumns(
        {"n_batches": n_batches, "runs": ceil(n_runs / n_batches)}
    )


def _simulate_batch(league: pa.Table) -> pa.Table:
    league = league.sort_by("team")
    points = _simulate_final_points(league)
    outcomes = (
        points,
        _top_n_probability(points, 1),
        _top_n_probability(points, _TOP_PLACES),
        _top_n_probability(-points, 1),
    )
    estimates = {
        name: outcome.mean(axis=1) for name, outcome in zip(_ESTIMATE_COLUMNS, outcomes)
    }
    return pa.table(
        {**{name: league[name] for name in _PASSTHROUGH_COLUMNS}, **estimates}
    )


def _simulate_final_points(league: pa.Table) -> np.ndarray:
    """Simulate end-of-season points and return an array of shape (teams, runs)."""
    seed, runs, home_base, away_base = (
        league[name][0].as_py() for name in ("seed", "runs", "home_base", "away_base")
    )
    attack, defence, current_points = (
        league[name].to_numpy() for name in ("attack", "defence", "points")
    )
    rng = np.random.default_rng(seed)
    points = np.repeat(current_points[:, None], runs, axis=1)
    for home_idx, hosted in enumerate(league["hosted"]):
        unplayed_idx = np.flatnonzero(
            pc.invert(pc.is_in(league["team"], hosted.values))
        )
        away_idx = unplayed_idx[unplayed_idx != home_idx]
        means = np.array(
            [
                home_base * attack[home_idx] * defence[away_idx],
                away_base * attack[away_idx] * defence[home_idx],
            ]
        )
        means /= np.maximum(means.max(axis=0) / _MAX_POISSON_MEAN, 1)
        scored, conceded = rng.poisson(means[..., None], (*means.shape, runs))
        points[home_idx] += (3 * (scored > conceded) + (scored == conceded)).sum(axis=0)
        points[away_idx] += 3 * (scored < conceded) + (scored == conceded)
    return points


def _top_n_probability(points: np.ndarray, n: int) -> np.ndarray:
    """Return each team's probability of a top-``n`` finish per run, assuming random tie-breaks."""
    n = min(n, len(points))
    cutoff = np.partition(points, -n, axis=0)[-n]
    above, tied = points > cutoff, points == cutoff
    return above + tied * (n - above.sum(axis=0)) / tied.sum(axis=0)
