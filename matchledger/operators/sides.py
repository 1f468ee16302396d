"""Reshape matches into sides (one row per team per match) and aggregate team records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from matchledger.functions import football
from matchledger.functions.numbers import percentage, rounded_mean
from matchledger.operators.current import filter_per_match_stats, filter_season_totals
from matchledger.operators.skew import lookup
from matchledger.schemas import (
    LEAGUE_SEASON,
    TEAM_MEASURES,
    TEAM_SEASON,
    TEAM_STATS_KEY,
)

# Team measures joined onto a side. Excludes xG, which already comes from the match row.
PLAY_MEASURES = tuple(
    measure for measure in TEAM_MEASURES if not measure.startswith("xg")
)


def explode_match_sides(matches: DataFrame, team_col: str = "team") -> DataFrame:
    """Explode each match into two rows, one per team, with goals and xG for and against.

    Exploding avoids joining teams to matches on "home or away", which would be a nested loop
    join. The match's ``result`` is renamed to ``match_result``.

    Args:
        matches: One row per match.
        team_col: Team key column: ``team`` for names, or ``team_id`` in the star schema.
    """
    shared_cols = [
        c for c in matches.columns if not c.startswith(("home_", "away_", "xg_diff"))
    ]
    sides = matches.selectExpr(
        "*", "explode(array(true, false)) AS is_home"
    ).selectExpr(
        *shared_cols,
        "is_home",
        f"if(is_home, home_{team_col}, away_{team_col}) AS {team_col}",
        f"if(is_home, away_{team_col}, home_{team_col}) AS opponent",
        "if(is_home, home_goals, away_goals) AS goals_for",
        "if(is_home, away_goals, home_goals) AS goals_against",
        "if(is_home, home_xg, away_xg) AS xg_for",
        "if(is_home, away_xg, home_xg) AS xg_against",
    )
    return with_side_outcome(sides.withColumnRenamed("result", "match_result"))


def with_side_outcome(sides: DataFrame) -> DataFrame:
    """Add a side's ``result``, ``points``, 0/1 ``win`` flag and home or away label ``mando``."""
    goal_cols = col("goals_for"), col("goals_against")
    outcome = football.team_outcome(*goal_cols)
    return sides.withColumns(
        {
            "result": outcome,
            "points": football.team_points(*goal_cols),
            "win": (outcome == football.WIN).cast("int"),
            "mando": when(col("is_home"), football.HOME_LABEL).otherwise(
                football.AWAY_LABEL
            ),
        }
    )


def aggregate_team_records(
    sides: DataFrame, by: Sequence[str] = TEAM_SEASON
) -> DataFrame:
    """Aggregate matches, outcomes, goals, points, win rate and mean expected goals per group."""
    records = sides.groupBy(*by).agg(
        count("*").alias("matches_played"),
        count_if(col("result") == football.WIN).alias("wins"),
        count_if(col("result") == football.DRAW).alias("draws"),
        count_if(col("result") == football.LOSS).alias("losses"),
        F.sum("goals_for").alias("goals_scored"),
        F.sum("goals_against").alias("goals_conceded"),
        F.sum(football.goal_difference()).alias("goal_diff"),
        F.sum("points").alias("points"),
        rounded_mean("xg_for").alias("avg_xg_for"),
        rounded_mean("xg_against").alias("avg_xg_against"),
    )
    win_rate = percentage(col("wins"), col("matches_played"))
    return records.withColumn("win_rate", win_rate.cast("decimal(5,2)"))


def join_season_stats(
    df: DataFrame, team_stats: DataFrame, how: str, team_col: str = "team"
) -> DataFrame:
    """Join each team's season totals. They are unique per join key, so there is no fan-out."""
    join_key = (*LEAGUE_SEASON, team_col)
    return lookup(
        df,
        filter_season_totals(team_stats).select(*join_key, *PLAY_MEASURES),
        join_key,
        how,
    )


def join_match_stats(sides: DataFrame, team_stats: DataFrame, how: str) -> DataFrame:
    """Join each side's per-match statistics; ``has_stats`` is null for unmatched sides."""
    stats = filter_per_match_stats(team_stats).select(
        *TEAM_STATS_KEY, *PLAY_MEASURES, lit(True).alias("has_stats")
    )
    return lookup(sides, stats, TEAM_STATS_KEY, how)
