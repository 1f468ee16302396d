"""Data marts and views built on the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from matchledger.functions import football
from matchledger.functions.numbers import mean, ratio
from matchledger.operators.correlation import compute_pairwise_correlations
from matchledger.operators.players import impact_score, build_impact_aggregates
from matchledger.operators.sides import (
    PLAY_MEASURES,
    join_match_stats,
    join_season_stats,
    explode_match_sides,
    aggregate_team_records,
)
from matchledger.operators.star_schema import join_match_dims, lookup_team_name
from matchledger.schemas import LEAGUE_SEASON

MATCH_SUMMARY_COLUMNS = (
    "match_date",
    "round",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "home_xg",
    "away_xg",
    "xg_diff",
    "result",
    "attendance",
)

# Maps each correlation target to its column in the match sides DataFrame.
MATCH_TARGETS = {"WIN": "win", "GOALS": "goals_for", "XG": "xg_for"}


def team_performance(match_facts: DataFrame, team_facts: DataFrame) -> DataFrame:
    """Return each team's record per league season, with its season possession and PPDA.

    Matches are aggregated before statistics are joined, so join fan-out cannot inflate points.
    """
    records = aggregate_team_records(
        explode_match_sides(match_facts, "team_id"), (*LEAGUE_SEASON, "team_id")
    )
    return join_season_stats(records, team_facts, "left", "team_id").withColumnsRenamed(
        {"possession": "avg_possession", "ppda": "avg_ppda"}
    )


def win_factors(match_facts: DataFrame, team_facts: DataFrame) -> DataFrame:
    """Return each match side with its outcome, xG difference and the team's season statistics."""
    sides = explode_match_sides(match_facts, "team_id")
    return join_season_stats(sides, team_facts, "left", "team_id").withColumns(
        {
            "xg_diff": football.xg_difference(),
            "shot_accuracy": when(col("shots") > 0, football.shot_accuracy()),
        }
    )


def player_impact(player_facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute player totals, mean accuracies and impact scores, optionally grouped by ``by``."""
    scaled_on_target = (col("shots_on_target").cast("bigint") * 100).cast(
        "decimal(12,0)"
    )
    accuracy = when(
        col("shots") > 0, scaled_on_target / col("shots").cast("decimal(14,0)")
    )
    accuracy_count = count_if((col("shots") > 0) & col("shots_on_target").isNotNull())
    # Accuracies have 15 decimal places. Round to 12 first so that precision loss in repeating
    # decimals, such as thirds, does not change how an exact halfway value is rounded.
    mean_accuracy = F.round(try_divide(F.sum(accuracy), accuracy_count), 12)
    totals = player_facts.groupBy(*by, "player_id", "team_id").agg(
        *build_impact_aggregates(), F.round(mean_accuracy, 2).alias("avg_shot_accuracy")
    )
    return totals.withColumns(
        {
            "matches_played": col("n_rows"),
            "goal_contributions": col("goals") + col("assists"),
            "avg_pass_accuracy": ratio(col("pass_sum"), col("pass_count")),
            "impact_score": impact_score(),
        }
    )


def match_summary(
    match_facts: DataFrame, dates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each match with its date, team names, score and xG difference."""
    matches = join_match_dims(match_facts, dates, teams)
    return matches.withColumn("xg_diff", col("home_xg") - col("away_xg")).select(
        "match_id", "raw_id", *LEAGUE_SEASON, *MATCH_SUMMARY_COLUMNS
    )


def team_season_stats(
    team_facts: DataFrame,
    teams: DataFrame,
    match_facts: DataFrame,
    win_factors_df: DataFrame,
) -> DataFrame:
    """Average each team's per-match statistics and count its outcomes per league season."""
    outcomes = win_factors_df.select("match_id", "team_id", "result")
    match_stats = team_facts.join(match_facts, "match_id", "left_semi").join(
        outcomes, ["match_id", "team_id"], "left"
    )
    avg_cols = ("possession", "xg", "xg_against", "xg_diff", "ppda", "shot_accuracy")
    aggregates = {
        "matches_played": count("*"),
        **{f"avg_{column}": mean(column) for column in avg_cols},
        "wins": count_if(col("result") == football.WIN),
        "draws": count_if(col("result") == football.DRAW),
        "losses": count_if(col("result") == football.LOSS),
    }
    season_stats = match_stats.groupBy(*LEAGUE_SEASON, "team_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_team_name(season_stats, teams, "inner").select(
        *LEAGUE_SEASON, "team", *aggregates
    )


def metric_correlations(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Correlate each per-match team metric with wins, goals and xG across all match sides."""
    sides = join_match_stats(explode_match_sides(matches), team_stats, "inner").select(
        *PLAY_MEASURES,
        *(col(column).alias(target) for target, column in MATCH_TARGETS.items()),
    )
    pairs = [(metric, target) for metric in PLAY_MEASURES for target in MATCH_TARGETS]
    return compute_pairwise_correlations(sides, pairs, places=4).select(
        col("metric_a").alias("metric_name"),
        col("metric_b").alias("correlation_with"),
        col("r").alias("correlation_value"),
        col("n").alias("sample_size"),
    )
