"""Comparisons within a small cohort of teams, such as each season's top four.

A cohort is a subset of the team profile, as returned by ``top_teams`` or ``filter_teams``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from matchledger.functions.football import AWAY_LABEL, HOME_LABEL
from matchledger.functions.numbers import share
from matchledger.operators.ordering import with_rank
from matchledger.operators.sides import explode_match_sides
from matchledger.operators.skew import lookup
from matchledger.schemas import LEAGUE_SEASON, TEAM_SEASON

COHORT_SIZE = 4
LEADERBOARD_METRICS = (
    "points",
    "goals_scored",
    "avg_possession",
    "shots_on_target",
    "shot_accuracy",
)


def filter_teams(df: DataFrame, team_names: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the given teams."""
    return df.filter(col("team").isin(*team_names))


def cohort_matches(matches: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return one row per cohort team and match, joined with the team's season statistics."""
    sides = explode_match_sides(matches).select(
        "raw_id",
        "team",
        *LEAGUE_SEASON,
        col("match_result").alias("result"),
        "mando",
        "win",
        col("goals_for").alias("goals_scored"),
        col("goals_against").alias("goals_conceded"),
    )
    season_stats = cohort.select(
        *TEAM_SEASON,
        col("avg_possession").alias("possession"),
        "shots",
        "shots_on_target",
        "fouls",
        "offsides",
        "shot_accuracy",
    )
    return lookup(sides, season_stats, TEAM_SEASON)


def cohort_venue_win_rate(cohort_sides: DataFrame) -> DataFrame:
    """Compute home and away win percentages from ``cohort_matches``; 0 if no matches at a venue."""

    def win_rate(venue: str) -> Column:
        at_venue = col("mando") == venue
        return zeroifnull(
            share(count_if(at_venue & (col("win") == 1)), count_if(at_venue))
        )

    return cohort_sides.groupBy(*TEAM_SEASON).agg(
        win_rate(HOME_LABEL).alias("home_win_rate"),
        win_rate(AWAY_LABEL).alias("away_win_rate"),
    )


def cohort_leaderboards(
    cohort: DataFrame, metrics: Sequence[str] = LEADERBOARD_METRICS
) -> DataFrame:
    """Rank the cohort by each metric, descending. ``goals_scored`` rows include goals conceded."""
    metric_map = map_from_arrays(
        lit(list(metrics)),
        array(*(col(metric).cast("decimal(18,2)") for metric in metrics)),
    )
    unpivoted = cohort.select("*", explode(metric_map).alias("metric", "metric_value"))
    partition_key = (*LEAGUE_SEASON, "metric")
    conceded = when(col("metric") == "goals_scored", col("goals_conceded"))
    return with_rank(
        unpivoted, partition_key, [desc_nulls_last("metric_value"), "team"]
    ).select(
        *partition_key,
        "team",
        "metric_value",
        "place",
        conceded.alias("goals_conceded"),
    )
