"""Team form, streaks, head-to-head records and expected points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger.operators import teams
from matchledger.plans.current_rows import read_matches, read_team_stats


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's rolling form over its previous five matches, and its rest days.

    Returns two rows per match, using only data available before kick-off. The window spans season
    boundaries within a competition.
    """
    return teams.team_form(read_matches(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks per competition.

    Returns one row per team and observed streak type, with its dates and whether it is ongoing.
    """
    return teams.team_streaks(read_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of clubs that have played each other.

    Returns one row per unordered pair, with wins, goals and the last winner, for match previews.
    """
    return teams.head_to_head(read_matches(spark, data_dir))


def xg_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual goals and points with its xG and expected points.

    Points well above the expected total suggest efficient finishing or luck.
    """
    return teams.xg_performance(read_matches(spark, data_dir))


def win_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean per-match statistics for wins, draws and losses, at home and away.

    Returns one row per season label, venue and outcome, aggregated across all competitions.
    """
    return teams.win_factor_summary(
        read_matches(spark, data_dir), read_team_stats(spark, data_dir)
    )
