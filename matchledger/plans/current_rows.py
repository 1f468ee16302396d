"""Shared query inputs: deduplicated raw tables and the DataFrames derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger.operators import current, league
from matchledger.operators.sides import explode_match_sides, aggregate_team_records
from matchledger.sources import inputs


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read played matches, deduplicated to one row per match."""
    return current.get_current_matches(inputs.raw_matches(spark, data_dir))


def read_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read player statistics, deduplicated to one row per player and match or season."""
    return current.player_stats_by_squad(inputs.raw_player_stats(spark, data_dir))


def read_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read team statistics, deduplicated to one row per team and match or season."""
    return current.current_team_stats(inputs.raw_advanced_stats(spark, data_dir))


def read_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct team names from the schedule rows."""
    return current.get_team_names(inputs.raw_matches(spark, data_dir))


def read_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read match results and aggregate them by team and league season."""
    return aggregate_team_records(explode_match_sides(read_matches(spark, data_dir)))


def read_team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read team records joined to season statistics, excluding teams without statistics."""
    return league.build_team_profile(
        read_team_records(spark, data_dir), read_team_stats(spark, data_dir)
    )
