"""Data quality reports over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchledger import schemas
from matchledger.operators import club_names, current, plausibility, quality
from matchledger.plans import current_rows
from matchledger.sources import inputs

_MEASURED_TABLES = (
    (schemas.RAW_MATCHES, schemas.MATCH_MEASURES),
    (schemas.RAW_PLAYER_STATS, schemas.PLAYER_MEASURES),
    (schemas.RAW_ADVANCED_STATS, schemas.TEAM_MEASURES),
)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table before and after removing duplicate and superseded rows.

    A growing gap between the counts means the same pages are being loaded repeatedly.
    """
    return quality.count_table_rows(
        {
            **{
                spec.name: inputs.read_input(spark, data_dir, spec)
                for spec, _ in _MEASURED_TABLES
            },
            "matches": current_rows.read_matches(spark, data_dir),
            "player_stats": current_rows.read_player_stats(spark, data_dir),
            "team_stats": current_rows.read_team_stats(spark, data_dir),
            "teams": current_rows.read_team_names(spark, data_dir),
        }
    )


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and value range of each measure by raw table and league season.

    The source omits some measures for entire seasons, so check coverage before comparing seasons.
    """
    coverage_dfs = (
        quality.measure_coverage(
            inputs.read_input(spark, data_dir, spec), measures
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec, measures in _MEASURED_TABLES
    )
    return reduce(DataFrame.union, coverage_dfs)


def schedule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures with missing or multiple results in each double round-robin season.

    A league table is final only when none of its fixtures appear in this report.
    """
    return quality.check_schedule_completeness(inputs.raw_matches(spark, data_dir))


def goals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each side's goals and shots against its players' totals.

    Own goals are not attributed to a scorer, so players may have ``fewer`` goals than their side.
    ``more`` always indicates a data error.
    """
    return quality.goals_reconciliation(
        current_rows.read_matches(spark, data_dir),
        current_rows.read_player_stats(spark, data_dir),
        current_rows.read_team_stats(spark, data_dir),
    )


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched team names whose statistics are dropped by the warehouse load.

    Returns one row per name and league season, with the affected row count and a suggested club
    name within an edit distance of two.
    """
    return club_names.find_unmatched_team_names(
        inputs.raw_matches(spark, data_dir),
        inputs.raw_player_stats(spark, data_dir),
        inputs.raw_advanced_stats(spark, data_dir),
    )


def club_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of club names in schedules and map them to the canonical name.

    Each variant is treated as a separate club, splitting points across two rows of the standings.
    """
    return club_names.find_club_name_variants(inputs.raw_matches(spark, data_dir))


def match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to a match's goals, xG or attendance between loads.

    Returns one row per correction, with the result before and after, to audit the frequency and
    size of source revisions.
    """
    return plausibility.match_corrections(inputs.raw_matches(spark, data_dir))


def season_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's season totals against the sums of its match-level rows.

    Returns one row per team, league season and count measure. A discrepancy means that matches are
    missing or the total is stale.
    """
    return plausibility.season_totals_reconciliation(
        current_rows.read_team_stats(spark, data_dir)
    )


def implausible_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current player and team rows that fail plausibility checks, with each violation.

    These rows are loaded as published, so review this report before trusting an outlier.
    """
    checks = (
        (
            schemas.RAW_PLAYER_STATS,
            current.player_stats_by_squad,
            plausibility.PLAYER_VIOLATION_CONDITIONS,
        ),
        (
            schemas.RAW_ADVANCED_STATS,
            current.current_team_stats,
            plausibility.TEAM_VIOLATION_CONDITIONS,
        ),
    )
    violation_dfs = (
        plausibility.find_implausible_rows(
            inputs.read_input(spark, data_dir, spec), violation_conditions, deduplicate
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec, deduplicate, violation_conditions in checks
    )
    return reduce(DataFrame.union, violation_dfs)
