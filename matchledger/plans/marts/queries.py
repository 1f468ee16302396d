"""Queries that load data marts and read the views and reports built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchledger import schemas
from matchledger.jobs import catalog, incremental
from matchledger.jobs.report import run_season_report, run_team_comparison
from matchledger.jobs.warehouse import RawTables, Warehouse
from matchledger.plans.current_rows import read_matches, read_team_stats
from matchledger.session import new_scratch_dir
from matchledger.sources import inputs
from matchledger.sources.tables import Table

REFRESH_FROM = date(2022, 7, 1)
FEATURED_CLUB = "Sporting Quelvoréu"

QUARTERLY_OVERVIEW_SQL = """
    SELECT d.year,
           d.quarter,
           count_if(side = 0) AS matches,
           count(DISTINCT team) AS teams,
           count_if(side = 0 AND m.result = 'HOME_WIN') AS home_wins,
           sum(bigint(m.home_goals) + m.away_goals) FILTER (WHERE side = 0) AS goals,
           count(DISTINCT m.match_date) AS match_days
    FROM match_summary m
    JOIN dim_date d ON d.full_date = m.match_date
    LATERAL VIEW posexplode(array(m.home_team, m.away_team)) AS side, team
    GROUP BY d.year, d.quarter
"""


def refresh_changed_seasons(
    spark: SparkSession, data_dir: str, since: date = REFRESH_FROM
) -> DataFrame:
    """Build league tables from rows loaded before ``since``, then refresh them incrementally.

    Only league seasons with newer rows are rebuilt. ``points_before`` and ``refreshed`` show what
    the refresh changed.
    """
    raw_matches = inputs.raw_matches(spark, data_dir)
    is_new = col("scraped_at") >= since
    table = Table(spark, new_scratch_dir(spark, "marts"), schemas.LEAGUE_TABLE)
    incremental.build_league_table(table, raw_matches.filter(~is_new))
    incremental.refresh_league_table(table, raw_matches, raw_matches.filter(is_new))
    return table.read().select(
        *schemas.TEAM_SEASON, "matches_played", "points", "points_before", "refreshed"
    )


def team_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report comparing the featured club and all clubs with a known stadium.

    The report covers their matches, home and away win rates and leaderboards in each league season.
    Returns one row per club summarising the written data.
    """
    teams_with_stadium = (
        inputs.stored_teams(spark, data_dir)
        .dropna(subset="stadium")
        .select("team_name")
    )
    team_names = teams_with_stadium.union(
        spark.range(1).select(lit(FEATURED_CLUB))
    ).toDF("team")
    matches = read_matches(spark, data_dir)
    team_stats = read_team_stats(spark, data_dir)
    return run_team_comparison(
        team_names, matches, team_stats, new_scratch_dir(spark, "reports")
    )
