"""Queries that replay historical data through each streaming job in micro-batches to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.session import new_scratch_dir
from matchledger.sources import inputs
from matchledger.sources.shards import ShardedTable
from matchledger.sources.tables import Table
from matchledger.streaming import activity, loads, pairing, totals
from matchledger.streaming.arrivals import replay


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream schedule pages into the raw match table and return its final contents.

    Each page overwrites its league season. Pages may arrive out of order: stale pages and pages
    without usable rows do not overwrite existing data.
    """
    location = new_scratch_dir(spark, "raw")
    pages = replay(spark, data_dir, schemas.SAVED_PAGES)
    loads.start_schedule_load(pages, location).awaitTermination()
    return Table(spark, location, schemas.RAW_MATCHES).read().drop("id", "scraped_at")


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all results, including duplicates and corrections, and return the live standings.

    A correction retracts the points of the superseded result, no matter how late it arrives.
    """
    location = new_scratch_dir(spark, "live")
    matches = replay(spark, data_dir, schemas.RAW_MATCHES)
    totals.start_standings(matches, location).awaitTermination()
    record_columns = ("matches_played", "wins", "draws", "losses", "points")
    standings_df = ShardedTable(spark, location, schemas.LIVE_STANDINGS).read()
    return standings_df.select(
        *schemas.TEAM_SEASON, *record_columns, "goals_scored", "goals_conceded"
    )


def stream_new_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream schedule rows and return the teams inserted into the existing team dimension.

    Each team is assigned a stable ID when first seen, so facts can reference it immediately.
    """
    location = new_scratch_dir(spark, "warehouse")
    dim_teams = Table(spark, location, schemas.DIM_TEAMS)
    dim_teams.overwrite(inputs.stored_teams(spark, data_dir))
    existing_teams = dim_teams.read()
    matches = replay(spark, data_dir, schemas.RAW_MATCHES)
    loads.start_team_load(matches, location).awaitTermination()
    return (
        dim_teams.read()
        .join(existing_teams, "team_id", "left_anti")
        .select("team_name", "team_id")
    )


def stream_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all player statistics, including corrections, and return the live season totals.

    Returns one row per player, team and league season, with minutes, goals, assists and impact
    score.
    """
    location = new_scratch_dir(spark, "live")
    player_stats = replay(spark, data_dir, schemas.RAW_PLAYER_STATS)
    totals.start_player_totals(player_stats, location).awaitTermination()
    return ShardedTable(spark, location, schemas.LIVE_PLAYER_TOTALS).read()


def stream_match_stats_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed results and team statistics for the same match loaded at most a week apart.

    The inputs are loaded separately and may arrive in either order, so each is buffered in a table.
    """
    location = new_scratch_dir(spark, "live")
    matches = replay(spark, data_dir, schemas.RAW_MATCHES)
    team_stats = replay(spark, data_dir, schemas.RAW_ADVANCED_STATS)
    pairing.start_pairing(matches, team_stats, location).awaitTermination()
    return pairing.read_pairs(spark, location)


def stream_scrape_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all schedule rows and return daily ingestion metrics.

    Counts total rows, invalid rows and late results per load date to detect a stalled or broken
    feed.
    """
    location = new_scratch_dir(spark, "live")
    matches = replay(spark, data_dir, schemas.RAW_MATCHES)
    activity.start_activity_monitor(matches, location).awaitTermination()
    return Table(spark, location, schemas.LOAD_ACTIVITY).read()
