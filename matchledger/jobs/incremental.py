"""Incremental updates of stored tables from new raw rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from matchledger.jobs.layout import Layout
from matchledger.jobs.warehouse import RawTables, Warehouse
from matchledger.operators.changes import (
    find_changed_league_seasons,
    filter_to_batch_seasons,
    filter_by_batch_keys,
)
from matchledger.operators.current import get_current_matches
from matchledger.operators.sides import explode_match_sides, aggregate_team_records
from matchledger.schemas import (
    LEAGUE_SEASON,
    LEAGUE_TABLE,
    MATCH_KEY,
    MATCH_MEASURES,
    MATCH_RESULTS,
    TEAM_SEASON,
)
from matchledger.session import checkpoint
from matchledger.sources.tables import Table


def refresh_warehouse(
    raw_tables: RawTables, warehouse_location: str, since: date
) -> DataFrame:
    """Rebuild facts for the league seasons changed by rows loaded on or after ``since``.

    The resulting facts match a full rebuild. An earlier ``since`` than needed only adds run time.

    Returns:
        The league seasons that were rebuilt.
    """
    changed_seasons = checkpoint(
        find_changed_league_seasons(*raw_tables, is_new=col("scraped_at") >= since)
    )
    warehouse = Warehouse(
        changed_seasons.sparkSession, warehouse_location, changed_seasons
    )
    warehouse.load_all(
        RawTables(
            *(
                filter_by_batch_keys(df, changed_seasons, LEAGUE_SEASON)
                for df in raw_tables
            )
        )
    )
    return changed_seasons


def build_match_results(table: Table, raw_matches: DataFrame) -> int:
    """Fully rebuild a ``MATCH_RESULTS`` table."""
    return table.overwrite(
        get_current_matches(raw_matches).withColumn("action", lit("kept"))
    )


def merge_match_results(table: Table, raw_batch: DataFrame) -> int:
    """Upsert new, duplicate and corrected results, keeping each match's highest-id record.

    Only changed matches are written, so replaying a batch is a no-op.
    """
    values = struct("raw_id", *MATCH_MEASURES)
    existing = filter_to_batch_seasons(
        table.read(seasons_of=raw_batch), raw_batch
    ).select(*MATCH_KEY, values.alias("old"), col("action").alias("old_action"))
    incoming = get_current_matches(raw_batch).select(*MATCH_KEY, values.alias("new"))
    old, new = col("old"), col("new")
    is_newer = old.isNull() | (new.raw_id > old.raw_id)
    is_stale = (new.raw_id < old.raw_id) & (col("old_action") != "unchanged")
    has_changed = ~new.dropFields("raw_id").eqNullSafe(old.dropFields("raw_id"))
    action = when(old.isNull(), "inserted").when(is_newer & has_changed, "updated")
    merged = (
        incoming.join(existing, list(MATCH_KEY), "left")
        .filter(is_newer | is_stale)
        .withColumn("winner", when(is_newer, new).otherwise(old))
        .select(*MATCH_KEY, "winner.*", action.otherwise("unchanged").alias("action"))
    )
    return table.upsert(merged)


def build_league_table(table: Table, raw_matches: DataFrame) -> int:
    """Fully rebuild a ``LEAGUE_TABLE`` table."""
    records = aggregate_team_records(
        explode_match_sides(get_current_matches(raw_matches))
    )
    return table.overwrite(
        records.withColumns({"points_before": col("points"), "refreshed": lit(False)})
    )


def refresh_league_table(
    table: Table, raw_matches: DataFrame, raw_batch: DataFrame
) -> int:
    """Rebuild only the league seasons in ``raw_batch``, using all of their ``raw_matches``."""
    affected_matches = filter_by_batch_keys(raw_matches, raw_batch, LEAGUE_SEASON)
    previous_points = table.read().select(*TEAM_SEASON, "points_before")
    records = aggregate_team_records(
        explode_match_sides(get_current_matches(affected_matches))
    )
    refreshed = records.join(previous_points, list(TEAM_SEASON), "left").withColumn(
        "refreshed", lit(True)
    )
    return table.upsert(refreshed, replacing=raw_batch)


def update_results(raw_matches: DataFrame, root: str, since: date) -> DataFrame:
    """Update the match results and league table under ``root``, and return the league table.

    The first run is a full load. Later runs process only rows loaded on or after ``since``.
    """
    spark = raw_matches.sparkSession
    layout = Layout(root)
    results_table = Table(spark, layout.warehouse, MATCH_RESULTS)
    league_table = Table(spark, layout.marts, LEAGUE_TABLE)
    if results_table.exists() and league_table.exists():
        raw_batch = raw_matches.filter(col("scraped_at") >= since)
        merge_match_results(results_table, raw_batch)
        refresh_league_table(league_table, raw_matches, raw_batch)
    else:
        build_match_results(results_table, raw_matches)
        build_league_table(league_table, raw_matches)
    return league_table.read()
