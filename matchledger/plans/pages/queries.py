"""Queries over saved pages: extraction, raw loads and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from matchledger import schemas
from matchledger.jobs import raw_layer
from matchledger.jobs.warehouse import Warehouse
from matchledger.session import checkpoint, new_scratch_dir
from matchledger.sources import inputs
from matchledger.sources.tables import Table


def ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all schedule pages into a raw match table and return its rows.

    Returns one row per result on a page, including duplicates. Rows with any unparseable field are
    quarantined, because an incorrect score would corrupt the standings.
    """
    loaded_df, _ = _load(spark, data_dir, raw_layer.MATCHES)
    return loaded_df.drop("id", "scraped_at")


def ingest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all player pages into a raw player table and return its rows.

    Returns one row per player on a page. Malformed numbers are set to null, because the player's
    other statistics are still usable.
    """
    loaded_df, _ = _load(spark, data_dir, raw_layer.PLAYER_STATS)
    return loaded_df.drop("id", "match_url", "scraped_at")


def schedule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all schedule pages and return the quarantined rows with their score and reason.

    The reason is the first failed validation check. It indicates whether the page needs to be
    scraped again or the site's format has changed.
    """
    _, quarantined_df = _load(spark, data_dir, raw_layer.MATCHES)
    return quarantined_df.selectExpr(
        "page_id", "row_pos", "cells['score'] AS score", "reason"
    )


def scrape_raw_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty raw layer and count the saved and rejected rows per league season.

    Every league season with a page gets a row for each of the three tables, so empty loads appear
    with zero counts.
    """
    return raw_layer.run_raw_layer(spark, data_dir, new_scratch_dir(spark, "raw"))


def replace_season_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload seasons with saved pages into a copy of the raw match table and return it.

    Each league season is overwritten in full from its latest usable page, which also removes
    results deleted at the source. Rows that are not overwritten retain their ID as ``raw_id``.
    """
    location = new_scratch_dir(spark, "raw")
    table = Table(spark, location, schemas.RAW_MATCHES)
    table.overwrite(inputs.raw_matches(spark, data_dir))
    raw_layer.replace_seasons(inputs.saved_pages(spark, data_dir), location)
    original_id = when(col("page_id").isNull(), col("id"))
    return (
        table.read().select(original_id.alias("raw_id"), "*").drop("id", "scraped_at")
    )


def _load(
    spark: SparkSession, data_dir: str, page_load: raw_layer.PageLoad
) -> tuple[DataFrame, DataFrame]:
    """Run one page load into an empty raw layer and return the loaded and quarantined rows."""
    location = new_scratch_dir(spark, "raw")
    raw_layer.write_raw(page_load, inputs.saved_pages(spark, data_dir), location)
    return (
        Table(spark, location, page_load.table).read(),
        Table(spark, location, page_load.quarantine).read(),
    )
