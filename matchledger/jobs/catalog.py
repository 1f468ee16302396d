"""Catalog of stored tables, for SQL queries and storage cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.jobs.layout import Layout
from matchledger.operators import marts
from matchledger.sources.folders import Folder
from matchledger.sources.shards import ShardedTable, open_table
from matchledger.sources.tables import Table


def discover_tables(spark: SparkSession, root: str) -> dict[str, Table | ShardedTable]:
    """Return all layer tables under ``root``, loaded or not, plus the report and model tables.

    Raises:
        FileNotFoundError: if ``root`` is missing or empty, which may indicate a mistyped path.
    """
    if not Folder(spark, root).names():
        raise FileNotFoundError(f"no tables in {root}")
    layout = Layout(root)
    layers = {
        layout.raw: schemas.RAW_LAYER,
        layout.warehouse: schemas.WAREHOUSE_LAYER,
        layout.marts: schemas.MART_LAYER,
        layout.live: schemas.LIVE_LAYER,
    }
    tables = [
        open_table(spark, folder, spec)
        for folder, specs in layers.items()
        for spec in specs
    ]
    for folder in (layout.reports, layout.models):
        tables += [
            Table.discover(spark, folder, name)
            for name in Folder(spark, folder).names()
        ]
    return {table.spec.name: table for table in tables}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the tables under ``root`` and two derived views as temporary views.

    Tables that were never loaded are empty. The views are snapshots, so register them again
    after a load.
    """
    views = {name: table.read() for name, table in discover_tables(spark, root).items()}
    matches = views["fact_matches"]
    teams = views["dim_teams"]
    views["match_summary"] = marts.match_summary(matches, views["dim_date"], teams)
    views["team_season_stats"] = marts.team_season_stats(
        views["fact_advanced_stats"], teams, matches, views["win_factors"]
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def query_warehouse(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against the tables and views under ``root``."""
    register_views(spark, root)
    return spark.sql(sql)


def unused_folders(spark: SparkSession, root: str) -> DataFrame:
    """List folders of superseded and incomplete loads, safe to delete once older readers finish."""
    tables = discover_tables(spark, root)
    folders = [
        (name, path)
        for name, table in tables.items()
        for path in table.unused_folders()
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")
