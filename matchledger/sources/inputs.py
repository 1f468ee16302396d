"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.schemas import TableSpec
from matchledger.sources.folders import Folder
from matchledger.sources.page_files import read_page_archive
from matchledger.sources.tables import Table


def find_export(spark: SparkSession, data_dir: str, spec: TableSpec) -> str | None:
    """Return the path of the ``<name>.parquet`` file or directory in ``data_dir``, if any."""
    name = f"{spec.name}.parquet"
    return f"{data_dir}/{name}" if Folder(spark, data_dir).has(name) else None


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the ``<name>.parquet`` export in ``data_dir``, falling back to the stored table.

    Raises:
        FileNotFoundError: If the directory is missing or empty, e.g. because of a mistyped path.
    """
    if export_path := find_export(spark, data_dir, spec):
        return spark.read.schema(spec.ddl).parquet(export_path)
    if not Folder(spark, data_dir).names():
        raise FileNotFoundError(f"no tables in {data_dir}")
    return Table(spark, data_dir, spec).read()


def raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw schedule rows, including duplicates and corrections."""
    return read_input(spark, data_dir, schemas.RAW_MATCHES)


def raw_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw player statistics, at match grain or (without ``match_url``) season grain."""
    return read_input(spark, data_dir, schemas.RAW_PLAYER_STATS)


def raw_advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw team statistics, at match grain or (without ``match_url``) season grain."""
    return read_input(spark, data_dir, schemas.RAW_ADVANCED_STATS)


def player_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all squad list rows, including duplicates and corrections."""
    return read_input(spark, data_dir, schemas.PLAYER_REGISTRATIONS)


def stored_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an exported snapshot of the team dimension from previous loads."""
    return spark.read.schema(schemas.DIM_TEAMS.ddl).parquet(
        f"{data_dir}/stored_teams.parquet"
    )


def stored_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an exported snapshot of the player dimension from previous loads."""
    return spark.read.schema(schemas.DIM_PLAYERS.ddl).parquet(
        f"{data_dir}/stored_players.parquet"
    )


def saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages in ``folder``: its ``saved_pages.parquet`` table, or else its tree of files."""
    if find_export(spark, data_dir, schemas.SAVED_PAGES):
        return ensure_min_partitions(read_input(spark, data_dir, schemas.SAVED_PAGES))
    return read_page_archive(spark, data_dir)


def ensure_min_partitions(pages: DataFrame) -> DataFrame:
    """Repartition ``pages`` if it has fewer partitions than there are cores.

    HTML compresses well, so a single input split can be expensive to parse. A large archive
    already has enough splits and is returned unchanged, without a shuffle.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(cores, "page_id")
        if pages.rdd.getNumPartitions() < cores
        else pages
    )
