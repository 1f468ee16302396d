"""Queries that load and validate the star schema."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from matchledger import schemas
from matchledger.jobs import incremental
from matchledger.jobs.steps import run_concurrently
from matchledger.jobs.warehouse import RawTables, Warehouse, run_warehouse_layer
from matchledger.operators import constraints, star_schema
from matchledger.operators.skew import lookup
from matchledger.session import new_scratch_dir
from matchledger.sources import inputs
from matchledger.sources.tables import Table

CORRECTIONS_FROM = date(2021, 7, 1)
REFRESH_FROM = date(2024, 1, 1)


def load_dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schedule's team names into the existing team dimension and flag new rows.

    Existing rows keep their surrogate keys and attributes, since facts already reference them.
    """
    warehouse = _empty_warehouse(spark)
    warehouse.teams.overwrite(inputs.stored_teams(spark, data_dir))
    existing_teams = warehouse.teams.read()
    warehouse.load_teams(inputs.raw_matches(spark, data_dir))
    return _mark_new(warehouse.teams, existing_teams).select(
        "team_name",
        "team_id",
        "kept_id",
        "is_new",
        "team_short",
        "city",
        "state",
        "stadium",
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension.

    Contains one row per distinct schedule date, so that reports can group by quarter, weekday or
    weekend.
    """
    warehouse = _empty_warehouse(spark)
    warehouse.load_dates(inputs.raw_matches(spark, data_dir))
    dates = warehouse.dates.read()
    return dates.select("full_date", *dates.drop("full_date").columns)


def load_dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new teams, then new players, into the existing dimensions and flag the new players.

    A player's natural key is name, team and position. Players whose team is unknown are retained
    with a null team.
    """
    warehouse = _empty_warehouse(spark)
    run_concurrently(
        spark,
        partial(warehouse.teams.overwrite, inputs.stored_teams(spark, data_dir)),
        partial(warehouse.players.overwrite, inputs.stored_players(spark, data_dir)),
    )
    existing_players = warehouse.players.read()
    warehouse.load_teams(inputs.raw_matches(spark, data_dir))
    warehouse.load_players(inputs.raw_player_stats(spark, data_dir))
    players = _mark_new(warehouse.players, existing_players)
    players_with_team = star_schema.lookup_team_name(
        players, warehouse.teams.read(), "left"
    )
    return players_with_team.withColumnRenamed("team", "team_name").select(
        "player_name",
        "team_name",
        "position",
        "kept_id",
        "player_id",
        "is_new",
        "nationality",
    )


def load_fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match facts and their dimensions, and return the facts with dates and team names.

    Returns the latest version of each played match. Rows with a missing team or identical home and
    away teams are rejected.
    """
    warehouse = _empty_warehouse(spark)
    warehouse.load_match_star(inputs.raw_matches(spark, data_dir))
    facts = warehouse.matches.read()
    dates = warehouse.dates.read()
    teams = warehouse.teams.read()
    return star_schema.join_match_dims(facts, dates, teams).select(
        "raw_id",
        "match_id",
        *schemas.MATCH_KEY,
        "round",
        "home_goals",
        "away_goals",
        "home_xg",
        "away_xg",
        "result",
        "venue",
        "attendance",
        "referee",
        "match_url",
    )


def load_fact_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player facts and their dimensions, and return the facts with player names.

    Returns one row per current statistics record with a known team. Each joins to exactly one
    player, so shared names do not cause join fan-out.
    """
    warehouse = _empty_warehouse(spark)
    sizes = warehouse.load_player_star(RawTables.open(spark, data_dir))
    return warehouse.with_player_names(warehouse.player_stats.read(), sizes).select(
        "raw_id",
        "player_id",
        *schemas.LEAGUE_SEASON,
        *schemas.PLAYER_KEY,
        *schemas.PLAYER_MEASURES,
    )


def load_fact_advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the team statistics facts and return them with team names and raw match IDs.

    Returns one row per current statistics record with a known team, including xG difference and
    shot accuracy. Season totals have a null ``match_raw_id``.
    """
    warehouse = _empty_warehouse(spark)
    warehouse.load_team_star(RawTables.open(spark, data_dir))
    matches = warehouse.matches.read().select(
        "match_id", col("raw_id").alias("match_raw_id")
    )
    stats = warehouse.with_team_names(warehouse.team_stats.read())
    return lookup(stats, matches, ["match_id"], "left").select(
        "raw_id",
        *schemas.TEAM_SEASON,
        "match_raw_id",
        "is_home",
        "possession",
        "xg",
        "xg_against",
        "xg_diff",
        "shots",
        "shots_on_target",
        "shot_accuracy",
        "deep_completions",
        "ppda",
        "corners",
        "fouls",
        "offsides",
    )


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the full warehouse, and return row counts for its six tables.

    The run fails on duplicate keys or orphaned foreign keys, so marts are never built on an invalid
    star schema.
    """
    return run_warehouse_layer(spark, data_dir, new_scratch_dir(spark, "warehouse"))


def refresh_warehouse(
    spark: SparkSession, data_dir: str, since: date = REFRESH_FROM
) -> DataFrame:
    """Build a warehouse as of ``since``, refresh it, and count fact rows per league season.

    The refresh is incremental: only changed league seasons are rewritten, but the counts match
    those of a full rebuild.
    """
    location = new_scratch_dir(spark, "warehouse")
    warehouse = Warehouse(spark, location)
    raw_tables = RawTables.open(spark, data_dir)
    warehouse.load_all(
        RawTables(*(df.filter(col("scraped_at") < since) for df in raw_tables))
    )
    incremental.refresh_warehouse(raw_tables, location, since)
    fact_dfs = (
        table.read().select(
            lit(table.spec.name).alias("table_name"), *schemas.LEAGUE_SEASON, "raw_id"
        )
        for table in (warehouse.matches, warehouse.player_stats, warehouse.team_stats)
    )
    return (
        reduce(DataFrame.union, fact_dfs)
        .groupBy("table_name", *schemas.LEAGUE_SEASON)
        .agg(count("*").alias("n_rows"), F.max("raw_id").alias("newest_raw_id"))
    )


def merge_match_corrections(
    spark: SparkSession, data_dir: str, since: date = CORRECTIONS_FROM
) -> DataFrame:
    """Write the results loaded before ``since``, upsert the rest and report the changes.

    Returns one row per match; ``action`` is ``kept``, ``inserted``, ``updated`` or ``unchanged``.
    """
    raw_matches = inputs.raw_matches(spark, data_dir)
    is_new = col("scraped_at") >= since
    table = Table(spark, new_scratch_dir(spark, "warehouse"), schemas.MATCH_RESULTS)
    incremental.build_match_results(table, raw_matches.filter(~is_new))
    incremental.merge_match_results(table, raw_matches.filter(is_new))
    return table.read()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that violate the warehouse's key constraints.

    Returns one row per table and rule, showing how many duplicates and orphaned references the
    loads must handle.
    """
    tables = {
        "raw_matches": inputs.raw_matches(spark, data_dir),
        "raw_player_stats": inputs.raw_player_stats(spark, data_dir),
        "raw_advanced_stats": inputs.raw_advanced_stats(spark, data_dir),
        "stored_teams": inputs.stored_teams(spark, data_dir),
        "stored_players": inputs.stored_players(spark, data_dir),
    }
    return constraints.check_constraints(tables, constraints.INPUT_RULES)


def _empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"))


def _mark_new(dimension: Table, existing_df: DataFrame) -> DataFrame:
    """Return the dimension with an ``is_new`` flag and ``kept_id`` for rows in ``existing_df``."""
    id_column = dimension.spec.id_column
    joined_df = dimension.read().join(
        existing_df.select(id_column, col(id_column).alias("kept_id")),
        id_column,
        "left",
    )
    return joined_df.withColumn("is_new", isnull("kept_id"))
