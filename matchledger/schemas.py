"""Names, schemas and keys of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and storage settings of a table.

    Attributes:
        name: The table's directory and SQL name.
        columns: Column names and their Spark SQL types, in order.
        stamp: The audit column that defaults to the load timestamp.
        by_season: Whether the files are partitioned by ``season``.
        sharded: Whether a streaming job maintains the table by overwriting individual shards.
        upsert_key: The columns on which an upsert replaces existing rows.
        max_lengths: Maximum string length per column that page loads accept, in characters.
    """

    name: str
    columns: Mapping[str, str]
    stamp: str | None = None
    by_season: bool = False
    sharded: bool = False
    upsert_key: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def id_column(self) -> str:
        """The first column, which is the primary key of raw, dimension and fact tables."""
        return next(iter(self.columns))

    def project(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to this schema, filling missing columns with their default or null."""
        col_exprs = {
            self.stamp: "localtimestamp()",
            **{name: f"`{name}`" for name in df.columns},
        }
        return df.selectExpr(
            *(
                f"CAST({col_exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


# Natural keys. Raw tables retain every load, so keys may be duplicated; the highest id wins.
LEAGUE_SEASON = ("competition_id", "season")
TEAM_SEASON = (*LEAGUE_SEASON, "team")
MATCH_KEY = (*LEAGUE_SEASON, "match_date", "home_team", "away_team")
TEAM_STATS_KEY = (*LEAGUE_SEASON, "match_url", "team")
PLAYER_STATS_KEY = (*TEAM_STATS_KEY, "player_name", "position")
PLAYER_KEY = ("player_name", "team", "position")
PLAYER_SEASON = (*TEAM_SEASON, "player_name", "position")

LEAGUE_SEASON_COLUMNS = {"competition_id": "bigint", "season": "string"}

# xG is expected goals: the average number of goals that a team's chances would produce.
MATCH_MEASURES = {
    "home_goals": "int",
    "away_goals": "int",
    "home_xg": "decimal(5,2)",
    "away_xg": "decimal(5,2)",
    "attendance": "int",
}

PLAYER_MEASURES = {
    "minutes_played": "int",
    "goals": "int",
    "assists": "int",
    "shots": "int",
    "shots_on_target": "int",
    "passes_completed": "int",
    "passes_attempted": "int",
    "pass_accuracy": "decimal(5,2)",
    "dribbles_completed": "int",
    "dribbles_attempted": "int",
    "yellow_cards": "int",
    "red_cards": "int",
}

# ``possession`` is a percentage, ``deep_completions`` are carries into the final third, and
# ``ppda`` is passes allowed per defensive action.
TEAM_MEASURES = {
    "possession": "decimal(5,2)",
    "xg": "decimal(5,2)",
    "xg_against": "decimal(5,2)",
    "shots": "int",
    "shots_on_target": "int",
    "deep_completions": "int",
    "ppda": "decimal(6,2)",
    "corners": "int",
    "fouls": "int",
    "offsides": "int",
}

TEAM_RECORD = {
    "matches_played": "bigint",
    "wins": "bigint",
    "draws": "bigint",
    "losses": "bigint",
    "goals_scored": "bigint",
    "goals_conceded": "bigint",
    "goal_diff": "bigint",
    "points": "bigint",
}

# Raw layer. ``page_id`` and ``row_pos`` record a row's lineage to its source page, if any.

SAVED_PAGES = TableSpec(
    "saved_pages",
    {
        "page_id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "file_name": "string",
        "url": "string",
        "saved_at": "timestamp_ntz",
        "html": "string",
    },
)

# Every ingested page, including malformed ones. Later loads have a higher ``batch``.
LOADED_PAGES = TableSpec(
    "loaded_pages",
    {
        "page_id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "file_name": "string",
        "batch": "bigint",
    },
)

# Raw cell text from the four team tables, retained for merging with pages saved later.
TEAM_PAGE_ROWS = TableSpec(
    "team_page_rows",
    {
        "page_id": "bigint",
        "source": "string",
        "row_pos": "int",
        **LEAGUE_SEASON_COLUMNS,
        "cell_team": "string",
        "cell_possession": "string",
        "cell_shots": "string",
        "cell_shots_on_target": "string",
        "cell_carries_into_final_third": "string",
        "cell_fouls": "string",
        "cell_offsides": "string",
    },
    by_season=True,
)

RAW_MATCHES = TableSpec(
    "raw_matches",
    {
        "id": "bigint",
        "page_id": "bigint",
        "row_pos": "int",
        **LEAGUE_SEASON_COLUMNS,
        "round": "string",
        "match_date": "date",
        "home_team": "string",
        "away_team": "string",
        "home_goals": "int",
        "away_goals": "int",
        "home_xg": "decimal(5,2)",
        "away_xg": "decimal(5,2)",
        "venue": "string",
        "attendance": "int",
        "referee": "string",
        "match_url": "string",
        "scraped_at": "timestamp_ntz",
    },
    stamp="scraped_at",
    by_season=True,
    upsert_key=LEAGUE_SEASON,
    max_lengths={
        "round": 50,
        "home_team": 100,
        "away_team": 100,
        "venue": 150,
        "referee": 100,
        "match_url": 500,
    },
)

RAW_PLAYER_STATS = TableSpec(
    "raw_player_stats",
    {
        "id": "bigint",
        "page_id": "bigint",
        "row_pos": "int",
        **LEAGUE_SEASON_COLUMNS,
        "match_url": "string",
        "team": "string",
        "player_name": "string",
        "position": "string",
        **PLAYER_MEASURES,
        "scraped_at": "timestamp_ntz",
    },
    stamp="scraped_at",
    by_season=True,
    upsert_key=LEAGUE_SEASON,
    max_lengths={"team": 100, "player_name": 150, "position": 20},
)

RAW_ADVANCED_STATS = TableSpec(
    "raw_advanced_stats",
    {
        "id": "bigint",
        "page_id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "match_url": "string",
        "team": "string",
        "is_home": "boolean",
        **TEAM_MEASURES,
        "scraped_at": "timestamp_ntz",
    },
    stamp="scraped_at",
    by_season=True,
    upsert_key=LEAGUE_SEASON,
    max_lengths={"team": 100},
)


def _build_quarantine_spec(name: str, key_columns: Mapping[str, str]) -> TableSpec:
    return TableSpec(
        name,
        {
            "page_id": "bigint",
            **key_columns,
            **LEAGUE_SEASON_COLUMNS,
            "reason": "string",
            "cells": "map<string,string>",
            "links": "map<string,string>",
            "rejected_at": "timestamp_ntz",
        },
        stamp="rejected_at",
        upsert_key=LEAGUE_SEASON,
    )


REJECTED_MATCHES = _build_quarantine_spec("rejected_matches", {"row_pos": "int"})
REJECTED_PLAYER_STATS = _build_quarantine_spec(
    "rejected_player_stats", {"row_pos": "int"}
)
REJECTED_ADVANCED_STATS = _build_quarantine_spec(
    "rejected_advanced_stats", {"team": "string"}
)

# Squad lists, which are loaded externally. No column uniquely identifies a player.

PLAYER_REGISTRATIONS = TableSpec(
    "player_registrations",
    {
        "id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "team": "string",
        "player_name": "string",
        "position": "string",
        "birth_date": "date",
        "birthplace": "string",
        "scraped_at": "timestamp_ntz",
    },
    stamp="scraped_at",
)

# Warehouse layer. A fact's ``raw_id`` references its source row in the raw layer.

DIM_TEAMS = TableSpec(
    "dim_teams",
    {
        "team_id": "bigint",
        "team_name": "string",
        "team_short": "string",
        "city": "string",
        "state": "string",
        "stadium": "string",
        "created_at": "timestamp_ntz",
    },
    stamp="created_at",
)

DIM_PLAYERS = TableSpec(
    "dim_players",
    {
        "player_id": "bigint",
        "player_name": "string",
        "team_id": "bigint",
        "position": "string",
        "nationality": "string",
        "created_at": "timestamp_ntz",
    },
    stamp="created_at",
)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
        "quarter": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
)

FACT_MATCHES = TableSpec(
    "fact_matches",
    {
        "match_id": "bigint",
        "raw_id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "date_id": "bigint",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "round": "string",
        **MATCH_MEASURES,
        "result": "string",
        "venue": "string",
        "referee": "string",
        "match_url": "string",
        "created_at": "timestamp_ntz",
    },
    stamp="created_at",
    by_season=True,
    upsert_key=LEAGUE_SEASON,
)

FACT_PLAYER_STATS = TableSpec(
    "fact_player_stats",
    {
        "stat_id": "bigint",
        "raw_id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "match_url": "string",
        "player_id": "bigint",
        "team_id": "bigint",
        **PLAYER_MEASURES,
        "created_at": "timestamp_ntz",
    },
    stamp="created_at",
    by_season=True,
    upsert_key=LEAGUE_SEASON,
)

FACT_ADVANCED_STATS = TableSpec(
    "fact_advanced_stats",
    {
        "stat_id": "bigint",
        "raw_id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "match_url": "string",
        "match_id": "bigint",
        "team_id": "bigint",
        "is_home": "boolean",
        **TEAM_MEASURES,
        "xg_diff": "decimal(6,2)",
        "shot_accuracy": "decimal(18,2)",
        "created_at": "timestamp_ntz",
    },
    stamp="created_at",
    by_season=True,
    upsert_key=LEAGUE_SEASON,
)

INVALID_FIXTURES = TableSpec(
    "invalid_fixtures",
    {**RAW_MATCHES.columns, "reason": "string"},
    upsert_key=LEAGUE_SEASON,
)

# Marts.

TEAM_PERFORMANCE = TableSpec(
    "team_performance",
    {
        **LEAGUE_SEASON_COLUMNS,
        "team_id": "bigint",
        **TEAM_RECORD,
        "win_rate": "decimal(5,2)",
        "avg_xg_for": "decimal(5,2)",
        "avg_xg_against": "decimal(5,2)",
        "avg_possession": "decimal(5,2)",
        "avg_ppda": "decimal(6,2)",
        "updated_at": "timestamp_ntz",
    },
    stamp="updated_at",
    upsert_key=LEAGUE_SEASON,
)

WIN_FACTORS = TableSpec(
    "win_factors",
    {
        "match_id": "bigint",
        "raw_id": "bigint",
        "is_home": "boolean",
        **LEAGUE_SEASON_COLUMNS,
        "team_id": "bigint",
        "result": "string",
        "xg_diff": "decimal(6,2)",
        "possession": "decimal(5,2)",
        "shot_accuracy": "decimal(18,2)",
        "ppda": "decimal(6,2)",
        "corners": "int",
        "fouls": "int",
        "created_at": "timestamp_ntz",
    },
    stamp="created_at",
    upsert_key=LEAGUE_SEASON,
)

PLAYER_IMPACT = TableSpec(
    "player_impact",
    {
        "player_id": "bigint",
        "team_id": "bigint",
        "matches_played": "bigint",
        "goals": "bigint",
        "assists": "bigint",
        "goal_contributions": "bigint",
        "avg_pass_accuracy": "decimal(5,2)",
        "avg_shot_accuracy": "decimal(18,2)",
        "win_rate_when_plays": "decimal(5,2)",
        "impact_score": "decimal(18,2)",
        "updated_at": "timestamp_ntz",
    },
    stamp="updated_at",
    upsert_key=("player_id",),
)

METRIC_CORRELATIONS = TableSpec(
    "metric_correlations",
    {
        "metric_name": "string",
        "correlation_with": "string",
        "correlation_value": "decimal(6,4)",
        "sample_size": "bigint",
        "calculated_at": "timestamp_ntz",
    },
    stamp="calculated_at",
)

STANDINGS = TableSpec(
    "standings",
    {
        **LEAGUE_SEASON_COLUMNS,
        "team": "string",
        "place": "int",
        "matches_played": "bigint",
        "wins": "bigint",
        "points": "bigint",
        "goals_scored": "bigint",
        "goal_diff": "bigint",
        "avg_possession": "decimal(5,2)",
        "player_goals": "bigint",
    },
    upsert_key=LEAGUE_SEASON,
)

# Incrementally merged tables.

# ``action`` is the last merge action applied to the match, or ``kept`` if no merge included it.
MATCH_RESULTS = TableSpec(
    "match_results",
    {
        "raw_id": "bigint",
        **LEAGUE_SEASON_COLUMNS,
        "match_date": "date",
        "home_team": "string",
        "away_team": "string",
        **MATCH_MEASURES,
        "action": "string",
    },
    by_season=True,
    upsert_key=MATCH_KEY,
)

# ``points_before`` and ``refreshed`` track changes since the last full build.
LEAGUE_TABLE = TableSpec(
    "league_table",
    {
        **LEAGUE_SEASON_COLUMNS,
        "team": "string",
        **TEAM_RECORD,
        "points_before": "bigint",
        "refreshed": "boolean",
    },
    upsert_key=LEAGUE_SEASON,
)

# Tables maintained by streaming jobs.

LIVE_STANDINGS = TableSpec(
    "live_standings",
    {**LEAGUE_SEASON_COLUMNS, "team": "string", **TEAM_RECORD},
    sharded=True,
)

LIVE_PLAYER_TOTALS = TableSpec(
    "live_player_totals",
    {
        **LEAGUE_SEASON_COLUMNS,
        "team": "string",
        "player_name": "string",
        "position": "string",
        "n_rows": "bigint",
        "minutes": "bigint",
        "goals": "bigint",
        "assists": "bigint",
        "impact_score": "decimal(18,2)",
    },
    sharded=True,
)

LOAD_ACTIVITY = TableSpec(
    "load_activity",
    {
        "load_date": "date",
        "n_rows": "bigint",
        "unusable": "bigint",
        "late": "bigint",
        "max_delay_days": "int",
    },
    upsert_key=("load_date",),
)

# The tables in each layer's directory.

RAW_LAYER = (
    LOADED_PAGES,
    TEAM_PAGE_ROWS,
    RAW_MATCHES,
    RAW_PLAYER_STATS,
    RAW_ADVANCED_STATS,
    REJECTED_MATCHES,
    REJECTED_PLAYER_STATS,
    REJECTED_ADVANCED_STATS,
)
WAREHOUSE_LAYER = (
    DIM_TEAMS,
    DIM_DATE,
    DIM_PLAYERS,
    FACT_MATCHES,
    FACT_PLAYER_STATS,
    FACT_ADVANCED_STATS,
    INVALID_FIXTURES,
    MATCH_RESULTS,
)
MART_LAYER = (
    TEAM_PERFORMANCE,
    WIN_FACTORS,
    PLAYER_IMPACT,
    METRIC_CORRELATIONS,
    STANDINGS,
    LEAGUE_TABLE,
)
LIVE_LAYER = (LIVE_STANDINGS, LIVE_PLAYER_TOTALS, LOAD_ACTIVITY)
