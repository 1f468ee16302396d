"""Builders for small input tables and HTML pages. All clubs, players and stats are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.operators.current import get_current_matches

SPECS = {
    "saved_pages": schemas.SAVED_PAGES,
    "raw_matches": schemas.RAW_MATCHES,
    "raw_player_stats": schemas.RAW_PLAYER_STATS,
    "raw_advanced_stats": schemas.RAW_ADVANCED_STATS,
    "stored_teams": schemas.DIM_TEAMS,
    "stored_players": schemas.DIM_PLAYERS,
    "player_registrations": schemas.PLAYER_REGISTRATIONS,
}

SEASON_START = date(2023, 4, 1)
LOADED_AT = datetime(2023, 12, 1)

_DEFAULTS = {
    "competition_id": 1,
    "season": "2023",
    "scraped_at": LOADED_AT,
    "saved_at": LOADED_AT,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows, filling in ids (from 1), defaults and nulls."""
    spec = SPECS[table_name]
    rows = [
        {spec.id_column: row_id, **_DEFAULTS, **row}
        for row_id, row in enumerate(rows, 1)
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if dtype in _ARROW_TYPES:
            return pa.array(values, _ARROW_TYPES[dtype])
        decimal_values = [
            None if value is None else Decimal(str(value)) for value in values
        ]
        return pa.array(
            decimal_values, pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
        )

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in spec.columns.items()}
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema from partial rows."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SPECS[table_name].ddl
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SPECS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def match(
    home: str | None, score: str | None, away: str | None, day: int = 0, **more
) -> dict:
    """Build a raw match row dated ``day`` days into the season, with a score such as ``2-1``."""
    home_goals, away_goals = map(int, score.split("-")) if score else (None, None)
    return {
        "match_date": SEASON_START + timedelta(day),
        "home_team": home,
        "away_team": away,
        "home_goals": home_goals,
        "away_goals": away_goals,
        **more,
    }


def matches(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of current matches from raw match rows."""
    return get_current_matches(make_df(spark, "raw_matches", rows))


def html_row(row_class: str = "", **cells: object) -> str:
    """Build an HTML table row with one ``data-stat`` cell per keyword argument."""
    cells_html = "".join(
        f'<td data-stat="{name}">{text}</td>' for name, text in cells.items()
    )
    return f'<tr class="{row_class}">{cells_html}</tr>'


def html_table(table_id: str, rows: Iterable[str]) -> str:
    """Build an HTML table with the given body rows."""
    return f'<table id="{table_id}"><tbody>{"".join(rows)}</tbody></table>'


def fixture_row(
    home: str, score: str, away: str, day: str = "2023-04-15", **more: object
) -> str:
    """Build an HTML schedule row with every cell present."""
    cells = {
        "gameweek": 1,
        "date": day,
        "home_team": home,
        "home_xg": "",
        "score": score,
        "away_xg": "",
        "away_team": away,
        "attendance": "",
        "venue": "Arena",
        "referee": "",
        "match_report": "",
    }
    return html_row(**{**cells, **more})


def schedule_page(page_id: int, *rows: str, **more: object) -> dict:
    """Build a ``saved_pages`` record for a schedule page."""
    html = html_table("sched_2023_1", rows)
    return {"page_id": page_id, "file_name": "matches.html", "html": html, **more}
