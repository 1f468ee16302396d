"""Streaming ingestion of pages and new teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchledger.jobs.raw_layer import replace_seasons
from matchledger.jobs.warehouse import Warehouse
from matchledger.operators.pages import SCHEDULE, pages_of
from matchledger.sources.inputs import ensure_min_partitions
from matchledger.streaming.arrivals import for_each_batch, start


def start_schedule_load(
    pages: DataFrame, raw_location: str, interval: str | None = None
) -> StreamingQuery:
    """Stream each league season's latest valid schedule page into the raw match table.

    A page replaces its season only if it is newer than the stored one, so stale pages and
    reprocessed batches have no effect.
    """

    def load_batch(batch_df: DataFrame) -> None:
        replace_seasons(ensure_min_partitions(batch_df), raw_location)

    writer = for_each_batch(pages_of(pages, [SCHEDULE]), load_batch)
    return start(writer, raw_location, "schedule_load", interval)


def start_team_load(
    raw_matches: DataFrame, warehouse_location: str, interval: str | None = None
) -> StreamingQuery:
    """Insert each team into the team dimension when it first appears in a schedule row.

    Teams are deduplicated against the dimension itself, so the stream is stateless.
    """

    def load_batch(batch_df: DataFrame) -> None:
        Warehouse(batch_df.sparkSession, warehouse_location).load_teams(batch_df)

    writer = for_each_batch(raw_matches.select("home_team", "away_team"), load_batch)
    return start(writer, warehouse_location, "team_load", interval)
