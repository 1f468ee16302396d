"""Daily monitoring metrics for match loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, to_date
from pyspark.sql.streaming import StreamingQuery

from matchledger.operators.current import is_played
from matchledger.schemas import LOAD_ACTIVITY
from matchledger.sources.tables import Table
from matchledger.streaming.arrivals import for_each_batch, start

LATE_AFTER_DAYS = 14


def aggregate_daily_activity(raw_matches: DataFrame) -> DataFrame:
    """Compute total, unusable and late row counts and the maximum delay for each load date."""
    load_date = to_date("scraped_at")
    delay_days = datediff(load_date, "match_date")
    return raw_matches.groupBy(load_date.alias("load_date")).agg(
        count("*").alias("n_rows"),
        count_if(~is_played()).alias("unusable"),
        count_if(delay_days > LATE_AFTER_DAYS).alias("late"),
        F.max(delay_days).alias("max_delay_days"),
    )


def start_activity_monitor(
    raw_matches: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the ``LOAD_ACTIVITY`` table in ``location``.

    The state is one row per calendar day, so no watermark is needed and late data is never dropped.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        Table(batch_df.sparkSession, location, LOAD_ACTIVITY).upsert(batch_df)

    writer = for_each_batch(
        aggregate_daily_activity(raw_matches), upsert_batch
    ).outputMode("update")
    return start(writer, location, LOAD_ACTIVITY.name, interval)
