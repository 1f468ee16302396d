"""Join streaming match results to the team statistics loaded for the same match.

Either side may arrive years late, so no watermark could bound a stream-stream join's state. Both
streams are buffered in one sharded table instead, and each batch is joined to the affected shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from matchledger.operators.changes import filter_to_batch_seasons
from matchledger.operators.skew import lookup
from matchledger.schemas import (
    LEAGUE_SEASON,
    LEAGUE_SEASON_COLUMNS,
    TEAM_STATS_KEY,
    TableSpec,
)
from matchledger.sources.shards import ShardedTable, count_rows_by_shard
from matchledger.sources.tables import Table
from matchledger.streaming.arrivals import for_each_batch, start

MATCH_STATS_PAIRS = TableSpec(
    "match_stats_pairs",
    {
        "match_raw_id": "bigint",
        "stats_raw_id": "bigint",
        "team": "string",
        "is_home": "boolean",
        "goals": "int",
        "possession": "decimal(5,2)",
        "shots": "int",
        **LEAGUE_SEASON_COLUMNS,
    },
    by_season=True,
)

MAX_HOURS_APART = 168
_MAX_MICROSECONDS_APART = MAX_HOURS_APART * 3_600_000_000
_MATCH_JOIN_KEY = (*LEAGUE_SEASON, "match_url")


def join_results_with_stats(
    raw_matches: DataFrame, raw_advanced_stats: DataFrame
) -> DataFrame:
    """Join each match row to its teams' statistics rows that were loaded within a week of it.

    Matches are first exploded to one row per team to allow an equi-join. The join key includes a
    two-week load-time bucket, and each statistics row is replicated to both buckets it can match.
    This spreads a frequently reloaded match across keys, and only nearby loads are compared.
    """
    # Use the offset from the epoch so that daylight saving changes cannot shift the timestamp.
    loaded_at = expr(
        "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', scraped_at))"
    )

    def fortnight_bucket(offset_weeks: int) -> Column:
        epoch_micros = unix_micros(loaded_at) + offset_weeks * _MAX_MICROSECONDS_APART
        return epoch_micros - pmod(epoch_micros, lit(2 * _MAX_MICROSECONDS_APART))

    is_home = col("team").eqNullSafe(col("home_team"))
    match_sides = raw_matches.withColumn(
        "team", explode(array_distinct(array("home_team", "away_team")))
    ).select(
        *TEAM_STATS_KEY,
        col("id").alias("match_raw_id"),
        is_home.alias("is_home"),
        when(is_home, col("home_goals")).otherwise(col("away_goals")).alias("goals"),
        loaded_at.alias("match_loaded"),
        fortnight_bucket(0).alias("fortnight"),
    )
    stats = raw_advanced_stats.select(
        *TEAM_STATS_KEY,
        col("id").alias("stats_raw_id"),
        "possession",
        "shots",
        loaded_at.alias("stats_loaded"),
        explode(array(fortnight_bucket(-1), fortnight_bucket(1))).alias("fortnight"),
    )
    gap_micros = F.abs(unix_micros("stats_loaded") - unix_micros("match_loaded"))
    pairs = match_sides.join(stats, [*TEAM_STATS_KEY, "fortnight"])
    return pairs.filter(gap_micros <= _MAX_MICROSECONDS_APART).select(
        *MATCH_STATS_PAIRS.columns
    )


def start_pairing(
    raw_matches: DataFrame,
    raw_advanced_stats: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each pair exactly once to the table ``match_stats_pairs`` in ``location``."""
    common_columns = ("id", *_MATCH_JOIN_KEY, "scraped_at")
    results = raw_matches.select(
        *common_columns, "home_team", "away_team", "home_goals", "away_goals"
    )
    stats = raw_advanced_stats.select(*common_columns, "team", "possession", "shots")
    stream = results.unionByName(stats, allowMissingColumns=True).dropna(
        subset="match_url"
    )
    buffer_spec = TableSpec("match_stats_waiting", dict(stream.dtypes), sharded=True)

    def process_batch(batch: DataFrame) -> None:
        buffer_table = ShardedTable(batch.sparkSession, location, buffer_spec)
        pairs_table = Table(batch.sparkSession, location, MATCH_STATS_PAIRS)
        if shard_counts := count_rows_by_shard(batch):
            buffer_table.replace_shards(
                batch.union(buffer_table.read(shard_counts)).distinct()
            )
            match_keys = batch.select(*_MATCH_JOIN_KEY).distinct()
            buffered = lookup(
                buffer_table.read(shard_counts),
                match_keys,
                _MATCH_JOIN_KEY,
                "left_semi",
            )
            pairs = join_results_with_stats(
                buffered.filter("team IS NULL"), buffered.dropna(subset="team")
            )
            existing = filter_to_batch_seasons(
                pairs_table.read(seasons_of=batch), batch
            )
            pairs_table.append(
                lookup(pairs, existing, ["match_raw_id", "stats_raw_id"], "left_anti")
            )

    return start(
        for_each_batch(stream, process_batch),
        location,
        MATCH_STATS_PAIRS.name,
        interval,
    )


def read_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Read the pairs written by ``start_pairing``."""
    return Table(spark, location, MATCH_STATS_PAIRS).read().drop(*LEAGUE_SEASON)
