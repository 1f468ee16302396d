"""Incrementally update league tables and player totals, handling duplicates and corrections.

A correction must retract the values that it replaces, however old they are, so no watermark could
bound a state store. Instead the latest version of every row is kept in a sharded table, and a batch
rewrites only the affected shards of the versions and totals tables. As in the raw tables, the
highest id takes precedence, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchledger import schemas
from matchledger.operators.current import (
    get_latest_rows,
    filter_played_matches,
    with_match_result,
)
from matchledger.operators.players import player_season_totals
from matchledger.operators.sides import explode_match_sides, aggregate_team_records
from matchledger.schemas import TableSpec
from matchledger.sources.shards import (
    SHARD_PART,
    ShardedTable,
    gather_shards,
    find_hot_shards,
    in_shards,
    count_rows_by_shard,
)
from matchledger.streaming.arrivals import for_each_batch, start


def start_standings(
    raw_matches: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the ``LIVE_STANDINGS`` table in ``location``."""

    def aggregate_standings(matches: DataFrame) -> DataFrame:
        return aggregate_team_records(explode_match_sides(with_match_result(matches)))

    key = schemas.MATCH_KEY
    metrics = ("home_goals", "away_goals", "home_xg", "away_xg")
    results = filter_played_matches(raw_matches).select("id", *key, *metrics)
    return _start_incremental_aggregation(
        results, key, aggregate_standings, schemas.LIVE_STANDINGS, location, interval
    )


def start_player_totals(
    raw_player_stats: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the ``LIVE_PLAYER_TOTALS`` table in ``location``."""
    key = schemas.PLAYER_STATS_KEY
    metrics = ("minutes_played", "goals", "assists", "pass_accuracy")
    stats = raw_player_stats.dropna(subset="team").select("id", *key, *metrics)
    return _start_incremental_aggregation(
        stats, key, player_season_totals, schemas.LIVE_PLAYER_TOTALS, location, interval
    )


def _start_incremental_aggregation(
    stream: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    totals_spec: TableSpec,
    location: str,
    interval: str | None,
) -> StreamingQuery:
    versions_spec = TableSpec(
        f"{totals_spec.name}_versions", dict(stream.dtypes), sharded=True
    )

    def process_batch(batch: DataFrame) -> None:
        # Avoid hash aggregation on sorted input. Affects the stream's session, not the caller's.
        batch.sparkSession.conf.set(
            "spark.sql.execution.replaceHashWithSortAgg", "true"
        )
        versions_table = ShardedTable(batch.sparkSession, location, versions_spec)
        if shard_counts := count_rows_by_shard(batch):
            existing = versions_table.read(shard_counts)
            _write_latest_versions(
                versions_table,
                batch.union(existing),
                key,
                shard_counts + count_rows_by_shard(existing),
            )
            totals = aggregate(versions_table.read(shard_counts))
            ShardedTable(batch.sparkSession, location, totals_spec).replace_shards(
                totals
            )

    return start(
        for_each_batch(stream, process_batch), location, totals_spec.name, interval
    )


def _write_latest_versions(
    versions_table: ShardedTable,
    df: DataFrame,
    key: Sequence[str],
    shard_counts: Mapping[str, int],
) -> None:
    """Overwrite shards with the latest row per key, given the per-shard row counts of ``df``.

    One shuffle both partitions rows by output file and co-locates the versions of each key. Only
    hot shards need two, so that they are deduplicated first and then spread across many tasks.
    """
    if hot_shards := find_hot_shards(df, shard_counts):
        latest = get_latest_rows(df.filter(in_shards(hot_shards)), key)
        versions_table.replace_shards(latest.withColumnRenamed("raw_id", "id"))
    if other_shards := {
        shard: n_rows
        for shard, n_rows in shard_counts.items()
        if shard not in hot_shards
    }:
        partitioned = gather_shards(df.filter(~in_shards(hot_shards)), other_shards)
        dedup_key = (*SHARD_PART, *key)
        latest = get_latest_rows(
            partitioned.sortWithinPartitions(*dedup_key), dedup_key
        )
        versions_table.replace_shards(
            latest.withColumnRenamed("raw_id", "id"), gathered=True
        )
