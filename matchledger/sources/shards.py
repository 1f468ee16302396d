"""Parquet tables that streaming jobs update by overwriting individual shards.

A shard holds one season of a few dozen competitions with adjacent ids, so a growing archive gets
more shards rather than larger ones. A load writes only the changed shards plus a manifest of all
shard locations, and is committed by a marker file. Reads require no join, and compaction is never
needed.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, crc32, expr, lit, when

from matchledger.schemas import LEAGUE_SEASON, TableSpec
from matchledger.sources.folders import Folder
from matchledger.sources.tables import LOAD_FOLDER, Table

COMPETITIONS_PER_SHARD = 64

# Shard ids are computed modulo these values, which bounds the manifest size for any input.
_COMPETITION_RANGES = 4096
_SEASON_SLOTS = 61

# A shard is shuffled as one part, or split by competition above this row count. Hash collisions
# put several parts in some tasks, so tasks are sized for half a part and sort at most tens of MB.
MAX_PART_ROWS = 100_000
SHARD_PART = ("shard", "part")

_LOAD_MARKER = re.compile(r"_load-(\d+)\.shards")


class ShardedTable:
    """A table sharded by competition and season, stored under the layer directory ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{root}/{spec.name}")

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. If ``shards`` is given, only those are listed and scanned."""
        manifest = self._places()
        selected_shards = manifest if shards is None else manifest.keys() & shards
        paths = (
            f"{self._folder.path}/{manifest[shard]}/{shard}"
            for shard in selected_shards
        )
        return self.spark.read.schema(self.spec.ddl).parquet(*paths)

    def replace_shards(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite each shard that has rows in ``df``.

        Set ``gathered`` to skip the shuffle if ``gather_shards`` already repartitioned ``df``.
        """
        load_id = max(self._folder.numbers(LOAD_FOLDER), default=0) + 1
        load_dir = Folder(self.spark, f"{self._folder.path}/load={load_id}")
        if gathered:
            sharded_df = df.select(*self.spec.columns, "shard")
        else:
            sharded_df = self.spec.project(df).withColumn("shard", _shard_id())
            sharded_df = sharded_df.hint("rebalance", "shard")
        sharded_df.write.parquet(load_dir.path, partitionBy="shard")
        written = {
            name: f"load={load_id}"
            for name in load_dir.names()
            if name.startswith("shard=")
        }
        load_dir.write_text("_shards.json", json.dumps(self._places() | written))
        self._folder.mark(f"_load-{load_id}.shards")

    def unused_folders(self) -> list[str]:
        """List load directories with no current shard, for a retention job to remove."""
        live_loads = set(self._places().values())
        version = self._version()
        older_loads = (
            f"load={n}" for n in self._folder.numbers(LOAD_FOLDER) if n < version
        )
        return [
            f"{self._folder.path}/{load}"
            for load in older_loads
            if load not in live_loads
        ]

    def _version(self) -> int:
        return max(self._folder.numbers(_LOAD_MARKER), default=0)

    def _places(self) -> dict[str, str]:
        """Read the manifest that maps each shard to its load directory."""
        version = self._version()
        return (
            json.loads(self._folder.read_text(f"load={version}/_shards.json"))
            if version
            else {}
        )


def count_rows_by_shard(df: DataFrame) -> Counter[str]:
    """Return the row count for each shard present in ``df``."""
    counts = df.groupBy(_shard_id()).count().collect()
    return Counter({f"shard={shard}": count for shard, count in counts})


def in_shards(shards: Collection[str]) -> Column:
    """Build a non-null predicate for rows in ``shards``, named as in ``count_rows_by_shard``."""
    shard_id = coalesce(_shard_id().cast("string"), lit("None"))
    return concat(lit("shard="), shard_id).isin(*shards)


def find_hot_shards(df: DataFrame, shard_sizes: Mapping[str, int]) -> set[str]:
    """Find shards with a league season over ``MAX_PART_ROWS``. Skips counting if all are small."""
    if max(shard_sizes.values()) <= MAX_PART_ROWS:
        return set()
    season_counts_df = df.groupBy(*LEAGUE_SEASON).count()
    return set(
        count_rows_by_shard(season_counts_df.filter(col("count") > MAX_PART_ROWS))
    )


def gather_shards(df: DataFrame, shard_sizes: Mapping[str, int]) -> DataFrame:
    """Add the ``SHARD_PART`` columns and repartition by them, given the row count per shard."""
    large_shards = [
        shard for shard, size in shard_sizes.items() if size > MAX_PART_ROWS
    ]
    part_key = when(in_shards(large_shards), col("competition_id")).otherwise(
        col("shard")
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores, math.ceil(2 * sum(shard_sizes.values()) / MAX_PART_ROWS)
    )
    sharded_df = df.withColumn("shard", _shard_id()).withColumn("part", part_key)
    return sharded_df.repartition(num_partitions, *SHARD_PART)


def open_table(spark: SparkSession, root: str, spec: TableSpec) -> Table | ShardedTable:
    """Return a ``ShardedTable`` or ``Table``, depending on the storage layout of ``spec``."""
    return (ShardedTable if spec.sharded else Table)(spark, root, spec)


def _shard_id() -> Column:
    bucket = expr(
        f"pmod(competition_id DIV {COMPETITIONS_PER_SHARD}, {_COMPETITION_RANGES})"
    )
    return bucket * _SEASON_SLOTS + crc32("season") % _SEASON_SLOTS
