"""Join, grouping and partitioning helpers for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64, zeroifnull

from matchledger.session import checkpoint_with_metrics

# Maximum rows of one group that a single task should sort or buffer.
MAX_GROUP_ROWS = 1_000_000

# Target partition size: this many wide rows can be sorted and aggregated in a few hundred MB.
ROWS_PER_RANGE = 250_000

# Hash buckets for estimating group sizes. Cheap at any cardinality, and still detects hot keys.
_COUNTERS = 2**14

# Rows Spark samples per range partition. Hashing this many groups per partition is as balanced.
_SAMPLES_PER_RANGE = 300


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``table`` using null-safe equality.

    Dimensions grow with the data, so there is no join hint: Spark broadcasts ``table`` only while
    it is under the broadcast threshold. Above that, AQE splits a hot key across tasks, provided
    that no adjacent aggregate shares the join's partitioning. Null-safe keys are hashed
    differently from plain ones, which guarantees that none does.
    """
    aliases = {column: f"_lookup_{column}" for column in on}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def repartition_by_hash(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions before an expensive per-row step.

    AQE sizes partitions by input size and would otherwise coalesce a small input into one task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def split_by_size(
    df: DataFrame, by: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and oversized groups.

    This triggers one count job, so checkpoint ``df`` first if it is expensive to compute. The
    second result is None if no group is oversized.
    """
    sizes = df.groupBy(*by).count()
    oversized_keys, metrics = checkpoint_with_metrics(
        sizes.filter(col("count") > max_rows).drop("count"), groups=F.count("*")
    )
    if not metrics["groups"]:
        return df, None
    return lookup(df, oversized_keys, by, "left_anti"), lookup(
        df, oversized_keys, by, "left_semi"
    )


class GroupSizes(NamedTuple):
    """Total row count, largest group size and row-weighted mean group size."""

    total: int
    largest: int
    typical: float

    @staticmethod
    def aggregates() -> list[Column]:
        """Return aggregate expressions for the three fields, over a per-group ``count`` column."""
        weighted_mean = F.sum(F.pow("count", 2)) / F.sum("count")
        sizes = {
            "total": F.sum("count"),
            "largest": F.max("count"),
            "typical": weighted_mean,
        }
        return [zeroifnull(size).alias(name) for name, size in sizes.items()]

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str]) -> GroupSizes:
        """Estimate group sizes with one count job over hash buckets of the ``by`` columns."""
        bucket_counts = df.groupBy(pmod(xxhash64(*by), lit(_COUNTERS))).count()
        total, largest, weighted_mean = bucket_counts.agg(*cls.aggregates()).first()
        collision_bias = total // _COUNTERS
        return cls(total, largest - collision_bias, weighted_mean - collision_bias)


@dataclass(frozen=True)
class RangePartitioning:
    """A partitioning into ``count`` contiguous ranges of ``by`` that never splits a group.

    After this shuffle, aggregations whose keys include ``by`` need no further shuffle. The
    partition count scales with the row count, which bounds memory per task. ``count`` is None if a
    group is too large for one task; repartitioning is then skipped and aggregations rely on
    map-side combining. If ``hashed`` is set, groups are hash-partitioned and are not contiguous.
    """

    by: Sequence[str]
    count: int | None
    hashed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        sizes: GroupSizes | None = None,
        consecutive: bool = True,
    ) -> RangePartitioning:
        """Choose a partitioning for ``df``, running a count job unless ``sizes`` is provided.

        Range partitioning costs an extra scan to sample the boundaries. If ``consecutive`` is false
        and the groups are small, hash partitioning is used instead to avoid that scan.
        """
        sizes = sizes or GroupSizes.of(df, by)
        if sizes.largest > MAX_GROUP_ROWS:
            return cls(by, None)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        hashed = (
            not consecutive and sizes.typical * _SAMPLES_PER_RANGE <= ROWS_PER_RANGE
        )
        return cls(
            by, max(parallelism, math.ceil(sizes.total / ROWS_PER_RANGE)), hashed
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by range or hash, or return it unchanged if ``count`` is None."""
        if self.hashed:
            return df.repartition(self.count, *self.by)
        return df.repartitionByRange(self.count, *self.by) if self.count else df

    def gather_with(
        self, df: DataFrame, table: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Repartition ``df`` and left-join the minimum row of ``table`` for each ``on`` key.

        ``on`` must include ``by``, and key matching is null-safe. ``table`` is unioned with ``df``
        so that they share one shuffle, whereas a regular join would reshuffle the rows. Falls back
        to a regular join if ``count`` is None.
        """
        entries = table.select(*on, struct(*table.drop(*on).columns).alias("_entry"))
        min_entry = F.min("_entry")
        if self.count:
            unioned = self.gather(df.unionByName(entries, allowMissingColumns=True))
            matched_entry = min_entry.over(Window.partitionBy(*on))
            joined = unioned.withColumn("_found", matched_entry).filter(
                "_entry IS NULL"
            )
        else:
            joined = lookup(
                df, entries.groupBy(*on).agg(min_entry.alias("_found")), on, "left"
            )
        return joined.select(*df.columns, "_found.*")
