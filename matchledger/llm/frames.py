"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, struct, xxhash64

from matchledger.session import checkpoint_as_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEVELS_PER_DOUBLING = 16
_ROWS_PER_TASK = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct_col)
    columns = {
        field: col(temp_col)[field]
        for field in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(columns).drop(temp_col)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``df`` to the two-column (key, value) table ``lookup_df`` on ``join_key``.

    Returns the joined DataFrame and the name of its value column, which is null for unmatched rows.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "value")
    joined = df.join(
        lookup_df.toDF(key_col, value_col), join_key == col(key_col), "left"
    )
    return joined.drop(key_col), value_col


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and immediately clean up its shuffle files.

    Spark would otherwise keep those files until a later garbage collection, in addition to the
    next step's shuffle files.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return checkpoint_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def partition_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to a partition count sized for about ``n_rows`` narrow rows, at least one per core.

    The session's partition count is tuned for texts, which are far larger than their fingerprints.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(n_cores, n_rows // _ROWS_PER_TASK, 2))


def build_cutoff_filter(
    df: DataFrame, order_by: Column, size: Column, max_rows: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Build a predicate selecting the lowest ``order_by`` values within the row and byte limits.

    ``order_by`` must be positive. The cutoff comes from a log-scale histogram, so rows are never
    sorted and each task reads only its own partition. Neither limit is ever exceeded. Tied rows are
    either all included or all excluded.
    """

    def to_bucket(value: Column) -> Column:
        return floor(log2(value) * _LEVELS_PER_DOUBLING)

    histogram = df.groupBy(to_bucket(order_by)).agg(count("*"), F.sum(size))
    for bucket, n_rows, n_bytes in sorted(histogram.collect()):
        max_rows = max_rows - n_rows
        max_bytes = max_bytes - n_bytes
        if max_rows < 0 or max_bytes < 0:
            return lambda value: to_bucket(value) < bucket
    return lambda value: lit(True)
