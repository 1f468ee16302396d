"""Ranking and window calculations that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from matchledger.operators.skew import MAX_GROUP_ROWS, lookup, split_by_size
from matchledger.session import checkpoint


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only each partition's
    row count and first local id are collected to the driver, to compute the global offsets.
    """
    temp_cols = {
        "_slice": spark_partition_id(),
        "_local": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(temp_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.count("*"), F.min("_local")).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = {
        index: start - min_id
        for (index, _, min_id), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, expr(f"_local + array({offsets_sql})[_slice]")
    ).drop(*temp_cols)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a running total of each non-null measure per group, including the current row.

    Groups larger than ``max_rows`` are summed in blocks, and each block is offset by the totals of
    the preceding blocks.
    """

    def add_totals(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, 0)
        return subset.withColumns(
            {name: F.sum(x).over(frame) for name, x in measures.items()}
        )

    regular, oversized = split_by_size(df, by, max_rows)
    if oversized is None:
        return add_totals(regular, by)

    blocks = assign_blocks(oversized, by, order_by, max_rows)
    block_key = [*by, "block"]
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.groupBy(*block_key).agg(
        *(F.sum(x).alias(name) for name, x in measures.items())
    )
    offsets = offsets.select(
        *block_key, *(F.sum(c).over(preceding_blocks).alias(f"_{c}") for c in measures)
    )
    oversized_totals = lookup(add_totals(blocks, block_key), offsets, block_key).select(
        *df.columns, *((col(c) + zeroifnull(f"_{c}")).alias(c) for c in measures)
    )
    return add_totals(regular, by).unionByName(oversized_totals)


def with_previous_values(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    count: int,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``previous``, an array of non-null values from the group's preceding ``count`` rows.

    Groups larger than ``max_rows`` are processed in overlapping blocks, each prefixed with a copy
    of the previous block's trailing rows.
    """
    if count > max_rows:
        raise ValueError("count must not exceed max_rows")

    def add_previous(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        lookback_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(-count, -1)
        )
        return subset.withColumn("previous", collect_list(value).over(lookback_window))

    regular, oversized = split_by_size(df, by, max_rows)
    if oversized is None:
        return add_previous(regular, by)

    last_target_block = expr(f"(position + {count}) div {max_rows}")
    overlapping = assign_blocks(oversized, by, order_by, max_rows).withColumn(
        "reader", explode(sequence("block", last_target_block))
    )
    deduplicated = add_previous(overlapping, [*by, "reader"]).filter("reader = block")
    return add_previous(regular, by).unionByName(
        deduplicated.select(*df.columns, "previous")
    )


def assign_blocks(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], block_size: int
) -> DataFrame:
    """Add a global ``position`` by group and order, and a ``block`` id per ``block_size`` rows."""
    numbered = with_global_row_number(df, [*by, *order_by], "position")
    return numbered.withColumn("block", expr(f"position div {block_size}"))


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, a 1-based row number within each group of pre-aggregated rows.

    If ``by`` is empty, rows are ranked globally without moving them to a single partition.
    """
    if not by:
        return with_global_row_number(df, order_by, "place")
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
