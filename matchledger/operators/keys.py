"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id


def with_surrogate_key(
    df: DataFrame, output_col: str, natural_key: Sequence[str], offset: int = 0
) -> DataFrame:
    """Add increasing ids above ``offset``, with gaps. Rows must be unique on ``natural_key``.

    Each task numbers its own partition of the sorted rows, so ids increase with the key and are
    stable across task retries. Unlike hashes, they cannot collide at any scale.
    """
    surrogate_key = monotonically_increasing_id() + (offset + 1)
    return df.orderBy(*natural_key).withColumn(output_col, surrogate_key)
