"""Z-score feature standardisation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from matchledger.session import checkpoint_with_metrics


@dataclass(frozen=True)
class Standardised:
    """Rows with features scaled to zero mean and unit variance, plus the scaling statistics."""

    rows: DataFrame
    count: int
    means: dict[str, float]
    deviations: dict[str, float]


def standardise(df: DataFrame, features: Sequence[str]) -> Standardised:
    """Replace non-null ``features`` with their z-scores; a constant feature becomes 0.

    The input is checkpointed because every model reads it several times.
    """
    moments = {
        name: array(
            avg(col(name).cast("double")),
            when(F.min(name) < F.max(name), stddev_pop(name)),
        )
        for name in features
    }
    checkpointed, metrics = checkpoint_with_metrics(
        df, row_count=F.count("*"), **moments
    )
    means = {name: metrics[name][0] or 0.0 for name in features}
    stddevs = {name: metrics[name][1] or 0.0 for name in features}
    z_scores = {
        name: (col(name).cast("double") - means[name]) / stddev if stddev else lit(0.0)
        for name, stddev in stddevs.items()
    }
    return Standardised(
        checkpointed.withColumns(z_scores), metrics["row_count"], means, stddevs
    )
