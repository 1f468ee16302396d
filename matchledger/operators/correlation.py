"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    desc_nulls_last,
    get,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from matchledger.operators.ordering import with_rank
from matchledger.schemas import LEAGUE_SEASON

# Team profile columns used in the season correlation analysis.
SEASON_METRICS = (
    "points",
    "win_rate",
    "goals_scored",
    "goals_conceded",
    "goal_diff",
    "avg_possession",
    "shots",
    "shots_on_target",
    "shot_accuracy",
    "fouls",
    "offsides",
)

STRONG_CORRELATION = 0.5


def compute_pairwise_correlations(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    places: int = 6,
) -> DataFrame:
    """Compute ``r`` and sample size ``n`` per group and column pair (``metric_a``, ``metric_b``).

    ``r`` is null for fewer than two rows or a constant column, where ``corr`` would fail. Without
    ``by``, every pair is returned even if the input is empty.
    """
    metrics = sorted({metric for pair in pairs for metric in pair})
    values = df.select(
        *by, array(*(col(m).cast("double") for m in metrics)).alias("values")
    )
    if by:
        # Co-locate each group's rows so its pairs are partially aggregated before the shuffle.
        values = values.hint("rebalance", *by)
    else:
        values = values.union(
            df.sparkSession.range(1, numPartitions=1).select(lit(None))
        )

    index_pairs = ", ".join(
        f"({metrics.index(a)} AS a, {metrics.index(b)} AS b)" for a, b in pairs
    )
    observations = values.selectExpr("*", f"inline(array({index_pairs}))").selectExpr(
        *by,
        "a",
        "b",
        "if(values[b] IS NULL, NULL, values[a]) AS x",
        "if(values[a] IS NULL, NULL, values[b]) AS y",
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = when(
        has_variance, try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    )
    metric_names = lit(metrics)
    return (
        observations.groupBy(*by, "a", "b")
        .agg(F.round(r, places).alias("r"), count("x").alias("n"))
        .withColumns(
            {"metric_a": get(metric_names, "a"), "metric_b": get(metric_names, "b")}
        )
        .select(*by, "metric_a", "metric_b", "r", "n")
    )


def correlation_matrix(
    profile: DataFrame,
    metrics: Sequence[str] = SEASON_METRICS,
    by: Sequence[str] = LEAGUE_SEASON,
) -> DataFrame:
    """Build the correlation matrix in long format by computing one triangle and mirroring it."""
    triangle = compute_pairwise_correlations(
        profile, list(combinations_with_replacement(metrics, 2)), by
    )
    mirrored = struct(
        col("metric_b").alias("metric_a"), col("metric_a").alias("metric_b")
    )
    symmetric_pairs = array_distinct(array(struct("metric_a", "metric_b"), mirrored))
    return triangle.select(*by, inline(symmetric_pairs), "r", "n")


def rank_correlations(
    profile: DataFrame,
    target: str = "points",
    metrics: Sequence[str] = SEASON_METRICS,
    by: Sequence[str] = LEAGUE_SEASON,
) -> DataFrame:
    """Rank the other metrics by signed correlation with ``target`` and flag strong correlations."""
    pairs = [(metric, target) for metric in metrics if metric != target]
    correlations = compute_pairwise_correlations(profile, pairs, by).select(
        *by, col("metric_a").alias("metric"), "r"
    )
    ranked = with_rank(correlations, by, [desc_nulls_last("r"), "metric"])
    return ranked.withColumn("is_strong", F.abs(zeroifnull("r")) >= STRONG_CORRELATION)
