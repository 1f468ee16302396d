"""Confidence intervals for each competition's home win percentage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from matchledger.functions.football import HOME_WIN
from matchledger.functions.numbers import share


def home_advantage_intervals(
    matches: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Compute each competition's home win percentage with a percentile bootstrap interval.

    The number of home wins in n matches sampled with replacement is binomial, so the interval is
    computed exactly and deterministically from that distribution, without resampling. Counts more
    than about eight standard deviations from the mean have negligible probability and are skipped.
    """
    group_keys = ("competition_id", "matches", "wins")
    n = col("matches")
    wins = col("wins")
    sampled_wins = col("drawn")
    stddev = sqrt(wins * (1 - wins / n))
    half_width = when((wins > 0) & (wins < n), ceil(8 * stddev) + 8).otherwise(0)
    min_wins = greatest(wins - half_width, lit(0))
    max_wins = least(wins + half_width, n)
    counts = (
        matches.groupBy("competition_id")
        .agg(
            count("*").alias("matches"),
            count_if(col("result") == HOME_WIN).alias("wins"),
        )
        .withColumn("drawn", explode(sequence(min_wins, max_wins)))
    )

    competition_window = Window.partitionBy("competition_id")
    cumulative_window = competition_window.orderBy("drawn")
    ratio_to_previous = (n - sampled_wins + 1) / sampled_wins * wins / (n - wins)
    log_ratio = when(sampled_wins > min_wins, log(ratio_to_previous)).otherwise(0)
    distribution = counts.withColumn(
        "weight", exp(F.sum(log_ratio).over(cumulative_window))
    ).withColumn(
        "cumulative",
        F.sum("weight").over(cumulative_window)
        / F.sum("weight").over(competition_window),
    )

    def quantile(probability: float) -> Column:
        return share(F.min(when(col("cumulative") >= probability, sampled_wins)), n)

    intervals = distribution.groupBy(*group_keys).agg(
        share(wins, n).alias("home_win_pct"),
        quantile((1 - confidence_level) / 2).alias("pct_low"),
        quantile((1 + confidence_level) / 2).alias("pct_high"),
    )
    return intervals.drop("wins")
