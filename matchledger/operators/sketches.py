"""Summaries of the largest table, player statistics, that use little memory per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from matchledger.operators.current import filter_per_match_stats

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

BENCHMARK_MEASURES = (
    "minutes_played",
    "shots",
    "passes_attempted",
    "pass_accuracy",
    "dribbles_attempted",
)
BENCHMARK_PERCENTILES = (10, 25, 50, 75, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 2_000

# Inverse of the minimum support: a name is frequent if it appears in at least 1 in N rows.
FREQUENT_ITEM_INVERSE_SUPPORT = 500


def approx_distinct_players(raw_player_stats: DataFrame) -> DataFrame:
    """Estimate distinct names, teams and players per season and overall (null ``season``).

    Per-season sketches are built in a single scan, then merged for the overall estimates.
    """
    team, position = col("team"), col("position")
    key_hashes = {
        "names": xxhash64("player_name"),
        "teams": when(team.isNotNull(), xxhash64(team)),
        "players": xxhash64(
            "player_name", team.isNull(), team, position.isNull(), position
        ),
    }
    season_sketches = raw_player_stats.groupBy("season").agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in key_hashes.items()
        ),
    )
    overall_placeholder = raw_player_stats.sparkSession.range(1, numPartitions=1).toDF(
        "n_rows"
    )
    rollup_sketches = season_sketches.withColumn(
        "season", explode(array("season", lit(None)))
    )

    def estimate_distinct(name: str) -> Column:
        # A merged sketch is estimated from its registers alone, so row order has no effect.
        sketch = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(sketch, sketch)).alias(name)

    return (
        rollup_sketches.unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("season")
        .agg(F.sum("n_rows").alias("n_rows"), *map(estimate_distinct, key_hashes))
    )


def approx_player_quantiles(player_stats: DataFrame) -> DataFrame:
    """Estimate percentiles of per-match measures by position, for rows with minutes played."""
    quantiles = [pct / 100 for pct in BENCHMARK_PERCENTILES]

    def summarise_measure(measure: str) -> Column:
        values = col(measure).cast("double")
        return struct(
            lit(measure).alias("measure"),
            count(values).alias("n"),
            percentile_approx(values, quantiles, _RANK_ACCURACY).alias("at"),
        )

    percentile_map = map_from_arrays(lit(list(BENCHMARK_PERCENTILES)), "at")
    return (
        filter_per_match_stats(player_stats)
        .filter("minutes_played > 0")
        .groupBy("position")
        .agg(array(*map(summarise_measure, BENCHMARK_MEASURES)).alias("summaries"))
        .select("position", inline("summaries"))
        .select(
            "position", "measure", "n", explode(percentile_map).alias("pct", "estimate")
        )
        .select("position", "measure", "pct", "n", "estimate")
    )


def frequent_names(
    raw_player_stats: DataFrame, inverse_support: int = FREQUENT_ITEM_INVERSE_SUPPORT
) -> DataFrame:
    """Return the player and team names that appear in at least ``1 / inverse_support`` of rows.

    Names repeat heavily within a file, so map-side aggregation leaves few counts to shuffle.
    That costs no more than a sketch would, so ``estimated_rows`` is an exact count.
    """
    counts = (
        raw_player_stats.unpivot([], ["player_name", "team"], "column_name", "name")
        .dropna()
        .groupBy("column_name", "name")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", raw_player_stats.select(count("*")).scalar())
    )
    return counts.filter(col("estimated_rows") * inverse_support >= col("total_rows"))
