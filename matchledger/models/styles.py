"""K-means clustering of team seasons by playing style."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    xxhash64,
)

from matchledger.functions.numbers import mean
from matchledger.models.scaling import standardise
from matchledger.operators.current import filter_per_match_stats
from matchledger.schemas import TEAM_SEASON
from matchledger.sources.tables import materialize

CENTRES_TABLE_NAME = "style_centres"
MEASURES = ("possession", "shots", "deep_completions", "fouls", "offsides")
MIN_MATCHES = 5

_RESTARTS = 32

# Convergence tolerance: the minimum relative reduction in the sum of squared distances.
_MIN_GAIN = 1e-3


def team_style_clusters(
    team_stats: DataFrame, model_location: str, n_clusters: int = 4
) -> DataFrame:
    """Assign each team season a ``style`` cluster and its ``distance`` from the cluster centre.

    Centres are saved in the original feature units. K-means can converge to a poor local minimum,
    so multiple restarts run together over all rows, sharing one aggregation per iteration, and the
    lowest-cost run is kept.
    """
    seasons = (
        filter_per_match_stats(team_stats)
        .dropna(subset=list(MEASURES))
        .groupBy(*TEAM_SEASON)
        .agg(count("*").alias("matches"), *(mean(m).alias(m) for m in MEASURES))
        .filter(col("matches") >= MIN_MATCHES)
    )
    scaled = standardise(seasons, MEASURES)
    assignment_centres = centres = np.zeros((1, len(MEASURES)))
    if scaled.count:
        assignment_centres, centres = _fit_best_kmeans(
            scaled.rows, _init_centres(scaled.rows, n_clusters)
        )
    possession_rank = lit(np.argsort(np.argsort(centres[:, 0])).tolist())
    sq_distance = get(_squared_distances(len(centres)), "nearest")
    labelled = (
        _assign_clusters(scaled.rows, {0: assignment_centres})
        .withColumn("centres", lit(centres.tolist()))
        .withColumns(
            {"style": get(possession_rank, "nearest"), "distance": sqrt(sq_distance)}
        )
    )

    unscaled_means = (
        (avg(m) * scaled.deviations[m] + scaled.means[m]).alias(m) for m in MEASURES
    )
    summary = labelled.groupBy("style").agg(
        count("*").alias("team_seasons"), *unscaled_means
    )
    materialize(summary, model_location, CENTRES_TABLE_NAME)
    return labelled.select(*TEAM_SEASON, "matches", "style", "distance")


def _init_centres(df: DataFrame, n_clusters: int) -> dict[int, np.ndarray]:
    """Pick ``n_clusters`` k-means++ centres per run, or fewer if there are too few distinct points.

    Uses weighted random sampling: each row draws an exponential variate whose rate is its squared
    distance to the nearest existing centre. The row with the smallest draw becomes the next centre,
    so the selection probability is proportional to that squared distance.
    """
    centres = {run: np.empty((0, len(MEASURES))) for run in range(_RESTARTS)}
    for step in range(n_clusters):
        uniform = (
            pmod(xxhash64(*TEAM_SEASON, "run", lit(step)), lit(2**53)) + 1
        ) / 2**53
        candidates = (
            _assign_clusters(df, centres).fillna({"cost": 1.0}).filter("cost > 0")
        )
        by_run = candidates.withColumn("wait", -log(uniform) / col("cost")).groupBy(
            "run"
        )
        for run, *new_centre in by_run.agg(
            *(min_by(m, "wait") for m in MEASURES)
        ).collect():
            centres[run] = np.vstack([centres[run], new_centre])
    return centres


def _fit_best_kmeans(
    df: DataFrame, active_runs: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate Lloyd's algorithm until every run converges.

    Returns the centres used for the lowest-cost run's final assignment, and its cluster means.
    """
    converged = []
    while active_runs:
        means = {run: centres.copy() for run, centres in active_runs.items()}
        costs, gains = np.zeros((2, _RESTARTS))
        clusters = _assign_clusters(df, active_runs).groupBy("run", "nearest")
        cluster_stats = clusters.agg(count("*"), F.sum("cost"), *map(avg, MEASURES))
        for run, cluster, size, cost, *centre in cluster_stats.collect():
            means[run][cluster] = centre
            costs[run] += cost
            gains[run] += (
                size * ((means[run][cluster] - active_runs[run][cluster]) ** 2).sum()
            )
        for run, centres in active_runs.items():
            if gains[run] <= _MIN_GAIN * costs[run] or np.allclose(means[run], centres):
                converged.append(
                    (round(costs[run] - gains[run], 9), run, centres, means.pop(run))
                )
        active_runs = means
    return min(converged)[2:]


def _assign_clusters(df: DataFrame, centres: Mapping[int, np.ndarray]) -> DataFrame:
    """Replicate each row per ``run`` with its ``nearest`` centre and squared distance (``cost``)."""
    runs_json = json.dumps(
        [{"run": run, "centres": coords.tolist()} for run, coords in centres.items()]
    )
    runs = from_json(
        lit(runs_json), "array<struct<run: int, centres: array<array<double>>>>"
    )
    sq_distances = _squared_distances(min(map(len, centres.values())))
    return (
        df.select("*", inline(runs))
        .withColumn("squares", sq_distances)
        .withColumn("cost", array_min("squares"))
        .withColumn("nearest", expr("int(array_position(squares, cost)) - 1"))
    )


def _squared_distances(n_centres: int) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({m} - centres[{centre}][{i}], 2)" for i, m in enumerate(MEASURES)
        )
        for centre in range(n_centres)
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")
