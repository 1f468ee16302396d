"""Nearest-neighbour search for similar player seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchledger.functions.football import MATCH_MINUTES
from matchledger.models.scaling import standardise
from matchledger.operators.neighbours import POINTS_PER_CELL, find_nearest_neighbours
from matchledger.schemas import PLAYER_SEASON

MEASURES = ("goals", "assists", "shots", "passes_attempted", "dribbles_attempted")
MIN_MINUTES = 450


def player_profiles(player_stats: DataFrame) -> DataFrame:
    """Compute per-90-minute rates for player seasons with at least ``MIN_MINUTES`` of complete stats.

    A profile's ``id`` is the lowest ``raw_id`` among its rows.
    """
    total_minutes = F.sum("minutes_played")
    return (
        player_stats.filter("minutes_played > 0")
        .dropna(subset=["team", "position", *MEASURES])
        .groupBy(*PLAYER_SEASON)
        .agg(
            F.min("raw_id").alias("id"),
            total_minutes.alias("minutes"),
            *(
                (F.sum(m).cast("double") * MATCH_MINUTES / total_minutes).alias(m)
                for m in MEASURES
            ),
        )
        .filter(col("minutes") >= MIN_MINUTES)
    )


def similar_players(
    player_stats: DataFrame, count: int = 5, cell_size: int = POINTS_PER_CELL
) -> DataFrame:
    """Find each profile's nearest neighbours in the same position, using standardised per-90 rates."""
    profiles = standardise(player_profiles(player_stats), MEASURES).rows
    points = profiles.withColumn("group", col("position"))
    neighbours = find_nearest_neighbours(points, MEASURES, count, cell_size)
    return neighbours.join(profiles, "id").select(
        col("id").alias("profile_id"),
        "place",
        "player_name",
        "team",
        "neighbour_id",
        "distance",
    )
