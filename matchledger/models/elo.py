"""Elo ratings within each competition, carried across seasons."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, when

from matchledger.functions.football import DRAW, HOME_WIN
from matchledger.operators.ordering import assign_blocks
from matchledger.operators.skew import MAX_GROUP_ROWS, lookup, split_by_size
from matchledger.operators.teams import MATCH_ORDER
from matchledger.session import checkpoint, checkpoint_as_table, new_scratch_dir

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 60
K_FACTOR = 20
RATING_SCALE = 400

_RATINGS_SCHEMA = "competition_id bigint, team string, matches bigint, rating double, peak_rating double"
_COLUMNS = [column.split()[0] for column in _RATINGS_SCHEMA.split(",")]
_ROWS_PER_BATCH = 10_000


def elo_ratings(matches: DataFrame, max_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Compute each team's match count, final rating and peak rating per competition.

    Elo updates depend on earlier ratings, so competitions run in parallel while their matches are
    processed sequentially. A competition with more than ``max_rows`` matches is processed in blocks,
    with ratings checkpointed in between, so no task holds or recomputes more than ``max_rows`` rows.
    """
    result = col("result")
    score = (
        when(result == HOME_WIN, 1.0)
        .when(result == DRAW, 0.5)
        .otherwise(0.0)
        .alias("score")
    )
    scored_matches = matches.select(
        "competition_id", *MATCH_ORDER, "home_team", "away_team", score
    )
    regular, oversized = split_by_size(
        checkpoint(scored_matches), ["competition_id"], max_rows
    )
    initial_rating = lit(INITIAL_RATING)
    ratings = _compute_ratings(
        regular.withColumns(
            {"home_start": initial_rating, "away_start": initial_rating}
        )
    )
    return (
        ratings
        if oversized is None
        else ratings.union(_compute_ratings_in_blocks(oversized, max_rows))
    )


def _compute_ratings_in_blocks(matches: DataFrame, block_size: int) -> DataFrame:
    spark = matches.sparkSession
    blocks = assign_blocks(matches, ["competition_id"], MATCH_ORDER, block_size)
    first_blocks = blocks.groupBy("competition_id").agg(
        F.min("block").alias("first_block")
    )
    matches_by_step = lookup(blocks, first_blocks, ["competition_id"])
    matches_by_step = matches_by_step.withColumn("step", expr("block - first_block"))
    scratch_dir = new_scratch_dir(spark, "elo")
    matches_by_step.write.parquet(scratch_dir, partitionBy="step")
    matches_by_step = spark.read.parquet(scratch_dir)

    ratings = spark.createDataFrame([], _RATINGS_SCHEMA)
    for step in range(matches_by_step.agg(F.max("step")).first()[0] + 1):
        block = matches_by_step.filter(col("step") == step)
        for side in ("home", "away"):
            join_keys = ("competition_id", f"{side}_team")
            start_ratings = ratings.select("competition_id", "team", "rating").toDF(
                *join_keys, f"{side}_start"
            )
            block = lookup(block, start_ratings, join_keys, "left").fillna(
                {f"{side}_start": INITIAL_RATING}
            )
        versions = ratings.withColumn("age", lit(1)).union(
            _compute_ratings(block).withColumn("age", lit(0))
        )
        ratings = checkpoint_as_table(
            versions.groupBy("competition_id", "team")
            .agg(F.sum("matches"), min_by("rating", "age"), F.max("peak_rating"))
            .toDF(*_COLUMNS)
        )
    return ratings


def _compute_ratings(matches: DataFrame) -> DataFrame:
    partitioned = matches.repartition("competition_id")
    sorted_matches = partitioned.sortWithinPartitions("competition_id", *MATCH_ORDER)
    columns = (
        "competition_id",
        "home_team",
        "away_team",
        "home_start",
        "away_start",
        "score",
    )
    return sorted_matches.select(*columns).mapInArrow(_rate_batches, _RATINGS_SCHEMA)


def _rate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matches = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for rows in batched(_iter_ratings(matches), _ROWS_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*rows)], names=_COLUMNS)


def _iter_ratings(matches: Iterator[tuple]) -> Iterator[tuple]:
    """Yield team ratings from sorted matches, keeping state for one competition at a time."""
    for competition_id, competition_matches in groupby(matches, itemgetter(0)):
        team_states: dict[str, tuple[int, float, float]] = {}
        for (
            _,
            home_team,
            away_team,
            home_start,
            away_start,
            score,
        ) in competition_matches:
            home_played, home_rating, home_peak = team_states.get(home_team) or (
                0,
                home_start,
                home_start,
            )
            away_played, away_rating, away_peak = team_states.get(away_team) or (
                0,
                away_start,
                away_start,
            )
            expected_score = 1 / (
                1 + 10 ** ((away_rating - home_rating - HOME_ADVANTAGE) / RATING_SCALE)
            )
            delta = K_FACTOR * (score - expected_score)
            team_states[home_team] = (
                home_played + 1,
                home_rating + delta,
                max(home_peak, home_rating + delta),
            )
            team_states[away_team] = (
                away_played + 1,
                away_rating - delta,
                max(away_peak, away_rating - delta),
            )
        for team, state in team_states.items():
            yield (competition_id, team, *state)
