"""League standings: per season, per matchday, season over season and all-time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when, zeroifnull

from matchledger.functions.football import (
    parse_round_number,
    shot_accuracy,
    standings_sort_order,
)
from matchledger.functions.numbers import rounded_mean
from matchledger.operators.current import filter_season_totals
from matchledger.operators.ordering import with_rank
from matchledger.operators.seasons import align_with_previous_season
from matchledger.operators.sides import (
    join_season_stats,
    explode_match_sides,
    aggregate_team_records,
)
from matchledger.operators.skew import lookup
from matchledger.schemas import LEAGUE_SEASON, TEAM_RECORD, TEAM_SEASON
from matchledger.session import checkpoint

_RANKING_COLUMNS = ("points", "wins", "goal_diff", "goals_scored")


def standings(records: DataFrame, by: Sequence[str] = LEAGUE_SEASON) -> DataFrame:
    """Rank team records within each group, adding a ``place`` with no ties."""
    return with_rank(records, by, standings_sort_order())


def top_teams(
    records: DataFrame, count: int = 5, by: Sequence[str] = LEAGUE_SEASON
) -> DataFrame:
    """Return the top ``count`` teams in each group, with their ``place``."""
    return standings(records, by).filter(col("place") <= count)


def build_team_profile(records: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Join each team's record to its season totals, dropping teams that have none."""
    records = records.select(*TEAM_SEASON, *TEAM_RECORD, "win_rate")
    return join_season_stats(records, team_stats, "inner").select(
        *records.columns,
        col("possession").alias("avg_possession"),
        "shots",
        "shots_on_target",
        "fouls",
        "offsides",
        "deep_completions",
        shot_accuracy().alias("shot_accuracy"),
    )


def all_time_table(records: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Aggregate records by team name across all league seasons and rank them globally."""
    sum_cols = ("matches_played", *_RANKING_COLUMNS)
    team_totals = records.groupBy("team").agg(
        F.count("*").alias("league_seasons"),
        *(F.sum(column).alias(column) for column in sum_cols),
    )
    possession = (
        filter_season_totals(team_stats)
        .groupBy("team")
        .agg(rounded_mean("possession").cast("decimal(5,2)").alias("avg_possession"))
    )
    return standings(team_totals.join(possession, "team", "left"), by=()).select(
        "team", "place", "league_seasons", *sum_cols, "avg_possession"
    )


def standings_by_round(matches: DataFrame) -> DataFrame:
    """Compute the standings after each numbered matchday, with each team's places gained.

    A match counts towards its scheduled matchday, regardless of when it was played. Teams are
    listed from the first matchday, even if they have not played yet.
    """
    numbered_matches = matches.withColumn("round_no", parse_round_number(col("round")))
    sides = explode_match_sides(
        numbered_matches.dropna(subset=["round_no", "away_goals"])
    )
    key_cols = (*LEAGUE_SEASON, "round_no", "team")
    sum_cols = ("played", "wins", "points", "goal_diff", "goals_scored")
    round_totals = aggregate_team_records(sides, key_cols).withColumnRenamed(
        "matches_played", "played"
    )
    round_totals = checkpoint(round_totals.select(*key_cols, *sum_cols))

    teams = round_totals.select(*TEAM_SEASON).distinct()
    matchdays = round_totals.select(*LEAGUE_SEASON, "round_no").distinct()
    grid = lookup(teams, matchdays, LEAGUE_SEASON).unionByName(
        round_totals, allowMissingColumns=True
    )
    team_window = Window.partitionBy(*TEAM_SEASON).orderBy("round_no")
    running_totals = grid.select(
        *key_cols,
        col("played").isNull().alias("is_grid"),
        *(
            zeroifnull(F.sum(column).over(team_window)).alias(column)
            for column in sum_cols
        ),
    )
    ranked = standings(
        running_totals.filter("is_grid").drop("is_grid"), (*LEAGUE_SEASON, "round_no")
    )
    return ranked.withColumn(
        "places_gained", lag("place").over(team_window) - col("place")
    )


def season_over_season(matches: DataFrame) -> DataFrame:
    """Report which teams stayed in, entered or left a competition, with points-per-match trends."""
    aligned = align_with_previous_season(
        aggregate_team_records(explode_match_sides(matches)), seasons_from=matches
    )
    is_current = col("is_current")
    is_previous = ~col("is_current")

    def get_value(column: str, season_filter: Column) -> Column:
        return F.max(when(season_filter, col(column)))

    points = get_value("points", is_current)
    played = get_value("matches_played", is_current)
    prev_points = get_value("points", is_previous)
    prev_played = get_value("matches_played", is_previous)
    status = (
        when(prev_played.isNull(), "entered")
        .when(played.isNull(), "left")
        .otherwise("stayed")
    )
    delta = (
        points.cast("decimal(19,0)") * prev_played
        - prev_points.cast("decimal(19,0)") * played
    )
    return aligned.groupBy(*TEAM_SEASON, "previous_season").agg(
        status.alias("status"),
        (points / played).alias("points_per_match"),
        (prev_points / prev_played).alias("previous_points_per_match"),
        when(delta > 0, "up")
        .when(delta < 0, "down")
        .when(delta == 0, "level")
        .alias("trend"),
    )
