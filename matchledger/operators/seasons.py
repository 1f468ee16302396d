"""Align a competition's consecutive seasons for season-over-season comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct

from matchledger.operators.skew import lookup
from matchledger.schemas import LEAGUE_SEASON


def align_with_previous_season(df: DataFrame, seasons_from: DataFrame) -> DataFrame:
    """Emit each row for its own season and the next, so one aggregation can compare the two.

    ``season`` becomes the later season of the comparison and ``previous_season`` the earlier one;
    ``is_current`` is true for rows from the later season. A competition's seasons are taken from
    ``seasons_from`` and sorted by label.
    """
    season_window = Window.partitionBy("competition_id").orderBy("season")
    adjacent_seasons = (
        seasons_from.select(*LEAGUE_SEASON)
        .distinct()
        .withColumn("earlier", lag("season").over(season_window))
        .withColumn("later", lead("season").over(season_window))
    )

    def build_pair(season_col: str, previous_col: str, is_current: bool) -> Column:
        return struct(
            col(season_col).alias("season"),
            col(previous_col).alias("previous_season"),
            lit(is_current).alias("is_current"),
        )

    season_pairs = array(
        build_pair("season", "earlier", True), build_pair("later", "season", False)
    )
    return (
        lookup(df, adjacent_seasons, LEAGUE_SEASON)
        .select(*df.drop("season").columns, inline(season_pairs))
        .dropna(subset=["season", "previous_season"])
    )
