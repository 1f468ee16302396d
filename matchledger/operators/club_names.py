"""Detection of inconsistently spelt club names.

The warehouse joins on exact names, so a spelling variant in the schedule creates a duplicate club,
and one in the statistics causes those rows to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
)

from matchledger.functions.text import fold_name
from matchledger.operators import current
from matchledger.operators.skew import lookup
from matchledger.operators.spelling import fuzzy_join
from matchledger.schemas import LEAGUE_SEASON, TEAM_SEASON
from matchledger.session import checkpoint

MAX_NAME_EDITS = 2


def find_club_name_variants(raw_matches: DataFrame) -> DataFrame:
    """Find schedule names that differ only in case, accents or surrounding whitespace.

    Returns each non-canonical variant with its frequency (``mentions``) and canonical spelling
    (``usual_name``). The most frequent spelling is canonical; ties go to the first by code point.
    """
    names = raw_matches.select(
        explode(array("home_team", "away_team")).alias("team")
    ).dropna()
    spellings = names.groupBy("team").agg(count("*").alias("mentions"))
    spellings = checkpoint(spellings.withColumn("text", fold_name(col("team"))))
    canonical = spellings.groupBy("text").agg(
        min_by("team", struct(-col("mentions"), "team")).alias("usual_name"),
        F.max("mentions").alias("usual_mentions"),
    )
    return (
        lookup(spellings, canonical, ["text"]).filter("team != usual_name").drop("text")
    )


def find_unmatched_team_names(
    raw_matches: DataFrame, raw_player_stats: DataFrame, raw_advanced_stats: DataFrame
) -> DataFrame:
    """Find team names that are in the statistics but not the schedule, and suggest corrections."""
    stats_keys = raw_player_stats.select(
        *TEAM_SEASON, lit(True).alias("is_player")
    ).union(raw_advanced_stats.select(*TEAM_SEASON, lit(False)))
    row_counts = (
        stats_keys.dropna(subset="team")
        .groupBy(*TEAM_SEASON)
        .agg(
            count_if("is_player").alias("player_rows"),
            count_if(~col("is_player")).alias("team_rows"),
        )
    )
    return suggest_clubs(row_counts, raw_matches)


def suggest_clubs(names: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Return the rows of ``names`` whose team is not in the schedule, with a suggested club.

    Expects one row per team and league season. Adds ``suggestion``, the closest name in the same
    league season ignoring accents, case and surrounding whitespace, and its edit ``distance``. Both
    are null if no name is within ``MAX_NAME_EDITS`` edits.
    """
    unmatched = lookup(
        names, current.get_team_names(raw_matches), ["team"], "left_anti"
    )
    unmatched = checkpoint(unmatched.withColumn("text", fold_name(col("team"))))
    season_matches = lookup(raw_matches, unmatched, LEAGUE_SEASON, "left_semi")
    candidates = current.get_team_names(season_matches, LEAGUE_SEASON).select(
        *LEAGUE_SEASON,
        col("team").alias("suggestion"),
        fold_name(col("team")).alias("text"),
    )
    closest = (
        fuzzy_join(unmatched, candidates, LEAGUE_SEASON, MAX_NAME_EDITS)
        .groupBy(*TEAM_SEASON)
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    return unmatched.join(closest, list(TEAM_SEASON), "left").select(
        *names.columns, "best.suggestion", "best.distance"
    )
