"""Dimension and fact builders for the star schema, plus surrogate key and attribute lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, max_by, when

from matchledger.functions.dates import calendar_attributes
from matchledger.functions.football import shot_accuracy
from matchledger.operators import current
from matchledger.operators.skew import GroupSizes, RangePartitioning, lookup
from matchledger.schemas import LEAGUE_SEASON, PLAYER_KEY

DIM_PLAYER_KEY = ("player_name", "team_id", "position")

_TEAM_FIRST_PLAYER_KEY = ("team", "player_name", "position")


def lookup_team_id(
    df: DataFrame, teams: DataFrame, how: str, team_col: str = "team"
) -> DataFrame:
    """Add ``<team_col>_id`` by exact match on the team name in ``team_col``."""
    ids = teams.select(
        col("team_name").alias(team_col), col("team_id").alias(f"{team_col}_id")
    )
    return lookup(df, ids, [team_col], how)


def lookup_team_name(
    df: DataFrame, teams: DataFrame, how: str, team_col: str = "team"
) -> DataFrame:
    """Add the team name as ``team_col`` by joining on ``<team_col>_id``."""
    names = teams.select(
        col("team_id").alias(f"{team_col}_id"), col("team_name").alias(team_col)
    )
    return lookup(df, names, [f"{team_col}_id"], how)


def lookup_player_id(
    df: DataFrame, players: DataFrame, teams: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Add ``player_id`` and ``team_id`` by name, team and position; drop rows of unknown teams.

    The composite join key disambiguates same-name players and avoids skew from large clubs. If
    earlier loads stored a duplicate player, the lowest id is used.
    """
    ids = lookup_team_name(players, teams, "inner").select(
        *PLAYER_KEY, "player_id", "team_id"
    )
    partitioning = RangePartitioning.of(df, _TEAM_FIRST_PLAYER_KEY, sizes)
    return partitioning.gather_with(df, ids, _TEAM_FIRST_PLAYER_KEY).dropna(
        subset="player_id"
    )


def lookup_player_details(
    df: DataFrame, players: DataFrame, teams: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Add player name, team and position by ``player_id``; drop rows with unknown ids.

    Uses size-bounded partitions, since a join's per-task sort would grow with the fact table.
    """
    details = lookup_team_name(players, teams, "left").selectExpr(
        "player_id", *PLAYER_KEY, "true AS _known"
    )
    partitioning = RangePartitioning.of(df, ["player_id"], sizes, consecutive=False)
    return (
        partitioning.gather_with(df, details, ["player_id"])
        .filter("_known")
        .drop("_known")
    )


def dim_teams(raw_matches: DataFrame) -> DataFrame:
    """Build the team dimension from all schedule rows, including unplayed fixtures."""
    return current.get_team_names(raw_matches).withColumnRenamed("team", "team_name")


def dim_date(raw_matches: DataFrame) -> DataFrame:
    """Build the date dimension from schedule dates, with calendar attributes and a yyyymmdd id."""
    dates = raw_matches.select(col("match_date").alias("full_date")).dropna().distinct()
    enriched = dates.withColumns(calendar_attributes(col("full_date")))
    return enriched.withColumn("date_id", expr("year * 10000L + month * 100 + day"))


def dim_players(
    raw_player_stats: DataFrame,
    teams: DataFrame,
    observation: Observation | None = None,
) -> DataFrame:
    """Return each distinct player name, team id and position; unknown teams get a null id.

    Players of unknown teams are deduplicated after range partitioning on that key, which id
    assignment can reuse. ``observation`` collects the ``GroupSizes`` of the raw rows per player.
    """
    players = lookup_team_id(
        raw_player_stats.groupBy(*PLAYER_KEY).count(), teams, "left"
    )
    players = players.select(*DIM_PLAYER_KEY, "count").repartitionByRange(
        *DIM_PLAYER_KEY
    )
    if observation is not None:
        # Observe after the shuffle, or the range sampling pass would be counted too.
        players = players.observe(observation, *GroupSizes.aggregates())
    return players.drop("count").distinct()


def find_new_players(
    candidates: DataFrame, existing: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the candidates not in ``existing``, treating its orphaned team ids as null."""
    resolved = lookup_team_name(existing, teams, "left").withColumn(
        "team_id", when(col("team").isNotNull(), col("team_id"))
    )
    return lookup(
        candidates, resolved.select(*DIM_PLAYER_KEY), DIM_PLAYER_KEY, "left_anti"
    )


def invalid_fixtures(raw_matches: DataFrame) -> DataFrame:
    """Return schedule rows with a missing team or the same team on both sides, with a ``reason``."""
    is_same_team = col("home_team") == col("away_team")
    reason = when(is_same_team, "same_team").otherwise("missing_team")
    return raw_matches.filter(~current.has_two_teams()).withColumn("reason", reason)


def fact_matches(
    raw_matches: DataFrame, dates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build one fact row per played match, with its dimension keys.

    As with every fact, the match id is the id of the first raw row that reported it, so it is
    stable across corrections and rebuilds.
    """
    partitioned = RangePartitioning.of(raw_matches, LEAGUE_SEASON).gather(raw_matches)
    matches = current.get_current_matches(partitioned).withColumnRenamed(
        "first_id", "match_id"
    )
    date_ids = dates.select(col("full_date").alias("match_date"), "date_id")
    matches = lookup(matches, date_ids, ["match_date"])
    matches = lookup_team_id(matches, teams, "inner", "home_team")
    return lookup_team_id(matches, teams, "inner", "away_team")


def join_match_dims(
    match_facts: DataFrame, dates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Join match facts to their dimensions to add the match date and both team names."""
    match_dates = dates.select("date_id", col("full_date").alias("match_date"))
    matches = lookup_team_name(
        lookup(match_facts, match_dates, ["date_id"]), teams, "inner", "home_team"
    )
    return lookup_team_name(matches, teams, "inner", "away_team")


def fact_player_stats(
    raw_player_stats: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Build facts from the current player rows of known teams, each linked to exactly one player.

    The shuffle for the player id lookup also co-locates all versions of a row, so deduplication
    needs no further shuffle.
    """
    stats_with_ids = lookup_player_id(raw_player_stats, players, teams, sizes)
    return current.get_current_player_stats(stats_with_ids).withColumnRenamed(
        "first_id", "stat_id"
    )


def fact_advanced_stats(
    raw_advanced_stats: DataFrame, teams: DataFrame, match_facts: DataFrame
) -> DataFrame:
    """Build facts from the current statistics of known teams, with derived measures and match ids.

    A replayed match shares its URL with the original; the statistics are linked to the most
    recently loaded one. Season totals have a null ``match_id``.
    """
    match_url_key = (*LEAGUE_SEASON, "match_url")
    match_ids = (
        current.filter_per_match_stats(match_facts)
        .groupBy(*match_url_key)
        .agg(max_by("match_id", "raw_id").alias("match_id"))
    )
    partitioning = RangePartitioning.of(raw_advanced_stats, LEAGUE_SEASON)
    joined = partitioning.gather_with(raw_advanced_stats, match_ids, match_url_key)
    return lookup_team_id(
        current.current_team_stats(joined), teams, "inner"
    ).withColumns(
        {
            "stat_id": col("first_id"),
            "xg_diff": col("xg") - col("xg_against"),
            "shot_accuracy": when(col("shots") > 0, shot_accuracy()),
        }
    )
