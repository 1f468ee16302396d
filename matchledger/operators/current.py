"""The current version of each match and statistics row.

Raw tables are never updated: repeats and corrections stand beside the older rows, and the row with
the highest id counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from matchledger.functions.football import match_result
from matchledger.operators.skew import RangePartitioning
from matchledger.schemas import (
    LEAGUE_SEASON,
    MATCH_KEY,
    PLAYER_STATS_KEY,
    TEAM_STATS_KEY,
)

_LOAD_COLUMNS = ("id", "page_id", "row_pos", "scraped_at")


def get_latest_rows(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """The highest-id row per ``key``, with its id as ``raw_id`` and the lowest as ``first_id``.

    This is an aggregate, so copies of one row collapse before the shuffle, however many there are,
    and columns that nobody reads are pruned. Ids are unique, so all values come from one row.
    """
    values = [column for column in raw.columns if column not in (*key, *_LOAD_COLUMNS)]
    return raw.groupBy(*key).agg(
        expr("max(id) AS raw_id"),
        expr("min(id) AS first_id"),
        *(expr(f"max_by(`{column}`, id) AS `{column}`") for column in values),
    )


def has_two_teams() -> Column:
    """Whether a schedule row names two different teams; never null."""
    return expr(
        "home_team IS NOT NULL AND away_team IS NOT NULL AND home_team != away_team"
    )


def is_played() -> Column:
    """Whether a schedule row is a usable result: a date, home goals and two teams; never null."""
    return expr("match_date IS NOT NULL AND home_goals IS NOT NULL") & has_two_teams()


def filter_played_matches(raw_matches: DataFrame) -> DataFrame:
    """The schedule rows that are usable results, in all their versions."""
    return raw_matches.filter(is_played())


def with_match_result(matches: DataFrame) -> DataFrame:
    """Add who won, as ``result``, and home minus away expected goals, as ``xg_diff``."""
    return matches.withColumns(
        {
            "result": match_result(col("home_goals"), col("away_goals")),
            "xg_diff": expr("home_xg - away_xg"),
        }
    )


def get_current_matches(raw_matches: DataFrame) -> DataFrame:
    """Each played match once. A later row without a score does not displace a played one."""
    return with_match_result(
        get_latest_rows(filter_played_matches(raw_matches), MATCH_KEY)
    )


def plan_league_partitioning(raw: DataFrame) -> RangePartitioning:
    """Ranges that keep the schedule rows or team statistics of a league season together."""
    return RangePartitioning.of(raw, LEAGUE_SEASON)


def plan_squad_partitioning(raw_player_stats: DataFrame) -> RangePartitioning:
    """Ranges, in order of season, that keep a team's player rows of a league season together.

    Few player rows are repeats, so collapsing them ahead of a shuffle takes much memory and saves
    little. Gathered by squad, they are deduplicated and totalled per player or match in one task.
    """
    return RangePartitioning.of(raw_player_stats, ("season", "competition_id", "team"))


def get_current_player_stats(raw_player_stats: DataFrame) -> DataFrame:
    """Each player's row for a match or a season once."""
    return get_latest_rows(raw_player_stats, PLAYER_STATS_KEY)


def current_team_stats(raw_advanced_stats: DataFrame) -> DataFrame:
    """Each team's row for a match or a season once."""
    return get_latest_rows(raw_advanced_stats, TEAM_STATS_KEY)


def player_stats_by_squad(raw_player_stats: DataFrame) -> DataFrame:
    """The current player rows, picked within ranges of whole squads."""
    return get_current_player_stats(
        plan_squad_partitioning(raw_player_stats).gather(raw_player_stats)
    )


def filter_season_totals(stats: DataFrame) -> DataFrame:
    """The statistics rows that cover a whole season."""
    return stats.filter("match_url IS NULL")


def filter_per_match_stats(stats: DataFrame) -> DataFrame:
    """The statistics rows that cover a single match."""
    return stats.filter("match_url IS NOT NULL")


def get_team_names(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The distinct home and away names, as ``team``, from one scan."""
    named = matches.select(*by, explode(array("home_team", "away_team")).alias("team"))
    return named.filter("team IS NOT NULL").distinct()
