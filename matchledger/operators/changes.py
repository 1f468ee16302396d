"""Change detection: find the existing rows affected by an incremental batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matchledger.operators.current import get_team_names
from matchledger.operators.skew import lookup
from matchledger.schemas import LEAGUE_SEASON, TEAM_SEASON

# Maximum number of values collected to the driver for an IN filter.
MAX_LISTED_VALUES = 1_000


def filter_to_batch_seasons(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``df`` to the seasons and competitions in ``batch`` to enable file pruning.

    This is only a read optimisation. If there are too many values for an IN filter, extra rows are
    returned.
    """
    for columns in (LEAGUE_SEASON, ("season",)):
        batch_keys = batch.select(*columns).distinct().take(MAX_LISTED_VALUES + 1)
        if len(batch_keys) <= MAX_LISTED_VALUES:
            for column in columns:
                df = df.filter(col(column).isin({row[column] for row in batch_keys}))
            break
    return df


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``batch`` on ``key``, which must include the league season columns."""
    return lookup(
        filter_to_batch_seasons(df, batch),
        batch.select(*key).distinct(),
        key,
        "left_semi",
    )


def find_changed_league_seasons(
    raw_matches: DataFrame,
    raw_player_stats: DataFrame,
    raw_advanced_stats: DataFrame,
    is_new: Column,
) -> DataFrame:
    """Return the league seasons whose facts may be affected by the new raw rows.

    Statistics are only loaded for clubs that appear in the schedule, so a club's first schedule row
    also affects every league season that has previously unmatched statistics for that club.
    """
    new_teams = get_team_names(raw_matches.filter(is_new)).subtract(
        get_team_names(raw_matches.filter(~is_new))
    )
    stats_keys = raw_player_stats.select(*TEAM_SEASON).union(
        raw_advanced_stats.select(*TEAM_SEASON)
    )
    newly_matched = lookup(stats_keys.distinct(), new_teams, ["team"], "left_semi")
    new_rows = (
        df.filter(is_new) for df in (raw_matches, raw_player_stats, raw_advanced_stats)
    )
    changes = (df.select(*LEAGUE_SEASON) for df in (newly_matched, *new_rows))
    return reduce(DataFrame.union, changes).distinct()
