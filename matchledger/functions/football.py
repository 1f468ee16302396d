"""Column expressions for match results, football metrics and league standings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc_nulls_last,
    get,
    greatest,
    lit,
    split,
    when,
)

from matchledger.functions.numbers import parse_number, percentage, ratio
from matchledger.functions.text import strip_text

# Match-level results and team-level outcomes.
HOME_WIN = "HOME_WIN"
DRAW = "DRAW"
AWAY_WIN = "AWAY_WIN"
WIN, LOSS = "WIN", "LOSS"

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1

# Home and away labels used in the ``mando`` column.
HOME_LABEL, AWAY_LABEL = "Casa", "Fora"

# Impact score weights: per goal, per assist and per point of mean pass accuracy.
GOAL_WEIGHT = 3
ASSIST_WEIGHT = 2
PASS_WEIGHT = 0.1

SCORE_DASH = "\N{EN DASH}"
MATCH_MINUTES = 90


def split_score(score: Column) -> tuple[Column, Column]:
    """Split a score into home and away strings. Both are null if it has no en dash."""
    parts = when(score.contains(SCORE_DASH), split(score, SCORE_DASH))
    return strip_text(get(parts, 0)), strip_text(get(parts, 1))


def minutes_from_full_matches(nineties: Column) -> Column:
    """Convert a "90s played" string to integer minutes.

    The product is a double and is truncated, so ``0.7`` gives 62. Existing tables were computed
    this way, and reloading a page must not change their values.
    """
    return (parse_number(nineties, "double") * MATCH_MINUTES).try_cast("int")


def parse_round_number(label: Column) -> Column:
    """Parse a matchday label such as ``03``, returning null for labels such as ``Play-off``."""
    return when(label.rlike(r"^[0-9]{1,9}\z"), label.try_cast("int"))


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """Return the match result, defaulting to a draw if either goal count is null."""
    return (
        when(home_goals > away_goals, HOME_WIN)
        .when(home_goals < away_goals, AWAY_WIN)
        .otherwise(DRAW)
    )


def team_outcome(goals_for: Column, goals_against: Column) -> Column:
    """Return the match outcome from one team's perspective."""
    return (
        when(goals_for > goals_against, WIN)
        .when(goals_for < goals_against, LOSS)
        .otherwise(DRAW)
    )


def team_points(goals_for: Column, goals_against: Column) -> Column:
    """Return the league points a team earns from a match."""
    return (
        when(goals_for > goals_against, POINTS_FOR_WIN)
        .when(goals_for < goals_against, 0)
        .otherwise(POINTS_FOR_DRAW)
    )


def total_goals() -> Column:
    """Return home plus away goals for a match row, or null if either is null."""
    return col("home_goals").cast("bigint") + col("away_goals")


def goal_difference() -> Column:
    """Return goals for minus goals against for a team-match row, or null if either is null."""
    return col("goals_for").cast("bigint") - col("goals_against")


def xg_difference() -> Column:
    """Return xG for minus xG against for a team-match row, or null if either is null."""
    return col("xg_for") - col("xg_against")


def shot_accuracy() -> Column:
    """Return the percentage of shots on target for a stats row, or null if there are no shots."""
    return percentage(col("shots_on_target"), col("shots"))


def impact_score(
    goals: Column, assists: Column, pass_sum: Column, pass_count: Column
) -> Column:
    """Compute the weighted sum of a player's goals, assists and mean pass accuracy.

    The mean is passed as a sum and a count so the score is rounded only once, to two decimal
    places. A null mean contributes zero; null goals or assists make the score null.
    """
    count = greatest(pass_count, lit(1))
    attack = (goals * GOAL_WEIGHT + assists * ASSIST_WEIGHT) * count
    passing = coalesce(pass_sum, lit(0)) * lit(PASS_WEIGHT).cast("decimal(2,1)")
    return ratio(attack + passing, count)


def standings_sort_order() -> list[Column]:
    """Return the standings sort order: points, wins, goal difference, goals scored, team name."""
    ranking_cols = ("points", "wins", "goal_diff", "goals_scored")
    return [*(desc_nulls_last(column) for column in ranking_cols), asc("team")]
