"""Team performance metrics: form, streaks, head-to-head records, expected points and win factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    left,
    lit,
    max_by,
    struct,
    try_divide,
    try_element_at,
    when,
)

from matchledger.functions import football
from matchledger.functions.numbers import mean, share
from matchledger.functions.probability import poisson_outcomes
from matchledger.operators.ordering import with_running_totals, with_previous_values
from matchledger.operators.sides import join_match_stats, explode_match_sides
from matchledger.operators.skew import MAX_GROUP_ROWS
from matchledger.schemas import TEAM_SEASON
from matchledger.session import checkpoint

# Partition key and sort order of a team's history, which spans all seasons of one competition.
TEAM_HISTORY_KEY = ("competition_id", "team")
MATCH_ORDER = ("match_date", "raw_id")

FORM_MATCHES = 5
MAX_PLAUSIBLE_XG = 20


def team_form(
    matches: DataFrame, window_size: int = FORM_MATCHES, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each side's rest days and its results, points and xG difference in prior matches."""
    sides = explode_match_sides(matches).select(
        *TEAM_HISTORY_KEY,
        *MATCH_ORDER,
        left("result", lit(1)).alias("letter"),
        "points",
        (football.xg_difference() * 100).cast("int").alias("xg_hundredths"),
    )
    match_struct = struct("match_date", "letter", "points", "xg_hundredths")
    history = with_previous_values(
        checkpoint(sides),
        TEAM_HISTORY_KEY,
        MATCH_ORDER,
        match_struct,
        window_size,
        max_rows,
    )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0), lambda acc, x: acc + x)

    xg_diffs = array_compact("previous.xg_hundredths")
    previous_match_date = try_element_at("previous.match_date", lit(-1))
    return history.select(
        "raw_id",
        "team",
        "competition_id",
        "match_date",
        array_join("previous.letter", "").alias("form"),
        sum_array(col("previous.points")).alias("form_points"),
        try_divide(sum_array(xg_diffs), array_size(xg_diffs) * 100).alias(
            "form_xg_diff"
        ),
        datediff("match_date", previous_match_date).alias("rest_days"),
    )


def team_streaks(matches: DataFrame, max_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streak; ties go to the earliest.

    Uses gaps and islands: matches in a streak share a running count of streak-breaking results.
    """
    sides = checkpoint(
        explode_match_sides(matches).select(*TEAM_HISTORY_KEY, *MATCH_ORDER, "result")
    )
    won = col("result") == football.WIN
    lost = col("result") == football.LOSS
    streak_conditions = {"winning": won, "unbeaten": ~lost, "losing": lost}
    break_flags = {
        kind: (~condition).cast("int") for kind, condition in streak_conditions.items()
    }
    running_counts = with_running_totals(
        sides,
        TEAM_HISTORY_KEY,
        MATCH_ORDER,
        {"played": lit(1), **break_flags},
        max_rows,
    )

    streak_ids = [
        struct(lit(kind).alias("kind"), when(condition, col(kind)).alias("run"))
        for kind, condition in streak_conditions.items()
    ]
    streaks = (
        running_counts.select(
            *TEAM_HISTORY_KEY, "match_date", "played", inline(array(*streak_ids))
        )
        .filter(col("run").isNotNull())
        .groupBy(*TEAM_HISTORY_KEY, "kind", "run")
        .agg(
            count("*").alias("run_length"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.max("played").alias("ends_at"),
        )
    )
    streak_struct = struct("run_length", "first_date", "last_date", "ends_at")
    longest_streaks = streaks.groupBy(*TEAM_HISTORY_KEY, "kind").agg(
        max_by(streak_struct, struct("run_length", -col("run"))).alias("best"),
        F.max("ends_at").alias("latest"),
    )
    last_match_no = F.max("latest").over(Window.partitionBy(*TEAM_HISTORY_KEY))
    return longest_streaks.select(
        *TEAM_HISTORY_KEY,
        "kind",
        "best.run_length",
        "best.first_date",
        "best.last_date",
        (col("best.ends_at") == last_match_no).alias("is_current"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record of each pair of opponents; ``team_a`` sorts first by name."""
    meetings = explode_match_sides(matches.dropna(subset="away_goals")).filter(
        "team < opponent"
    )
    won = col("result") == football.WIN
    lost = col("result") == football.LOSS
    pairs = meetings.groupBy(
        col("team").alias("team_a"), col("opponent").alias("team_b")
    ).agg(
        count("*").alias("meetings"),
        count_if(won).alias("a_wins"),
        count_if(~won & ~lost).alias("draws"),
        count_if(lost).alias("b_wins"),
        F.sum("goals_for").alias("a_goals"),
        F.sum("goals_against").alias("b_goals"),
        F.max("match_date").alias("last_date"),
        max_by("result", struct(*MATCH_ORDER)).alias("result"),
    )
    last_winner = when(won, col("team_a")).when(lost, col("team_b"))
    return pairs.withColumn("last_winner", last_winner).drop("result")


def xg_performance(matches: DataFrame) -> DataFrame:
    """Compare each team's actual goals and points with its xG and expected points.

    Only matches with a complete score and plausible xG for both teams are included.
    """
    valid_matches = matches.filter(
        col("away_goals").isNotNull()
        & col("home_xg").between(0, MAX_PLAUSIBLE_XG)
        & col("away_xg").between(0, MAX_PLAUSIBLE_XG)
    ).withColumn("chance", poisson_outcomes(col("home_xg"), col("away_xg")))
    win_prob = when(col("is_home"), col("chance.more")).otherwise(col("chance.fewer"))
    expected_points = (
        football.POINTS_FOR_WIN * win_prob
        + football.POINTS_FOR_DRAW * col("chance.equal")
    )
    return (
        explode_match_sides(valid_matches)
        .groupBy(*TEAM_SEASON)
        .agg(
            count("*").alias("matches"),
            F.sum("goals_for").alias("goals"),
            F.sum("xg_for").cast("decimal(18,2)").alias("xg"),
            (F.sum("goals_for") - F.sum("xg_for"))
            .cast("decimal(18,2)")
            .alias("goals_minus_xg"),
            F.sum("points").alias("points"),
            F.sum(expected_points).alias("expected_points"),
        )
    )


def win_factor_summary(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Compute mean per-match team statistics by season, home or away, and result."""
    sides = join_match_stats(explode_match_sides(matches), team_stats, "left")
    accuracy = when(col("shots") > 0, share(col("shots_on_target"), col("shots")))
    return sides.groupBy("season", "is_home", "result").agg(
        count("*").alias("sides"),
        count("has_stats").alias("with_statistics"),
        mean(football.xg_difference()).alias("avg_xg_diff"),
        *(
            mean(c).alias(f"avg_{c}")
            for c in ("possession", "ppda", "corners", "fouls")
        ),
        avg(accuracy).alias("avg_shot_accuracy"),
    )
