"""Match result metrics: outcomes, goals, home advantage and attendance.

Inputs have one row per match, from ``get_current_matches`` or the match summary view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    max_by,
    try_divide,
    when,
)

from matchledger.functions.dates import is_weekend
from matchledger.functions.football import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    parse_round_number,
    total_goals,
)
from matchledger.functions.numbers import mean, share
from matchledger.operators.marts import MATCH_SUMMARY_COLUMNS
from matchledger.operators.ordering import with_global_row_number, with_rank
from matchledger.operators.sides import explode_match_sides
from matchledger.schemas import LEAGUE_SEASON


def result_percentage(result: str) -> Column:
    """Return an aggregate expression for the percentage of matches with the given result."""
    return share(count_if(col("result") == result), count("*"))


def number_matches_by_date(matches: DataFrame) -> DataFrame:
    """Assign each match a global row number, ``seq``, ordered by date and then load order."""
    summaries = matches.select("raw_id", *MATCH_SUMMARY_COLUMNS)
    numbered = with_global_row_number(summaries, ["match_date", "raw_id"], "seq")
    return numbered.select("seq", *MATCH_SUMMARY_COLUMNS)


def result_distribution(
    matches: DataFrame, by: Sequence[str] = LEAGUE_SEASON
) -> DataFrame:
    """Return the count and percentage of each result, ranked by descending frequency."""
    counts = matches.groupBy(*by, "result").agg(count("*").alias("matches"))
    pct = share(col("matches"), F.sum("matches").over(Window.partitionBy(*by)))
    return with_rank(counts.withColumn("pct", pct), by, [desc("matches"), "result"])


def goals_per_round(matches: DataFrame, by: Sequence[str] = LEAGUE_SEASON) -> DataFrame:
    """Return mean goals per round and the season mean, which includes matches with no round."""
    round_totals = matches.groupBy(*by, "round").agg(
        count("*").alias("matches"),
        F.sum(total_goals()).alias("goals"),
        count(total_goals()).alias("scores"),
    )
    season_window = Window.partitionBy(*by)
    season_mean = try_divide(
        F.sum("goals").over(season_window), F.sum("scores").over(season_window)
    )
    return round_totals.select(
        *by,
        "round",
        parse_round_number(col("round")).alias("round_no"),
        "matches",
        try_divide("goals", "scores").alias("avg_goals"),
        season_mean.alias("season_avg_goals"),
    ).filter(col("round").isNotNull())


def compute_season_kpis(
    matches: DataFrame, by: Sequence[str] = LEAGUE_SEASON
) -> DataFrame:
    """Compute goals per match and the percentages of home wins, away wins and draws."""
    return matches.groupBy(*by).agg(
        count("*").alias("matches"),
        mean(total_goals()).alias("avg_goals"),
        result_percentage(HOME_WIN).alias("home_win_pct"),
        result_percentage(AWAY_WIN).alias("away_win_pct"),
        result_percentage(DRAW).alias("draw_pct"),
    )


def home_away_goals(matches: DataFrame, by: Sequence[str] = LEAGUE_SEASON) -> DataFrame:
    """Compute mean home goals and mean away goals per group."""
    return matches.groupBy(*by).agg(
        count("*").alias("matches"),
        mean("home_goals").alias("avg_home_goals"),
        mean("away_goals").alias("avg_away_goals"),
    )


def home_away_win_rates(
    matches: DataFrame, by: Sequence[str] = LEAGUE_SEASON
) -> DataFrame:
    """Return win rates for teams with home and away games, ranked by ascending home win rate."""

    def win_rate_aggs(prefix: str, condition: Column) -> list[Column]:
        games = count_if(condition)
        wins = count_if(condition & (col("win") == 1))
        return [
            games.alias(f"{prefix}_games"),
            wins.alias(f"{prefix}_wins"),
            share(wins, games).alias(f"{prefix}_win_rate"),
        ]

    teams = (
        explode_match_sides(matches)
        .groupBy(*by, "team")
        .agg(
            *win_rate_aggs("home", col("is_home")),
            *win_rate_aggs("away", ~col("is_home")),
        )
        .filter("home_games > 0 AND away_games > 0")
    )
    return with_rank(teams, by, ["home_win_rate", "team"])


def dashboard_cube(matches: DataFrame) -> DataFrame:
    """Build a cube of dashboard metrics over competition, season and the weekend flag.

    Matches are pre-aggregated by team, with measures counted on the home side only. The cube then
    expands a few rows per team instead of every match, and the distinct team count stays exact.
    """
    dimensions = (*LEAGUE_SEASON, "is_weekend")
    sides = explode_match_sides(
        matches.withColumns(
            {"is_weekend": is_weekend(col("match_date")), "goals": total_goals()}
        )
    )
    is_home = col("is_home")
    results = {"home_wins": HOME_WIN, "draws": DRAW, "away_wins": AWAY_WIN}
    team_totals = sides.groupBy(*dimensions, "team").agg(
        count_if(is_home).alias("matches"),
        *(
            count_if(is_home & (col("match_result") == r)).alias(n)
            for n, r in results.items()
        ),
        F.sum(when(is_home, col("goals"))).alias("goals"),
        count(when(is_home, col("goals"))).alias("scores"),
        F.sum(when(is_home, col("attendance"))).alias("spectators"),
        count(when(is_home, col("attendance"))).alias("crowds"),
    )
    metrics = {
        **{name: F.sum(name) for name in ("matches", *results)},
        "teams": count_distinct("team"),
        "avg_goals": try_divide(F.sum("goals"), F.sum("scores")),
        "avg_attendance": try_divide(F.sum("spectators"), F.sum("crowds")),
    }
    cube = team_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return cube.select("rollup_level", *dimensions, *metrics)


def attendance_by_venue(matches: DataFrame) -> DataFrame:
    """Aggregate attendance per venue: total, exact median, maximum, and weekend and weekday means.

    The median is computed from an attendance histogram to avoid collecting all of a venue's
    matches in one task.
    """
    weekend = is_weekend(col("match_date"))
    histogram = (
        matches.filter("attendance > 0 AND venue != ''")
        .groupBy("venue", "attendance")
        .agg(
            count("*").alias("n"),
            count_if(weekend).alias("on_weekends"),
            count_if(~weekend).alias("on_weekdays"),
            F.min("match_date").alias("first_date"),
        )
    )
    venue_window = Window.partitionBy("venue")
    running_count = F.sum("n").over(venue_window.orderBy("attendance"))
    total = F.sum("n").over(venue_window)
    is_median_bin = (2 * running_count >= total) & (
        2 * (running_count - col("n")) <= total
    )
    attendance = col("attendance")

    def mean_attendance(count_col: str) -> Column:
        return try_divide(F.sum(attendance * col(count_col)), F.sum(count_col))

    return (
        histogram.withColumn("is_middle", is_median_bin)
        .groupBy("venue")
        .agg(
            F.sum("n").alias("matches"),
            F.sum(attendance * col("n")).alias("total_attendance"),
            avg(when(col("is_middle"), attendance)).alias("median_attendance"),
            F.max(attendance).alias("record_attendance"),
            max_by("first_date", attendance).alias("record_date"),
            mean_attendance("on_weekends").alias("avg_weekend"),
            mean_attendance("on_weekdays").alias("avg_weekday"),
        )
    )
