"""Match result metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger.operators import results, sides
from matchledger.plans.current_rows import read_matches
from matchledger.schemas import LEAGUE_SEASON
from matchledger.session import new_scratch_dir
from matchledger.sources.tables import materialize


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each match into one row per team, with that team's outcome and points.

    Returns two rows per match. Most team metrics are simple aggregations of these rows.
    """
    return sides.explode_match_sides(read_matches(spark, data_dir)).select(
        "raw_id",
        "is_home",
        *LEAGUE_SEASON,
        "match_date",
        "team",
        "opponent",
        "mando",
        "goals_for",
        "goals_against",
        "xg_for",
        "xg_against",
        "result",
        "points",
        "win",
    )


def matches_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each match a global sequence number in date order.

    ``seq`` is contiguous, so it can be used for pagination.
    """
    return results.number_matches_by_date(read_matches(spark, data_dir))


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home wins, draws and away wins per league season, most frequent first.

    The difference between the home and away win rates is the simplest measure of home advantage.
    """
    return results.result_distribution(read_matches(spark, data_dir))


def goals_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean goals for each matchday, along with the season mean.

    Matchdays keep their string labels; use ``round_no`` to sort the numbered ones numerically.
    """
    return results.goals_per_round(read_matches(spark, data_dir))


def season_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goals per match and the share of each result, per league season.

    These are the season report's main KPIs, computed directly from the raw matches.
    """
    return results.compute_season_kpis(read_matches(spark, data_dir))


def home_away_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean home goals with mean away goals, per league season.

    The difference measures home advantage in goals. Nulls are ignored independently for each mean.
    """
    return results.home_away_goals(read_matches(spark, data_dir))


def home_away_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home and away win percentages, per league season.

    Teams are ranked by ascending home win rate, excluding those without both home and away matches.
    """
    return results.home_away_win_rates(read_matches(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return a cube of dashboard metrics by competition, season and weekend.

    Distinct team counts are non-additive, so every subtotal is precomputed.
    ``rollup_level`` identifies which columns are rolled up in each row.
    """
    cube = results.dashboard_cube(read_matches(spark, data_dir))
    return materialize(cube, new_scratch_dir(spark, "reports"), "dashboard_cube")


def attendance_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attendance by venue, including the median, maximum and weekend effect.

    Matches without reported attendance are excluded, so games played behind closed doors do not
    bias the statistics downwards.
    """
    return results.attendance_by_venue(read_matches(spark, data_dir))
