"""League tables, team profiles and top-team comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger.operators import cohort, correlation, league
from matchledger.operators.sides import explode_match_sides, aggregate_team_records
from matchledger.plans.current_rows import (
    read_matches,
    read_team_profile,
    read_team_records,
    read_team_stats,
)
from matchledger.schemas import LEAGUE_SEASON, TEAM_SEASON
from matchledger.session import checkpoint

_OUTCOMES = ("wins", "draws", "losses")
_MATCH_TEXT_COLUMNS = ("round", "venue", "referee", "match_url")


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league season.

    Returns one row per team that has played. Ties on points are broken by wins, goal difference,
    goals scored and name, so ranks are unique.
    """
    return league.standings(read_team_records(spark, data_dir)).select(
        *TEAM_SEASON,
        "place",
        "matches_played",
        *_OUTCOMES,
        "goals_scored",
        "goal_diff",
        "points",
    )


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's season record to its shooting, possession and discipline totals.

    Teams without season statistics are excluded. This is the input to the correlation and
    comparison queries.
    """
    return read_team_profile(spark, data_dir)


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five teams in each league season.

    Only teams with season statistics are ranked, as in the rest of the season report; ``standings``
    includes all teams.
    """
    top_teams_df = league.top_teams(read_team_profile(spark, data_dir))
    return top_teams_df.select(*LEAGUE_SEASON, "place", "team", "points", *_OUTCOMES)


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs across all competitions and seasons.

    Clubs are identified by name. ``league_seasons`` shows how much a high rank reflects the number
    of seasons played.
    """
    return league.all_time_table(
        read_team_records(spark, data_dir), read_team_stats(spark, data_dir)
    )


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings after each matchday, with each team's change in rank.

    Returns one row per team and numbered matchday, for charting positions over a season.
    """
    return league.standings_by_round(read_matches(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which teams stayed, entered or left, and their change in points per match.

    Each season of a competition is compared with the previous one. Points are normalised per match
    so that incomplete seasons are comparable.
    """
    return league.season_over_season(read_matches(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the eleven season metrics for each league season.

    Returns one row per ordered pair of metrics, suitable for a heat map. Pearson's r is computed
    over the teams with values for both metrics.
    """
    return correlation.correlation_matrix(read_team_profile(spark, data_dir))


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the season metrics by their correlation with points within each league season.

    Shows which metrics distinguish successful teams. An absolute correlation of at least 0.5 is
    flagged as strong.
    """
    return correlation.rank_correlations(read_team_profile(spark, data_dir))


def cohort_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of each season's top four teams, from each team's perspective.

    Each row includes the venue, the outcome and the team's season statistics, for comparing title
    contenders.
    """
    matches = checkpoint(read_matches(spark, data_dir).drop(*_MATCH_TEXT_COLUMNS))
    team_records = aggregate_team_records(explode_match_sides(matches))
    profile = league.build_team_profile(team_records, read_team_stats(spark, data_dir))
    return cohort.cohort_matches(matches, _get_top_four(profile))


def cohort_venue_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home and away win percentages for each season's top four teams.

    The home or away percentage defaults to 0 if the team has no matches at that venue.
    """
    return cohort.cohort_venue_win_rate(cohort_matches(spark, data_dir))


def cohort_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's top four teams by points, goals, possession and shooting.

    Returns one row per team and metric, showing whether the points leader also leads other metrics.
    """
    return cohort.cohort_leaderboards(_get_top_four(read_team_profile(spark, data_dir)))


def _get_top_four(profile: DataFrame) -> DataFrame:
    return league.top_teams(profile, cohort.COHORT_SIZE)
