"""Ratings and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger.jobs import training
from matchledger.models import (
    elo,
    home_advantage,
    identities,
    networks,
    points,
    scouting,
    strengths,
    styles,
    win_odds,
)
from matchledger.models import season_odds as odds
from matchledger.operators import current
from matchledger.plans.current_rows import (
    read_matches,
    read_player_stats,
    read_team_profile,
    read_team_stats,
)
from matchledger.session import new_scratch_dir
from matchledger.sources import inputs


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's final and peak Elo rating per competition.

    Ratings start at 1500, are updated after every match to reflect current strength, and carry over
    between seasons.
    """
    return elo.elo_ratings(read_matches(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's clubs on one scale, adjusted for opponent strength and home advantage.

    One rating point equals one goal of margin. Unlike league points, ratings are comparable between
    clubs that played different schedules.
    """
    return networks.schedule_adjusted_ratings(read_matches(spark, data_dir))


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's attacking and defensive strength per league season.

    Both are multipliers around 1 on the expected goal count, showing whether a team's results are
    driven by its attack or its defence.
    """
    return strengths.attack_defence_strengths(read_matches(spark, data_dir))


def season_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final points and its title, top-four and last-place probabilities.

    Runs 10,000 Monte Carlo simulations of the remaining fixtures using current team strengths. For
    a completed season, only tie-breaking is random.
    """
    return odds.season_odds(read_matches(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all clubs by PageRank on the win graph.

    Wins over higher-ranked clubs carry more weight. The mean score is 1.
    """
    return networks.win_graph_pagerank(read_matches(spark, data_dir))


def connected_team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each season's match graph.

    Returns one row per season label and club. Ratings are not comparable across components.
    Deduplication is skipped because duplicate edges do not affect connectivity.
    """
    played_matches = current.filter_played_matches(inputs.raw_matches(spark, data_dir))
    return networks.connected_team_components(played_matches)


def home_advantage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competition's home win percentage with a 95% bootstrap confidence interval.

    The interval helps distinguish real differences between competitions from small-sample noise.
    """
    return home_advantage.home_advantage_intervals(read_matches(spark, data_dir))


def predict_match_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for each match from 2022 onwards.

    The model is trained on earlier matches. To avoid leakage, features use only each team's
    performance before the match date.
    """
    raw_matches = inputs.raw_matches(spark, data_dir)
    return training.forecast_results(raw_matches, new_scratch_dir(spark, "models"))


def points_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's points per match with the value predicted from its season statistics.

    A single linear regression is fitted across all league seasons to estimate the relative effects
    of possession, shooting and discipline.
    """
    return points.points_regression(
        read_team_profile(spark, data_dir), new_scratch_dir(spark, "models")
    )


def win_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each per-match statistic on the odds of winning.

    Returns one row per statistic. Unlike a correlation, each odds ratio controls for the other
    statistics and the venue.
    """
    matches = read_matches(spark, data_dir)
    team_stats = read_team_stats(spark, data_dir)
    return win_odds.fit_win_factor_model(matches, team_stats)


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons into four playing styles.

    The features are possession, shots, carries, fouls and offsides. A large ``distance`` indicates
    a team that does not fit any cluster well.
    """
    team_stats = read_team_stats(spark, data_dir)
    return styles.team_style_clusters(team_stats, new_scratch_dir(spark, "models"))


def estimate_missing_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's xG, imputing missing values from its shot statistics.

    The model is trained on statistics loaded before 2022. Imputation lets xG analyses cover seasons
    for which the source does not report it.
    """
    raw_advanced_stats = inputs.raw_advanced_stats(spark, data_dir)
    return training.estimate_xg(raw_advanced_stats, new_scratch_dir(spark, "models"))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar player seasons in the same position, across all competitions.

    Intended for scouting replacements. Seasons with at least 450 minutes played are compared on
    their attacking rates per 90 minutes.
    """
    return scouting.similar_players(read_player_stats(spark, data_dir))


def resolve_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player a single ID across clubs and seasons.

    Distinguishes transfers from different players with the same name. Returns one row per player,
    team, position and league season. Group by ``person_id`` to aggregate full careers.
    """
    return identities.resolve_player_identities(
        inputs.raw_player_stats(spark, data_dir),
        inputs.raw_matches(spark, data_dir),
        inputs.stored_players(spark, data_dir),
        inputs.stored_teams(spark, data_dir),
    )
