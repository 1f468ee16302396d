"""Player metrics and summary statistics for the player table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchledger.operators import players, sketches, squads
from matchledger.operators.current import (
    get_current_matches,
    plan_league_partitioning,
    filter_played_matches,
)
from matchledger.plans.current_rows import (
    read_matches,
    read_player_stats,
    read_team_names,
)
from matchledger.sources import inputs


def player_impact_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impact scores with name as the only join key, to show the effect of name collisions.

    Each player gets the combined totals of all players with that name. Use this only for comparison
    with the player impact mart, not for ranking.
    """
    stats = read_player_stats(spark, data_dir)
    teams = read_team_names(spark, data_dir)
    return players.player_impact_by_name(stats, teams)


def top_players_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's top three players by impact score.

    Aggregates across all seasons and competitions. Players whose goals or assists were never
    reported have no score.
    """
    stats = read_player_stats(spark, data_dir)
    teams = read_team_names(spark, data_dir)
    return players.top_players_per_team(stats, teams)


def position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-90-minute rates and pass completion by position and season.

    Players are grouped by their first-listed position. The results are baselines for each position.
    """
    return players.position_profile(read_player_stats(spark, data_dir))


def player_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate with and without each of its players.

    Returns one row per player, team and league season. Only matches with a reported line-up are
    included, so missing data is not treated as a player's absence.
    """
    matches = read_matches(spark, data_dir)
    stats = read_player_stats(spark, data_dir)
    return players.player_win_rate(matches, stats)


def squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each club's retained, incoming and outgoing players between consecutive seasons.

    Returns one row per club with a squad in both seasons, including the number of arrivals from
    other clubs in the same competition.
    """
    return players.squad_turnover(inputs.raw_player_stats(spark, data_dir))


def squad_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each club's registered players per season, with their dates and places of birth.

    Repeated and corrected registrations are deduplicated. A missing date or place is filled from
    the player's other registrations, unless another player with the same name also matches.
    """
    return squads.build_squad_lists(inputs.player_registrations(spark, data_dir))


def registered_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered player's first and last season, season count and club count.

    Players are keyed by name, date of birth and place of birth, which links transfers and separates
    players with the same name. An uncorrected date error splits one player into two.
    """
    return squads.summarise_registered_careers(squad_lists(spark, data_dir))


def squad_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered squad's size, mean age, and counts of young and old players.

    Ages are completed years as of the league season's first match, and null until it is played.
    """
    matches = filter_played_matches(inputs.raw_matches(spark, data_dir))
    return squads.compute_squad_age_profile(squad_lists(spark, data_dir), matches)


def referee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referee's home win rate and card totals for home and away players.

    Returns one row per referee and competition. ``reported_matches`` is the number of matches
    included in the card totals.
    """
    raw_matches = inputs.raw_matches(spark, data_dir)
    partitioning = plan_league_partitioning(raw_matches)
    matches = get_current_matches(partitioning.gather(raw_matches))
    stats = read_player_stats(spark, data_dir)
    return players.referee_profile(matches, stats, partitioning)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of names, clubs and players, per season and overall.

    The estimates need a single scan and are accurate to within a few percent, which is enough to
    size the player dimension.
    """
    return sketches.approx_distinct_players(inputs.raw_player_stats(spark, data_dir))


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of per-match measures for each position.

    Returns one row per position, measure and percentile, as benchmarks for identifying unusual
    performances.
    """
    return sketches.approx_player_quantiles(read_player_stats(spark, data_dir))


def frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player and club names frequent enough to skew a join on name.

    Returns names that appear in at least 1 in 500 rows. Joins on name must treat these as hot keys.
    """
    return sketches.frequent_names(inputs.raw_player_stats(spark, data_dir))
