"""Season report tables for exploratory analysis across all league seasons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from matchledger.functions.football import AWAY_LABEL, HOME_LABEL
from matchledger.jobs.mart_layer import Marts
from matchledger.jobs.steps import run_concurrently
from matchledger.jobs.warehouse import Warehouse
from matchledger.operators import cohort, correlation, league, results
from matchledger.operators.sides import explode_match_sides, aggregate_team_records
from matchledger.operators.skew import lookup
from matchledger.schemas import LEAGUE_SEASON
from matchledger.session import checkpoint
from matchledger.sources import inputs
from matchledger.sources.tables import materialize


def run_season_report(
    spark: SparkSession,
    raw_location: str,
    warehouse_location: str,
    mart_location: str,
    report_location: str,
    compared_teams: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write the report tables and return them by name. ``headlines`` summarizes each season.

    The comparison tables cover ``compared_teams``, defaulting to each season's top four.
    """
    warehouse = Warehouse(spark, warehouse_location)
    performance = Marts(warehouse, mart_location).team_performance.read()
    profile = league.build_team_profile(
        warehouse.with_team_names(performance),
        warehouse.with_team_names(warehouse.team_stats.read()),
    )
    matches, profile = run_concurrently(
        spark,
        partial(checkpoint, warehouse.match_summary()),
        partial(checkpoint, profile),
    )
    if compared_teams:
        cohort_profile = cohort.filter_teams(profile, compared_teams)
    else:
        cohort_profile = league.top_teams(profile, cohort.COHORT_SIZE)
    player_stats = inputs.raw_player_stats(spark, raw_location)
    tables = {
        "result_distribution": results.result_distribution(matches),
        "goals_per_round": results.goals_per_round(matches),
        "home_away_goals": results.home_away_goals(matches),
        "home_away_win_rates": results.home_away_win_rates(matches),
        "correlation_matrix": correlation.correlation_matrix(profile),
        "rank_correlations": correlation.rank_correlations(profile),
        "top_teams": league.top_teams(profile),
        **_build_comparison_tables(matches, cohort_profile),
        "headlines": headlines(matches, performance, profile, player_stats),
    }
    return _write_tables(spark, tables, report_location)


def run_team_comparison(
    teams: DataFrame, matches: DataFrame, team_stats: DataFrame, report_location: str
) -> DataFrame:
    """Write the match list, win rates and leaderboards for the teams in the ``team`` column.

    Each run overwrites the previous output. Returns one summary row per team, including teams
    with no matches, with the match list's total row count as ``cohort_rows``.
    """
    teams = teams.select("team").distinct()
    matches = checkpoint(matches)
    profile = league.build_team_profile(
        aggregate_team_records(explode_match_sides(matches)), team_stats
    )
    cohort_profile = checkpoint(lookup(profile, teams, ["team"], "left_semi"))
    tables = _write_tables(
        teams.sparkSession,
        _build_comparison_tables(matches, cohort_profile),
        report_location,
    )

    def count_wins(venue: str) -> Column:
        return count_if((col("win") == 1) & (col("mando") == venue))

    team_matches, win_rates, leaderboards = (
        df.groupBy("team") for df in tables.values()
    )
    summaries = (
        win_rates.agg(count("*").alias("league_seasons")),
        team_matches.agg(
            count("*").alias("match_rows"),
            count_wins(HOME_LABEL).alias("home_wins"),
            count_wins(AWAY_LABEL).alias("away_wins"),
            *(
                F.sum(column).alias(column)
                for column in ("goals_scored", "goals_conceded")
            ),
        ),
        leaderboards.agg(count_if(col("place") == 1).alias("first_places")),
    )
    for summary in summaries:
        teams = teams.join(summary, "team", "left")
    count_cols = [
        "league_seasons",
        "match_rows",
        "home_wins",
        "away_wins",
        "first_places",
    ]
    cohort_row_count = lit(tables["cohort_matches"].count()).cast("bigint")
    return teams.fillna(0, count_cols).withColumn("cohort_rows", cohort_row_count)


def headlines(
    matches: DataFrame,
    performance: DataFrame,
    profile: DataFrame,
    player_stats: DataFrame,
) -> DataFrame:
    """Summarize each league season: counts, goals per match, result rates and top profiled team."""
    join_keys = list(LEAGUE_SEASON)
    leaders = league.top_teams(profile, 1).select(
        *join_keys, col("team").alias("leader"), col("points").alias("leader_points")
    )
    kpis = (
        results.compute_season_kpis(matches)
        .join(performance.groupBy(*join_keys).agg(count("*").alias("teams")), join_keys)
        .join(
            player_stats.groupBy(*join_keys).agg(count("*").alias("player_rows")),
            join_keys,
            "left",
        )
        .join(leaders, join_keys, "left")
    )
    return kpis.fillna({"player_rows": 0}).select(
        *join_keys,
        "matches",
        "teams",
        "player_rows",
        "avg_goals",
        "home_win_pct",
        "away_win_pct",
        "draw_pct",
        "leader",
        "leader_points",
    )


def _build_comparison_tables(
    matches: DataFrame, cohort_profile: DataFrame
) -> dict[str, DataFrame]:
    team_matches = cohort.cohort_matches(matches, cohort_profile)
    return {
        "cohort_matches": team_matches,
        "cohort_venue_win_rate": cohort.cohort_venue_win_rate(team_matches),
        "cohort_leaderboards": cohort.cohort_leaderboards(cohort_profile),
    }


def _write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    writes = (partial(materialize, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))
