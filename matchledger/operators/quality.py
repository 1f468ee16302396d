"""Data quality checks on the raw tables: coverage, missing fixtures and reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from matchledger.operators import current
from matchledger.operators.sides import join_match_stats, explode_match_sides
from matchledger.operators.skew import lookup, repartition_by_hash
from matchledger.schemas import LEAGUE_SEASON, TEAM_SEASON, TEAM_STATS_KEY
from matchledger.session import checkpoint

# Target number of expected fixtures generated per salt bucket of a league.
FIXTURES_PER_PART = 250_000


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``table_name`` and ``n_rows``."""
    counts = (
        df.select(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def measure_coverage(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Profile each measure per league season: row, non-null and negative counts, min and max."""
    profiles = [expr(f"""struct(
                '{measure}' AS measure,
                count(*) AS n_rows,
                count({measure}) AS n_filled,
                count_if({measure} < 0) AS n_negative,
                CAST(min({measure}) AS decimal(18,2)) AS min_value,
                CAST(max({measure}) AS decimal(18,2)) AS max_value
            )""") for measure in measures]
    season_profiles = df.groupBy(*LEAGUE_SEASON).agg(array(*profiles).alias("profiles"))
    return season_profiles.select(*LEAGUE_SEASON, inline("profiles"))


def check_schedule_completeness(
    raw_matches: DataFrame, part_size: int = FIXTURES_PER_PART
) -> DataFrame:
    """Return the fixtures of a double round-robin season with no result or more than one.

    ``status`` is ``replayed`` for multiple results, ``unusable`` if rows exist but none is a
    result, and ``missing`` if there is no row. Each expected fixture is either played or
    reported, so the cost is bounded by input plus output size. Teams with a full set of home
    results are skipped, and a large league's home teams are salted into buckets.
    """
    fixture_key = [*LEAGUE_SEASON, "home_team", "away_team"]
    played_date_count = count_distinct(when(current.is_played(), col("match_date")))
    fixture_counts = checkpoint(
        raw_matches.filter(current.has_two_teams())
        .groupBy(*fixture_key)
        .agg(played_date_count.alias("matches"))
    )

    sides = fixture_counts.filter("matches > 0").select(
        *LEAGUE_SEASON,
        posexplode(array("home_team", "away_team")).alias("side", "team"),
    )
    num_teams = count("*").over(Window.partitionBy(*LEAGUE_SEASON))
    teams = (
        sides.groupBy(*TEAM_SEASON)
        .agg(count_if(col("side") == 0).alias("hosted"))
        .withColumns(
            {
                "size": num_teams,
                "parts": least(num_teams, ceil(num_teams * num_teams / part_size)),
            }
        )
    )
    home_teams = teams.filter("hosted < size - 1").select(
        *LEAGUE_SEASON,
        pmod(xxhash64("team"), "parts").alias("part"),
        col("team").alias("home_team"),
    )
    away_teams = teams.select(
        *LEAGUE_SEASON,
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        col("team").alias("away_team"),
    )
    salted_key = [*LEAGUE_SEASON, "part"]
    expected = (
        repartition_by_hash(home_teams, salted_key)
        .join(repartition_by_hash(away_teams, salted_key), salted_key)
        .filter("home_team != away_team")
    )

    status = when(col("matches").isNull(), "missing").otherwise("unusable")
    unplayed_fixtures = (
        expected.join(fixture_counts, fixture_key, "left")
        .select(
            *fixture_key, zeroifnull("matches").alias("matches"), status.alias("status")
        )
        .filter("matches = 0")
    )
    return unplayed_fixtures.union(
        fixture_counts.filter("matches > 1").withColumn("status", lit("replayed"))
    )


def goals_reconciliation(
    matches: DataFrame, player_stats: DataFrame, team_stats: DataFrame
) -> DataFrame:
    """Reconcile each side's goals and shots with its players' totals for that match."""
    player_totals = (
        current.filter_per_match_stats(player_stats)
        .groupBy(*TEAM_STATS_KEY)
        .agg(
            count("*").alias("players"),
            F.sum("goals").alias("player_goals"),
            F.sum("shots").alias("player_shots"),
        )
    )
    sides = lookup(explode_match_sides(matches), player_totals, TEAM_STATS_KEY)
    goal_gap = col("player_goals") - col("goals_for")
    status = (
        when(goal_gap == 0, "equal")
        .when(goal_gap < 0, "fewer")
        .when(goal_gap > 0, "more")
    )
    return join_match_stats(sides, team_stats, "left").select(
        "raw_id",
        "team",
        "players",
        "player_goals",
        col("goals_for").alias("team_goals"),
        status.otherwise("unknown").alias("goal_status"),
        "player_shots",
        col("shots").alias("team_shots"),
        (col("shots") - col("player_shots")).alias("shot_gap"),
    )
