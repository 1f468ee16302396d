"""Player metrics: impact, positions, appearances, squads and cards.

``player_stats`` must be deduplicated to the latest row per player and match, or player and season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from matchledger.functions import football
from matchledger.functions.numbers import percentage, share
from matchledger.functions.text import empty_to_null
from matchledger.operators.current import filter_per_match_stats
from matchledger.operators.ordering import with_rank
from matchledger.operators.seasons import align_with_previous_season
from matchledger.operators.sides import explode_match_sides
from matchledger.operators.skew import RangePartitioning, lookup
from matchledger.schemas import (
    LEAGUE_SEASON,
    PLAYER_KEY,
    PLAYER_SEASON,
    TEAM_SEASON,
    TEAM_STATS_KEY,
)
from matchledger.session import checkpoint, checkpoint_as_table

_IMPACT_TOTALS = ("n_rows", "goals", "assists", "pass_sum", "pass_count")
_PER_90_MEASURES = ("goals", "assists", "shots", "yellow_cards")
_NO_PARTITIONING = RangePartitioning(LEAGUE_SEASON, None)


def build_impact_aggregates() -> list[Column]:
    """Build the sum and count expressions for the impact score. Results can be re-aggregated."""
    return [
        F.count("*").alias("n_rows"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("pass_accuracy").alias("pass_sum"),
        F.count("pass_accuracy").alias("pass_count"),
    ]


def impact_score() -> Column:
    """Compute the impact score from the columns produced by ``build_impact_aggregates``."""
    return football.impact_score(
        col("goals"), col("assists"), col("pass_sum"), col("pass_count")
    )


def player_season_totals(player_stats: DataFrame) -> DataFrame:
    """Compute row count, minutes, goals, assists and impact score per player and league season."""
    totals = (
        player_stats.dropna(subset="team")
        .groupBy(*PLAYER_SEASON)
        .agg(*build_impact_aggregates(), F.sum("minutes_played").alias("minutes"))
    )
    score = impact_score().alias("impact_score")
    return totals.select(*PLAYER_SEASON, "n_rows", "minutes", "goals", "assists", score)


def top_players_per_team(
    player_stats: DataFrame, teams: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top ``count`` players by all-time impact score for each team in ``teams``.

    Spark applies the limit per task before the shuffle, so no task receives a large squad in full.
    """
    scored = (
        player_stats.groupBy(*PLAYER_KEY)
        .agg(*build_impact_aggregates())
        .dropna(subset=["team", "goals", "assists"])
        .withColumn("impact_score", impact_score())
    )
    order_by = [desc("impact_score"), "player_name", asc_nulls_last("position")]
    top_players = with_rank(scored, ["team"], order_by).filter(col("place") <= count)
    return top_players.join(teams, "team", "left_semi").select(
        "team", "place", "player_name", "position", "goals", "assists", "impact_score"
    )


def player_impact_by_name(player_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each player's totals and impact score using only the name as the join key.

    Comparing this with the player impact mart shows how much shared names and transfers inflate a
    score. Rows are aggregated by name before the lookup to avoid a many-to-many join.
    """
    totals = player_stats.groupBy(*PLAYER_KEY).agg(*build_impact_aggregates())
    flagged = lookup(totals, teams.withColumn("is_known", lit(True)), ["team"], "left")
    masked_cols = {c: when(col("is_known"), col(c)) for c in ("team", *_IMPACT_TOTALS)}
    sums = [F.sum(column).alias(column) for column in _IMPACT_TOTALS]
    players = checkpoint(
        flagged.withColumns(masked_cols).groupBy(*PLAYER_KEY).agg(*sums)
    )

    totals_by_name = players.groupBy("player_name").agg(
        F.count("*").alias("namesakes"), *sums
    )
    impact_by_name = totals_by_name.filter("n_rows > 0").select(
        "player_name",
        "namesakes",
        col("n_rows").alias("matches_played"),
        "goals",
        "assists",
        impact_score().alias("impact_score"),
    )
    return lookup(players.select(*PLAYER_KEY), impact_by_name, ["player_name"])


def position_profile(player_stats: DataFrame) -> DataFrame:
    """Compute per-90-minute rates and pass completion by season and first-listed position.

    Each rate uses only the minutes of rows where its measure is non-null. Measures are moved to a
    null-player copy of each row, so they aggregate map-side and only names are shuffled for the
    distinct count.
    """
    player = explode(array(struct("player_name", "team"), lit(None)))
    measure_cols = (
        "minutes_played",
        *_PER_90_MEASURES,
        "passes_completed",
        "passes_attempted",
    )
    main_position = empty_to_null(substring_index("position", ",", 1))

    def sum_where_not_null(column: str, required_col: str) -> Column:
        return F.sum(when(col(required_col).isNotNull(), col(column)))

    def per_90(measure: str) -> Column:
        scaled = F.sum(measure).cast("double") * football.MATCH_MINUTES
        return try_divide(scaled, sum_where_not_null("minutes_played", measure))

    completed = sum_where_not_null("passes_completed", "passes_attempted")
    attempted = sum_where_not_null("passes_attempted", "passes_completed")
    return (
        player_stats.filter("minutes_played > 0")
        .withColumn("player", player)
        .withColumns({name: when(isnull("player"), col(name)) for name in measure_cols})
        .groupBy(
            "season", coalesce(main_position, lit("UNKNOWN")).alias("main_position")
        )
        .agg(
            count_distinct("player").alias("players"),
            F.sum("minutes_played").alias("minutes"),
            *(
                per_90(measure).alias(f"{measure}_per_90")
                for measure in _PER_90_MEASURES
            ),
            share(completed, attempted).alias("pass_completion"),
        )
    )


def player_win_rate(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Compute each team's win rate with and without each of its players.

    Only matches with a reported line-up are included. Both inputs are first reduced to one row per
    match URL and team or player, so a URL shared by many matches and players causes no fan-out.
    """
    outcomes = (
        explode_match_sides(filter_per_match_stats(matches))
        .groupBy(*TEAM_STATS_KEY)
        .agg(F.count("*").alias("played"), F.sum("win").alias("won"))
    )
    # Add a null-player row to every line-up so that the same aggregation yields team totals.
    appearance_stats = filter_per_match_stats(player_stats).filter("minutes_played > 0")
    line_ups = appearance_stats.select(
        *TEAM_STATS_KEY, explode(array("player_name", lit(None))).alias("player_name")
    )
    line_ups = checkpoint_as_table(line_ups.distinct())
    totals = checkpoint(
        RangePartitioning.of(line_ups, TEAM_SEASON)
        .gather_with(line_ups, outcomes, TEAM_STATS_KEY)
        .dropna(subset="played")
        .groupBy(*TEAM_SEASON, "player_name")
        .agg(F.sum("played").alias("appearances"), F.sum("won").alias("wins"))
    )
    player_totals = totals.filter("player_name IS NOT NULL")
    team_totals = totals.filter("player_name IS NULL").selectExpr(
        *TEAM_SEASON, "appearances AS reported", "wins AS team_wins"
    )
    appearances = col("appearances")
    wins = col("wins")
    missed = col("reported") - appearances
    missed_wins = col("team_wins") - wins
    return lookup(player_totals, team_totals, TEAM_SEASON).select(
        *TEAM_SEASON,
        "player_name",
        appearances,
        missed.alias("missed"),
        percentage(wins, appearances).cast("decimal(5,2)").alias("win_rate_when_plays"),
        percentage(missed_wins, missed).cast("decimal(5,2)").alias("win_rate_without"),
    )


def squad_turnover(raw_player_stats: DataFrame) -> DataFrame:
    """Count player names each team retained, added and lost since the competition's prior season."""
    members = raw_player_stats.dropna(subset="team").select(*TEAM_SEASON, "player_name")
    aligned = align_with_previous_season(members.distinct(), seasons_from=members)
    partition_cols = (*LEAGUE_SEASON, "player_name")
    membership = (
        aligned.repartition(*partition_cols)
        .groupBy(*partition_cols, "team", "previous_season")
        .agg(
            bool_or("is_current").alias("now"),
            bool_or(~col("is_current")).alias("before"),
        )
        .withColumn(
            "in_league", bool_or("before").over(Window.partitionBy(*partition_cols))
        )
    )
    in_current = col("now")
    in_previous = col("before")
    squads = membership.groupBy(*TEAM_SEASON, "previous_season").agg(
        count_if(in_current).alias("squad_size"),
        count_if(in_current & in_previous).alias("kept"),
        count_if(~in_previous).alias("arrived"),
        count_if(~in_current).alias("departed"),
        count_if(~in_previous & col("in_league")).alias("arrived_from_rivals"),
    )
    return squads.filter("squad_size > 0 AND kept + departed > 0")


def referee_profile(
    matches: DataFrame,
    player_stats: DataFrame,
    partitioning: RangePartitioning = _NO_PARTITIONING,
) -> DataFrame:
    """Compute the home win percentage and cards shown to each side per competition and referee.

    Given a league season ``partitioning``, matches are joined to cards and aggregated in tasks of
    bounded size, and only each referee's season totals are shuffled again.
    """
    cards = (
        filter_per_match_stats(player_stats)
        .groupBy(*TEAM_STATS_KEY)
        .agg(
            zeroifnull(F.sum("yellow_cards")).alias("yellow"),
            zeroifnull(F.sum("red_cards")).alias("red"),
        )
    )
    sides = partitioning.gather_with(
        explode_match_sides(matches.filter("referee != ''")), cards, TEAM_STATS_KEY
    )
    is_home = col("is_home")
    yellow = col("yellow")
    season_totals = sides.groupBy(*LEAGUE_SEASON, "referee").agg(
        count_if(is_home).alias("matches"),
        count_if(is_home & (col("result") == football.WIN)).alias("home_wins"),
        count_distinct(when(yellow.isNotNull(), col("raw_id"))).alias(
            "reported_matches"
        ),
        zeroifnull(F.sum(when(is_home, yellow))).alias("home_yellow"),
        zeroifnull(F.sum(when(~is_home, yellow))).alias("away_yellow"),
        zeroifnull(F.sum("red")).alias("red_cards"),
    )
    sum_cols = ("reported_matches", "home_yellow", "away_yellow", "red_cards")
    return season_totals.groupBy("competition_id", "referee").agg(
        F.sum("matches").alias("matches"),
        share(F.sum("home_wins"), F.sum("matches")).alias("home_win_pct"),
        *(F.sum(column).alias(column) for column in sum_cols),
    )
