"""Player entity resolution: assign one id per person across clubs and seasons.

The sources identify players by name only. A *spell* is a name and position at one club in one
competition. Three rules link spells to the same person:

* Spells at the same club in different competitions are linked, unless the club plays in so many
  competitions at once that it must be fielding separate squads.
* A spell that starts soon after another ends is a transfer. Overlapping spells are different players
  with the same name. A transfer to another competition is linked unless it is ambiguous because
  another player with the same name and position leaves or arrives in the same years.
* All spells with the same name in a competition are linked, even across loans and missed seasons,
  unless the name appears there in two positions, or at two clubs either simultaneously or in more
  than one season.

Each link depends only on its own evidence, so it remains stable as unrelated players are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    isnull,
    max_by,
    struct,
    when,
    year,
)

from matchledger.functions.text import empty_to_null
from matchledger.operators.club_names import suggest_clubs
from matchledger.operators.components import connected_components
from matchledger.operators.current import (
    filter_per_match_stats,
    plan_squad_partitioning,
    get_team_names,
)
from matchledger.operators.ordering import with_previous_values
from matchledger.operators.skew import RangePartitioning, lookup
from matchledger.operators.star_schema import lookup_team_name
from matchledger.schemas import (
    LEAGUE_SEASON,
    PLAYER_SEASON,
    TEAM_SEASON,
    TEAM_STATS_KEY,
)
from matchledger.session import checkpoint, checkpoint_as_table

MAX_COMPETITIONS_PER_SQUAD = 2
MAX_DAYS_BETWEEN_CLUBS = 550
MAX_SEASONS_AWAY = 2

_SPELL = ("club", "player_name", "role", "competition_id")
_STORED_PLAYER = ("team", "player_name", "position")


def resolve_player_identities(
    raw_player_stats: DataFrame,
    raw_matches: DataFrame,
    players: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Assign a ``person_id`` to each league season, team, name and position in the raw player rows.

    Args:
        players: The stored player dimension.
        teams: The stored team dimension, used to look up each player's team name.

    Returns:
        The key columns plus ``club`` (the cleaned team name), ``person_id`` (the person's lowest
        raw row id) and ``stored_player_id`` (their lowest id in the player dimension, if any).
    """
    player_seasons = _clean_club_and_role(
        _build_player_seasons(raw_player_stats, raw_matches), raw_matches
    )
    spells = checkpoint(
        player_seasons.groupBy(*_SPELL).agg(
            F.min("first_id").alias("node"),
            *(F.min(column).alias(column) for column in ("opens", "arrived_by")),
            *(F.max(column).alias(column) for column in ("stayed_until", "closes")),
        )
    )
    components = connected_components(_link_spells(spells, player_seasons, raw_matches))
    spell_labels = spells.join(components, "node", "left").select(
        *_SPELL, coalesce("component", "node").alias("person")
    )
    stored_ids = lookup_team_name(players, teams, "inner").selectExpr(
        *_STORED_PLAYER, "player_id AS stored"
    )
    enriched = RangePartitioning.of(player_seasons, _STORED_PLAYER).gather_with(
        player_seasons, stored_ids, _STORED_PLAYER
    )
    labelled = checkpoint(
        RangePartitioning.of(player_seasons, _SPELL).gather_with(
            enriched, spell_labels, _SPELL
        )
    )
    person_ids = labelled.groupBy("person").agg(
        F.min("first_id").alias("person_id"), F.min("stored").alias("stored_player_id")
    )
    return lookup(labelled, person_ids, ["person"]).select(
        *PLAYER_SEASON, "club", "person_id", "stored_player_id"
    )


def _build_player_seasons(
    raw_player_stats: DataFrame, raw_matches: DataFrame
) -> DataFrame:
    """Build one row per player season with bounds on the player's dates at the club.

    ``opens`` and ``closes`` are the outer bounds, ``arrived_by`` is the latest possible arrival and
    ``stayed_until`` is the earliest possible departure. Per-match rows give exact dates; season
    totals fall back to the season's date range.
    """
    match_keys = (*LEAGUE_SEASON, "match_url")
    dated_matches = raw_matches.dropna(subset="match_date")
    match_dates = (
        filter_per_match_stats(dated_matches)
        .groupBy(*match_keys)
        .agg(max_by("match_date", "id").alias("day"))
    )
    season_bounds = dated_matches.groupBy(*LEAGUE_SEASON).agg(
        F.min("match_date").alias("season_start"),
        F.max("match_date").alias("season_end"),
    )
    line_ups = (
        filter_per_match_stats(raw_player_stats).select(*TEAM_STATS_KEY).distinct()
    )
    player_seasons = (
        plan_squad_partitioning(raw_player_stats)
        .gather_with(
            raw_player_stats, lookup(line_ups, match_dates, match_keys), TEAM_STATS_KEY
        )
        .groupBy(*PLAYER_SEASON)
        .agg(
            F.min("id").alias("first_id"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    return checkpoint(
        lookup(
            player_seasons, checkpoint_as_table(season_bounds), LEAGUE_SEASON, "left"
        ).select(
            *PLAYER_SEASON,
            "first_id",
            coalesce("first", "season_start").alias("opens"),
            coalesce("first", "season_end").alias("arrived_by"),
            coalesce("last", "season_start").alias("stayed_until"),
            coalesce("last", "season_end").alias("closes"),
        )
    )


def _clean_club_and_role(
    player_seasons: DataFrame, raw_matches: DataFrame
) -> DataFrame:
    """Derive ``club`` and ``role`` from team and position, correcting misspellings and filling nulls."""
    corrections = suggest_clubs(
        player_seasons.select(*TEAM_SEASON).dropna().distinct(), raw_matches
    )
    cleaned = lookup(
        player_seasons, checkpoint_as_table(corrections), TEAM_SEASON, "left"
    ).withColumns(
        {"club": coalesce("suggestion", "team"), "role": empty_to_null(col("position"))}
    )
    cleaned = checkpoint(cleaned.drop("suggestion", "distance"))
    filled = _fill_if_unambiguous(
        cleaned, cleaned, "club", (*LEAGUE_SEASON, "player_name", "role")
    )
    return checkpoint(
        _fill_if_unambiguous(
            filled, cleaned, "role", ("competition_id", "player_name", "club")
        )
    )


def _fill_if_unambiguous(
    df: DataFrame, reference: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``column`` where ``reference`` has one distinct value for the same ``keys``.

    Only groups containing a null are aggregated, and non-null rows bypass the final join.
    """
    null_rows = checkpoint_as_table(df.filter(isnull(column)).drop(column))
    unique_value = when(F.min(column) == F.max(column), F.min(column))
    reference_groups = lookup(
        reference, null_rows.select(*keys), keys, "left_semi"
    ).groupBy(*keys)
    filled = lookup(
        null_rows, reference_groups.agg(unique_value.alias(column)), keys, "left"
    )
    return df.dropna(subset=column).unionByName(filled)


def _link_spells(
    spells: DataFrame, player_seasons: DataFrame, raw_matches: DataFrame
) -> DataFrame:
    """Return all edges between spells of the same person, skipping names with only one spell."""
    repeated_names = spells.groupBy("player_name").count().filter("count > 1")
    spells = checkpoint(lookup(spells, repeated_names, ["player_name"], "left_semi"))
    squad_edges = checkpoint(_link_same_squad(spells, raw_matches))
    transfer_edges = checkpoint(_link_transfers(spells))
    edges = squad_edges.union(transfer_edges).union(
        _link_moves_abroad(spells, squad_edges, transfer_edges)
    )
    return edges.union(_link_single_careers(spells, player_seasons))


def _link_same_squad(spells: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Link a player's spells at the same club in different competitions."""
    matches_with_year = raw_matches.withColumn("year", year("match_date")).dropna(
        subset="year"
    )
    multi_squad_clubs = (
        get_team_names(matches_with_year, ("competition_id", "year"))
        .groupBy(col("team").alias("club"), "year")
        .count()
        .filter(col("count") > MAX_COMPETITIONS_PER_SQUAD)
    )
    member_keys = ("player_name", "role", "club")
    member_groups = spells.dropna(subset="club").groupBy(*member_keys)
    first_spells = member_groups.agg(
        count("*").alias("spells"), F.min("node").alias("b")
    ).filter("spells > 1")
    single_squad_members = lookup(
        first_spells, multi_squad_clubs, ["club"], "left_anti"
    )
    return lookup(spells, single_squad_members, member_keys).select(
        col("node").alias("a"), "b"
    )


def _follows_previous_spell() -> Column:
    """Return whether the spell in ``before`` ended shortly before the current row's spell began."""
    within_max_gap = datediff("opens", "before.closes") <= MAX_DAYS_BETWEEN_CLUBS
    return within_max_gap & (col("before.stayed_until") < col("arrived_by"))


def _link_transfers(spells: DataFrame) -> DataFrame:
    """Link each spell ``a`` to the previous spell ``b`` in its competition if the dates fit a transfer."""
    eligible_spells = spells.dropna(subset=["club", "opens"])
    partition_keys = ("player_name", "role", "competition_id")
    sort_keys = ("opens", "closes", "node")
    spell_struct = struct("node", "stayed_until", "closes")
    return (
        with_previous_values(
            eligible_spells, partition_keys, sort_keys, spell_struct, count=1
        )
        .withColumn("before", get("previous", 0))
        .filter(_follows_previous_spell())
        .select(col("node").alias("a"), col("before.node").alias("b"))
    )


def _link_moves_abroad(
    spells: DataFrame, squad_edges: DataFrame, transfer_edges: DataFrame
) -> DataFrame:
    """Link an arrival to a departure when each is the other's only candidate.

    Only arrivals and departures not already matched by a transfer are considered. An arrival's
    candidates are departures in the same or previous year. They are counted rather than enumerated,
    which avoids a join explosion on common names.
    """
    player_keys = ("player_name", "role")
    merged_spells = checkpoint(
        spells.dropna(subset=["club", "opens"])
        .join(squad_edges.toDF("node", "squad"), "node", "left")
        .join(transfer_edges.toDF("node", "came_from"), "node", "left")
        .join(transfer_edges.toDF("went_to", "node"), "node", "left")
        .groupBy(*player_keys, coalesce("squad", "node").alias("node"))
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("opens", "arrived_by", "came_from")
            ),
            *(
                F.max(column).alias(column)
                for column in ("stayed_until", "closes", "went_to")
            ),
        )
    )
    spell_struct = struct("node", "stayed_until", "closes")
    departures = (
        merged_spells.filter("went_to IS NULL")
        .withColumn("year", explode(array(year("closes"), year("closes") + 1)))
        .groupBy(*player_keys, "year")
        .agg(
            count("*").alias("leavers"),
            F.min(spell_struct).alias("one"),
            F.max(spell_struct).alias("other"),
        )
    )
    arrivals = merged_spells.filter("came_from IS NULL").withColumn(
        "year", year("opens")
    )
    return (
        lookup(arrivals, departures, (*player_keys, "year"))
        .filter("leavers - int(node IN (one.node, other.node)) = 1")
        .withColumn("before", expr("if(one.node = node, other, one)"))
        .filter(_follows_previous_spell() & (col("before.closes") < col("opens")))
        .groupBy(col("before.node").alias("b"))
        .agg(F.min("node").alias("a"), count("*").alias("claims"))
        .filter("claims = 1")
        .select("a", "b")
    )


def _link_single_careers(spells: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """Link all spells with the same name in a competition if they are consistent with one career."""
    name_keys = ("player_name", "competition_id")
    spell_counts = spells.groupBy(*name_keys).agg(
        count("*").alias("spells"), F.min("node").alias("b")
    )
    repeated_names = spell_counts.filter("spells > 1")

    seasons = (
        lookup(player_seasons, repeated_names, name_keys)
        .groupBy(*name_keys, "b", "season")
        .agg(
            expr("min(club) < max(club) AS two_clubs"),
            expr("max(arrived_by) <= min(stayed_until) AS at_once"),
            F.min("role").alias("first_role"),
            F.max("role").alias("last_role"),
            F.min("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
    )
    seasons_away = datediff(F.max("closes"), F.min("opens")) / 365 - count("*")
    is_single_career = (
        expr("count_if(two_clubs AND at_once) = 0 AND count_if(two_clubs) <= 1")
        & F.min("first_role").eqNullSafe(F.max("last_role"))
        & (seasons_away <= MAX_SEASONS_AWAY)
    )
    careers = (
        seasons.groupBy(*name_keys, "b")
        .agg(is_single_career.alias("fits"))
        .filter("fits")
    )
    return lookup(spells, careers, name_keys).select(col("node").alias("a"), "b")
