"""Squad registrations, with same-name players disambiguated by birth date and birthplace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    day,
    expr,
    floor,
    max_by,
    month,
    struct,
    when,
    year,
)

from matchledger.operators.skew import lookup
from matchledger.schemas import LEAGUE_SEASON, PLAYER_SEASON, TEAM_SEASON
from matchledger.session import checkpoint

BIRTH_COLUMNS = ("birth_date", "birthplace")
PERSON_KEY = ("player_name", *BIRTH_COLUMNS)


def build_squad_lists(registrations: DataFrame) -> DataFrame:
    """Deduplicate registrations, apply corrections and impute unambiguous birth details.

    Rows in a squad with the same name, position and birthplace are versions of one record; the
    most recently loaded non-null birth date is kept.
    """
    id_if_dated = when(col("birth_date").isNotNull(), col("id"))
    deduplicated = registrations.groupBy(*PLAYER_SEASON, "birthplace").agg(
        max_by("birth_date", id_if_dated).alias("birth_date")
    )
    return _impute_birth_details(checkpoint(deduplicated)).distinct()


def summarise_registered_careers(squad_lists: DataFrame) -> DataFrame:
    """Summarise each person's seasons and clubs. Unidentifiable rows (no birth date) are dropped."""
    return (
        squad_lists.dropna(subset="birth_date")
        .groupBy(*PERSON_KEY)
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count_distinct("season").alias("seasons"),
            count_distinct("team").alias("clubs"),
        )
    )


def compute_squad_age_profile(squad_lists: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each squad's size and age profile, with ages as of the league season's first match."""
    season_starts = matches.groupBy(*LEAGUE_SEASON).agg(
        F.min("match_date").alias("opening_day")
    )
    squad_members = (
        squad_lists.dropna(subset="team").select(*TEAM_SEASON, *PERSON_KEY).distinct()
    )
    age = _completed_years("birth_date", "opening_day")
    return (
        lookup(squad_members, season_starts, LEAGUE_SEASON, "left")
        .groupBy(*TEAM_SEASON)
        .agg(
            count("*").alias("players"),
            count(age).alias("known_ages"),
            avg(age).alias("mean_age"),
            count_if(age < 23).alias("under_23"),
            count_if(age > 30).alias("over_30"),
        )
    )


def _impute_birth_details(registrations: DataFrame) -> DataFrame:
    """Fill missing birth details when exactly one person with complete details matches.

    Rows match on name plus whichever of birth date and birthplace is present, or on name and club
    if both are null. Each match key is aggregated to one row, so common names cause no fan-out.
    """
    club = struct("competition_id", "team")
    complete_records = registrations.dropna(subset=BIRTH_COLUMNS).withColumns(
        {"club": club, "birth": struct(*BIRTH_COLUMNS)}
    )
    grouping_sets = [["player_name", column] for column in (*BIRTH_COLUMNS, "club")]
    unambiguous_births = (
        complete_records.groupingSets(grouping_sets, *PERSON_KEY, "club")
        .agg(F.min("birth").alias("birth"), F.max("birth").alias("rival"))
        .filter("birth = rival")
    )
    use_club_key = expr(
        "birth_date IS NULL AND birthplace IS NULL AND team IS NOT NULL"
    )
    keyed_registrations = registrations.withColumn("club", when(use_club_key, club))
    return lookup(
        keyed_registrations, unambiguous_births, [*PERSON_KEY, "club"], "left"
    ).select(
        *PLAYER_SEASON,
        *(coalesce(name, f"birth.{name}").alias(name) for name in BIRTH_COLUMNS),
    )


def _completed_years(start_col: str, end_col: str) -> Column:
    def to_yyyymmdd(date_col: str) -> Column:
        return (
            year(date_col).cast("long") * 10_000 + month(date_col) * 100 + day(date_col)
        )

    return floor((to_yyyymmdd(end_col) - to_yyyymmdd(start_col)) / 10_000)
