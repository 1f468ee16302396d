"""Validation of key constraints, which Parquet does not enforce.

Each rule limits how many rows may use a key value. Counts are aggregated before the shuffle, so hot
keys add no cost, and rules with the same key type share table scans and a shuffle.
Partial aggregation does not help with unique ids, so they are packed into bitmaps of 64 ids per
row. Bitmap blocks, not-null rules and foreign keys all use bigint keys, so each fact table is
scanned only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, get, lit, when
from pyspark.sql.types import LongType

from matchledger import schemas
from matchledger.operators.star_schema import DIM_PLAYER_KEY

_UNLIMITED = str(2**63 - 1)


class KeyUsage(NamedTuple):
    """SQL expressions for how many uses of ``key`` each row of ``table`` contributes and allows.

    A row allows zero, one or unlimited uses. For id blocks, ``allowed`` is the row's bitmask.
    """

    table: str
    key: Sequence[str]
    uses: str
    allowed: str


class Rule(NamedTuple):
    """A named constraint on ``table``. Each use of a key value beyond its limit is a violation.

    ``id_column`` is set if the rule only requires that column to be non-null and unique.
    """

    table: str
    name: str
    tallies: Sequence[KeyUsage]
    id_column: str | None = None


def primary_key(table: str, column: str) -> Rule:
    """Require ``column`` to be non-null and unique."""
    usage = KeyUsage(table, [column], uses="1", allowed=f"{column} IS NOT NULL")
    return Rule(table, "primary_key", [usage], id_column=column)


def unique(table: str, columns: Sequence[str]) -> Rule:
    """Require the combination of ``columns`` to be unique, treating nulls as equal."""
    return Rule(table, "unique", [KeyUsage(table, columns, uses="1", allowed="1")])


def not_null(table: str, columns: Sequence[str]) -> Rule:
    """Require all of ``columns`` to be non-null."""
    any_null = " OR ".join(f"{column} IS NULL" for column in columns)
    return Rule(
        table, "not_null", [KeyUsage(table, ["0L"], uses=any_null, allowed="0")]
    )


def foreign_key(
    table: str, column: str, parent: str, keys: Sequence[str], name: str
) -> Rule:
    """Require non-null values of ``column`` to exist in any ``keys`` column of ``parent``."""
    child_usage = KeyUsage(table, [column], uses=f"{column} IS NOT NULL", allowed="0")
    parent_usages = (
        KeyUsage(parent, [key], uses="0", allowed=_UNLIMITED) for key in keys
    )
    return Rule(table, name, [child_usage, *parent_usages])


_TEAMS = ("home_team", "away_team")

# Constraints that the raw tables and exported dimensions could violate if loaded as is.
INPUT_RULES: tuple[Rule, ...] = (
    primary_key("raw_matches", "id"),
    unique("raw_matches", schemas.MATCH_KEY),
    not_null("raw_matches", _TEAMS),
    primary_key("raw_player_stats", "id"),
    unique("raw_player_stats", schemas.PLAYER_STATS_KEY),
    foreign_key("raw_player_stats", "team", "raw_matches", _TEAMS, "team_reference"),
    foreign_key(
        "raw_player_stats", "match_url", "raw_matches", ["match_url"], "match_reference"
    ),
    primary_key("raw_advanced_stats", "id"),
    unique("raw_advanced_stats", schemas.TEAM_STATS_KEY),
    foreign_key("raw_advanced_stats", "team", "raw_matches", _TEAMS, "team_reference"),
    foreign_key(
        "raw_advanced_stats",
        "match_url",
        "raw_matches",
        ["match_url"],
        "match_reference",
    ),
    primary_key("stored_teams", "team_id"),
    unique("stored_teams", ["team_name"]),
    primary_key("stored_players", "player_id"),
    unique("stored_players", DIM_PLAYER_KEY),
    foreign_key(
        "stored_players", "team_id", "stored_teams", ["team_id"], "team_reference"
    ),
)

_FIXTURE_IDS = ("date_id", "home_team_id", "away_team_id")

# Constraints that must hold after every warehouse load. Pre-existing duplicate players are kept.
WAREHOUSE_RULES: tuple[Rule, ...] = (
    primary_key("dim_teams", "team_id"),
    unique("dim_teams", ["team_name"]),
    primary_key("dim_date", "date_id"),
    unique("dim_date", ["full_date"]),
    primary_key("dim_players", "player_id"),
    foreign_key("dim_players", "team_id", "dim_teams", ["team_id"], "team_reference"),
    primary_key("fact_matches", "match_id"),
    not_null("fact_matches", _FIXTURE_IDS),
    foreign_key("fact_matches", "date_id", "dim_date", ["date_id"], "date_reference"),
    foreign_key(
        "fact_matches", "home_team_id", "dim_teams", ["team_id"], "home_team_reference"
    ),
    foreign_key(
        "fact_matches", "away_team_id", "dim_teams", ["team_id"], "away_team_reference"
    ),
    primary_key("fact_player_stats", "stat_id"),
    not_null("fact_player_stats", ("player_id", "team_id")),
    foreign_key(
        "fact_player_stats",
        "player_id",
        "dim_players",
        ["player_id"],
        "player_reference",
    ),
    foreign_key(
        "fact_player_stats", "team_id", "dim_teams", ["team_id"], "team_reference"
    ),
    primary_key("fact_advanced_stats", "stat_id"),
    not_null("fact_advanced_stats", ["team_id"]),
    foreign_key(
        "fact_advanced_stats", "team_id", "dim_teams", ["team_id"], "team_reference"
    ),
    foreign_key(
        "fact_advanced_stats",
        "match_id",
        "fact_matches",
        ["match_id"],
        "match_reference",
    ),
)


def check_constraints(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with ``table_name``, ``rule`` and ``violations`` (0 if it passes)."""
    by_key_type = defaultdict(lambda: defaultdict(list))
    bitmap_rule_ids = []
    for rule_id, rule in enumerate(rules):
        usages = rule.tallies
        if (
            rule.id_column
            and tables[rule.table].schema[rule.id_column].dataType == LongType()
        ):
            usages = [_build_id_block_usage(rule.table, rule.id_column)]
            bitmap_rule_ids.append(rule_id)
        for usage in usages:
            key_type = tuple(
                dtype for _, dtype in tables[usage.table].selectExpr(*usage.key).dtypes
            )
            by_key_type[key_type][usage.table].append(_to_struct_sql(rule_id, usage))
    violations = [
        _count_excess_uses(tables, structs, bitmap_rule_ids)
        for structs in by_key_type.values()
    ]

    spark = next(iter(tables.values())).sparkSession
    zeros = spark.range(len(rules), numPartitions=1).selectExpr(
        "int(id) AS rule", "0L AS surplus"
    )
    by_rule = reduce(DataFrame.union, violations, zeros).groupBy("rule")
    return by_rule.agg(F.sum("surplus").alias("violations")).select(
        get(lit([rule.table for rule in rules]), "rule").alias("table_name"),
        get(lit([rule.name for rule in rules]), "rule").alias("rule"),
        "violations",
    )


def _to_struct_sql(rule_id: int, usage: KeyUsage) -> str:
    key_fields = (
        f"{column} AS key_{position}" for position, column in enumerate(usage.key)
    )
    count_fields = f"bigint({usage.uses}) AS uses, bigint({usage.allowed}) AS allowed"
    return f"struct({rule_id} AS rule, {', '.join([*key_fields, count_fields])})"


def _build_id_block_usage(table: str, column: str) -> KeyUsage:
    """Build a bitmap usage that allows one row per distinct non-null id in each block of 64 ids."""
    bitmask = f"zeroifnull(shiftleft(1L, int({column} & 63)))"
    return KeyUsage(table, [f"shiftright({column}, 6)"], uses="1", allowed=bitmask)


def _count_excess_uses(
    tables: Mapping[str, DataFrame],
    structs: Mapping[str, list[str]],
    bitmap_rule_ids: list[int],
) -> DataFrame:
    """Count the rows over the limit for each rule and key value, scanning each table once."""
    scans = (
        tables[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        for table, struct_exprs in structs.items()
    )
    usages = reduce(DataFrame.union, scans).filter("uses != 0 OR allowed != 0")
    by_key = usages.groupBy(*usages.drop("uses", "allowed").columns)
    bits = bit_or("allowed")
    allowed = when(col("rule").isin(bitmap_rule_ids), bit_count(bits)).otherwise(bits)
    excess = (F.sum("uses") - allowed).alias("surplus")
    return by_key.agg(excess).filter("surplus > 0").select("rule", "surplus")
