"""The warehouse layer: build three dimension tables and three fact tables from the raw tables.

Dimensions are append-only, so surrogate keys are stable. Facts are rebuilt in full or per league
season. Both modes are idempotent: repeating a load or rerunning an interrupted one gives the same
rows.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from matchledger import schemas
from matchledger.jobs.steps import run_concurrently, with_retry
from matchledger.operators import marts, star_schema
from matchledger.operators.changes import filter_by_batch_keys
from matchledger.operators.constraints import WAREHOUSE_RULES, check_constraints
from matchledger.operators.quality import count_table_rows
from matchledger.operators.skew import GroupSizes
from matchledger.schemas import LEAGUE_SEASON
from matchledger.sources import inputs
from matchledger.sources.tables import Table


class RawTables(NamedTuple):
    """The source tables for a warehouse load."""

    matches: DataFrame
    player_stats: DataFrame
    advanced_stats: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, raw_location: str) -> RawTables:
        """Read the three raw tables from ``raw_location`` with their declared schemas."""
        return cls(
            inputs.raw_matches(spark, raw_location),
            inputs.raw_player_stats(spark, raw_location),
            inputs.raw_advanced_stats(spark, raw_location),
        )


class ConstraintError(RuntimeError):
    """Raised when stored tables violate a key constraint."""


class Warehouse:
    """The star schema stored in one directory.

    By default, a fact load overwrites the whole table. If ``changed`` lists league seasons, only
    those are overwritten, and the input must include all their raw rows. A listed season with no
    remaining facts is cleared.
    """

    def __init__(
        self, spark: SparkSession, location: str, changed: DataFrame | None = None
    ):
        self.spark = spark
        self.changed = changed
        self.teams = Table(spark, location, schemas.DIM_TEAMS)
        self.dates = Table(spark, location, schemas.DIM_DATE)
        self.players = Table(spark, location, schemas.DIM_PLAYERS)
        self.matches = Table(spark, location, schemas.FACT_MATCHES)
        self.player_stats = Table(spark, location, schemas.FACT_PLAYER_STATS)
        self.team_stats = Table(spark, location, schemas.FACT_ADVANCED_STATS)
        self.invalid_fixtures = Table(spark, location, schemas.INVALID_FIXTURES)

    def read_all(self) -> dict[str, DataFrame]:
        """Return the six dimension and fact tables, keyed by name."""
        dimensions = (self.teams, self.dates, self.players)
        facts = (self.matches, self.player_stats, self.team_stats)
        return {table.spec.name: table.read() for table in (*dimensions, *facts)}

    def in_scope(self, table: Table) -> DataFrame:
        """Return the rows of ``table`` in the changed league seasons, or all for a full load."""
        df = table.read(seasons_of=self.changed)
        return (
            df
            if self.changed is None
            else filter_by_batch_keys(df, self.changed, LEAGUE_SEASON)
        )

    def replace(self, table: Table, df: DataFrame, gathered: bool = False) -> int:
        """Overwrite the ``in_scope`` rows of ``table`` with ``df``."""
        if self.changed is None:
            return table.overwrite(df, gathered=gathered)
        return table.upsert(df, replacing=self.changed, gathered=gathered)

    def load_all(self, raw: RawTables) -> None:
        """Load teams and dates, then players, then the facts."""
        self._load_match_dimensions(raw.matches)
        sizes = with_retry(
            self.spark, partial(self._load_and_size_players, raw.player_stats)
        )

        def load_match_and_team_facts() -> int:
            return self.load_match_facts(raw.matches) + self.load_team_facts(
                raw.advanced_stats
            )

        load_player_facts = partial(self.load_player_facts, raw.player_stats, sizes)
        run_concurrently(self.spark, load_match_and_team_facts, load_player_facts)

    def load_match_star(self, raw_matches: DataFrame) -> None:
        """Load only the match facts and the two dimensions they reference."""
        self._load_match_dimensions(raw_matches)
        with_retry(self.spark, partial(self.load_match_facts, raw_matches))

    def load_team_star(self, raw: RawTables) -> None:
        """Load all tables except the player dimension and player facts."""
        self.load_match_star(raw.matches)
        with_retry(self.spark, partial(self.load_team_facts, raw.advanced_stats))

    def load_player_star(self, raw: RawTables) -> GroupSizes | None:
        """Load only the player facts and the two dimensions they reference.

        Returns:
            Per-player group sizes in the raw data, if known. These are upper bounds on the
            players' fact row counts.
        """
        with_retry(self.spark, partial(self.load_teams, raw.matches))
        sizes = with_retry(
            self.spark, partial(self._load_and_size_players, raw.player_stats)
        )
        with_retry(self.spark, partial(self.load_player_facts, raw.player_stats, sizes))
        return sizes

    def load_teams(self, raw_matches: DataFrame) -> int:
        """Insert new teams into the team dimension."""
        return self.add_teams(star_schema.dim_teams(raw_matches))

    def add_teams(self, names: DataFrame) -> int:
        """Insert distinct ``team_name`` rows with ids unused by any existing team or player row."""
        return self.teams.insert_if_absent(
            names, ["team_name"], self.players.highest("team_id")
        )

    def load_dates(self, raw_matches: DataFrame) -> int:
        """Insert new match dates into the date dimension."""
        new_dates = self.dates.absent(star_schema.dim_date(raw_matches), ["full_date"])
        return self.dates.append(new_dates)

    def load_players(
        self, raw_player_stats: DataFrame, observation: Observation | None = None
    ) -> int:
        """Insert new players into the player dimension. Teams must be loaded first."""
        teams = self.teams.read()
        candidates = star_schema.dim_players(raw_player_stats, teams, observation)
        new_players = star_schema.find_new_players(
            candidates, self.players.read(), teams
        )
        return self.players.append(new_players, number_by=star_schema.DIM_PLAYER_KEY)

    def set_aside_invalid_fixtures(self, raw_matches: DataFrame) -> int:
        """Quarantine fixtures with a missing team or the same home and away team."""
        invalid = star_schema.invalid_fixtures(raw_matches)
        return self.replace(self.invalid_fixtures, invalid.hint("rebalance"))

    def load_match_facts(self, raw_matches: DataFrame) -> int:
        """Rebuild the match facts. Teams and dates must be loaded first."""
        facts = star_schema.fact_matches(
            raw_matches, self.dates.read(), self.teams.read()
        )
        return self.replace(self.matches, facts)

    def load_player_facts(
        self, raw_player_stats: DataFrame, sizes: GroupSizes | None = None
    ) -> int:
        """Rebuild the player facts.

        Teams and players must be loaded first. Passing ``sizes`` avoids an extra scan.
        """
        players = self.players.read()
        teams = self.teams.read()
        facts = star_schema.fact_player_stats(raw_player_stats, players, teams, sizes)
        return self.replace(self.player_stats, facts, gathered=True)

    def load_team_facts(self, raw_advanced_stats: DataFrame) -> int:
        """Rebuild the team statistics facts. Teams and match facts must be loaded first."""
        teams = self.teams.read()
        matches = self.matches.read()
        facts = star_schema.fact_advanced_stats(raw_advanced_stats, teams, matches)
        return self.replace(self.team_stats, facts)

    def match_summary(self) -> DataFrame:
        """Return the match facts joined to their dates and team names."""
        return marts.match_summary(
            self.matches.read(), self.dates.read(), self.teams.read()
        )

    def with_team_names(self, df: DataFrame) -> DataFrame:
        """Join on ``team_id`` to add the team name as ``team``."""
        return star_schema.lookup_team_name(df, self.teams.read(), "inner")

    def with_player_names(
        self, df: DataFrame, sizes: GroupSizes | None = None
    ) -> DataFrame:
        """Join on ``player_id`` to add the player's name, team and position."""
        return star_schema.lookup_player_details(
            df, self.players.read(), self.teams.read(), sizes
        )

    def violations(self) -> DataFrame:
        """Count the stored rows that violate each key constraint."""
        return check_constraints(self.read_all(), WAREHOUSE_RULES)

    def require_constraints(self) -> None:
        """Raise ``ConstraintError`` if any uniqueness or foreign key constraint is violated."""
        violated_rules = self.violations().filter("violations > 0").collect()
        if violated_rules:
            raise ConstraintError(
                "; ".join("{} {}: {} rows".format(*rule) for rule in violated_rules)
            )

    def _load_and_size_players(self, raw_player_stats: DataFrame) -> GroupSizes | None:
        observation = Observation()
        n_inserted = self.load_players(raw_player_stats, observation)
        # Adaptive execution may prune a plan that yields no rows, along with its observed metrics.
        return GroupSizes(**observation.get) if n_inserted else None

    def _load_match_dimensions(self, raw_matches: DataFrame) -> None:
        loaders = (self.load_teams, self.load_dates, self.set_aside_invalid_fixtures)
        run_concurrently(
            self.spark, *(partial(loader, raw_matches) for loader in loaders)
        )


def run_warehouse_layer(
    spark: SparkSession, raw_location: str, warehouse_location: str
) -> DataFrame:
    """Build or update the star schema from raw tables, validate its keys and return row counts."""
    warehouse = Warehouse(spark, warehouse_location)
    warehouse.load_all(RawTables.open(spark, raw_location))
    warehouse.require_constraints()
    return count_table_rows(warehouse.read_all())
