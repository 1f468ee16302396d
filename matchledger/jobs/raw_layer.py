"""Raw layer ingestion: parse saved pages into typed rows and quarantine invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by

from matchledger import schemas
from matchledger.jobs.steps import with_retry
from matchledger.operators import ingest
from matchledger.operators import pages as page_tables
from matchledger.operators.changes import filter_by_batch_keys
from matchledger.operators.skew import lookup
from matchledger.schemas import LEAGUE_SEASON, TableSpec
from matchledger.session import checkpoint, checkpoint_as_table, checkpoint_with_metrics
from matchledger.sources import inputs
from matchledger.sources.tables import Table

log = logging.getLogger(__name__)

SITE_ORIGIN_SETTING = "spark.matchledger.siteOrigin"


@dataclass(frozen=True)
class PageLoad:
    """Configuration for loading one raw table from saved pages.

    Attributes:
        name: The load's name in reports.
        sources: The HTML tables to read.
        find: Extracts rows of text cells from a set of pages.
        parse: Casts and validates the extracted rows.
        row_key: The column that uniquely identifies a row within a page.
    """

    name: str
    table: TableSpec
    quarantine: TableSpec
    sources: tuple[page_tables.Source, ...]
    find: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]
    row_key: str

    @property
    def key(self) -> tuple[str, ...]:
        """The composite row key, which is also the sort order for storage and id assignment."""
        return ("season", "competition_id", "page_id", self.row_key)


@dataclass(frozen=True)
class LoadCounts:
    """Counts of rows extracted from pages, successfully parsed, rejected and newly saved."""

    found: int
    parsed: int
    rejected: int
    saved: int


def parse_schedule(rows: DataFrame) -> DataFrame:
    """Parse schedule rows, resolving links against the session's configured site origin."""
    origin = rows.sparkSession.conf.get(SITE_ORIGIN_SETTING, ingest.SITE_ORIGIN)
    return ingest.ingest_matches(rows, origin)


MATCHES = PageLoad(
    "matches",
    schemas.RAW_MATCHES,
    schemas.REJECTED_MATCHES,
    sources=(page_tables.SCHEDULE,),
    find=ingest.schedule_rows,
    parse=parse_schedule,
    row_key="row_pos",
)
PLAYER_STATS = PageLoad(
    "player_stats",
    schemas.RAW_PLAYER_STATS,
    schemas.REJECTED_PLAYER_STATS,
    sources=(page_tables.PLAYERS,),
    find=ingest.player_rows,
    parse=ingest.ingest_players,
    row_key="row_pos",
)
ADVANCED_STATS = PageLoad(
    "advanced_stats",
    schemas.RAW_ADVANCED_STATS,
    schemas.REJECTED_ADVANCED_STATS,
    sources=page_tables.TEAM_SOURCES,
    find=ingest.team_page_rows,
    parse=ingest.ingest_team_stats,
    row_key="team",
)
PAGE_LOADS = (MATCHES, PLAYER_STATS, ADVANCED_STATS)


def run_raw_layer(
    spark: SparkSession, pages_location: str, raw_location: str
) -> DataFrame:
    """Load matches, players and team statistics, and return stored row counts per league season.

    ``pages_location`` contains a page table or a directory tree of saved files. The job is
    idempotent and can be restarted at any point: rows that are already stored are skipped.
    """
    pages = inputs.saved_pages(spark, pages_location)
    load_all(pages, raw_location)
    return count_stored_rows(pages, raw_location)


def load_all(pages: DataFrame, raw_location: str) -> dict[str, LoadCounts]:
    """Run the three page loads in order, retrying each once on failure."""
    return {
        load.name: with_retry(
            pages.sparkSession, partial(write_raw, load, pages, raw_location)
        )
        for load in PAGE_LOADS
    }


def write_raw(load: PageLoad, pages: DataFrame, raw_location: str) -> LoadCounts:
    """Ingest unprocessed pages into a raw table, then record them as loaded.

    The current rows do not depend on how pages are batched or on the order of the batches.
    """
    load_log = Table(pages.sparkSession, raw_location, schemas.LOADED_PAGES)
    new_pages = load_log.absent(page_tables.pages_of(pages, load.sources), ["page_id"])
    if new_pages.isEmpty():
        return LoadCounts(0, 0, 0, 0)
    ingest_pages = _append_pages if len(load.sources) == 1 else _merge_pages
    counts = ingest_pages(load, new_pages, raw_location)
    load_log.append(new_pages.withColumn("batch", lit(load_log.highest("batch") + 1)))
    log.info("%s: %s", load.name, counts)
    return counts


def replace_seasons(pages: DataFrame, raw_location: str) -> LoadCounts:
    """Overwrite each league season's raw matches from its latest page with valid rows.

    A season is left unchanged if no page yields a row for it, or if it was already loaded from
    the same or a newer page. All seasons in one call are replaced atomically.
    """
    table = Table(pages.sparkSession, raw_location, MATCHES.table)
    valid_rows, counts = _parse_and_quarantine(MATCHES, pages, raw_location)
    if counts.parsed:
        latest_pages = page_tables.newest_page_ids(valid_rows, per=())
        if table.exists():
            latest_pages = _with_latest_stored_page(latest_pages, table).filter(
                "(page_id <= stored_page) IS NOT TRUE"
            )
        rows = lookup(
            valid_rows, latest_pages, (*LEAGUE_SEASON, "page_id"), "left_semi"
        )
        counts = replace(counts, saved=table.upsert(rows, number_by=MATCHES.key))
    log.info("%s: %s", MATCHES.name, counts)
    return counts


def count_stored_rows(pages: DataFrame, raw_location: str) -> DataFrame:
    """Count ``saved`` and ``rejected`` rows per load, for every league season that has a page."""
    spark = pages.sparkSession
    tagged_dfs = [
        rows.select(
            *LEAGUE_SEASON, lit(load.name).alias("table_name"), lit(kind).alias("kind")
        )
        for load in PAGE_LOADS
        for kind, rows in (
            ("page", pages),
            ("saved", Table(spark, raw_location, load.table).read()),
            ("rejected", Table(spark, raw_location, load.quarantine).read()),
        )
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*LEAGUE_SEASON, "table_name")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("saved", "rejected")
            )
        )
    )


def filter_to_latest_pages(
    load: PageLoad, stored_rows: DataFrame, raw_location: str
) -> DataFrame:
    """Keep rows from each league season's latest loaded page. A malformed page yields no rows."""
    loaded_pages = _read_loaded_pages(stored_rows.sparkSession, raw_location, load)
    return lookup(
        stored_rows,
        page_tables.newest_page_ids(loaded_pages, per=()),
        ["page_id"],
        "left_semi",
    )


def _read_loaded_pages(
    spark: SparkSession, raw_location: str, load: PageLoad
) -> DataFrame:
    load_log = Table(spark, raw_location, schemas.LOADED_PAGES)
    return load_log.read().filter(page_tables.holds_any(load.sources)).drop("batch")


def _append_pages(load: PageLoad, pages: DataFrame, raw_location: str) -> LoadCounts:
    """Append the rows parsed from ``pages`` to the raw table.

    The warehouse determines recency by id, so rows from later pages must have higher ids. A
    league season is therefore renumbered when a late-arriving page is older than a stored one.
    """
    table = Table(pages.sparkSession, raw_location, load.table)
    valid_rows, counts = _parse_and_quarantine(load, pages, raw_location)
    new_rows, n_late = table.absent(valid_rows, ["page_id"]), 0
    if counts.parsed and table.exists():
        earliest_pages = new_rows.groupBy(*LEAGUE_SEASON).agg(
            F.min("page_id").alias("page_id")
        )
        late_seasons = checkpoint(
            _with_latest_stored_page(earliest_pages, table).filter(
                "page_id < stored_page"
            )
        )
        late_rows, new_rows = (
            lookup(new_rows, late_seasons, LEAGUE_SEASON, how)
            for how in ("left_semi", "left_anti")
        )
        if n_late := late_rows.count():
            _overwrite_and_renumber(load, table, late_seasons, late_rows, kept="true")
    n_appended = (
        table.append(new_rows, number_by=load.key) if counts.parsed > n_late else 0
    )
    return replace(counts, saved=n_late + n_appended)


def _merge_pages(load: PageLoad, pages: DataFrame, raw_location: str) -> LoadCounts:
    """Rebuild team rows for league seasons where ``pages`` has the latest version of a file.

    Only those pages are parsed. Text rows for the other files are reused from earlier loads.
    """
    spark = pages.sparkSession
    table, quarantine, staging = (
        Table(spark, raw_location, spec)
        for spec in (load.table, load.quarantine, schemas.TEAM_PAGE_ROWS)
    )
    loaded_pages = _read_loaded_pages(spark, raw_location, load).withColumn(
        "arrived", lit(False)
    )
    latest_pages = checkpoint_as_table(
        loaded_pages.unionByName(pages.drop("html").withColumn("arrived", lit(True)))
        .groupBy(*LEAGUE_SEASON, "file_name")
        .agg(
            F.max("page_id").alias("page_id"),
            max_by("arrived", "page_id").alias("arrived"),
        )
        .withColumn(
            "changed", F.max("arrived").over(Window.partitionBy(*LEAGUE_SEASON))
        )
        .filter("changed")
    )
    if latest_pages.isEmpty():
        return LoadCounts(0, 0, 0, 0)
    pages_to_parse = lookup(pages, latest_pages, ["page_id"], "left_semi")
    staging.append(load.find(staging.absent(pages_to_parse, ["page_id"])))

    validated, counts = _parse(
        load, ingest.team_rows(staging.read(seasons_of=latest_pages), latest_pages)
    )
    if counts.rejected or quarantine.exists():
        quarantine.upsert(
            ingest.rejected(validated).hint("rebalance"), replacing=latest_pages
        )
    if counts.parsed or table.exists():
        _overwrite_and_renumber(
            load,
            table,
            latest_pages,
            ingest.accepted(validated),
            kept="page_id IS NULL",
        )
    return replace(counts, saved=counts.parsed)


def _overwrite_and_renumber(
    load: PageLoad, table: Table, seasons: DataFrame, new_rows: DataFrame, kept: str
) -> int:
    """Overwrite ``seasons`` with ``new_rows`` plus existing rows matching the ``kept`` predicate.

    Ids are reassigned in page order. A row with no page id sorts after the pages stored before it.
    """
    if not table.exists():
        return table.append(new_rows, number_by=load.key)
    existing = filter_by_batch_keys(
        table.read(seasons_of=seasons), seasons, LEAGUE_SEASON
    )
    running_window = Window.partitionBy(*LEAGUE_SEASON).orderBy("id")
    existing = existing.withColumn(
        "turn", coalesce("page_id", F.max("page_id").over(running_window))
    )
    rows = existing.filter(kept).union(
        table.spec.project(new_rows).withColumn("turn", col("page_id"))
    )
    sort_cols = ("season", "competition_id", "turn", "id", load.row_key)
    return table.upsert(rows, number_by=sort_cols, replacing=seasons)


def _with_latest_stored_page(seasons: DataFrame, table: Table) -> DataFrame:
    """Add ``stored_page``, the latest page id in ``table`` for each league season."""
    stored_pages = page_tables.newest_page_ids(table.read_with_replaced(), per=())
    return seasons.join(
        stored_pages.toDF(*LEAGUE_SEASON, "stored_page"), list(LEAGUE_SEASON), "left"
    )


def _parse_and_quarantine(
    load: PageLoad, pages: DataFrame, raw_location: str
) -> tuple[DataFrame, LoadCounts]:
    """Parse the pages once, quarantine rejected rows, and return the valid rows and counts."""
    validated, counts = _parse(load, load.find(pages))
    if counts.rejected:
        quarantine = Table(pages.sparkSession, raw_location, load.quarantine)
        quarantine.append(
            quarantine.absent(ingest.rejected(validated), load.key).hint("rebalance")
        )
    return ingest.accepted(validated), counts


def _parse(load: PageLoad, extracted_rows: DataFrame) -> tuple[DataFrame, LoadCounts]:
    observation = Observation()
    validated, metrics = checkpoint_with_metrics(
        load.parse(extracted_rows.observe(observation, count("*").alias("rows"))),
        parsed=count_if(col("reason").isNull()),
        rejected=count("reason"),
    )
    return validated, LoadCounts(found=observation.get["rows"], saved=0, **metrics)
