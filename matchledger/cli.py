"""Load saved football statistics pages into a warehouse, keep it current and analyse it."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.jobs import catalog, raw_layer, training
from matchledger.jobs.end_to_end import run_all_layers
from matchledger.jobs.incremental import refresh_warehouse, update_results
from matchledger.jobs.layout import Layout
from matchledger.jobs.mart_layer import run_mart_layer, store_metric_correlations
from matchledger.jobs.report import run_season_report
from matchledger.jobs.warehouse import RawTables, run_warehouse_layer
from matchledger.plans.current_rows import read_matches, read_team_stats
from matchledger.plans.registry import discover_queries
from matchledger.session import build_session, build_local_session
from matchledger.sources import inputs
from matchledger.streaming import activity, loads, pairing, totals
from matchledger.streaming.arrivals import watch_folder

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Each streaming job with the layer that it writes to and the tables that it follows.
STREAMS = {
    "schedules": (loads.start_schedule_load, "raw", [schemas.SAVED_PAGES]),
    "teams": (loads.start_team_load, "warehouse", [schemas.RAW_MATCHES]),
    "standings": (totals.start_standings, "live", [schemas.RAW_MATCHES]),
    "players": (totals.start_player_totals, "live", [schemas.RAW_PLAYER_STATS]),
    "activity": (activity.start_activity_monitor, "live", [schemas.RAW_MATCHES]),
    "pairs": (
        pairing.start_pairing,
        "live",
        [schemas.RAW_MATCHES, schemas.RAW_ADVANCED_STATS],
    ),
}

# Each training job with the table that it learns from.
MODELS = {
    "results": (training.forecast_results, schemas.RAW_MATCHES),
    "xg": (training.estimate_xg, schemas.RAW_ADVANCED_STATS),
}


def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load all layers, from saved pages to league tables."""
    return run_all_layers(spark, options.pages, options.layout.root)


def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the rows of saved pages to the raw tables."""
    return raw_layer.run_raw_layer(spark, options.pages, options.layout.raw)


def reload(spark: SparkSession, options: Namespace) -> None:
    """Replace the raw matches of each league season that has a newer schedule page."""
    raw_layer.replace_seasons(
        inputs.saved_pages(spark, options.pages), options.layout.raw
    )


def transform(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the star schema from the raw tables."""
    return run_warehouse_layer(spark, _raw_location(options), options.layout.warehouse)


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild only the facts of the league seasons that recent raw rows have changed."""
    raw = RawTables.open(spark, _raw_location(options))
    return refresh_warehouse(raw, options.layout.warehouse, options.since)


def results(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge recent raw matches into the match results and league tables alone."""
    raw_matches = inputs.raw_matches(spark, _raw_location(options))
    return update_results(raw_matches, options.layout.root, options.since)


def marts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the team performance, win factor and player impact marts from the star schema."""
    return run_mart_layer(spark, options.layout.warehouse, options.layout.marts)


def correlate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the mart of how each per-match metric goes with winning, goals and xG."""
    matches = read_matches(spark, _raw_location(options))
    team_stats = read_team_stats(spark, _raw_location(options))
    return store_metric_correlations(matches, team_stats, options.layout.marts)


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the season report from the star schema and the marts."""
    layout = options.layout
    layers = (_raw_location(options), layout.warehouse, layout.marts, layout.reports)
    return run_season_report(spark, *layers, options.compare)["headlines"]


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and store a model on the rows before a date, and grade it on the recent ones."""
    job, source = MODELS[options.model]
    rows = inputs.read_input(spark, _raw_location(options), source)
    return job(rows, options.layout.models, options.since)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    start, layer, followed = STREAMS[options.job]
    arriving = (
        watch_folder(
            spark, f"{options.landing}/{spec.name}", spec, options.files_per_batch
        )
        for spec in followed
    )
    start(
        *arriving, getattr(options.layout, layer), options.interval
    ).awaitTermination()


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query the stored tables and views by name."""
    return catalog.query_warehouse(spark, options.layout.root, options.question)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query."""
    return discover_queries()[options.name](spark, options.data)


def unused(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the folders of replaced and unfinished loads, for a retention job."""
    return catalog.unused_folders(spark, options.layout.root)


def build_parser() -> ArgumentParser:
    """The commands and their arguments."""
    pages, root, raw, since = (ArgumentParser(add_help=False) for _ in range(4))
    pages.add_argument(
        "pages",
        help="folder with saved_pages.parquet, or with <competition>/<season>/<file>.html",
    )
    root.add_argument(
        "layout", type=Layout, metavar="root", help="folder that holds all layers"
    )
    raw.add_argument("--raw", help="take the raw tables from this folder instead")
    since.add_argument(
        "since", type=date.fromisoformat, help="the first day that is recent"
    )

    parser = ArgumentParser(prog="matchledger", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        name, purpose = command.__name__, command.__doc__
        sub = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--cores", type=int, help="run on this many cores of this machine"
        )
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        return sub

    for page_load in (run, ingest, reload):
        add(page_load, pages, root)
    add(transform, root, raw)
    add(refresh, root, raw, since)
    add(results, root, raw, since)
    add(marts, root)
    add(correlate, root, raw)
    add(report, root, raw).add_argument(
        "--compare",
        nargs="+",
        default=(),
        metavar="TEAM",
        help="default: each season's top four",
    )
    add(train, root, raw, since).add_argument("model", choices=MODELS)

    streaming = add(stream, root)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "landing", help="folder with one subfolder of Parquet files per table"
    )
    streaming.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    streaming.add_argument("--files-per-batch", type=int, default=1_000)

    add(sql, root).add_argument("question", help="Spark SQL text")
    named = add(query)
    named.formatter_class, named.epilog = RawDescriptionHelpFormatter, _query_list()
    named.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    named.add_argument("data", help="folder with the input tables, such as a raw layer")
    add(unused, root)
    return parser


def execute(spark: SparkSession, options: Namespace) -> None:
    """Carry out a parsed command, and write or print its result if it has one."""
    result = options.command(spark, options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    execute(
        build_local_session(options.cores) if options.cores else build_session(),
        options,
    )


def _query_list() -> str:
    summaries = {
        name: found.__doc__.splitlines()[0]
        for name, found in discover_queries().items()
    }
    return "\n".join(f"{name}: {summary}" for name, summary in summaries.items())


def _raw_location(options: Namespace) -> str:
    return options.raw or options.layout.raw
