"""Streams that are stopped, resumed and fed out of order still end on the batch result."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchledger import schemas
from matchledger.plans.plain_sql import load_statements
from matchledger.sources import inputs
from matchledger.sources.shards import ShardedTable
from matchledger.sources.tables import Table
from matchledger.streaming import activity, loads, pairing, totals
from matchledger.streaming.arrivals import replay, watch_folder
from tests.support.builders import make_arrow_table, match
from tests.support.compare import assert_same_rows, run_statement
from tests.support.faults import inject_write_failures


class LandingZone:
    """A folder that a table's rows arrive in, a part at a time."""

    def __init__(self, spark, folder, spec):
        self.folder = Path(folder, f"landing_{spec.name}")
        self.spec = spec
        self.folder.mkdir()
        self.stream = watch_folder(spark, str(self.folder), spec, files_per_batch=1)

    def deliver(self, rows):
        pq.write_table(
            rows, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def deliver_thirds(self, data_dir, *thirds):
        rows = pq.read_table(f"{data_dir}/{self.spec.name}.parquet")
        for third in thirds:
            self.deliver(rows.take(list(range(third, len(rows), 3))))


def assert_matches_reference_sql(result, data_dir, name):
    columns, expected = run_statement(data_dir, load_statements()[name])
    assert_same_rows(result.select(*columns), expected)


def test_a_large_batch_reads_and_rewrites_only_its_own_shards(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path, schemas.RAW_MATCHES)
    location = str(tmp_path / "tables")
    table = ShardedTable(spark, location, schemas.LIVE_STANDINGS)

    def deliver(score, competitions, first_id):
        rows = (
            match("A", score, "B", competition_id=n, id=first_id + n)
            for n in competitions
        )
        landing.deliver(make_arrow_table("raw_matches", rows))
        totals.start_standings(landing.stream, location).awaitTermination()

    deliver("1-0", [0, 5_000], first_id=0)
    (untouched,) = (
        table.read()
        .filter("competition_id = 5000")
        .select("_metadata.file_path")
        .first()
    )
    read, opened = ShardedTable.read, []

    def recording_read(self, shards=None):
        rows = read(self, shards)
        opened.extend(Path(file).parent.name for file in rows.inputFiles())
        return rows

    monkeypatch.setattr(ShardedTable, "read", recording_read)
    deliver("0-1", range(1_200), first_id=10_000)
    assert opened and Path(untouched).parent.name not in opened
    assert Path(untouched).name in {
        Path(file).name for file in table.read().inputFiles()
    }
    winners = table.read().filter("points = 3").groupBy("team").count()
    assert_same_rows(winners, [("A", 1), ("B", 1_200)])
    assert table.unused_folders() == []


def test_a_partner_years_late_pairs_once_without_stream_state(
    spark, tmp_path, monkeypatch
):
    results = LandingZone(spark, tmp_path, schemas.RAW_MATCHES)
    stats = LandingZone(spark, tmp_path, schemas.RAW_ADVANCED_STATS)
    loads = [
        {"id": y, "match_url": str(y), "scraped_at": datetime(y, 1, 1)}
        for y in (2016, 2024)
    ]

    def catch_up():
        job = pairing.start_pairing(results.stream, stats.stream, str(tmp_path))
        job.awaitTermination()
        return job

    results.deliver(
        make_arrow_table(
            "raw_matches", [match("A", "1-0", "B", **load) for load in loads]
        )
    )
    for load in (loads[1], loads[0], loads[0]):
        stats.deliver(make_arrow_table("raw_advanced_stats", [{"team": "A", **load}]))
    inject_write_failures(monkeypatch, "match_stats_pairs", times=1, after=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        catch_up()
    assert catch_up().lastProgress.stateOperators == []
    pairs = pairing.read_pairs(spark, str(tmp_path)).select(
        "match_raw_id", "stats_raw_id"
    )
    assert_same_rows(pairs, [(2016, 2016), (2024, 2024)])


def test_a_week_is_168_hours_across_a_clock_change(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Lisbon"})
    loaded = datetime(2023, 3, 22)
    week_later = loaded + timedelta(hours=168)
    result = [match("A", "1-0", "B", match_url="m", scraped_at=loaded)]
    stats = [
        {
            "team": "B",
            "match_url": "m",
            "scraped_at": week_later + timedelta(microseconds=late),
        }
        for late in (0, 1)
    ]
    tables = [
        spark.createDataFrame(make_arrow_table(spec.name, rows), spec.ddl)
        for spec, rows in (
            (schemas.RAW_MATCHES, result),
            (schemas.RAW_ADVANCED_STATS, stats),
        )
    ]
    pair = (1, 1, "B", False, 0, None, None, 1, "2023")
    assert_same_rows(pairing.join_results_with_stats(*tables), [pair])


def test_history_is_replayed_in_several_batches(spark, sample, tmp_path):
    job = activity.start_activity_monitor(
        replay(spark, sample, schemas.RAW_MATCHES), str(tmp_path)
    )
    job.awaitTermination()
    sizes = [progress.numInputRows for progress in job.recentProgress]
    assert len(sizes) == 3 and sum(sizes) == inputs.raw_matches(spark, sample).count()
