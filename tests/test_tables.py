"""Stored tables commit loads atomically and give readers immutable snapshots."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from matchledger.schemas import TableSpec
from matchledger.sources import tables
from matchledger.sources.inputs import read_input
from matchledger.sources.tables import Table
from tests.support.compare import assert_same_rows

NOTES = TableSpec(
    "notes",
    {
        "id": "bigint",
        "season": "string",
        "team": "string",
        "loaded_at": "timestamp_ntz",
    },
    stamp="loaded_at",
    by_season=True,
    upsert_key=("season", "team"),
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), NOTES)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "id bigint, season string, team string"
    )


def content(table):
    return table.read().drop("loaded_at")


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().isEmpty()
    assert dict(table.read().dtypes) == NOTES.columns


def test_overwrite_replaces_and_append_adds(table, notes):
    table.append(notes((1, "2023", "A")))
    assert table.overwrite(notes((2, "2023", "B"), (3, "2024", "C"))) == 2
    table.append(notes((4, "2023", "B")))
    assert_same_rows(
        content(table), [(2, "2023", "B"), (3, "2024", "C"), (4, "2023", "B")]
    )
    assert table.read().filter("loaded_at IS NULL").isEmpty()


def test_upsert_replaces_all_rows_for_matching_keys_only(table, notes):
    table.overwrite(
        notes((1, "2023", "A"), (2, "2023", "A"), (3, "2024", "A"), (4, "2023", None))
    )
    table.upsert(notes((5, "2023", "A"), (6, "2023", None)))
    table.append(notes((7, "2023", "A"), (8, "2023", None)))
    table.upsert(notes((9, "2023", None)))
    assert sorted(row.id for row in table.read().collect()) == [3, 5, 7, 9]


def test_upsert_removes_listed_keys_that_have_no_new_rows(table, notes):
    table.overwrite(
        notes((1, "2023", "A"), (2, "2023", None), (3, "2024", "A"), (4, "2024", "B"))
    )
    table.upsert(notes((5, "2024", "B")), replacing=notes((0, "2023", None)))
    table.upsert(notes(), replacing=notes((0, "2024", "A")))
    assert_same_rows(content(table), [(1, "2023", "A"), (5, "2024", "B")])


def test_empty_batch_is_noop_except_for_overwrite(table, notes):
    table.overwrite(notes((1, "2023", "A")))
    assert (table.append(notes()), table.upsert(notes())) == (0, 0)
    assert table.read().count() == 1
    table.overwrite(notes())
    assert table.read().isEmpty()


def test_insert_if_absent_keeps_existing_rows_and_assigns_new_ids(table, notes):
    table.overwrite(notes((40, "2023", "B"), (7, "2023", None)))
    incoming_df = notes(
        (0, "2023", "C"), (0, "2023", "B"), (0, "2023", "A"), (0, "2023", None)
    )
    assert [table.insert_if_absent(incoming_df, ["team"]) for _ in range(2)] == [2, 0]
    id_by_team = {row.team: row.id for row in table.read().collect()}
    assert (
        id_by_team[None] == 7
        and 40 == id_by_team["B"] < id_by_team["A"] < id_by_team["C"]
    )


def test_failed_load_is_not_committed_and_does_not_block_next_load(spark, table, notes):
    table.overwrite(notes((1, "2023", "A")))
    failing_col = (
        when(col("id") == 99, raise_error("lost")).otherwise("B").alias("team")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            spark.range(100).select("id", lit("2023").alias("season"), failing_col)
        )
    assert_same_rows(content(table), [(1, "2023", "A")])
    table.append(notes((2, "2023", "B")))
    assert table.read().count() == 2


def test_files_without_commit_marker_are_ignored(table, notes, tmp_path):
    table.overwrite(notes((1, "2023", "A")))
    notes((2, "2023", "B")).write.parquet(
        f"{tmp_path}/notes/load=2", partitionBy="season"
    )
    table.append(notes((3, "2023", "C")))
    assert sorted(row.id for row in table.read().collect()) == [1, 3]


def test_overwrite_from_same_table_preserves_reader_snapshot(table, notes):
    table.overwrite(notes((1, "2023", "A")))
    snapshot_df = content(table)
    table.overwrite(snapshot_df.withColumn("id", col("id") + 1))
    assert (snapshot_df.first().id, table.read().first().id) == (1, 2)


def test_upserts_are_compacted_into_one_load(table, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    for version in range(3):
        table.upsert(
            notes((version, "2023", "A"), (10 + version, "2023", str(version)))
        )
    assert sorted(row.id for row in table.read().collect()) == [2, 10, 11, 12]
    unused_loads = [Path(folder).name for folder in table.unused_folders()]
    assert unused_loads == ["load=1", "load=2", "load=3"]


def test_appends_are_compacted_into_one_load(table, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_LOADS", 2)
    rows = [(1, "2023", "A"), (2, "2023", "A")]
    assert [table.append(notes(row)) for row in rows] == [1, 1]
    assert_same_rows(content(table), rows)
    assert len(table.unused_folders()) == 2


def test_partitioning_preserves_arbitrary_season_labels(table, notes):
    labels = ["", "03", "3", "21/22", " é%=", "null", "..", "é" * 300, "é" * 301]
    rows = [(n, label, "A") for n, label in enumerate(labels)]
    table.overwrite(notes(*rows))
    assert_same_rows(content(table), rows)


def test_read_input_raises_for_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_input(spark, str(tmp_path / "nowhere"), NOTES)
