"""Test the predefined corpus queries and the pipeline on the sample tables."""

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from matchledger.llm import bpe, plain_sql, queries
from matchledger.llm.frames import settle
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import simulate_executor_loss

REFERENCE_SQL = {
    queries.url_verdicts: plain_sql.URL_VERDICTS,
    queries.repeated_passages: plain_sql.REPEATED_PASSAGES,
    queries.benchmark_overlap: plain_sql.BENCHMARK_OVERLAP,
    queries.embedding_groups: plain_sql.EMBEDDING_GROUPS,
    queries.boilerplate_free_texts: plain_sql.BOILERPLATE_FREE_TEXTS,
}


@pytest.fixture(scope="module")
def small_sample(samples):
    return str(samples / "sf0.001")


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_after_executor_loss(spark, sample, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        cursor = connection.execute(REFERENCE_SQL[query])
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result = query(spark, sample)
    simulate_executor_loss(spark)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_bpe_round_trip_returns_expected_digests(spark, small_sample):
    docs = queries.read_table(spark, small_sample, "documents")
    encoded = bpe.encode(docs, queries.vocabulary_file(queries.RANK_FILE))
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in (ids_csv, text)),
        )
        for doc_id, text, ids in collect_rows(
            encoded.select("doc_id", "text", "token_ids")
        )
        for ids_csv in [",".join(map(str, ids))]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_sample), expected)


def test_quality_predictions_agree_with_unseen_labels(spark, sample):
    labels = queries.read_table(spark, sample, "labels")
    scored = queries.quality_scores(spark, sample).join(labels, "doc_id")
    keep_rates = dict(
        scored.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_toxicity_model_classifies_held_out_documents(spark, large_sample):
    labels = queries.read_table(spark, large_sample, "labels")
    scored = (
        queries.toxicity_scores(spark, large_sample).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    clean_preds, toxic_preds = (
        [r.predicted for r in scored if r.held_out and r.toxic == y] for y in (0, 1)
    )
    assert (
        sum(clean_preds) / len(clean_preds) < 0.01
        and sum(toxic_preds) / len(toxic_preds) > 0.8
    )


def test_every_pipeline_stage_takes_effect(spark, sample):
    tables = [queries.read_table(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(settle(stage(spark, tables[-1], sample)))
        simulate_executor_loss(spark)
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    assert tables[2].filter("n_chars != length(text)").count() == 0

    raw, filtered, trimmed, deduplicated, decontaminated = (
        dict(collect_rows(table.select("doc_id", "text"))) for table in tables[:-1]
    )
    assert filtered.items() < raw.items()
    assert trimmed.keys() == filtered.keys() and trimmed != filtered
    assert deduplicated.items() < trimmed.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    assert decontaminated.items() < deduplicated.items()
    assert_same_rows(
        tables[-1].select("doc_id", "round_trips"), [(n, True) for n in decontaminated]
    )


@pytest.mark.parametrize("n_copies", [0, 2])
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, small_sample, tmp_path, n_copies
):
    text = "The river runs to the sea, and the town lies on its bank."
    rows = [
        (1, text, None, None, None),
        (None, text, "en", "a", 3),
        (2, None, "en", "a", 0),
    ]
    schema = queries.read_table(spark, small_sample, "documents").schema
    docs = with_clashing_columns(spark.createDataFrame(rows * n_copies, schema))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "benchmark.parquet").symlink_to(f"{small_sample}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "round_trips")
    assert collect_rows(result) == [(1, True)] * (n_copies > 0)
