"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from matchledger.llm import bpe
from matchledger.llm.batches import sanitize_text
from matchledger.llm.decontamination import drop_contaminated
from matchledger.llm.frames import settle
from matchledger.llm.lines import remove_boilerplate_lines
from matchledger.llm.quality import drop_low_quality, fit_quality_model
from matchledger.llm.queries import RANK_FILE, read_table, vocabulary_file
from matchledger.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop low-quality, null and empty documents."""
    return drop_low_quality(docs, fit_quality_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document without dropping any rows.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    packed = docs.select(struct("*").alias("row"), "doc_id", "source", "text")
    cleaned = remove_boilerplate_lines(packed, col("source"))
    n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and encode/decode round-trip flag."""
    ranks = vocabulary_file(RANK_FILE)
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
