"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding), each as ``<name>.parquet``. The TOKENIZER_DIR environment variable points to the
directory of vocabulary files.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from matchledger.llm import bpe, decontamination, quality, toxicity, urls
from matchledger.llm.embeddings import find_near_duplicate_vectors
from matchledger.llm.lines import remove_boilerplate_lines
from matchledger.llm.simhash import find_near_duplicate_groups
from matchledger.llm.substrings import remove_repeated_passages
from matchledger.llm.token_counts import count_tokens

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SITE_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)

# URL keywords for advertising, gambling, pharmacy, adult and spam sites.
BLOCKED_PATTERNS = (
    "^ads^*track",
    "^bets^",
    "^casino^",
    "^cheap^*pills^",
    "^adult-*",
    "^porn^",
    "^xxx^",
    "^spam^",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> Path:
    """Return the path of a vocabulary file in TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and bytes."""
    rank_file = vocabulary_file(RANK_FILE)
    return bpe.decode(
        bpe.encode(read_table(spark, sf_dir, "documents"), rank_file), rank_file
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), vocabulary_file(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching site ``rule``, or else a blocked ``pattern``."""
    site_rules = urls.build_site_rules(
        _create_literal_df(spark, SITE_RULES, "host", "path", "verdict")
    )
    blocklist = [(pattern, urls.BLOCK) for pattern in BLOCKED_PATTERNS]
    pattern_rules = urls.build_pattern_rules(
        _create_literal_df(spark, blocklist, "pattern", "verdict")
    )
    return urls.classify_urls(
        read_table(spark, sf_dir, "pages"), site_rules.union(pattern_rules)
    ).select(
        "page_id",
        "host",
        "path",
        when(col("rule_kind") == urls.SITE, col("rule")).alias("rule"),
        "verdict",
        when(col("rule_kind") == urls.PATTERN, col("rule")).alias("pattern"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and hash the remaining text."""
    normalised_text = regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " ")
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a quality model on the corpus and return each document's ``score`` and ``keep`` flag."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs))
    return scored.select("doc_id", "score", "keep")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences. A third are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the representative."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using ``source`` as the host."""
    cleaned = remove_boilerplate_lines(
        read_table(spark, sf_dir, "documents"), col("source")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], *column_names: str
) -> DataFrame:
    """Build a small DataFrame from literals, so the executors need no Python workers."""
    structs = (
        struct(*(lit(v).alias(name) for name, v in zip(column_names, row)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
