"""Remove boilerplate lines repeated across a host's pages, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from matchledger.llm.frames import join_lookup, document_key, unique_column_name
from matchledger.operators.skew import lookup
from matchledger.session import checkpoint_as_table

MAX_RATIO = 0.02
MIN_PAGES = 5


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the ``host``, ``line_hash``, ``n_pages`` and ``ratio`` of each boilerplate line.

    ``ratio`` is the fraction of the host's pages containing the line and must exceed ``max_ratio``.
    To avoid removing all text from small hosts, the line must also appear on at least ``min_pages``
    pages, or on at least two pages with a ratio above 0.5. Lines are trimmed and compared by 64-bit
    hash. Blank lines are ignored.
    """
    hashes = array_distinct(array_compact(_line_hashes()))
    line_counts = (
        docs.select(host.alias("host"), explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min(min_pages, 2))
    )
    host_totals = docs.groupBy(host.alias("host")).agg(count("*").alias("host_pages"))
    return (
        lookup(line_counts, host_totals, ["host"])
        .selectExpr("host", "line_hash", "n_pages", "n_pages / host_pages AS ratio")
        .filter(col("ratio") > max_ratio)
        .filter((col("n_pages") >= min_pages) | (col("ratio") > 0.5))
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove each host's boilerplate from ``docs``, adding ``n_lines`` and ``n_removed_lines``.

    Every occurrence of a line flagged by ``find_boilerplate_lines`` is removed. Other lines keep
    their order and content. Lines are counted and joined by hash only, and the result is joined
    back to the texts by document, so a large host does not become a hot key.

    Every row counts as a page, including duplicates and rows without text. Null hosts are treated
    as one host. Null text stays null and has zero lines. A page with only boilerplate becomes empty.
    """
    boilerplate = checkpoint_as_table(
        find_boilerplate_lines(docs, host, max_ratio, min_pages)
    )
    page_key = struct(host.alias("host"), document_key().alias("document"))
    indexed_hashes = posexplode(_line_hashes()).alias("at", "line_hash")
    lines = docs.select(page_key.alias("page"), host.alias("host"), indexed_hashes)
    matched_lines = lookup(lines, boilerplate, ["host", "line_hash"], "left_semi")
    joined, removed_indices_col = join_lookup(
        docs, page_key, matched_lines.groupBy("page").agg(collect_set("at"))
    )

    lines_col = unique_column_name(joined, "lines")
    n_lines = coalesce(array_size(lines_col), lit(0))
    retained_indices = array_except(sequence(lit(0), n_lines - 1), removed_indices_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    output_columns = {
        "text": when(col(removed_indices_col).isNull(), col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": n_lines.cast("long"),
        "n_removed_lines": coalesce(array_size(removed_indices_col), lit(0)).cast(
            "long"
        ),
    }
    return (
        joined.withColumn(lines_col, split("text", "\n"))
        .withColumns(output_columns)
        .drop(lines_col, removed_indices_col)
    )


def _line_hashes() -> Column:
    """Return the hash of each trimmed line of ``text``, with null for blank lines."""
    stripped = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    return transform(stripped, lambda line: when(line != "", xxhash64(line)))
