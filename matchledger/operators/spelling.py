"""Fuzzy string joins on edit distance, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, length, levenshtein, lit, when

from matchledger.operators.skew import lookup


def fuzzy_join(
    queries: DataFrame, candidates: DataFrame, by: Sequence[str], max_edits: int
) -> DataFrame:
    """Join rows of a group whose ``text`` is within ``max_edits`` edits, adding ``distance``.

    Each candidate is split into ``max_edits + 1`` segments. Any match must leave one segment intact
    and near its original position, so comparing only strings that share such a segment misses no
    pairs (Li et al., "Pass-Join", VLDB 2011). A pair appears once per shared segment.
    """
    num_segments = max_edits + 1

    def extract_segment(shift: Column) -> Column:
        start = expr(f"length * part div {num_segments}")
        end = expr(f"length * (part + 1) div {num_segments}")
        in_bounds = (start + shift >= 0) & (end + shift <= length("text"))
        return when(in_bounds, col("text").substr(start + shift + 1, end - start))

    segment_index = (
        candidates.withColumn("length", length("text"))
        .withColumn("part", explode(lit(list(range(num_segments)))))
        .withColumn("piece", extract_segment(lit(0)))
        .withColumnRenamed("text", "candidate_text")
    )

    # Some intact segment has at most ``segment_no`` edits before it and the remainder after it.
    probe_offsets = ", ".join(
        f"({length_diff} AS surplus, {segment_no} AS part, {shift} AS shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_no in range(num_segments)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_edits - segment_no
    )
    probes = (
        queries.selectExpr("*", f"inline(array({probe_offsets}))")
        .withColumn("length", length("text") - col("surplus"))
        .withColumn("piece", extract_segment(col("shift")))
        .dropna(subset="piece")
    )
    distance = levenshtein("text", "candidate_text")
    return (
        lookup(probes, segment_index, (*by, "length", "part", "piece"))
        .withColumn("distance", distance)
        .filter(col("distance") <= max_edits)
        .drop("surplus", "part", "shift", "length", "piece", "candidate_text")
    )
