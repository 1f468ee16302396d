"""Shared classifier utilities: bounded training samples and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, shiftrightunsigned, xxhash64

from matchledger.llm.frames import build_cutoff_filter

# Cap each text at this fraction of the byte budget so a few long texts cannot dominate the sample.
_MAX_TEXT_FRACTION = 1 / 16


def sample_keys(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return all rows for a deterministic sample of up to ``max_keys`` distinct ``key`` values."""
    return _sample(df, xxhash64(key), lit(0), max_keys, 0)


def sample_texts(docs: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Return all rows for a deterministic sample of distinct texts within both limits.

    Null texts and texts over a sixteenth of ``max_bytes`` are excluded. All remaining texts are
    included if they fit.
    """
    size = octet_length("text")
    eligible_docs = docs.filter(size <= max_bytes * _MAX_TEXT_FRACTION)
    return _sample(eligible_docs, xxhash64("text"), size, max_texts, max_bytes)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _sample(
    df: DataFrame, key_hash: Column, size: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    priority = shiftrightunsigned(key_hash, 1) + 1.0
    distinct_keys = df.select(
        key_hash.alias("hash"), priority.alias("draw"), size.alias("size")
    ).distinct()
    is_sampled = build_cutoff_filter(
        distinct_keys, col("draw"), col("size"), max_rows, max_bytes
    )
    return df.filter(is_sampled(priority))
