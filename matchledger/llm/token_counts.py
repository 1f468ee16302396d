"""Exact token counts, computed by tokenising each distinct pre-token in the corpus only once."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from matchledger.llm.batches import group_values, map_texts, text_chunks, sanitize_text
from matchledger.llm.bpe import broadcast_vocabulary
from matchledger.llm.frames import build_cutoff_filter, settle
from matchledger.llm.pretokens import PreTokenizer
from matchledger.llm.words import as_bytes
from matchledger.operators.skew import lookup

COMMON_PRETOKENS = 400_000
_COMMON_BYTES = 16 << 20
_FREQUENCY_TYPE = pa.struct({"pretoken": pa.string(), "frequency": pa.int64()})
# Keep chunks small: a text's frequency table is several times larger than the text itself.
_FREQUENCY_CHUNK_BYTES = 1 << 19


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    common_pretokens: int = COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document without materialising token ids.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` JSON format. No special
    tokens are added, and truncation and padding are disabled. A special token that appears
    literally in a text counts as one token.

    Subword counts for the most frequent pre-tokens (up to ``common_pretokens`` entries and 16 MB)
    are broadcast, which removes all hot keys from the shuffle join. Only the remaining rare
    pre-tokens are shuffled. The setting does not affect the result.

    Null or empty text has zero bytes and zero tokens. The output has one row per input row,
    including duplicate rows and rows with null ids.
    """
    tokenizer_json = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    added_tokens = _parse_added_tokens(json.loads(tokenizer_json.value))
    frequencies = _pretoken_frequencies(docs, added_tokens)
    vocabulary = settle(_count_subword_tokens(docs, added_tokens, tokenizer_json))
    rarity = 1 / col("uses")
    size = octet_length("pretoken")
    is_common = build_cutoff_filter(
        vocabulary, rarity, size, common_pretokens, _COMMON_BYTES
    )
    common_lookup = vocabulary.filter(is_common(rarity)).drop("uses")

    doc_keys = ["doc_id", "text_hash"]
    token_count = col("frequency") * col("pieces")
    is_header = col("pretoken").isNull()
    subtotals = (
        frequencies.join(broadcast(common_lookup), "pretoken", "left")
        .groupBy(*doc_keys, when(col("pieces").isNull(), col("pretoken")).alias("rare"))
        .agg(
            F.sum(coalesce(token_count, "frequency")).alias("amount"),
            count_if(is_header).alias("copies"),
            F.max(when(is_header, col("n_bytes"))).alias("n_bytes"),
        )
    )
    # Rows that are already counted have a null join key, so salt them by text hash to avoid skew.
    salted = subtotals.withColumn("salt", when(col("rare").isNull(), col("text_hash")))
    rare_lookup = vocabulary.selectExpr(
        "pretoken AS rare", "CAST(NULL AS bigint) AS salt", "pieces"
    )
    return (
        lookup(salted, rare_lookup, ["rare", "salt"], "left")
        .groupBy(*doc_keys)
        .agg(
            F.sum(col("amount") * coalesce("pieces", lit(1))).alias("n_tokens"),
            F.sum("copies").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .selectExpr("doc_id", "n_bytes", "n_tokens DIV copies AS n_tokens")
    )


def _parse_added_tokens(config: dict) -> list[str]:
    """Return the added tokens, raising ``ValueError`` unless the tokenizer is plain byte-level."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "need a byte-level tokenizer that splits the text without changing it"
        )
    return [token["content"] for token in config["added_tokens"]]


def _load_tokenizer(tokenizer_json: Broadcast) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(tokenizer_json.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pretoken_frequencies(docs: DataFrame, added_tokens: list[str]) -> DataFrame:
    """Explode each input row into its pre-token counts, plus a header row with a null pre-token."""

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        pre_tokenizer = PreTokenizer(added_tokens)

        def count_pretokens(texts: pa.Array) -> pa.Array:
            pretokens = pre_tokenizer.split(texts)
            keys, counts = np.unique(
                pretokens.owners << 32 | pretokens.ids, return_counts=True
            )
            ids = keys & 0xFFFFFFFF
            fields = [pretokens.vocabulary.take(ids), counts * (ids > 0)]
            entries = pa.StructArray.from_arrays(fields, type=_FREQUENCY_TYPE)
            return group_values(keys >> 32, len(texts), entries)

        return count_pretokens

    return docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        map_texts(
            make_counter, pa.list_(_FREQUENCY_TYPE), _FREQUENCY_CHUNK_BYTES
        ).alias("frequencies"),
    ).select("doc_id", "text_hash", "n_bytes", inline("frequencies"))


def _count_subword_tokens(
    docs: DataFrame, added_tokens: list[str], tokenizer_json: Broadcast
) -> DataFrame:
    """Return the subword count (``pieces``) and corpus frequency (``uses``) per ``pretoken``."""

    def count_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(added_tokens)
        for (texts,) in (batch.columns for batch in batches):
            for pretokens in (
                pre_tokenizer.split(texts[rows]) for rows in text_chunks(texts)
            ):
                counts = np.bincount(pretokens.ids)
                yield pa.record_batch(
                    {"text": pretokens.vocabulary[1:], "uses": counts[1:]}
                )

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        encode = partial(
            _load_tokenizer(tokenizer_json).encode, add_special_tokens=False
        )
        return lambda texts: pa.array(
            [len(encode(text.decode())) for text in as_bytes(texts)]
        )

    return (
        docs.select(sanitize_text())
        .mapInArrow(count_by_chunk, "text string, uses long")
        .groupBy("text")
        .agg(F.sum("uses").alias("uses"))
        .select("text", map_texts(make_counter, pa.int64()), "uses")
        .toDF("pretoken", "pieces", "uses")
    )
