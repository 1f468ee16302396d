"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from matchledger.llm.batches import (
    CHUNK_BYTES,
    chunks,
    nondeterministic_arrow_udf,
    map_texts,
)

# Pre-tokenisation pattern for GPT-2 family vocabularies. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 << 20
SEGMENT_CHARS = 1 << 15

# SPLIT_PATTERN never matches across a non-whitespace to whitespace boundary and has no lookbehind,
# so splitting the text there does not change its tokenisation.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)\s")


def broadcast_vocabulary(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a vocabulary file from the driver to the executors."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is over {MAX_VOCABULARY_BYTES} bytes, too large for a vocabulary"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def encode(
    docs: DataFrame, rank_file: str | Path, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenise each text into a ``token_ids`` column, without a shuffle.

    Long texts are encoded in segments of about ``segment_chars`` characters, split only where the
    tokens cannot change. Special token strings are treated as ordinary text. Null or empty text
    produces an empty list, and duplicate rows are each encoded.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, rank_file)

    def make_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        encode_text = _make_text_encoder(ranks.value, segment_chars)
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), pa.list_(pa.int32())
        )

    return docs.withColumn(
        "token_ids", map_texts(make_batch_encoder, pa.list_(pa.int32()))
    )


def decode(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The bytes are not interpreted as UTF-8, so a sequence that ends mid-character loses no data. A
    null or empty list produces empty bytes. An out-of-vocabulary id fails the job.
    """
    ranks = broadcast_vocabulary(encoded.sparkSession, rank_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _load_encoding(ranks.value, SPLIT_PATTERN)
        for batch in batches:
            token_lists = batch.fill_null([]) if batch.null_count else batch
            for chunk in chunks(
                pc.list_value_length(token_lists).to_numpy(), CHUNK_BYTES
            ):
                sequences = (
                    ids.values.to_numpy().tolist() for ids in token_lists[chunk]
                )
                yield pa.array(map(encoding.decode_bytes, sequences), pa.binary())

    return encoded.withColumn(
        "decoded", nondeterministic_arrow_udf(decode_batches, pa.binary())("token_ids")
    )


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _load_encoding(rank_data: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_data.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _make_text_encoder(
    rank_data: bytes, segment_chars: int
) -> Callable[[str], np.ndarray]:
    encoding = _load_encoding(rank_data, SPLIT_PATTERN)
    get_merge_only_encoding = cache(lambda: _load_encoding(rank_data, "(?s).+"))

    def encode_segment(segment: str) -> list[int]:
        if len(segment) <= 2 * segment_chars:
            return encoding.encode_ordinary(segment)
        # A very long run of one character class overflows the stack of tiktoken's regex engine.
        matches = regex.finditer(SPLIT_PATTERN, segment)
        return [
            token
            for match in matches
            for token in get_merge_only_encoding().encode_ordinary(match[0])
        ]

    def encode_text(text: str) -> np.ndarray:
        segments = split_at_safe_boundaries(text, segment_chars)
        return np.concatenate(
            [np.array(encode_segment(segment), np.int32) for segment in segments]
        )

    return encode_text
