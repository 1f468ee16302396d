"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

Each window has two independent 64-bit rolling hashes: one selects its bucket and the other is its
key within that bucket. Two different windows collide only if both the bucket and the key match.
Bucket size stays constant as the corpus grows, so the collision rate is about one window in ten
trillion at any scale.
"""

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length

from matchledger.llm.batches import (
    nondeterministic_arrow_udf,
    text_chunks,
    sanitize_text,
)
from matchledger.llm.frames import join_lookup, settle, with_struct_fields
from matchledger.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    as_bytes,
    merge_windows,
    split_words,
)

WINDOW_WORDS = 13
TEXT_BYTES_PER_BUCKET = 1 << 23

_HASH_BASE = 0x9E3779B97F4A7C15
_PACKED_WINDOWS = "bucket int, repeated boolean, doc_id array<long>, hash array<long>"
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove words covered by a window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window_words`` consecutive words, split on ASCII whitespace and compared exactly.
    Duplicates are detected on the original input. Covered words and their trailing whitespace are
    removed from ``text``; all other formatting is preserved. ``removed`` lists the merged intervals
    as zero-based, end-exclusive word positions. ``n_removed`` is the number of words removed, and
    ``n_words`` is the original word count.

    Null text becomes an empty string. Duplicates within a document, or between rows with the same
    id, are kept. Rows with a null id are excluded from duplicate detection.
    """

    def clean_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, dup_hashes in batches:
            for rows in text_chunks(texts):
                results = _remove_repeated_windows(
                    as_bytes(texts[rows]), dup_hashes[rows], window_words
                )
                yield pa.array(results, _CLEANED_TEXT_TYPE)

    clean_udf = nondeterministic_arrow_udf(clean_batches, _CLEANED_TEXT_TYPE)
    joined, hashes = join_lookup(
        docs, col("doc_id"), settle(find_repeated_windows(docs, window_words))
    )
    return with_struct_fields(joined, clean_udf(sanitize_text(), hashes)).drop(hashes)


def find_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return, per ``doc_id``, the ``hashes`` of windows that also occur under a smaller id.

    Windows are packed into arrays for the shuffle, at about nine bytes each, and aggregated per
    bucket. Only the first occurrence of a window in a chunk of texts is sent to its hash bucket.
    Later ones are known duplicates and are partitioned by document, so common passages do not
    cause skew.
    """
    n_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_tasks * (n_bytes // (n_tasks * TEXT_BYTES_PER_BUCKET) + 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                yield _pack_windows(
                    batch[rows].sort_by("doc_id"), window_words, n_buckets
                )

    return (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .filter("doc_id IS NOT NULL")
        .mapInArrow(pack_batches, _PACKED_WINDOWS)
        .withColumn("task", col("bucket") % n_tasks)
        .repartitionById(n_tasks, "task")
        .groupBy("bucket", "task")
        .applyInArrow(_find_bucket_duplicates, "doc_id long, hash long")
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("hashes"))
    )


def _rolling_hashes(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position and both hashes of each window that fits within a single text.

    Each hash is a polynomial over the word hashes, modulo 2**64. It is computed as the difference
    of two prefix sums, rescaled by a power of the base's modular inverse.
    """
    digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(words.vocabulary)))
    starts = np.flatnonzero(words.remaining >= width)
    powers, inverse_powers = (
        np.cumprod(np.full(len(words.ids), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )

    def hash_windows(word_hashes: np.ndarray) -> np.ndarray:
        sums = np.append(np.uint64(0), np.cumsum(word_hashes[words.ids] * powers))
        return ((sums[starts + width] - sums[starts]) * inverse_powers[starts]).view(
            np.int64
        )

    return starts, *map(hash_windows, np.frombuffer(digests, "<u8").reshape(-1, 2).T)


def _pack_windows(docs: pa.RecordBatch, width: int, n_buckets: int) -> pa.RecordBatch:
    """Pack each document's distinct windows into at most two rows per bucket.

    ``docs`` must be sorted by ``doc_id``.
    """
    words = split_words(as_bytes(docs["text"]), WHITESPACE_TRANSLATION)
    starts, hashes, bucket_hashes = _rolling_hashes(words, width)
    doc_ids = docs["doc_id"].to_numpy()[words.owners[starts]]

    order = np.argsort(hashes, kind="stable")
    dup_idx = np.flatnonzero(
        (np.diff(hashes[order]) == 0) & (np.diff(bucket_hashes[order]) == 0)
    )
    earlier = order[dup_idx]
    later = order[dup_idx + 1]
    slots = 2 * ((bucket_hashes >> 32) % n_buckets)
    slots[later] = 2 * (doc_ids[later] % n_buckets) + 1
    indices = np.delete(
        np.arange(len(starts)), later[doc_ids[later] == doc_ids[earlier]]
    )

    indices = indices[
        np.argsort(
            slots[indices].astype(np.min_scalar_type(2 * n_buckets)), kind="stable"
        )
    ]
    used_slots, offsets = _runs(slots[indices])
    return pa.record_batch(
        {
            "bucket": (used_slots // 2).astype(np.int32),
            "repeated": used_slots % 2 == 1,
            "doc_id": pa.ListArray.from_arrays(offsets, doc_ids[indices]),
            "hash": pa.ListArray.from_arrays(offsets, hashes[indices]),
        }
    )


def _find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
    """Return the windows in a bucket that also occur in a document with a smaller id."""
    doc_ids, hashes = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("doc_id", "hash")
    )
    is_duplicate = np.repeat(
        bucket["repeated"].to_numpy(), pc.list_value_length(bucket["hash"])
    )
    order = np.argsort(hashes)
    _, offsets = _runs(hashes[order])
    counts = np.diff(offsets)
    ordered_doc_ids = doc_ids[order]
    min_doc_ids = np.repeat(np.minimum.reduceat(ordered_doc_ids, offsets[:-1]), counts)
    is_duplicate[order[ordered_doc_ids > min_doc_ids]] = True
    return pa.table({"doc_id": doc_ids[is_duplicate], "hash": hashes[is_duplicate]})


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets delimiting their runs."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))
    return sorted_values[starts], np.append(starts, len(sorted_values)).astype(np.int32)


def _remove_repeated_windows(
    texts: list[bytes], dup_hashes: pa.Array, width: int
) -> Iterator[tuple]:
    """Yield each cleaned text with its removal stats. A null in ``dup_hashes`` removes nothing."""
    words = split_words(
        list(compress(texts, dup_hashes.is_valid().tolist())), WHITESPACE_TRANSLATION
    )
    starts, hashes, _ = _rolling_hashes(words, width)
    affected_bounds = zip(
        pairwise(words.bounds), pairwise(np.searchsorted(starts, words.bounds))
    )
    text_offset = 0
    for text, hashes_to_remove in zip(texts, dup_hashes):
        if not hashes_to_remove.is_valid:
            yield text, len(text.split()), 0, []
            continue
        word_slice, window_slice = (slice(*bounds) for bounds in next(affected_bounds))
        dup_starts = np.flatnonzero(
            pc.is_in(hashes[window_slice], hashes_to_remove.values)
        )
        start, end = merge_windows(dup_starts, width)
        offsets = np.append(words.starts[word_slice] - text_offset, len(text))
        cleaned = b"".join(
            text[a:b] for a, b in zip([0, *offsets[end]], [*offsets[start], len(text)])
        )
        yield cleaned, len(offsets) - 1, (end - start).sum(), list(
            zip(start.tolist(), end.tolist())
        )
        text_offset += len(text) + 1
