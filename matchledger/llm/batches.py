"""Helpers for applying Python functions to texts in chunks of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 21

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "7m"


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert text to valid UTF-8 and replace nulls with empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to at most ``limit``.

    A row that exceeds the limit gets its own slice.
    """
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, end)
        start = end


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` containing at most ``max_bytes``, or a single oversized text."""
    return chunks(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a Python function to the ``text`` column in chunks, using an Arrow UDF.

    ``make_transform`` runs once per task and returns the function to apply to each chunk. Task
    memory therefore depends on ``chunk_bytes`` and the longest text, not on partition size.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for chunk in text_chunks(texts, chunk_bytes):
                yield transform(texts[chunk])

    return nondeterministic_arrow_udf(transform_batches, result_type)(sanitize_text())


def nondeterministic_arrow_udf(
    function: Callable, result_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so the optimiser does not copy it into filters.

    Also caps the Arrow batch size unless the session already sets it. By default Spark sends Python
    64 MB of text per batch, and both sides would hold several copies outside the executor heap.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_SIZE))
    return arrow_udf(function, from_arrow_type(result_type)).asNondeterministic()


def group_values(row_indices: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
