"""File stream sources for the input tables, and helpers for starting streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchledger.schemas import TableSpec
from matchledger.session import new_scratch_dir
from matchledger.sources import inputs

REPLAY_BATCHES = 3

# Small row groups let a micro-batch with few files be split across many tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def watch_folder(
    spark: SparkSession, source_dir: str, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that land in ``source_dir``."""
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)


def replay(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored table ``spec`` in roughly ``num_batches`` micro-batches for a backfill.

    Micro-batches consist of whole files. An export with enough files is streamed in place; any
    other table is first staged in the shared directory as smaller files, without a shuffle.
    """
    df = inputs.read_input(spark, data_dir, spec)
    source_dir = inputs.find_export(spark, data_dir, spec)
    if source_dir is None or len(df.inputFiles()) < num_batches:
        source_dir = new_scratch_dir(spark, "landing")
        rows_per_file = max(1, math.ceil(df.count() / num_batches))
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(source_dir)
        df = spark.read.schema(spec.ddl).parquet(source_dir)
    return watch_folder(
        spark, source_dir, spec, max(1, round(len(df.inputFiles()) / num_batches))
    )


def start(
    writer: DataStreamWriter, root: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``root``, resuming if a checkpoint exists.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{root}/stream_progress/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def for_each_batch(
    stream: DataFrame, load_fn: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a stream writer that calls ``load_fn`` on each micro-batch.

    Spark reprocesses the uncommitted batch after a restart, so ``load_fn`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_fn(batch_df)

    return stream.writeStream.foreachBatch(process_batch)
