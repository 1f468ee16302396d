"""Fault injection helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from matchledger.sources.folders import Folder


class Stopped(Exception):
    """Raised to simulate a job failure."""


def inject_write_failures(
    monkeypatch: pytest.MonkeyPatch, table: str, times: int, after: int = 0
) -> None:
    """Let ``after`` loads of ``table`` succeed, then fail ``times`` between write and commit."""
    original_mark = Folder.mark
    failure_schedule = [False] * after + [True] * times

    def mark_or_fail(folder: Folder, name: str) -> None:
        if (
            folder.path.endswith(f"/{table}")
            and failure_schedule
            and failure_schedule.pop(0)
        ):
            raise Stopped(table)
        original_mark(folder, name)

    monkeypatch.setattr(Folder, "mark", mark_or_fail)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop the shuffle output and cached blocks held by a local session's only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
