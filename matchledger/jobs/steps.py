"""Helpers for retrying failed loads and running independent loads concurrently."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RETRY_DELAY_SETTING = "spark.matchledger.retryDelaySeconds"
DEFAULT_RETRY_DELAY = 5

Result = TypeVar("Result")


def with_retry(spark: SparkSession, load: Callable[[], Result]) -> Result:
    """Run a load, retrying once on failure. Every load in this package is idempotent."""
    try:
        return load()
    except Exception:
        delay = float(spark.conf.get(RETRY_DELAY_SETTING, str(DEFAULT_RETRY_DELAY)))
        log.warning("load failed; trying again in %g s", delay, exc_info=True)
        time.sleep(delay)
        return load()


def run_concurrently(spark: SparkSession, *loads: Callable[[], Result]) -> list[Result]:
    """Run independent loads concurrently, retrying each once on failure.

    Overlapping one load's last tasks with another's first keeps the executors busy.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(loads)) as pool:
        futures = [
            pool.submit(wrap_target(partial(with_retry, spark, load))) for load in loads
        ]
        return [future.result() for future in futures]
