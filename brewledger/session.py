"""Spark session configuration and helpers for running independent actions concurrently or sequentially."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and cleanup, never results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column expression takes longer than many of the small stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full refresh compiles far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "120",
}
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SCAN_CONFIG_LOCK = RLock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the value passed to `spark-submit` applies."""
    builder = SparkSession.builder.appName("brewledger").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scans_split_into(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily split large file scans into about `tasks` partitions, or the session's minimum if that is higher.

    The setting is session-wide, so these blocks are serialized by a lock and restore the previous value on exit.
    """
    with SCAN_CONFIG_LOCK:
        previous_value = spark.conf.get(MIN_SCAN_PARTITIONS_KEY, None)
        spark.conf.set(
            MIN_SCAN_PARTITIONS_KEY,
            max(tasks, int(previous_value or spark.sparkContext.defaultParallelism)),
        )
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(MIN_SCAN_PARTITIONS_KEY)
            else:
                spark.conf.set(MIN_SCAN_PARTITIONS_KEY, previous_value)


def concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to all items in parallel threads so that their Spark jobs share the cluster.

    Waits for every action to finish before returning or raising.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def in_turn(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items sequentially, releasing shuffle files after each to limit peak disk usage."""
    results = []
    for item in items:
        results.append(action(item))
        release_shuffles(spark)
    return results


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, which Spark relies on to clean up unreferenced shuffles."""
    gc.collect()
    spark._jvm.System.gc()
