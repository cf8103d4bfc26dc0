"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Use UTC for dates, months and timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # JSON parsing is CPU-heavy per shuffled byte, so keep several partitions in small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let adaptive execution resize shuffle partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Both the JVM and Python hold each Arrow batch off-heap, and a row can be a whole document.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# These reduce planning time, but can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 16
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
# Divide Spark's default 10 MB broadcast threshold among the concurrent jobs.
SHARED_BROADCAST_BYTES = 10 * 2**20 // CONCURRENT_JOBS
# Compressed input bytes per shuffle partition. JSON expands about 8x when read.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
# Above this, tracking shuffle blocks costs more than using larger partitions.
# At 100 TB of input, the cap gives about 256 MB per partition.
MAX_SHUFFLE_PARTITIONS = 400_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings. Every job does this; call it before using operators directly."""
    defaults = {
        k: v for k, v in PREFERRED_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(name, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, unless it is set explicitly.

    Adaptive execution coalesces small partitions, but does not add more.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is not None:
        return
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = spark.conf.get(conf_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions > int(current_partitions):
        spark.conf.set(conf_key, target_partitions)


def start(job_name: str) -> SparkSession:
    """Return the active session, or create one on the cluster specified by spark-submit."""
    builder = SparkSession.builder.appName(f"estatehub {job_name}").config(
        map=STARTUP_SETTINGS
    )
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast join threshold at `SHARED_BROADCAST_BYTES`.

    Each query broadcasts its own copy of a table through the driver. With dozens of queries joining
    the same tables, that is fine for code lists and a few changed keys, but not for entity tables.
    """
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", original_threshold.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    spark.conf.set(
        BROADCAST_THRESHOLD_KEY, min(threshold_bytes, SHARED_BROADCAST_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
