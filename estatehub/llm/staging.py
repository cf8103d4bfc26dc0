"""Stage an operator's intermediate results on the shared file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from estatehub.session import MAX_SHUFFLE_PARTITIONS
from estatehub.storage.folders import Folder, scratch_folder, get_shared_scratch_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
INPUT_BYTES_PER_FILE = 4 * 2**20


class StepWriter:
    """Materializes an operator's intermediate results, capping the file count by input size.

    Iterative steps are read repeatedly, so for small inputs the overhead of one file per shuffle
    partition would outweigh the cost of the data. The cap still allows one file per core.
    """

    def __init__(self, folder: Folder, source: DataFrame):
        size_bytes = int(
            str(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        cores = folder.spark.sparkContext.defaultParallelism
        self._folder = folder
        self._files = min(max(size_bytes // INPUT_BYTES_PER_FILE, cores), 2**31 - 1)
        # Task count for compute-heavy stages, where sizing by bytes gives too little parallelism.
        self.tasks = max(min(self._files // 4, MAX_SHUFFLE_PARTITIONS), 2 * cores)

    def keep(self, df: DataFrame, runs_python: bool = False) -> DataFrame:
        """Write `df` to scratch storage and read it back for later steps.

        Spark holds a memory page for each partition it sends to Python until the task ends. Set
        `runs_python` if the last stage runs Python, to skip coalescing and keep one task per
        partition.
        """
        return self._folder.keep(df if runs_python else df.coalesce(self._files))

    def result(self, df: DataFrame, runs_python: bool = False) -> DataFrame:
        """Like `keep`, but the output stays readable after intermediate results are deleted."""
        shared_dir = get_shared_scratch_dir(self._folder.spark)
        return shared_dir.keep(df if runs_python else df.coalesce(self._files))


@contextmanager
def staged_steps(source: DataFrame) -> Iterator[StepWriter]:
    """Yield a `StepWriter` sized for `source`, and delete its intermediate tables on exit.

    A materialized step is never recomputed, even after executor loss. Within the block, Spark
    therefore deletes a step's shuffle files eagerly instead of waiting for garbage collection.
    """
    spark = source.sparkSession
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_folder(spark) as folder:
            yield StepWriter(folder, source)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
