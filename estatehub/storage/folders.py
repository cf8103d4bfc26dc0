"""Helpers for folders and scratch space on the cluster's shared file system."""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


class Folder:
    """A path on any Hadoop-compatible file system. Nothing is created until the first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    @functools.cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @functools.cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def size(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._file_system.makeQualified(self._location).toString()

    def files(self) -> DataFrame:
        """Recursively list ``path``, ``length`` and ``modificationTime`` without opening files."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.drop("content")

    def names(self) -> Iterator[str]:
        """Yield entry names, skipping those Spark treats as hidden (starting with '_' or '.')."""
        for status in (
            self._file_system.listStatus(self._location) if self.exists() else ()
        ):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def last_number(self) -> int | None:
        """Return the highest number among zero-padded names such as ``007`` or ``batch=007``."""
        sorted_statuses = self._file_system.globStatus((self / "[^_.]*")._location)
        if not sorted_statuses:
            return None
        return int(
            sorted_statuses[len(sorted_statuses) - 1]
            .getPath()
            .getName()
            .rpartition("=")[2]
        )

    def new_child(self, prefix: str) -> Folder:
        """Return a unique child path. Only folders returned by this method can be removed."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._made_here = True
        return child

    def remove(self) -> None:
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._file_system.delete(self._location, True)

    def move_to(self, target: Folder) -> None:
        """Atomically rename this path to `target`, which must not exist yet."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise FileExistsError(f"another job has already written {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.new_child("_draft")
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def scan(self, schema: StructType | str, *names: str) -> DataFrame:
        """Read the named Parquet subfolders, or return an empty DataFrame if none are given."""
        return self.spark.read.schema(schema).parquet(
            *((self / name).path for name in names)
        )

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize rows as Parquet in a new subfolder and read them back.

        This computes them once and truncates their lineage in a way that survives executor loss.
        It also gives the optimizer accurate size statistics.
        """
        target = self.new_child("rows")
        rows.write.parquet(target.path, compression=compression)
        return self.scan(rows.schema, target.name)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes every file, oldest first, regardless of age."""
    # By default, Spark skips files more than a week older than the newest file it has read.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process local temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="estatehub-", ignore_cleanup_errors=True)


_RUN_FOLDERS: dict[str, Folder] = {}


@atexit.register
def _remove_run_folders() -> None:
    for folder in _RUN_FOLDERS.values():
        with suppress(Py4JError, OSError):
            folder.remove()


def get_shared_scratch_dir(spark: SparkSession) -> Folder:
    """A folder of this process's own under ``spark.checkpoint.dir``, which goes when it ends.

    A temporary folder stands in only where everything runs on one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        run_folder = _RUN_FOLDERS.setdefault(
            checkpoint_dir, Folder(spark, checkpoint_dir).new_child("estatehub")
        )
        return Folder(spark, run_folder.path)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, _get_local_scratch_dir().name)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new shared folder for intermediate data and remove it when the block exits."""
    folder = get_shared_scratch_dir(spark).new_child("scratch")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
