"""The hub's shared storage for tables, append-only logs and CSV reports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.storage.folders import (
    Folder,
    create_file_stream_reader,
    get_shared_scratch_dir,
)
from estatehub.storage.tables import KeyedTable, TableGroup

# Spreadsheet-compatible CSV that preserves whitespace and line breaks and distinguishes '' from null.
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_BATCH_GLOB = "batch=*"
_TABLE_AREAS = (
    "staging",
    "entities",
    "feeds",
    "destinations",
    "quarantine",
    "state",
    "logs",
)


class BatchLog:
    """An append-only Parquet folder with one subfolder per numbered batch.

    Appends are atomic and idempotent, so a replayed batch appears only once. Consumers read the
    folder as ordinary Parquet, partitioned by ``batch``.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"batch={batch_id:012}"

    def last_batch(self) -> int | None:
        return self.folder.last_number()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it already exists."""
        target = self.folder / self._name(batch_id)
        if not target.exists():
            temp_folder = self.folder.new_child("_draft")
            rows.write.parquet(temp_folder.path)
            temp_folder.move_to(target)

    def read_batch(self, schema: StructType | str, batch_id: int) -> DataFrame:
        return self.folder.scan(schema, self._name(batch_id))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all batches, or return an empty DataFrame if there are none."""
        return self.folder.scan(
            schema, *[_BATCH_GLOB] if any(self.folder.names()) else []
        )

    def overlapping(
        self, schema: StructType | str, rows: DataFrame, rising: str
    ) -> DataFrame:
        """Read potential duplicates of `rows`: logged rows at or above their minimum `rising`.

        If `rising` is a timestamp or counter, Parquet statistics skip most of a long log.
        """
        if not any(self.folder.names()):
            return self.read(schema)
        return self.read(schema).filter(
            F.col(rising) >= rows.select(F.min(rising)).scalar()
        )

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read existing and future batches as a stream."""
        batch_glob = self.folder / _BATCH_GLOB
        return (
            create_file_stream_reader(self.folder.spark)
            .schema(schema)
            .parquet(batch_glob.path)
        )


class Store:
    """All data written by the hub, under a single root folder.

    ======================  ===========================================================
    ``staging/``            current rows per source table
    ``entities/``           merged entities shared by several feeds
    ``feeds/``              feeds that are split or reshaped for their destinations
    ``destinations/``       last delivered tables, per system
    ``topics/``             keyed JSON messages, per system
    ``quarantine/``         rejected input, with rejection reasons
    ``state/``, ``logs/``   streaming state and processing logs
    ``reports/``            human-readable CSV reports
    ``checkpoints/``        streaming checkpoints
    ======================  ===========================================================
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = (
            Folder(spark, root)
            if root
            else get_shared_scratch_dir(spark).new_child("store")
        )
        self.lasts = bool(root)

    def table(
        self, name: str, key: Sequence[str] = (), sequence: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.root / name, key, sequence)

    def bucketed(
        self,
        name: str,
        by: Sequence[str],
        extra_key_cols: Sequence[str] = (),
        sequence: str | None = None,
    ) -> KeyedTable:
        """Return a table bucketed on the `by` columns and keyed on `by` plus `extra_key_cols`."""
        return KeyedTable(
            self.root / name, [*by, *extra_key_cols], sequence, bucket_by=by
        )

    def synced(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a table that is diffed on every run, bucketed if the store is persistent."""
        return self.bucketed(name, key) if self.lasts else self.table(name, key)

    def tables(
        self, name: str, by: str, key: Sequence[str], **table_options: str | None
    ) -> TableGroup:
        return TableGroup(self.root / name, by, key, **table_options)

    def log(self, name: str) -> BatchLog:
        return BatchLog(self.root / name)

    def report(self, name: str, rows: DataFrame, **csv_options: str) -> str:
        """Write the next numbered version of a CSV report and return its path."""
        report_folder = self.root / "reports" / name
        temp_folder = report_folder.new_child("_draft")
        rows.write.options(**CSV_OPTIONS | csv_options).csv(temp_folder.path)
        version_folder = report_folder / f"{(report_folder.last_number() or 0) + 1:06}"
        temp_folder.move_to(version_folder)
        return version_folder.path

    def unused_folders(self, keep_versions: int) -> Iterator[Folder]:
        """Yield folders that are safe to delete while no job runs. The hub never deletes them."""
        pending = [self.root / area for area in _TABLE_AREAS]
        while pending:
            folder = pending.pop()
            names = [name for name in folder.names() if not name.startswith("batch=")]
            if "versions" in names:
                yield from KeyedTable(folder).unused_folders(keep_versions)
            else:
                pending += [
                    folder / name for name in names if not (folder / name).is_file()
                ]
