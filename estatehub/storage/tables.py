"""Keyed Parquet tables with atomic, incremental commits.

A table consists of a base folder and a few change folders. A small numbered JSON manifest lists
them, and writing the manifest commits the version. Files are never overwritten, so a failed job
leaves the last version intact and concurrent readers are unaffected. A table supports only one
writer at a time.
"""

from __future__ import annotations

import dataclasses
import functools
import json
import logging
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.operators.changes import Delta, changes
from estatehub.operators.joins import with_key_in, without_key_in
from estatehub.operators.ranking import first_per_key
from estatehub.session import run_concurrently
from estatehub.storage.buckets import BucketSpec, choose_bucket_count
from estatehub.storage.folders import Folder

logger = logging.getLogger(__name__)

CHANGE_COLUMN = "_change"
_VERSION_COLUMN = "_version"
_REPLACED_COLUMN = "_replaced"
CHANGE_TYPES = ("insert", "update", "delete")
# Compact change folders when there are this many, merging them into the base if they exceed
# this fraction of its size. This keeps reads cheap while rarely rewriting a large base.
MAX_CHANGE_FOLDERS = 16
MAX_CHANGE_SHARE = 0.25

# Idempotency token that identifies a commit's input. A write with the same marker is a replay.
CommitMarker = int | str | None


def is_table_folder(path: str) -> bool:
    """Return whether `path` is a `KeyedTable` data folder, and therefore immutable."""
    return re.search("/data/rows-[0-9a-f]{32}$", path) is not None


def content_digest(*columns: str) -> Column:
    """Return an aggregate checksum of `columns` that is independent of row order."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    )


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a single commit.

    `added` lists the folders containing everything the commit changed, or is None if it overwrote
    existing content. `is_net` indicates that those folders contain exactly the net changes, each
    tagged with its change type. `counts` holds the number of rows per change type.
    """

    number: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    sequence: str | None = None
    base: Sequence[str] = ()
    changes: Sequence[str] = ()
    added: Sequence[str] | None = ()
    is_net: bool = False
    mark: CommitMarker = None
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    counts: Mapping[str, int] | None = None

    @property
    def folders(self) -> list[str]:
        return [*self.base, *self.changes]


class KeyedTable:
    """A versioned table with one row per key.

    By default, the last write for a key wins. If a `sequence` column is set, the row with the
    highest value wins instead, so replayed and late rows can be appended without reading the table.
    The key and sequence column are stored with each commit, so only writers need to specify them.

    If `bucket_by` is set to some or all key columns, data folders follow a `BucketSpec` whose
    bucket count grows with the table. `read_for` then opens only the files for the requested keys.
    If the table is bucketed on the full key, `sync` diffs without shuffling stored rows.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (),
        sequence: str | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self.folder = folder
        self._commits = folder / "versions"
        self._data = folder / "data"
        self.version = self._load(self._commits.last_number() or 0)
        self.key = list(key or self.version.key)
        self.sequence = sequence or self.version.sequence
        self.bucket_by = list(bucket_by or self.version.bucket_by)

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def has_files(self) -> bool:
        return bool(self.version.folders)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.version.schema)

    def read(self, if_missing: StructType | str | None = None) -> DataFrame:
        """Read the current rows. A missing table raises unless `if_missing` provides a schema."""
        if self.exists:
            return self._rows(self.version)
        if if_missing is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return self._data.scan(if_missing)

    def read_for(self, keys: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Read the current rows matching `keys`, a cheap-to-evaluate DataFrame of key columns."""
        version = self.version
        rows = self._change_rows(version.folders, schema)
        if (
            version.folders
            and version.buckets
            and set(version.bucket_by) <= set(keys.columns)
        ):
            rows = rows.filter(self._buckets(version).holding(keys, rows.schema))
        rows = with_key_in(rows, keys)
        return (
            self._surviving(rows)
            if version.changes
            else rows.drop(CHANGE_COLUMN, _VERSION_COLUMN)
        )

    def history(self) -> Iterator[TableVersion]:
        """Iterate over the commits, newest first."""
        return map(self._load, range(self.version.number, 0, -1))

    def read_version(self, number: int) -> DataFrame:
        """Read an earlier version using the current schema."""
        return self._rows(self._load(number))

    def changes_since(self, number: int, end_version: int | None = None) -> DataFrame:
        """Return the net changes after version `number`, with their type in `CHANGE_COLUMN`."""
        last_commit = self.version if end_version is None else self._load(end_version)
        if number == last_commit.number:
            return self._change_rows(()).drop(_VERSION_COLUMN)
        if number == 0:
            return self._rows(last_commit).withColumn(CHANGE_COLUMN, F.lit("insert"))
        if number == last_commit.number - 1 and last_commit.is_net:
            return self._change_rows(last_commit.added).drop(_VERSION_COLUMN)
        return changes(
            self.read_version(number), self._rows(last_commit), self.key, CHANGE_COLUMN
        )

    def delta_since(self, number: int) -> Delta:
        """Return rows removed and added after version `number`. Net commits avoid a full scan."""
        commits = self._commits_since(number)
        if not number or any(
            commit.counts is None or not commit.is_net for commit in commits
        ):
            return Delta(self.read_version(number), self.read(), is_whole=True)
        names = [name for commit in commits for name in commit.added]
        change_schema = self.schema.add(CHANGE_COLUMN, "string").add(
            _REPLACED_COLUMN, self.schema
        )
        rows = self._data.scan(change_schema, *names)
        new_df = rows.filter(f"{CHANGE_COLUMN} != 'delete'").drop(
            CHANGE_COLUMN, _REPLACED_COLUMN
        )
        old_df = rows.filter(f"{CHANGE_COLUMN} = 'delete'").drop(
            CHANGE_COLUMN, _REPLACED_COLUMN
        )
        old_df = old_df.union(
            rows.filter(f"{CHANGE_COLUMN} = 'update'").select(f"{_REPLACED_COLUMN}.*")
        )
        if len(names) > 1:
            return Delta(old_df.exceptAll(new_df), new_df.exceptAll(old_df))
        return Delta(old_df, new_df, is_empty=not names)

    def touched_since(self, number: int) -> DataFrame | None:
        """Return the rows written or deleted after version `number`.

        Returns None if `number` is 0 or the table has been overwritten since.
        """
        commits = self._commits_since(number)
        if not number or any(commit.added is None for commit in commits):
            return None
        return self._change_rows([name for commit in commits for name in commit.added])

    def upserts_since(self, number: int) -> DataFrame:
        """Return the rows inserted or updated after version `number`."""
        return (
            self.changes_since(number)
            .filter(f"{CHANGE_COLUMN} != 'delete'")
            .drop(CHANGE_COLUMN)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._commit(TableVersion(schema=schema.jsonValue()))

    def replace(self, rows: DataFrame, mark: CommitMarker = None) -> KeyedTable:
        """Overwrite the table with `rows`, unless the latest commit already has this `mark`."""
        if self._reflects(mark):
            return self
        return self.commit_content(self.draft(rows), rows.schema, mark)

    def upsert(self, rows: DataFrame, mark: CommitMarker = None) -> KeyedTable:
        """Upsert full rows, which must be unique per key. New columns are added to the schema.

        If the table already exists, a row whose `CHANGE_COLUMN` is 'delete' deletes its key.
        """
        if not self.exists:
            return self.replace(rows, mark)
        return self._commit_changes(
            self.draft(self._stamped(rows)), rows.drop(CHANGE_COLUMN).schema, mark
        )

    def sync(
        self,
        rows: DataFrame,
        within: DataFrame | None = None,
        mark: CommitMarker = None,
    ) -> KeyedTable:
        """Synchronize the table with `rows`, writing only the inserts, updates and deletes.

        `within` restricts the diff to stored rows that match its key columns; other rows are left
        unchanged. The sync is skipped if the latest commit already has this `mark`, and nothing is
        committed if there are neither changes nor a new marker to record.
        """
        if self._reflects(mark):
            return self
        if not self.exists:
            logger.info("%s: first load", self.folder.path)
            return self.replace(rows, mark)
        return self.apply(self.difference(rows, within), mark=mark)

    def changes(
        self, before: DataFrame, after: DataFrame, sequence: str | None = None
    ) -> DataFrame:
        """Compute the changes from `before` to `after`, in the format expected by `apply`."""
        return changes(
            before, after, self.key, CHANGE_COLUMN, _REPLACED_COLUMN, sequence
        )

    def difference(self, rows: DataFrame, within: DataFrame | None = None) -> DataFrame:
        """Return the changes that `sync` would write."""
        version = self.version
        merged_schema = self._widened(rows.schema)
        if within is not None:
            return self.changes(self.read_for(within, merged_schema), rows)
        if not version.folders or list(version.bucket_by) != self.key:
            return self.changes(self._rows(version, merged_schema), rows)
        bucket_spec = self._buckets(version)
        folders = [self._data / name for name in version.folders]
        stored_df = bucket_spec.open(folders, self._with_bookkeeping(merged_schema))
        if version.changes:
            stored_df = self._surviving(stored_df, bucket_spec.aliases)
        stored_df = stored_df.withColumns(
            dict(zip(self.key, map(F.col, bucket_spec.aliases)))
        )
        return self.changes(stored_df, bucket_spec.aligned(rows))

    def apply(self, changes_df: DataFrame, mark: CommitMarker = None) -> KeyedTable:
        """Commit net changes to the table, counting them by change type during the write."""
        observation = Observation()
        metrics = (
            F.count_if(F.col(CHANGE_COLUMN) == change_type).alias(change_type)
            for change_type in CHANGE_TYPES
        )
        change_folder = self.draft(
            self._stamped(changes_df), lambda rows: rows.observe(observation, *metrics)
        )
        counts = {
            change_type: count
            for change_type, count in observation.get.items()
            if count
        }
        logger.info("%s: %s", self.folder.path, counts or "no changes")
        if counts:
            return self._commit_changes(
                change_folder,
                changes_df.drop(CHANGE_COLUMN, _REPLACED_COLUMN).schema,
                mark,
                counts,
            )
        change_folder.remove()
        return self if mark is None else self.note(mark)

    def note(self, mark: CommitMarker) -> KeyedTable:
        """Record `mark` in an empty commit that leaves the data unchanged."""
        empty_commit = dataclasses.replace(
            self.version, added=(), is_net=True, counts={}, mark=mark
        )
        return self._commit(empty_commit)

    def merge_columns(self, rows: DataFrame) -> KeyedTable:
        """Upsert only the columns in `rows`. Nulls overwrite; omitted columns keep their values."""
        stored_df = self.read(if_missing=rows.schema)
        omitted_cols = [name for name in stored_df.columns if name not in rows.columns]
        merged_df = rows.join(
            stored_df.select(*self.key, *omitted_cols), self.key, "left"
        )
        return self.sync(merged_df, within=rows.select(*self.key))

    def draft(
        self,
        rows: DataFrame,
        observe: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        count: int | None = None,
    ) -> Folder:
        """Write rows to a new data folder without committing it.

        `observe` may attach observations. They run in the final stage, so retries are counted once.
        """
        target = self._data.new_child("rows")
        if self.bucket_by:
            bucket_spec = BucketSpec(
                count or self._bucket_count(), self.bucket_by, self.key
            )
            bucket_spec.write(observe(bucket_spec.gathered(rows)), target)
        else:
            observe(rows).write.parquet(target.path)
        return target

    def commit_content(
        self, draft: Folder, schema: StructType, mark: CommitMarker
    ) -> KeyedTable:
        """Commit the `draft` folder as the table's entire content."""
        version = TableVersion(schema=schema.jsonValue(), base=[draft.name], mark=mark)
        version = self._roomy(version, self._bucket_count())
        if draft.name not in version.base:
            draft.remove()
        added = None if self.exists else version.base
        return self._commit(dataclasses.replace(version, added=added))

    def clear(self, mark: CommitMarker = None) -> None:
        """Truncate the table, keeping its schema."""
        self._commit(TableVersion(schema=self.version.schema, added=None, mark=mark))

    def adopt(
        self,
        source_folder: Folder,
        schema: StructType,
        replace: bool,
        mark: CommitMarker = None,
    ) -> None:
        """Move an already written folder into the table, as an overwrite or a sequenced upsert."""
        draft = self._data.new_child("rows")
        source_folder.move_to(draft)
        if replace or not self.exists:
            self.commit_content(draft, schema, mark)
        else:
            self._commit_changes(draft, schema)

    def unused_folders(self, keep_versions: int) -> list[Folder]:
        """List data folders that no retained version references, including uncommitted ones."""
        oldest_retained = max(self.version.number - max(keep_versions, 1), 0) + 1
        retained_versions = map(
            self._load, range(oldest_retained, self.version.number + 1)
        )
        referenced = {
            name
            for version in retained_versions
            for name in (*version.folders, *(version.added or ()))
        }
        return [
            self._data / name for name in self._data.names() if name not in referenced
        ]

    def _reflects(self, mark: CommitMarker) -> bool:
        return mark is not None and mark == self.version.mark

    def _commits_since(self, number: int) -> list[TableVersion]:
        return (
            [*map(self._load, range(number + 1, self.version.number + 1))]
            if number
            else []
        )

    def _buckets(self, version: TableVersion) -> BucketSpec:
        return BucketSpec(version.buckets, version.bucket_by, self.key)

    def _bucket_count(self) -> int:
        return (
            (self.version.buckets or choose_bucket_count(self.folder.spark, 0))
            if self.bucket_by
            else 0
        )

    def _roomy(self, version: TableVersion, count: int) -> TableVersion:
        """Return `version` with `count` buckets, or rebucket it if it needs over twice as many."""
        if not self.bucket_by:
            return version
        target_count = choose_bucket_count(
            self.folder.spark, self._size(version.folders)
        )
        if target_count > 2 * count:
            rows = self._rows(version, StructType.fromJson(version.schema))
            base = self.draft(rows, count=target_count)
            version = dataclasses.replace(version, base=[base.name], changes=())
            count = target_count
        return dataclasses.replace(version, bucket_by=self.bucket_by, buckets=count)

    def _rows(
        self, version: TableVersion, schema: StructType | None = None
    ) -> DataFrame:
        base_df = self._data.scan(schema or self.schema, *version.base)
        if not version.changes:
            return base_df
        changes_df = self._change_rows(version.changes, schema)
        changed_keys = changes_df.select(*self.key)
        if self.sequence:
            changes_df = changes_df.unionByName(
                with_key_in(base_df, changed_keys), allowMissingColumns=True
            )
        return without_key_in(base_df, changed_keys).unionByName(
            self._surviving(changes_df)
        )

    def _with_bookkeeping(self, schema: StructType) -> StructType:
        return (
            StructType(list(schema))
            .add(CHANGE_COLUMN, "string")
            .add(_VERSION_COLUMN, "long")
        )

    def _change_rows(
        self, names: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        return self._data.scan(self._with_bookkeeping(schema or self.schema), *names)

    def _newest(self, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        return first_per_key(
            rows, key or self.key, F.desc(self.sequence or _VERSION_COLUMN)
        )

    def _surviving(self, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        return (
            self._newest(rows, key)
            .filter(f"NOT {CHANGE_COLUMN} <=> 'delete'")
            .drop(CHANGE_COLUMN, _VERSION_COLUMN)
        )

    def _widened(self, schema: StructType) -> StructType:
        stored_schema = self.schema
        return StructType(
            [
                *stored_schema,
                *(f for f in schema if f.name not in stored_schema.fieldNames()),
            ]
        )

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _VERSION_COLUMN, F.lit(self.version.number + 1).cast("long")
        )

    def _commit_changes(
        self,
        change_folder: Folder,
        schema: StructType,
        mark: CommitMarker = None,
        counts: Mapping[str, int] | None = None,
    ) -> KeyedTable:
        base, prior_changes = self._compacted()
        version = TableVersion(
            schema=self._widened(schema).jsonValue(),
            base=base,
            changes=[*prior_changes, change_folder.name],
            added=[change_folder.name],
            is_net=counts is not None,
            mark=mark,
            counts=counts,
        )
        bucketing_matches = (
            list(self.version.bucket_by) == self.bucket_by or not self.has_files
        )
        return self._commit(
            self._roomy(version, self._bucket_count() if bucketing_matches else 0)
        )

    def _compacted(self) -> tuple[Sequence[str], Sequence[str]]:
        base = self.version.base
        prior_changes = self.version.changes
        if len(prior_changes) < MAX_CHANGE_FOLDERS:
            return base, prior_changes
        if self._size(prior_changes) > MAX_CHANGE_SHARE * self._size(base):
            return [self.draft(self.read()).name], []
        return base, [self.draft(self._newest(self._change_rows(prior_changes))).name]

    def _size(self, names: Sequence[str]) -> int:
        return sum((self._data / name).size() for name in names)

    def _load(self, number: int) -> TableVersion:
        if number == 0:
            return TableVersion()
        return TableVersion(**json.loads(self._commits.read_text(f"{number:012}")))

    def _commit(self, version: TableVersion) -> KeyedTable:
        version = dataclasses.replace(
            version,
            number=self.version.number + 1,
            key=self.key,
            sequence=self.sequence,
        )
        self._commits.write_text(
            f"{version.number:012}", json.dumps(dataclasses.asdict(version))
        )
        self.version = version
        return self


def _parse_table_name(folder_name: str) -> str:
    return unquote(folder_name.removeprefix("table="))


class TableGroup:
    """One `KeyedTable` per value of a column (e.g. per topic), all written by one Spark job."""

    def __init__(
        self, folder: Folder, by: str, key: Sequence[str], sequence: str | None = None
    ):
        self.folder = folder
        self.by = by
        self._open = functools.partial(KeyedTable, key=key, sequence=sequence)

    def table(self, name: str) -> KeyedTable:
        return self._open(self.folder / f"table={name}")

    def items(self) -> list[tuple[str, KeyedTable]]:
        """Return a ``(name, table)`` pair for each existing table."""
        return [
            (_parse_table_name(name), self._open(self.folder / name))
            for name in self.folder.names()
        ]

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the union of the current rows of all tables."""
        dfs = (table.read(schema) for _, table in self.items())
        return functools.reduce(DataFrame.unionByName, dfs, self.folder.scan(schema))

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows, which must be unique per table and key. Safe to retry after a failure."""
        with self.landed(rows) as landing_folder:
            self.adopt(landing_folder, rows.schema)

    def replace(
        self, rows: DataFrame, marks: Mapping[str, CommitMarker] | None = None
    ) -> None:
        """Overwrite each table that appears in `rows`, leaving the others unchanged."""
        with self.landed(rows) as landing_folder:
            self.adopt(landing_folder, rows.schema, replace=True, marks=marks)

    def mirror(self, rows: DataFrame, mark: str, spared: Collection[str] = ()) -> None:
        """Synchronize the group with `rows`, committing only the tables whose content differs.

        Tables absent from `rows` are truncated unless listed in `spared`. No data is read if the
        previous call had the same `mark` and ran to completion.
        """
        marker_folder = self.folder / "_marks"
        last_number = marker_folder.last_number() or 0
        if last_number and marker_folder.read_text(f"{last_number:012}") == mark:
            return
        marker_folder.write_text(f"{last_number + 1:012}", "under way")
        digests = dict(
            rows.groupBy(self.by).agg(content_digest(*rows.columns)).collect()
        )
        unchanged_tables = []
        for name, table in self.items():
            if name not in digests and name not in spared and table.has_files:
                table.clear()
            elif table.version.mark == digests.get(name):
                unchanged_tables.append(name)
        self.replace(rows.filter(~F.col(self.by).isin(unchanged_tables)), digests)
        marker_folder.write_text(f"{last_number + 2:012}", mark)

    @contextmanager
    def landed(self, rows: DataFrame, *outer_partition_cols: str) -> Iterator[Folder]:
        """Write rows to a temporary folder partitioned by table, and yield it for `adopt`."""
        landing_folder = self.folder.new_child("_landing")
        partition_cols = (*outer_partition_cols, "table")
        try:
            # Rebalance so that a small table goes to one task and a large one is split over many.
            # Otherwise, every task would write a small file to every table.
            rebalanced_df = rows.withColumn("table", F.col(self.by)).hint(
                "rebalance", *partition_cols
            )
            rebalanced_df.write.partitionBy(*partition_cols).parquet(
                landing_folder.path
            )
            yield landing_folder
        finally:
            landing_folder.remove()

    def adopt(
        self,
        landing_folder: Folder,
        schema: StructType,
        replace: bool = False,
        marks: Mapping[str, CommitMarker] | None = None,
    ) -> None:
        """Commit each partition of a folder written by `landed` to its table."""

        def commit_partition(name: str) -> None:
            mark = (marks or {}).get(_parse_table_name(name))
            self._open(self.folder / name).adopt(
                landing_folder / name, schema, replace, mark
            )

        run_concurrently(
            landing_folder.spark,
            (
                functools.partial(commit_partition, name)
                for name in landing_folder.names()
            ),
        )
