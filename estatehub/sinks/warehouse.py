"""A partitioned analytical table where each load rewrites only the changed partitions.

Readers get plain Parquet, with no deltas to merge. A load writes the changed partitions to a new
folder, then commits a manifest with its statistics and the current location of each partition.
Loads are therefore atomic and data files are immutable. Overwriting in place could lose a partition
if the job failed mid-write, and could not empty a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.functions.numbers import deterministic_sum
from estatehub.operators.joins import without_key_in
from estatehub.storage.folders import Folder, scratch_folder
from estatehub.storage.store import BatchLog
from estatehub.storage.tables import KeyedTable

LOAD_STATS_SCHEMA = (
    "changed_rows bigint, rewritten boolean, row_count bigint, control_total double"
)
_PARTITION_LOCATION_SCHEMA = "part string, folder string, source_version int"


class PartitionedTable:
    """A copy of `source` partitioned by the `by` columns.

    Each partition's control total is the sum of the SQL expression `control`.
    """

    def __init__(
        self, folder: Folder, source: KeyedTable, by: Sequence[str], control: str
    ):
        self.source = source
        self.by = list(by)
        self.control = control
        self._data = folder / "data"
        self._loads = BatchLog(folder / "loads")

    def accounts(self) -> DataFrame:
        """Return each load's statistics for every partition with rows before or after that load."""
        columns = ["load_no", *self.by, *StructType.fromDDL(LOAD_STATS_SCHEMA).names]
        return self._loads.read(self._account_schema()).select(*columns)

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read the partitions matching `where`. Pruned partitions are never listed or opened."""
        return self._rows_of(self._partitions().filter(where))

    def merge(self, load_no: int) -> None:
        """Merge the source's changes since the last load. Repeating a load is a no-op."""
        if load_no <= (self._loads.last_batch() or 0):
            return
        partitions = self._partitions()
        (loaded_version,) = partitions.agg(F.max("source_version")).first()
        old, new, _, is_full_snapshot = self.source.delta_since(loaded_version or 0)
        if is_full_snapshot and loaded_version:
            old, new = old.exceptAll(new), new.exceptAll(old)
        changed_keys = (
            old.union(new)
            .select(*dict.fromkeys([*self.by, *self.source.key]))
            .distinct()
        )
        change_counts = changed_keys.groupBy(*self.by).agg(
            F.count("*").alias("changed_rows")
        )
        with scratch_folder(self._data.spark) as scratch:
            changed = scratch.keep(change_counts.withColumn("part", self._label()))
            existing_rows = self._rows_of(partitions.join(changed, "part", "left_semi"))
            rows = without_key_in(existing_rows, old.select(*self.source.key)).union(
                new
            )
            unchanged = partitions.join(changed, "part", "left_anti").withColumn(
                "changed_rows", F.lit(0)
            )
            manifest = self._rewrite(changed, rows).unionByName(
                unchanged, allowMissingColumns=True
            )
            load_metadata = {
                "load_no": F.lit(load_no),
                "rewritten": F.expr("changed_rows > 0"),
                "source_version": F.lit(self.source.version.number),
            }
            self._loads.append(manifest.withColumns(load_metadata), load_no)

    def _rewrite(self, partitions: DataFrame, rows: DataFrame) -> DataFrame:
        """Rewrite `partitions` with `rows` and return them with their new stats and locations."""
        target = self._data.new_child("load")
        labelled = rows.withColumn("part", self._label())
        labelled.hint("rebalance", "part").write.partitionBy("part").parquet(
            target.path
        )
        written = self._data.scan(labelled.schema, target.name).groupBy("part")
        stats = written.agg(F.count("*"), deterministic_sum(self.control))
        return (
            partitions.join(
                stats.toDF("part", "row_count", "control_total"), "part", "left"
            )
            .fillna(0, ["row_count", "control_total"])
            .withColumn("folder", F.concat(F.lit(f"{target.name}/part="), "part"))
        )

    def _label(self) -> Column:
        """Build a partition name from a filesystem-safe slug of its values and their hash."""
        slug = F.regexp_replace(F.concat_ws("-", *self.by), r"[^\w-]", "")
        return F.concat_ws(
            "-", F.left(slug, F.lit(64)), F.md5(F.to_json(F.struct(*self.by)))
        )

    def _account_schema(self) -> StructType:
        columns = StructType.fromDDL(
            f"load_no int, {LOAD_STATS_SCHEMA}, {_PARTITION_LOCATION_SCHEMA}"
        )
        return StructType([*(self.source.schema[name] for name in self.by), *columns])

    def _partitions(self) -> DataFrame:
        """Return the non-empty partitions in the latest load's manifest."""
        schema = self._account_schema()
        last_load = self._loads.last_batch()
        manifest = (
            self._loads.read_batch(schema, last_load)
            if last_load
            else self._data.scan(schema)
        )
        return manifest.filter("row_count > 0")

    def _rows_of(self, partitions: DataFrame) -> DataFrame:
        """Read `partitions`. Collects one path each to the driver, as partition discovery would."""
        folders = (name for (name,) in partitions.select("folder").collect())
        return self._data.scan(self.source.schema, *folders)
