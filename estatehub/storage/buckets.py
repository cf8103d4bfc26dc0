"""Parquet folders in Spark's ``bucketBy`` layout, where a hash of the key assigns a row's bucket.

Bucketing lets lookups open only the files for their keys, and lets diffs avoid shuffling stored
rows. Spark supports bucketing only for catalog tables, so a folder is temporarily registered as an
external table while it is written or opened. No persistent catalog is required.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.storage.folders import Folder

BUCKET_BYTES = 32 * 2**20
# The largest power of two that Spark allows by default.
MAX_BUCKETS = 2**16
# Spark encodes the bucket ID in the file name, e.g. part-00000-<job>_00007.c000.snappy.parquet.
_BUCKET_ID_SQL = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.'))"


def choose_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return a power of two that keeps buckets within `BUCKET_BYTES` and half the cores busy."""
    min_buckets = max(
        -(-table_bytes // BUCKET_BYTES), spark.sparkContext.defaultParallelism // 2, 2
    )
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = f"estatehub_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets hashed on `columns`, with each file sorted by `order`."""

    count: int
    columns: Sequence[str]
    order: Sequence[str]

    def _number(self) -> Column:
        return F.pmod(F.hash(*self.columns), self.count)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for `write`: a small bucket goes to one task, a large one is split."""
        with_bucket_df = rows.withColumn("_bucket", self._number())
        return with_bucket_df.hint("rebalance", "_bucket").drop("_bucket")

    def write(self, rows: DataFrame, target: Folder) -> None:
        writer = rows.write.bucketBy(self.count, *self.columns).sortBy(*self.order)
        with _temporary_table_name(rows.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=target.qualified())

    @property
    def aliases(self) -> list[str]:
        return [f"_bucketed_{i}" for i in range(len(self.columns))]

    def open(self, folders: Sequence[Folder], schema: StructType) -> DataFrame:
        """Read bucketed folders as one DataFrame, co-partitioned with the output of `aligned`.

        Bucket columns are renamed to `aliases`, since a union loses partitioning on table columns.
        """
        alias_map = dict(zip(self.columns, self.aliases))
        dfs = (
            self._table(folder, schema).withColumnsRenamed(alias_map)
            for folder in folders
        )
        return functools.reduce(DataFrame.union, dfs)

    def _table(self, folder: Folder, schema: StructType) -> DataFrame:
        bucket_cols, sort_cols = (
            ", ".join(f"`{c}`" for c in cols) for cols in (self.columns, self.order)
        )
        with _temporary_table_name(folder.spark) as name:
            folder.spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.count} BUCKETS"
                f" LOCATION {folder.qualified()!r}"
            )
            return folder.spark.table(name)

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to match the bucket layout."""
        return rows.repartition(self.count, *self.columns)

    def holding(self, keys: DataFrame, stored_schema: StructType) -> Column:
        """Return a predicate that prunes a scan to the bucket files that can contain `keys`.

        Collects at most one ID per bucket to the driver, regardless of the number of keys.
        """
        typed_keys = keys.select(
            *(F.col(c).cast(stored_schema[c].dataType).alias(c) for c in self.columns)
        )
        bucket_ids = typed_keys.select(self._number()).distinct().collect()
        return F.expr(
            f"{_BUCKET_ID_SQL} IN ({', '.join(str(n) for (n,) in bucket_ids) or 'NULL'})"
        )
