"""Ranking and row numbering that avoid shuffling a hot key, or a whole table, to one task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatehub.storage.folders import Folder

# monotonically_increasing_id() puts the row offset in this many low bits, the partition id above.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key by `order_by`. Plain column names sort ascending, nulls last.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits
    at most one row per key regardless of skew. Sorting is fastest if the key column with the
    highest cardinality comes first.
    """
    sort_cols = [
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def first_per_key_with_count(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key by `order_by`, with the key's row count in ``candidates``.

    The order is ascending, nulls first.
    """
    sort_key = F.struct(*order_by)
    return (
        df.groupBy(*key)
        .agg(
            F.min_by(F.struct("*"), sort_key).alias("_best"),
            F.count("*").alias("candidates"),
        )
        .select("_best.*", "candidates")
    )


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str, scratch: Folder
) -> DataFrame:
    """Add a global, 1-based row number following the total ordering `order_by`.

    The rows are range-partitioned and written to `scratch`. Only one count per partition is
    collected, to compute the partition offsets.
    """
    sorted_df = scratch.keep(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(counts, initial=1)
    )
    row_offset = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, F.expr(f"array({offsets_sql})")[partition_id] + row_offset
    )


def with_lag(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
    scratch: Folder,
) -> DataFrame:
    """Add the previous row's `value_col` per key, like ``lag``, but spreading a key across tasks.

    Rows are numbered globally by `key` and `order_by`, then self-joined on the previous row number.
    """
    numbered_df = with_row_number(df, "_position", *key, order_by, scratch=scratch)
    previous_df = numbered_df.select(
        *key, F.expr("_position + 1 AS _position"), F.col(value_col).alias(output_col)
    )
    return numbered_df.join(previous_df, ["_position", *key], "left").drop("_position")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, *order_by: str
) -> DataFrame:
    """Return the first `n` rows per group, with a map-side limit as in `first_per_key`."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")
