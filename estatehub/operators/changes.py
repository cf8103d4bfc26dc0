"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Delta(NamedTuple):
    """The rows removed from (`old`) and added to (`new`) a table. An update appears in both.

    If `is_whole` is true, `old` and `new` are full snapshots, including unchanged rows.
    """

    old: DataFrame
    new: DataFrame
    is_empty: bool = False
    is_whole: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.old.unionByName(self.new)


def changes(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    change_type_col: str = "change",
    preimage_col: str | None = None,
    sequence: str | None = None,
) -> DataFrame:
    """Diff `before` and `after`, returning at most one 'insert', 'update' or 'delete' per key.

    The result has the columns of `after`, with the old values for a delete, and the change type
    in `change_type_col`. If `preimage_col` is given, that struct column holds the old values of an
    update. Unchanged rows are omitted, using null-safe comparison. Keys must be unique.

    If `sequence` is given, `after` may hold multiple rows per key and is treated as an upsert. The
    row with the highest value in that column is kept from either side, so nothing is deleted.

    The inputs are unioned and grouped rather than joined. A null-safe join would shuffle both,
    whereas the aggregation avoids a shuffle if they are co-partitioned.
    """
    row_struct = f"struct({', '.join(f'`{column}`' for column in after.columns)})"
    key_exprs = [f"`{column}` AS _key_{i}" for i, column in enumerate(key)]
    old = before.selectExpr(*key_exprs, f"{row_struct} AS _old", "NULL AS _new")
    new = after.selectExpr(*key_exprs, "NULL AS _old", f"{row_struct} AS _new")
    old_row, new_row = (F.first(side, ignorenulls=True) for side in ("_old", "_new"))
    if sequence:
        candidate = F.coalesce("_new", "_old")
        new_row = F.max_by(
            candidate, F.struct(candidate[sequence], F.col("_old").isNotNull())
        )
    return (
        old.union(new)
        .groupBy(*old.columns[: len(key)])
        .agg(old_row.alias("_old"), new_row.alias("_new"))
        .filter("NOT _old <=> _new")
        .selectExpr("coalesce(_new, _old) AS _row", "_old", "_new")
        .selectExpr(
            "_row.*",
            "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete'"
            f" ELSE 'update' END AS `{change_type_col}`",
            *(
                [f"IF(_new IS NULL, NULL, _old) AS `{preimage_col}`"]
                if preimage_col
                else []
            ),
        )
    )
