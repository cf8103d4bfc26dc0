"""Attach the next document's text to each document, with one shuffle and no single-task sort."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatehub.llm.texts import whole

# Range boundaries are embedded in the query plan, so their number is capped. A range only needs to
# be sorted, which can spill to disk, so its size does not affect the result.
ROWS_PER_RANGE, MAX_RANGES = 64, 2**17
_HOST_SCHEMA = pa.schema({"place": pa.int64(), "host": pa.int32()})


def _range_partition_with_overlap(documents: DataFrame, num_ranges: int) -> DataFrame:
    """Range-partition rows by ID, copying each range's highest-ID rows into the range above.

    The copies are flagged ``guest``, and those of the highest range wrap around to the lowest.
    Every row can then find the next lower ID within its own range, with one shuffle of the texts.
    A null ID sorts below all others.
    """
    rows = documents.select(
        "doc_id",
        whole("text").alias("text"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("place"),
    )
    # Approximate percentiles are computed as doubles, so range maxima are read from the actual IDs.
    quantiles = F.expr(
        f"array({', '.join(f'{n / num_ranges}D' for n in range(1, num_ranges))})"
    )
    boundaries = (
        rows.agg(F.percentile_approx("place", quantiles, 2 * num_ranges)).first()[0]
        or []
    )
    rows = rows.withColumn("range", _count_boundaries_below(sorted(set(boundaries))))
    maxima = sorted(rows.groupBy("range").agg(F.max("place")).collect())
    overlaps = [
        {"place": max_id, "host": n}
        for (_, max_id), (n, _) in zip(maxima, maxima[1:] + maxima[:1])
    ]
    overlaps = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(overlaps, _HOST_SCHEMA)
    )
    assignments = (
        "array(struct(range, false AS guest), struct(host AS range, true AS guest))"
    )
    return (
        rows.join(F.broadcast(overlaps), "place", "left")
        .selectExpr("doc_id", "text", "place", f"inline({assignments})")
        .filter("range IS NOT NULL")
    )


def _count_boundaries_below(boundaries: list[int]) -> Column:
    """Count the sorted `boundaries` that are less than ``place``, using binary search."""
    array_sql = f"CAST(array({', '.join(repr(str(bound)) for bound in boundaries)}) AS array<bigint>)"
    steps = ", ".join(str(2**n) for n in range(len(boundaries).bit_length(), -1, -1))
    advance_sql = (
        f"IF(try_element_at({array_sql}, below + step) < place, below + step, below)"
    )
    return F.expr(f"aggregate(array({steps}), 0, (below, step) -> {advance_sql})")


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and the ``next`` text in descending ID order.

    The last row wraps around to the first. A null text is treated as empty, a null ID sorts last,
    and rows with the same ID are ordered by text.
    """
    num_ranges = min(documents.count() // ROWS_PER_RANGE + 8, MAX_RANGES)
    window = Window.partitionBy("range").orderBy("guest", F.desc("place"), "text")
    with_next = _range_partition_with_overlap(documents, num_ranges).withColumn(
        "next", F.lead("text").over(window)
    )
    return with_next.filter("NOT guest").select("doc_id", "text", "next")
