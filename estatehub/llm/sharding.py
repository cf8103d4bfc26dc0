"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Groups of rows that must stay together are assigned cumulative offsets, and each shard is a
contiguous offset range. Greedy packing checks whether a capacity is feasible, and a binary search
finds the smallest feasible capacity.

The search is exact without collecting the groups to the driver. It uses a `BoundarySummary` to get
lower and upper bounds on the capacity, then refines the summary in Spark around the candidate split
points until the bounds converge. The data collected per pass depends only on the number of shards.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.llm.staging import StepWriter, staged_steps
from estatehub.llm.texts import sizes_to_offsets
from estatehub.operators.joins import lookup
from estatehub.operators.ranking import with_row_number
from estatehub.storage.folders import get_shared_scratch_dir

# Per-document storage overhead in addition to the text: an id and a length.
RECORD_OVERHEAD_BYTES = 16
# The resolution of each refinement pass, and the number of candidate capacities it probes.
CELLS_PER_SHARD = 512
NUM_PROBES = 32


@dataclass(frozen=True)
class BoundarySummary:
    """A subset of the group boundaries (`edges`), as ascending offsets from 0 to the total size.

    An interval that starts at an edge in `blurred` is unresolved: it may contain more boundaries.
    Every other interval is a single group.
    """

    edges: Sequence[int]
    blurred: frozenset[int]

    def step(self, start: int, capacity: int, hopeful: bool = False) -> int:
        """Return the end offset of a greedily filled shard. An oversized group gets its own shard.

        If `hopeful`, optimistically allow the shard to end anywhere in an unresolved interval.
        Otherwise it must end at a known boundary, and `start` is returned if none is in reach.
        """
        idx = bisect.bisect_right(self.edges, start + capacity) - 1
        if self.edges[idx] in self.blurred:
            return start + capacity if hopeful else self.edges[idx]
        return self.edges[
            min(idx + 1, len(self.edges) - 1) if self.edges[idx] == start else idx
        ]

    def walk(self, shards: int, capacity: int, hopeful: bool = False) -> list[int]:
        """Pack shards greedily and return 0 followed by the end offset of each shard."""
        ends = [0]
        for _ in range(shards):
            ends.append(self.step(ends[-1], capacity, hopeful))
        return ends

    def least_capacity(self, shards: int, hopeful: bool) -> int:
        """Binary search for the smallest capacity at which `walk` covers all groups."""
        total = self.edges[-1]
        return bisect.bisect_left(
            range(total),
            True,
            key=lambda size: self.walk(shards, size, hopeful)[-1] == total,
        )

    def doubtful(self, shards: int) -> list[tuple[int, int]]:
        """Return the intervals to refine to determine the capacity or avoid an empty shard."""
        low, high = (self.least_capacity(shards, hopeful) for hopeful in (True, False))
        capacities = {
            low + (high - low) * n // NUM_PROBES for n in range(NUM_PROBES)
        } - {high}
        probed = {
            bisect.bisect_right(self.edges, start + capacity) - 1
            for capacity in capacities
            for hopeful in (True, False)
            for start in self.walk(shards, capacity, hopeful)
        }
        indices = (
            range(len(self.edges)) if len(self.edges) <= shards else sorted(probed)
        )
        return [
            (self.edges[n], self.edges[n + 1])
            for n in indices
            if self.edges[n] in self.blurred
        ]

    def cuts(self, shards: int) -> list[int]:
        """Return each shard's end offset at the minimum capacity. `doubtful` must be empty.

        Greedy packing would leave all the slack in the last shards. Instead, each shard targets an
        even share of the range up to the next oversized group, or up to the end. It gets as close
        as it can while the remaining groups still fit and leave at least one per later shard.
        """
        capacity = self.least_capacity(shards, hopeful=False)
        edges = self.edges
        earliest = [len(edges) - 1]
        for _ in range(shards - 1):
            start_idx = bisect.bisect_left(edges, edges[earliest[-1]] - capacity)
            earliest.append(max(min(start_idx, earliest[-1] - 1), 0))
        greedy = self.walk(shards, capacity)
        stops = [n for n in range(shards) if greedy[n + 1] - greedy[n] > capacity] + [
            shards
        ]
        ends, idx = [], 0
        for shard in range(shards):
            stop = stops[bisect.bisect_right(stops, shard)]
            remaining = shards - shard - 1
            target = edges[idx] + (greedy[stop] - edges[idx]) // (stop - shard)
            upper_idx = bisect.bisect_left(edges, target)
            nearest = min(
                upper_idx, max(upper_idx - 1, 0), key=lambda n: abs(edges[n] - target)
            )
            max_idx = bisect.bisect_left(edges, self.step(edges[idx], capacity))
            idx = min(
                max(
                    min(nearest, len(edges) - 1 - remaining),
                    earliest[remaining],
                    idx + 1,
                ),
                max_idx,
            )
            ends.append(edges[idx])
        return ends


# Splits each interval into n cells and returns (first boundary, last boundary, count) per cell.
CellLookup = Callable[[Sequence[tuple[int, int]], int], Sequence[tuple[int, int, int]]]


def find_split_points(total: int, shards: int, lookup_cells: CellLookup) -> list[int]:
    """Return `BoundarySummary.cuts` for offsets 0 to `total`, refining with `lookup_cells`."""
    summary = (
        BoundarySummary([0, total], frozenset([0]))
        if total
        else BoundarySummary([0], frozenset())
    )
    while intervals := summary.doubtful(shards):
        cells = lookup_cells(
            intervals, max(CELLS_PER_SHARD * shards // len(intervals), 2)
        )
        edges = {
            *summary.edges,
            *(edge for first, last, _ in cells for edge in (first, last)),
        }
        unresolved = summary.blurred - {start for start, _ in intervals}
        summary = BoundarySummary(
            sorted(edges), unresolved | {first for first, _, n in cells if n > 2}
        )
    return summary.cuts(shards)


def _compute_cumulative_offsets(
    groups: DataFrame, order: Sequence[str], writer: StepWriter
) -> tuple[DataFrame, int]:
    """Add ``end``, the running sum of ``bytes`` sorted by `order`, and also return the total."""

    def add_running_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            ends = running_total + sizes_to_offsets(batch["bytes"].to_numpy())
            running_total = ends[-1]
            yield batch.append_column("end", pa.array(ends[1:]))

    sorted_df = groups.orderBy(*order).withColumn("part", F.spark_partition_id())
    schema = StructType([*sorted_df.schema]).add("end", "long")
    sorted_df = writer.keep(
        sorted_df.mapInArrow(add_running_sum, schema), runs_python=True
    )
    sizes = dict(sorted_df.groupBy("part").agg(F.max("end")).collect())
    starts = sizes_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{start}L' for start in starts)})[part]"
    )
    return sorted_df.withColumn("end", F.col("end") + partition_offset), int(starts[-1])


def _summarize_cells(
    offsets_df: DataFrame, intervals: Sequence[tuple[int, int]], num_cells: int
) -> list[tuple]:
    """Split intervals into equal-width cells and return each cell's boundary min, max and count."""
    starts, ends = np.array(intervals, np.int64).T
    widths = (ends - starts) // num_cells + 1

    def assign_cell(column: pa.Array) -> pa.Array:
        edges = column.to_numpy()
        idx = np.maximum(starts.searchsorted(edges) - 1, 0)
        is_outside = (edges <= starts[idx]) | (edges >= ends[idx])
        return pa.array(
            idx * num_cells + (edges - starts[idx]) // widths[idx], mask=is_outside
        )

    cell = F.arrow_udf(assign_cell, "bigint").asNondeterministic()("end").alias("cell")
    cells = offsets_df.select("end", cell).dropna().groupBy("cell")
    return cells.agg(F.min("end"), F.max("end"), F.count("*")).drop("cell").collect()


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column | str,
    group: Column | str,
    order: Column | str,
) -> DataFrame:
    """Return each row as a ``row`` struct with its ``size``, ``shard`` and ``slot`` in that shard.

    Rows with the same `group` key, including null, go to the same shard. Groups are sorted by their
    minimum `order`, and rows within a group by `order`; nulls sort first and ties are arbitrary. A
    `size` that is null or below 1 counts as 1. Shards and slots are numbered consecutively from 0.

    The split points minimize both the largest shard and the largest multi-group shard. A shard is
    empty only if there are fewer groups than shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(size, F.lit(1)).cast("bigint")
    row_id = F.monotonically_increasing_id()
    keyed_df = rows.select(F.struct("*"), size, group, order, row_id)
    with staged_steps(rows) as writer:
        members = writer.keep(keyed_df.toDF("row", "size", "group", "order", "serial"))
        groups = members.groupBy("group").agg(F.min("order"), F.sum("size"))
        offsets_df, total = _compute_cumulative_offsets(
            groups.toDF("group", "at", "bytes"), ["at", "group"], writer
        )
        split_points = np.array(
            find_split_points(
                total, shards, lambda *args: _summarize_cells(offsets_df, *args)
            )
        )

        def find_shard(ends: pa.Array) -> pa.Array:
            return pa.array(split_points.searchsorted(ends.to_numpy()), pa.int32())

        group_shards = offsets_df.select(
            "group", "end", F.arrow_udf(find_shard, "int")("end").alias("shard")
        )
        sharded_df = lookup(
            _with_null_safe_key(members), _with_null_safe_key(group_shards), "group"
        ).drop("group")
        # The extra sort keys spread a large group across range partitions, even if all its rows tie.
        sort_keys = ("end", "order", "serial")
        scratch = get_shared_scratch_dir(rows.sparkSession)
        ranked_df = with_row_number(sharded_df, "place", *sort_keys, scratch=scratch)
    shard_starts = ranked_df.groupBy("shard").agg(F.min("place").alias("first"))
    joined_df = ranked_df.join(F.broadcast(shard_starts), "shard")
    return joined_df.selectExpr("row", "size", "shard", "place - first AS slot")


def _with_null_safe_key(rows: DataFrame) -> DataFrame:
    """Wrap ``group`` in a struct so that null join keys match."""
    return rows.withColumn("group", F.struct("group"))


def stored_size_bytes(text: str = "text") -> Column:
    """Return a document's size in a shard, in bytes. A null text counts only the overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def copies(text: str = "text") -> Column:
    """Return a SHA-256 key for grouping exact duplicates, treating null text as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write each document's ``slot`` and full ``row`` to a new directory, partitioned by ``shard``.

    Duplicate texts go to the same shard. A large shard spans several files, whose names sort in
    slot order.
    """
    sharded_df = assign_shards(
        documents, shards, stored_size_bytes(), copies(), "doc_id"
    )
    sharded_df.drop("size").orderBy("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
