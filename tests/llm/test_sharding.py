"""Test sharding against an exhaustive search of split points and with a Parquet round trip."""

import functools
import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estatehub.llm import jobs, sharding
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support import assert_same_rows, collect_dicts, frame, read_input, values


def optimal_max_shard_size(sizes, num_shards: int) -> int:
    offsets = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_max_size(start: int, remaining: int) -> int:
        if remaining == 1:
            return offsets[-1] - offsets[start]
        ends = range(start, len(offsets))
        return min(
            max(offsets[end] - offsets[start], min_max_size(end, remaining - 1))
            for end in ends
        )

    return min_max_size(0, num_shards)


def run_shard_planner(sizes, num_shards: int) -> tuple[np.ndarray, list[int]]:
    """Return each shard's size in bytes and the number of cells fetched in each pass."""
    offsets, cells_per_pass = np.cumsum(sizes), []

    def fetch_cells(ranges, num_parts):
        cells = []
        for start, end in ranges:
            in_range = offsets[
                offsets.searchsorted(start, "right") : offsets.searchsorted(end)
            ]
            breaks = np.flatnonzero(
                np.diff((in_range - start) // ((end - start) // num_parts + 1))
            )
            non_empty = filter(len, np.split(in_range, breaks + 1))
            cells += [(int(cell[0]), int(cell[-1]), len(cell)) for cell in non_empty]
        cells_per_pass.append(len(cells))
        return cells

    splits = sharding.find_split_points(int(offsets[-1]), num_shards, fetch_cells)
    assert (
        len(splits) == num_shards
        and splits[-1] == offsets[-1]
        and np.isin(splits, offsets).all()
    )
    return np.diff([0, *splits]), cells_per_pass


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1, max_size=40),
    st.integers(1, 8),
)
def test_split_points_minimize_max_shard_size(sizes, num_shards):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharding, "CELLS_PER_SHARD", 1)
        shard_sizes, _ = run_shard_planner(sizes, num_shards)
    assert shard_sizes.max() == optimal_max_shard_size(sizes, num_shards)
    assert (shard_sizes[: len(sizes)] > 0).all()


@pytest.mark.parametrize("hot", [False, True])
def test_splits_millions_of_groups_optimally_from_bounded_summary(hot):
    sizes = np.random.default_rng(1).lognormal(7, 1.2, 5_000_000).astype(np.int64) + 16
    sizes[1_234_567] += hot * sizes.sum() // 2
    shard_sizes, cells_per_pass = run_shard_planner(sizes, 40)
    assert (
        len(cells_per_pass) <= 6
        and max(cells_per_pass) <= 40 * sharding.CELLS_PER_SHARD
    )
    non_hot_sizes = np.sort(shard_sizes)[: 40 - hot]
    full_summary = sharding.BoundarySummary(np.append(0, np.cumsum(sizes)), frozenset())
    assert non_hot_sizes.max() == full_summary.least_capacity(40, hopeful=False)
    assert non_hot_sizes.min() > (0.9 if hot else 0.995) * non_hot_sizes.max()


def test_groups_stay_colocated_and_ordered_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELLS_PER_SHARD", 3)
    randint = random.Random(2).randint
    rows = [
        (n // 2, randint(1, 90), randint(0, 120) if n % 3 else None) for n in range(400)
    ]
    rows += [(None, None, -1), (None, 0, -1)]
    df = with_clashing_columns(frame(spark, "place int, size int, `group` int", *rows))
    sharded_df = sharding.assign_shards(df.repartition(5), 7, "size", "group", "place")
    actual = values(sharded_df, "shard", "slot", "size", "row.group", "row.place")
    assert len(actual) == len(rows) and actual[0] == (0, 0, 1, -1, None)
    for _, members in itertools.groupby(actual, lambda row: row[0]):
        assert all(slot == n for n, (_, slot, *_) in enumerate(members))
    groups = [
        list(members) for _, members in itertools.groupby(actual, lambda row: row[3])
    ]
    assert len(groups) == len({row[2] for row in rows})
    assert all(members[0][0] == members[-1][0] for members in groups)
    assert all(a[0][4] <= b[0][4] for a, b in itertools.pairwise(groups[1:]))
    group_sizes = [sum(row[2] for row in members) for members in groups]
    shard_sizes = [
        sum(row[2] for row in actual if row[0] == shard) for shard in range(7)
    ]
    assert shard_sizes == run_shard_planner(group_sizes, 7)[0].tolist() and max(
        shard_sizes
    ) == optimal_max_shard_size(group_sizes, 7)


def test_splits_sample_data_into_forty_optimal_shards(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input(data_dir / "sf0.001", "documents")
    }
    shard_sizes = Counter()
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    actual = collect_dicts(
        jobs.document_shards(spark, str(data_dir / "sf0.001")).orderBy("doc_id")
    )
    for row in actual:
        text = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shard_sizes[row["shard"]] += row["size"]
        group_sizes[text] += row["size"]
        shards_by_text[text].add(row["shard"])
    assert len(actual) == len(texts) and sorted(shard_sizes) == list(range(40))
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert max(shard_sizes.values()) == optimal_max_shard_size(group_sizes.values(), 40)


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    rows = [*edge_case_rows(), *((n, prose(n % 20, 30)) for n in range(50))]
    input_df = with_clashing_columns(documents(spark, rows))
    sharding.write_shards(input_df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(collect_dicts(written_df.select("row.*")), collect_dicts(input_df))
    assert set(values(written_df, "shard")) == {0, 1, 2, 3}
