"""Test keyed tables, batch logs and scratch directories."""

import random
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from estatehub.storage import tables
from estatehub.storage.folders import Folder, scratch_folder, get_shared_scratch_dir
from tests.support import frame, values


@pytest.fixture
def rows(spark):
    return lambda data: frame(spark, "k int, v string", *data.items())


def test_sync_writes_only_changed_rows_and_is_idempotent(site, rows):
    table = site.store.table("t", ["k"]).sync(rows({1: "a", 2: "b", 3: "c"}))
    for _ in range(2):
        table = site.store.table("t", ["k"]).sync(rows({1: "a", 2: None, 4: "d"}))
        assert table.version.number == 2
    assert values(table.read()) == [(1, "a"), (2, None), (4, "d")]
    assert values(table.changes_since(1)) == [
        (2, None, "update"),
        (3, "c", "delete"),
        (4, "d", "insert"),
    ]
    assert table.unused_folders(keep_versions=1) == []


def test_sync_scoped_to_keys_leaves_other_rows_unchanged(site, rows):
    table = site.store.table("t", ["k"]).sync(rows({1: "a", 2: "b", 3: "c"}))
    table.sync(rows({1: "x"}), within=rows({1: "", 2: ""}).select("k"))
    assert values(table.read()) == [(1, "x"), (3, "c")]


@pytest.mark.parametrize("share", [0, 1000], ids=["into the base", "among themselves"])
def test_compaction_preserves_data_and_history(site, rows, monkeypatch, share):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(tables, "MAX_CHANGE_SHARE", share)
    rng = random.Random(5)
    snapshots = [
        {k: rng.choice("ab") for k in rng.sample(range(12), 8)} for _ in range(5)
    ]
    table = site.store.table("state/t", ["k"])
    for snapshot in snapshots:
        table.sync(rows(snapshot))
    assert dict(values(table.read())) == snapshots[-1]
    assert dict(values(table.read_version(2))) == snapshots[1]
    assert len(table.version.changes) <= 2
    unused = {folder.name for folder in site.store.unused_folders(keep_versions=1)}
    assert unused and unused.isdisjoint([*table.version.base, *table.version.changes])


def test_upsert_keeps_highest_sequence_regardless_of_write_order(site, spark):
    table = site.store.table("t", ["k"], sequence="seq")
    for batch in ([(1, 5), (2, 1)], [(1, 3), (2, 7)], [(2, 6), (3, 2)]):
        table.upsert(frame(spark, "k int, seq int", *batch))
    assert values(table.read()) == [(1, 5), (2, 7), (3, 2)]


def test_added_column_is_null_in_existing_rows(site, spark, rows):
    table = site.store.table("t", ["k"]).upsert(rows({1: "a"}))
    table.upsert(frame(spark, "k int, v string, extra int", (2, "b", 9)))
    assert values(table.read()) == [(1, "a", None), (2, "b", 9)]


def test_merge_columns_preserves_omitted_columns_and_rows(site, spark, rows):
    table = site.store.table("t", ["k"])
    table.replace(frame(spark, "k int, own int, v string", (1, 10, "a"), (2, 20, "b")))
    table.merge_columns(rows({1: None, 3: "c"})).merge_columns(rows({1: None, 3: "c"}))
    assert values(table.read()) == [(1, 10, None), (2, 20, "b"), (3, None, "c")]
    assert table.version.number == 2


def test_failed_write_leaves_table_unchanged(site, rows):
    table = site.store.table("t", ["k"]).replace(rows({1: "a"}))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            table.read().selectExpr("k", "string(raise_error('made up')) AS v")
        )
    assert values(site.stored("t")) == [(1, "a")]


def test_concurrent_writer_is_rejected(site, rows):
    first_writer = site.store.table("t", ["k"])
    second_writer = site.store.table("t", ["k"])
    first_writer.replace(rows({1: "a"}))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows({1: "b"}))


def test_reading_missing_table_raises_unless_schema_is_given(site):
    with pytest.raises(FileNotFoundError):
        site.stored("t")
    assert values(site.store.table("t").read("k int")) == []


def test_table_group_handles_empty_and_special_character_names(site, spark):
    names = ["", "..", "_hidden", "a/b", "x=*{1}"]
    group = site.store.tables("g", by="name", key=["seq"], sequence="seq")
    df = frame(spark, "name string, seq int", *((name, 1) for name in names))
    group.upsert(df)
    assert values(group.read(df.schema), "name") == names


def test_log_append_is_idempotent_per_batch_id(site, rows):
    log = site.store.log("log")
    log.append(rows({1: "a"}), 0)
    log.append(rows({1: "replayed"}), 0)
    assert values(log.read_batch("k int, v string", 0)) == [(1, "a")]
    log.append(rows({1: "b"}), 1)
    assert values(log.read("k int, v string")) == [(1, "a"), (1, "b")]
    assert log.last_batch() == 1


def test_only_folders_created_by_current_run_can_be_removed(spark, tmp_path, rows):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()
    with scratch_folder(spark) as scratch:
        scratch.keep(rows({1: "a"}))
        assert scratch.exists()
    assert not scratch.exists()


def test_shared_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "/shared"
    assert Path(get_shared_scratch_dir(mock_spark).path).parent == Path("/shared")
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(mock_spark)
