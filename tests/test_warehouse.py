"""Test merging incremental loads into a partitioned history table."""

from estatehub.storage.store import BatchLog
from estatehub.streaming.history import meter_history, meter_restatement_merge
from tests import brute_force
from tests.support import (
    assert_same_rows,
    crash_before,
    collect_dicts,
    read_input,
    values,
)


def make_reading(seq, mnd, amount, **overrides) -> dict:
    defaults = {"series": "energy", "building_id": "B", "meter_id": "M", "unit": "kWh"}
    return defaults | {"seq": seq, "mnd": mnd, "amount": amount} | overrides


def test_history_and_load_stats_match_reference_after_each_load(site, data_dir):
    readings = read_input(data_dir / "sf0.01", "meter_readings")
    before = []
    expected_stats = []
    for load_no, rows in enumerate([readings[1::2], readings[::2], readings[:99]], 1):
        site.land("meter_readings", *rows)
        actual_stats = collect_dicts(site.run(meter_restatement_merge))
        # The last load is a replay.
        after = before if load_no == 3 else brute_force.meter_rows(site.input_dir)
        expected_stats += brute_force.compute_load_stats(load_no, before, after)
        assert_same_rows(actual_stats, expected_stats)
        stored_rows = collect_dicts(meter_history(site.store).read())
        assert_same_rows(
            stored_rows, [dict.fromkeys(stored_rows[0]) | row for row in after]
        )
        before = after


def test_restatement_rewrites_only_its_partition_and_once_despite_crash(
    site, monkeypatch
):
    def list_files(month: str) -> list[str]:
        return meter_history(site.store).read(f"mnd <=> {month}").inputFiles()

    site.land(
        "meter_readings",
        make_reading(1, 202501, 5),
        make_reading(2, 202502, -6),
        make_reading(3, None, 7),
    )
    site.run(meter_restatement_merge)
    files_before = {month: list_files(month) for month in ("202501", "202502", "NULL")}
    site.land(
        "meter_readings", make_reading(9, 202501, 5), make_reading(10, 202502, -8)
    )
    with crash_before(monkeypatch, BatchLog, "append"):
        site.run(meter_restatement_merge)
    assert list_files("202502") == files_before["202502"]
    site.land("meter_readings", make_reading(8, 202501, 99))
    stats_df = site.run(meter_restatement_merge).filter("load_no > 1")
    assert values(stats_df.filter("rewritten")) == [
        (2, "energy", 202502, 1, True, 1, 8.0)
    ]
    assert stats_df.count() == 6
    assert [
        month for month in files_before if list_files(month) != files_before[month]
    ] == ["202502"]


def test_emptied_partition_is_reported_in_load_stats_one_last_time(site):
    for seq, building_id in enumerate(["", None, None]):
        site.land(
            "meter_readings", make_reading(seq, 202501, 5, building_id=building_id)
        )
    stats_df = site.run(meter_restatement_merge, site.settings(files_per_batch=1))
    assert values(stats_df, "load_no", "changed_rows", "row_count") == [
        (1, 1, 1),
        (2, 1, 0),
    ]
    assert values(meter_history(site.store).read()) == []
