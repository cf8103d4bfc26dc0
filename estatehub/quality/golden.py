"""Golden files: reviewed and approved feed output, used to catch regressions.

A feed's golden file is ``<feed>.jsonl``, a file or folder of JSON lines with the row id in ``#id``.
"""

from __future__ import annotations

import functools
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.plans import catalog
from estatehub.plans.feed import ROW_ID, Feed
from estatehub.plans.hub import SHARED_ENTITIES, Hub
from estatehub.quality import compare
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.storage.folders import Folder, scratch_folder

_GOLDEN_FILE_SUFFIX = ".jsonl"


def draft_golden_files(hub: Hub, feeds: Sequence[Feed], expected_dir: str) -> None:
    """Write the current output of each feed that has no golden file yet, for manual review."""
    folder = Folder(hub.spark, expected_dir)

    def write_draft(feed: Feed) -> None:
        records = compare.to_records(feed.preview(hub), [ROW_ID]).sortWithinPartitions(
            "id"
        )
        draft = folder.new_child("_draft")
        records.select("record").write.text(draft.path)
        draft.move_to(folder / f"{feed.name}{_GOLDEN_FILE_SUFFIX}")

    existing_files = set(folder.names())
    missing_feeds = (
        feed
        for feed in feeds
        if f"{feed.name}{_GOLDEN_FILE_SUFFIX}" not in existing_files
    )
    run_concurrently(
        hub.spark, (functools.partial(write_draft, feed) for feed in missing_feeds)
    )


def _read_golden_records(folder: Folder, feed_names: Sequence[str]) -> DataFrame:
    lines = folder.spark.read.text(
        [(folder / f"{name}{_GOLDEN_FILE_SUFFIX}").path for name in feed_names]
    )
    return lines.filter("trim(value) != ''").select(
        F.regexp_extract(
            "_metadata.file_path", rf".*/([^/]+)\{_GOLDEN_FILE_SUFFIX}(/|$)", 1
        ).alias("dataset"),
        F.get_json_object("value", f"$['{ROW_ID}']").alias("id"),
        F.col("value").alias("record"),
    )


def _write_preview(hub: Hub, feed: Feed, previews: Folder) -> list[str]:
    """Write a feed's preview as records, and return the names of its timestamp columns."""
    df = feed.preview(hub)
    records = compare.to_records(df, [ROW_ID]).withColumn("dataset", F.lit(feed.name))
    records.write.parquet((previews / feed.name).path)
    return compare.get_time_columns(df)


def check_golden_files(
    hub: Hub,
    feeds: Sequence[Feed],
    expected_dir: str,
    ignored_fields: Collection[str] = (),
) -> DataFrame:
    """Compare each feed's preview with its golden file, and write the differences as CSV.

    Returns counts and a ``status`` per ``feed``. Only 'PASS' counts as success, since a 'MISSING'
    or 'EMPTY' golden file verifies nothing.
    """
    folder = Folder(hub.spark, expected_dir)
    existing = {
        name.removesuffix(_GOLDEN_FILE_SUFFIX)
        for name in folder.names()
        if name.endswith(_GOLDEN_FILE_SUFFIX)
    }
    feed_names = [feed.name for feed in feeds]
    with scratch_folder(hub.spark) as previews:
        write_tasks = (
            functools.partial(_write_preview, hub, feed, previews) for feed in feeds
        )
        time_columns = dict(
            zip(feed_names, run_concurrently(hub.spark, write_tasks), strict=True)
        )
        pairs = compare.pair_records(
            previews.scan("dataset string, id string, record string", *feed_names),
            _read_golden_records(
                folder, [name for name in feed_names if name in existing]
            ),
        )
        field_diffs = compare.find_field_differences(
            pairs, ignored_fields, time_columns, exact_integers=True
        )
        id_counts, differences = map(
            hub.scratch.keep, (pairs.drop(*compare.SIDES), field_diffs)
        )
    hub.store.report("golden/differences", differences)
    hub.store.report("golden/unmatched_ids", compare.find_unmatched_ids(id_counts))
    status = (
        F.when(~F.col("dataset").isin(*existing), "MISSING")
        .when(F.expr("expected_ids = 0"), "EMPTY")
        .when(
            F.expr("actual_only + expected_only + repeated_ids + field_diffs > 0"),
            "FAIL",
        )
        .otherwise("PASS")
    )
    summary = compare.summarize_comparison(id_counts, differences, feed_names)
    return summary.withColumn("status", status).withColumnRenamed("dataset", "feed")


def golden_output_check(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    expected_dir: str | None = None,
    feeds: Sequence[str] | None = None,
) -> DataFrame:
    """Run `check_golden_files` on the given feeds, or on all feeds by default.

    `expected_dir` defaults to the ``expected`` folder in the input directory.
    """
    selected_feeds = catalog.select(feeds)
    hub = Hub(spark, input_dir, settings, reuse=SHARED_ENTITIES)
    return check_golden_files(
        hub, selected_feeds, expected_dir or (hub.inputs.folder / "expected").path
    )
