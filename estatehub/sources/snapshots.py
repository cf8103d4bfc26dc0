"""Sync a staging table with successive full snapshots of its source.

Each run upserts its rows and then deletes the keys missing from its snapshot. Deletes are the
risky part, so a run deletes only if it is known to be complete. Pending runs are batched into one
shuffle and one commit, with the same result as applying them sequentially. If late data arrives
for a run that was already applied, the table is rolled back to before that run and reprocessed.
"""

from __future__ import annotations

import itertools
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatehub.operators.ranking import first_per_key
from estatehub.storage.folders import cached
from estatehub.storage.tables import KeyedTable
from estatehub.workspace import Workspace

logger = logging.getLogger(__name__)

# Values of the ``problem`` column. The last two apply to a page rather than a record.
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
UNREADABLE_PAGE = "unreadable_page"
NO_RECORD = "no_record"

RUN_STATS_SCHEMA = pa.schema(
    {"run_no": "int32"}
    | dict.fromkeys(("fetched", "errors", "inserted", "replaced", "deleted"), "int64")
    | {"reconciled": "bool", "rows_after": "int64", "held_back": "string"}
)

_METADATA_COLUMNS = ("fetch_order", "problem", "raw")
# Conditions counted for each run: valid rows, rejected rows and unreadable pages.
_COUNT_CONDITIONS = (
    "problem IS NULL",
    f"problem IN ('{MISSING_KEY}', '{BAD_VALUE}')",
    f"problem = '{UNREADABLE_PAGE}'",
)
# Each run adds its own observed metrics to the writes, so a long backlog is split across commits.
RUNS_PER_COMMIT = 32


@dataclass(frozen=True)
class Poll:
    """Configuration for one polled table.

    Attributes:
        name: Name of the staging table.
        source: Input table that the polls land in, numbered by ``run_no``.
        key: Primary key column.
        parse: Transforms landed rows into the table's columns plus ``run_no``, ``fetch_order``
            (an array that orders the rows within a run), ``problem`` (null for a valid row) and
            ``raw`` (the original content to quarantine).
        where: SQL filter on the landed rows. The table mirrors only the matching rows.
        full_snapshots: False if a run contains only part of the source, which disables deletes.
        errors_block_deletes: Whether any rejected row disables deletes for its run.
    """

    name: str
    source: str
    key: str
    parse: Callable[[DataFrame], DataFrame]
    where: str | None = None
    full_snapshots: bool = True
    errors_block_deletes: bool = False


class PollRun(NamedTuple):
    """Summary of one poll run. ``held_back`` is the reason its deletes are skipped, if any."""

    run_no: int
    fetched: int
    errors: int
    held_back: str | None

    @property
    def applied(self) -> bool:
        return self.held_back != UNREADABLE_PAGE


def _read_landed_rows(workspace: Workspace, poll: Poll) -> DataFrame:
    return workspace.inputs.table(poll.source).filter(poll.where or "true")


def fetch(workspace: Workspace, poll: Poll) -> DataFrame:
    """Read and parse the landed rows of all runs."""
    return poll.parse(_read_landed_rows(workspace, poll))


def _evaluate_run(
    poll: Poll, run_no: int, valid_count: int, error_count: int, unreadable_count: int
) -> PollRun:
    """Decide whether a run may delete, based on its counts for `_COUNT_CONDITIONS`."""
    skip_reasons = {
        UNREADABLE_PAGE: unreadable_count,
        "partial_snapshot": not poll.full_snapshots,
        "nothing_loaded": not valid_count,
        "row_errors": poll.errors_block_deletes and error_count,
    }
    return PollRun(
        run_no,
        valid_count + error_count,
        error_count,
        next(filter(skip_reasons.get, skip_reasons), None),
    )


def evaluate_runs(parsed_df: DataFrame, poll: Poll) -> list[PollRun]:
    """Count each run's rows and decide whether it may delete. Collects one row per run."""
    counts_df = parsed_df.groupBy("run_no").agg(
        *(F.expr(f"count_if({condition})") for condition in _COUNT_CONDITIONS)
    )
    return sorted(_evaluate_run(poll, *row) for row in counts_df.collect())


def compute_final_rows(parsed_df: DataFrame, poll: Poll) -> DataFrame:
    """Return the result of applying all runs to an empty table.

    Rows from runs before the last deleting run are skipped.
    """
    runs = evaluate_runs(parsed_df, poll)
    retained_df = _filter_loadable_rows(parsed_df, runs).filter(
        _survives_deletes_sql("run_no", runs)
    )
    latest_df = first_per_key(
        retained_df, [poll.key], F.desc("run_no"), F.desc("fetch_order")
    )
    return latest_df.drop(*_METADATA_COLUMNS)


def report(parsed_df: DataFrame, poll: Poll) -> DataFrame:
    """Return per-run statistics (`RUN_STATS_SCHEMA`) for applying all runs to an empty table."""
    runs = evaluate_runs(parsed_df, poll)
    occurrences_df = _filter_loadable_rows(parsed_df, runs).selectExpr(
        poll.key, "run_no AS seen_in"
    )
    key_runs_df = _build_key_histories(occurrences_df, poll.key, runs).selectExpr(
        "entered", "explode(seen) AS run_no"
    )
    counts_expr = F.expr("array(count(*), count_if(array_contains(entered, run_no)))")
    key_counts = dict(key_runs_df.groupBy("run_no").agg(counts_expr).collect())
    return _build_run_stats(parsed_df.sparkSession, key_counts, runs, stored_up_to=None)


def count_rows_per_run(landed_df: DataFrame) -> dict[int, int]:
    """Return the row count of each run. Only the ``run_no`` column is scanned."""
    return dict(landed_df.groupBy("run_no").count().collect())


def is_caught_up(
    applied_counts: Mapping[int, int], landed_counts: Mapping[int, int]
) -> bool:
    """Return whether at least one run was applied and all new data belongs to later runs.

    Both arguments map run numbers to row counts, as returned by `count_rows_per_run`. Old runs
    may have been purged, but a run that has grown, or has appeared between applied runs, contains
    unprocessed late data.
    """
    if not applied_counts:
        return False
    last_applied_run = max(applied_counts)
    return all(
        count <= applied_counts.get(run_no, 0)
        for run_no, count in landed_counts.items()
        if run_no <= last_applied_run
    )


def _find_resume_point(
    table: KeyedTable, poll: Poll, landed_counts: Mapping[int, int]
) -> tuple[int, dict[int, int]]:
    """Return the latest version not invalidated by late data, and its row count per applied run."""
    for version in table.history():
        where, applied_counts = (
            json.loads(version.mark) if isinstance(version.mark, str) else (None, [])
        )
        if where == poll.where and is_caught_up(dict(applied_counts), landed_counts):
            return version.number, dict(applied_counts)
    return 0, {}


def sync(workspace: Workspace, poll: Poll) -> DataFrame:
    """Apply pending runs to the staging table and return its contents.

    Rejected rows go to ``quarantine/<name>`` and per-run statistics to ``logs/polls/<name>``.
    Upserts, deletes and the row count of each applied run are then committed atomically, so it is
    safe to rerun after a failure at any point. ``since_run`` is the run that last inserted the key.
    Columns may be added to a poll: existing rows keep their values and get nulls in the new ones.
    """
    table = workspace.store.table(f"staging/{poll.name}", [poll.key])
    landed_counts = count_rows_per_run(_read_landed_rows(workspace, poll))
    base_version, applied_counts = _find_resume_point(table, poll, landed_counts)
    pending_runs = sorted(
        run_no
        for run_no in landed_counts
        if not applied_counts or run_no > max(applied_counts)
    )
    for batch in list(itertools.batched(pending_runs, RUNS_PER_COMMIT)) or [()]:
        last_applied_run, applied_counts = max(
            applied_counts, default=None
        ), applied_counts | {run_no: landed_counts[run_no] for run_no in batch}
        checkpoint = json.dumps([poll.where, sorted(applied_counts.items())])
        if checkpoint != table.version.mark:
            _commit_runs(
                workspace,
                poll,
                table,
                batch,
                checkpoint,
                base_version,
                last_applied_run,
            )
        base_version = table.version.number
    return table.read()


def _build_run_counter(run_numbers: Sequence[int], conditions: Sequence[str]) -> Column:
    """Build a ``runs`` metric that counts the rows matching each condition for each run.

    ``{run}`` in a condition is replaced with the run number.
    """
    count_exprs = (
        ", ".join(f"count_if({condition.format(run=n)})" for condition in conditions)
        for n in run_numbers
    )
    return F.expr(f"array({', '.join(f'array({sql})' for sql in count_exprs)}) AS runs")


def _commit_runs(
    workspace: Workspace,
    poll: Poll,
    table: KeyedTable,
    run_numbers: Sequence[int],
    checkpoint: str,
    base_version: int,
    last_applied_run: int | None,
) -> None:
    """Commit a batch of runs on top of `base_version`, which covers runs up to `last_applied_run`.

    All metrics are observed during the two writes: per-run row counts on the quarantine write,
    and key counts on the table write.
    """
    quarantine_table = workspace.store.table(
        f"quarantine/{poll.name}", ["run_no", "fetch_order"]
    )
    log_table = workspace.store.table(f"logs/polls/{poll.name}", ["run_no"])
    row_observation = Observation()
    key_observation = Observation()
    landed_df = _read_landed_rows(workspace, poll).filter(
        F.col("run_no").isin(*run_numbers)
    )
    with cached(poll.parse(landed_df)) as parsed_df:
        row_metrics = _build_run_counter(
            run_numbers,
            [f"run_no = {{run}} AND {condition}" for condition in _COUNT_CONDITIONS],
        )
        rejected_df = parsed_df.observe(row_observation, row_metrics).filter(
            f"problem != '{NO_RECORD}'"
        )
        quarantine_table.upsert(rejected_df.select("run_no", *_METADATA_COLUMNS))
        runs = [
            _evaluate_run(poll, n, *counts)
            for n, counts in zip(run_numbers, row_observation.get["runs"])
        ]
        for run in (r for r in runs if r.held_back):
            logger.warning(
                "%s run %d deletes nothing: %s", poll.name, run.run_no, run.held_back
            )

        occurrences_df = _filter_loadable_rows(parsed_df, runs).selectExpr(
            "* EXCEPT (problem, raw)", "int(NULL) AS since_run", "run_no AS seen_in"
        )
        if last_applied_run is not None:
            existing_df = table.read_version(base_version).withColumn(
                "seen_in", F.lit(last_applied_run)
            )
            occurrences_df = existing_df.unionByName(
                occurrences_df, allowMissingColumns=True
            )
            run_numbers = [last_applied_run, *run_numbers]
        key_metrics = _build_run_counter(
            run_numbers,
            ["array_contains(seen, {run})", "array_contains(entered, {run})"],
        )
        reconciled_df = _reconcile_snapshots(
            occurrences_df,
            poll.key,
            runs,
            lambda df: df.observe(key_observation, key_metrics),
        )
        draft = table.draft(reconciled_df)
    log_table.upsert(
        _build_run_stats(
            workspace.spark,
            dict(zip(run_numbers, key_observation.get["runs"])),
            runs,
            last_applied_run,
        )
    )
    table.commit_content(draft, reconciled_df.schema, checkpoint)


def _filter_loadable_rows(parsed_df: DataFrame, runs: Sequence[PollRun]) -> DataFrame:
    skipped_runs = [run.run_no for run in runs if not run.applied]
    return parsed_df.filter(
        F.expr("problem IS NULL") & ~F.col("run_no").isin(skipped_runs)
    )


def _get_deleting_runs(runs: Sequence[PollRun]) -> list[int]:
    return [run.run_no for run in runs if not run.held_back]


def _survives_deletes_sql(run_sql: str, runs: Sequence[PollRun]) -> str:
    """Return a SQL predicate for whether a key last seen in run `run_sql` remains after all `runs`."""
    deleting_runs = _get_deleting_runs(runs)
    return f"{run_sql} >= {deleting_runs[-1]}" if deleting_runs else "true"


def _build_key_histories(
    occurrences_df: DataFrame, key: str, runs: Sequence[PollRun], *extra_aggs: Column
) -> DataFrame:
    """Aggregate, per key, the runs that contained it (``seen``) and inserted it (``entered``).

    A run inserts a key if the key is new, or was missing from a deleting run since it was last
    seen. Both arrays hold at most one element per run.
    """
    deleting_runs_sql = (
        f"CAST(array({', '.join(map(str, _get_deleting_runs(runs)))}) AS array<int>)"
    )
    was_deleted = (
        f"exists({deleting_runs_sql}, sweep -> sweep > seen[i - 1] AND sweep < this)"
    )
    return (
        occurrences_df.groupBy(key)
        .agg(F.expr("sort_array(collect_set(seen_in)) AS seen"), *extra_aggs)
        .withColumn(
            "entered", F.expr(f"filter(seen, (this, i) -> i = 0 OR {was_deleted})")
        )
    )


def _reconcile_snapshots(
    occurrences_df: DataFrame,
    key: str,
    runs: Sequence[PollRun],
    observe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the latest row per key, excluding keys missing from a later deleting run.

    `observe` is applied to the `_build_key_histories` output for all keys, including deleted ones.
    """
    columns = [
        name
        for name in occurrences_df.columns
        if name not in ("fetch_order", "seen_in")
    ]
    row_sql = f"struct({', '.join(f'`{name}`' for name in columns)})"
    # To reduce shuffle size, keep only the key of rows that a later run will replace or delete.
    retained_row_sql = f"IF({_survives_deletes_sql('seen_in', runs)}, {row_sql}, NULL)"
    histories_df = _build_key_histories(
        occurrences_df,
        key,
        runs,
        F.expr(f"max_by({retained_row_sql}, struct(seen_in, fetch_order)) AS newest"),
        F.expr("max(since_run) AS stored_since"),
    )
    since_run_sql = (
        "coalesce(IF(size(entered) = 1, stored_since, NULL), array_max(entered))"
    )
    latest_row = F.col("newest").withField("since_run", F.expr(since_run_sql))
    return (
        observe(histories_df)
        .filter("newest IS NOT NULL")
        .select(latest_row.alias("row"))
        .select("row.*")
    )


def _build_run_stats(
    spark: SparkSession,
    key_counts: Mapping[int, Sequence[int]],
    runs: Sequence[PollRun],
    stored_up_to: int | None,
) -> DataFrame:
    """Build per-run statistics (`RUN_STATS_SCHEMA`) from each run's total and inserted key counts.

    The existing table appears in `key_counts` under the run number `stored_up_to`.
    """
    table_size, _ = key_counts.get(stored_up_to, (0, 0))
    stats = []
    for run in runs:
        key_count, inserted = key_counts.get(run.run_no, (0, 0))
        deleted = 0 if run.held_back else table_size + inserted - key_count
        table_size += inserted - deleted
        change_counts = {
            "inserted": inserted,
            "replaced": key_count - inserted,
            "deleted": deleted,
        }
        outcome = {"reconciled": not run.held_back, "rows_after": table_size}
        stats.append(run._asdict() | change_counts | outcome)
    return spark.createDataFrame(pa.Table.from_pylist(stats, RUN_STATS_SCHEMA))
