"""Feeds maintained incrementally after every micro-batch, at a cost proportional to batch size.

Each job is a chain of `views` ending in a table whose key includes the destination's key. A row
whose destination key changes then appears as a delete under the old key and an insert under the
new one, so both are recomputed. The transformations are shared with the batch feeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.feeds.customers import (
    MANAGER_TABLE,
    resolve_customer_numbers,
    one_per_id,
)
from estatehub.feeds.workflow import PROCESS_TABLE, filter_project_processes
from estatehub.marts.customers import (
    PUSHED_CONTACT_FIELDS,
    merge_contacts,
    pushed_contacts,
    prepare_pushed_contacts,
)
from estatehub.operators.changes import Delta, changes
from estatehub.operators.joins import lookup
from estatehub.plans.hub import Hub
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table
from estatehub.sources import cdc, webhooks
from estatehub.storage.folders import cached
from estatehub.storage.tables import KeyedTable
from estatehub.streaming import views
from estatehub.streaming.runner import (
    sync_and_read_destination,
    follow,
    for_each_batch,
    read_stream,
)
from estatehub.streaming.views import KeyScope
from estatehub.workspace import Workspace

OPEN_TASK_TOTALS = Table("projects", "open_task_totals", ["assignee"])


def customer_feed_maintained(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Maintain the managers' customer feed as contacts are updated, moved, deleted and restored.

    Polled records are reloaded at startup if their files have changed. A change in either source
    recomputes only the contact's old and new customer numbers. When a number loses its selected
    contact, an index of candidates identifies the replacement, so only that contact is read.
    """
    hub = Hub(spark, input_dir, settings)
    events_df = read_stream(hub, "webhook_events")
    versions_df = webhooks.versions(
        events_df, hub.settings.webhook_secret, "contact", PUSHED_CONTACT_FIELDS
    )
    updates_df = prepare_pushed_contacts(pushed_contacts(versions_df), "seq")
    pushed_table, polled_table, merged_table = (
        hub.store.bucketed(f"state/customers/{name}", ["contact_id"])
        for name in ("contacts", "polled", "merged")
    )
    erp_table = hub.store.bucketed("state/customers/erp", ["kundenummer"])
    candidate_index = hub.store.bucketed(
        "state/customers/claims", ["kundenummer"], ["contact_id"]
    )
    customers_by_number = hub.store.bucketed(
        "state/customers/by_number", ["kundenummer"]
    )
    customers_by_id = hub.store.bucketed(
        "state/customers/by_id", ["id"], ["kundenummer"]
    )

    def make_affected_keys_fn(key: str) -> Callable[[Delta, Delta], DataFrame]:
        return (
            lambda left, right: left.rows.select(key)
            .union(right.rows.select(key))
            .dropna()
        )

    def build_contacts(scope: KeyScope) -> DataFrame:
        return merge_contacts(
            scope.read(pushed_table).drop("seq"), scope.read(polled_table)
        )

    def build_customers(scope: KeyScope) -> DataFrame:
        max_contact_id = F.max("contact_id").alias("contact_id")
        contact_scope = scope.onward(
            lambda: scope.read(candidate_index)
            .groupBy("kundenummer")
            .agg(max_contact_id)
        )
        return resolve_customer_numbers(
            contact_scope.read(merged_table, "contact_id"), scope.read(erp_table)
        )

    def propagate_changes() -> None:
        views.refresh_affected_keys(
            merged_table,
            [pushed_table, polled_table],
            make_affected_keys_fn("contact_id"),
            build_contacts,
        )
        views.index(
            candidate_index,
            merged_table,
            lambda df: df.select(*candidate_index.key).dropna(),
        )
        views.refresh_affected_keys(
            customers_by_number,
            [merged_table, erp_table],
            make_affected_keys_fn("kundenummer"),
            build_customers,
        )
        views.index(customers_by_id, customers_by_number, lambda df: df)
        follow(hub, MANAGER_TABLE, customers_by_id, one_per_id)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            views.merge_by_sequence(pushed_table, batch_df, "seq")
        propagate_changes()

    input_version = hub.inputs.edition("polled_entities")
    sync_steps = [
        lambda: polled_table.sync(hub.polled_contacts, mark=input_version),
        lambda: erp_table.sync(hub.erp_customers, mark=input_version),
    ]
    run_concurrently(spark, sync_steps)
    pushed_table.create(updates_df.schema)
    propagate_changes()
    for_each_batch(hub, "customers", updates_df, process_batch)
    customers_df = sync_and_read_destination(
        hub, MANAGER_TABLE, customers_by_id, one_per_id
    )
    return customers_df.select(
        "id", "kundenummer", "contact_id", "navn", "city", "email"
    )


def process_instance_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream project workflows to the project app, deleting those that no longer qualify."""
    run = Workspace(spark, input_dir, settings)
    process_table = run.store.bucketed(
        "state/process_instances", ["id_"], sequence="lsn"
    )

    def build_feed(latest_df: DataFrame) -> DataFrame:
        return filter_project_processes(cdc.exclude_deletes(latest_df))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_table.upsert(cdc.get_latest_changes(batch_df))
        follow(run, PROCESS_TABLE, process_table, build_feed)

    changes_df = read_stream(run, "workflow_changes").filter("source_table = 'process'")
    for_each_batch(run, "process_instances", changes_df, process_batch)
    return sync_and_read_destination(run, PROCESS_TABLE, process_table, build_feed)


def filter_open_tasks(tasks: DataFrame) -> DataFrame:
    """Return tasks that belong to a process and have no end time. A null assignee becomes ''."""
    return tasks.filter("end_time_ IS NULL AND proc_inst_id_ IS NOT NULL").selectExpr(
        "id_", "coalesce(assignee_, '') AS assignee", "proc_inst_id_", "start_time_"
    )


def active(processes_df: DataFrame) -> DataFrame:
    """Return the ``proc_inst_id_`` of each active process."""
    return processes_df.filter("state_ = 'ACTIVE'").selectExpr("id_ AS proc_inst_id_")


def open_tasks(tasks: DataFrame, processes_df: DataFrame) -> DataFrame:
    """Return the open tasks (see `filter_open_tasks`) of `active` processes."""
    return lookup(
        filter_open_tasks(tasks), active(processes_df), "proc_inst_id_", "left_semi"
    )


def totals_per_assignee(tasks: DataFrame) -> DataFrame:
    """Aggregate `open_tasks` by assignee: task count, distinct processes and earliest start."""
    return tasks.groupBy("assignee").agg(
        F.expr("count(*) AS open_tasks"),
        F.expr("count(DISTINCT proc_inst_id_) AS processes"),
        F.expr("min(start_time_) AS oldest_start"),
    )


def open_task_totals_maintained(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Maintain open task totals per assignee as tasks and processes are updated and deleted.

    When a process becomes active or inactive, its open tasks are found through a secondary index.
    """
    run = Workspace(spark, input_dir, settings)
    task_table = run.store.bucketed("state/workload/task", ["id_"])
    process_table = run.store.bucketed("state/workload/process", ["id_"])
    tasks_by_process = run.store.bucketed(
        "state/workload/by_process", ["proc_inst_id_"], ["id_"]
    )
    open_task_table = run.store.bucketed(
        "state/workload/open_tasks", ["assignee"], ["id_"]
    )

    def get_affected_tasks(task_delta: Delta, process_delta: Delta) -> DataFrame:
        old_active_df, new_active_df = (
            active(cdc.exclude_deletes(df))
            for df in (process_delta.old, process_delta.new)
        )
        linked_tasks_df = tasks_by_process.read_for(
            changes(old_active_df, new_active_df, ["proc_inst_id_"]).drop("change")
        )
        return filter_open_tasks(cdc.exclude_deletes(task_delta.rows)).union(
            linked_tasks_df
        )

    def build_open_tasks(scope: KeyScope) -> DataFrame:
        processes_df = scope.read(process_table, "proc_inst_id_ AS id_")
        return open_tasks(
            cdc.exclude_deletes(scope.read(task_table, "id_")),
            cdc.exclude_deletes(processes_df),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        def make_merge_step(table: KeyedTable) -> Callable[[], None]:
            changes_df = batch_df.filter(F.col("source_table") == table.folder.name)
            return lambda: views.merge_by_sequence(
                table, cdc.get_latest_changes(changes_df), "lsn"
            )

        run_concurrently(spark, map(make_merge_step, (task_table, process_table)))
        # The index can be read before or after its update: every task in this batch is
        # recomputed either way.
        steps = [
            lambda: views.index(
                tasks_by_process,
                task_table,
                lambda df: filter_open_tasks(cdc.exclude_deletes(df)),
            ),
            lambda: views.refresh_affected_keys(
                open_task_table,
                [task_table, process_table],
                get_affected_tasks,
                build_open_tasks,
            ),
        ]
        run_concurrently(spark, steps)
        follow(run, OPEN_TASK_TOTALS, open_task_table, totals_per_assignee)

    for_each_batch(
        run, "open_tasks", read_stream(run, "workflow_changes"), process_batch
    )
    return sync_and_read_destination(
        run, OPEN_TASK_TOTALS, open_task_table, totals_per_assignee
    )
