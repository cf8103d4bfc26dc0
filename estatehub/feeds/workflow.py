"""Workflow process instance and task feeds for the project app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatehub.operators.joins import lookup
from estatehub.plans.feed import Feed
from estatehub.plans.following import row_dependency
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table
from estatehub.sources.polls import TASK_DEFINITIONS

# Process definition key prefixes for project ("prosjekt") and initiative ("tiltak") workflows.
PROJECT_WORKFLOWS = ("prosjekt", "tiltak")

_IS_PROJECT = " OR ".join(
    f"startswith(proc_def_key_, '{prefix}')" for prefix in PROJECT_WORKFLOWS
)


def filter_project_processes(processes: DataFrame) -> DataFrame:
    """Return project workflow instances, excluding externally terminated ones."""
    return processes.filter(
        f"({_IS_PROJECT}) AND NOT state_ <=> 'EXTERNALLY_TERMINATED'"
    ).select(
        "id_",
        "proc_def_key_",
        "business_key_",
        "start_time_",
        "end_time_",
        "duration_",
        "state_",
    )


def build_project_tasks(tasks: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return non-deleted project workflow tasks with the owner role from their task definition."""
    project_tasks = tasks.filter(
        f"({_IS_PROJECT}) AND NOT delete_reason_ <=> 'Deleted'"
    ).selectExpr("*", "proc_def_key_ || '_' || task_def_key_ AS record_id")
    return lookup(
        project_tasks, definitions.select("record_id", "owner_role"), "record_id"
    ).select(
        "id_",
        "proc_inst_id_",
        "proc_def_key_",
        "task_def_key_",
        "assignee_",
        "start_time_",
        "end_time_",
        "state_",
        "owner_role",
    )


PROCESS_TABLE = Table("projects", "process_instances", ["id_"])
PROCESSES = Feed(
    "process_instance_feed",
    ["id_"],
    lambda hub: filter_project_processes(hub.workflow("process")),
    [PROCESS_TABLE],
    follows=[row_dependency("staging/workflow/table=process", "id_")],
)
TASKS = Feed(
    "task_instance_feed",
    ["id_"],
    lambda hub: build_project_tasks(
        hub.workflow("task"), hub.snapshot(TASK_DEFINITIONS)
    ),
    [Table("projects", "task_instances", ["id_"])],
    follows=[row_dependency("staging/workflow/table=task", "id_")],
)


def task_instance_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish tasks from the workflow change log with their owner role."""
    return TASKS.publish(open_hub(spark, input_dir, settings))
