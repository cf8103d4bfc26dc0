"""Reports on workflow process hierarchies and task durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.operators.graphs import roots
from estatehub.operators.joins import lookup
from estatehub.plans.hub import Hub
from estatehub.settings import Settings
from estatehub.storage.folders import scratch_folder

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def process_tree_rollup(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Resolve each process to its root process, and count tasks per process and per tree."""
    hub = Hub(spark, input_dir, settings)
    task_counts_df = (
        hub.workflow("task").groupBy(F.col("proc_inst_id_").alias("id_")).count()
    )
    with scratch_folder(spark) as scratch:
        hierarchy_df = roots(
            hub.workflow("process"), "id_", "super_process_instance_id_", scratch
        )
        processes_df = hierarchy_df.join(task_counts_df, "id_", "left").selectExpr(
            *hierarchy_df.columns, "coalesce(count, 0) AS own_tasks"
        )
        tree_totals_df = processes_df.groupBy("root_id").agg(
            F.sum("own_tasks").alias("tree_tasks")
        )
        rollup_df = lookup(processes_df, tree_totals_df, "root_id").select(
            *processes_df.columns, "tree_tasks"
        )
        return (
            hub.store.table("entities/process_trees", ["id_"]).replace(rollup_df).read()
        )


def task_duration_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count completed tasks per workflow step and estimate their duration percentiles."""
    tasks_df = Hub(spark, input_dir, settings).workflow("task")
    percentiles = F.percentile_approx(
        "duration_", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        tasks_df.filter("task_def_key_ IS NOT NULL AND duration_ IS NOT NULL")
        .groupBy("task_def_key_")
        .agg(F.count("*").alias("tasks"), percentiles.alias("estimates"))
        .selectExpr(
            "task_def_key_",
            "tasks",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )
