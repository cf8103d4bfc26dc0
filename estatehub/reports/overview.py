"""Overview reports on the hub's connected systems and distinct entity counts per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import shred, text
from estatehub.functions.times import month
from estatehub.settings import Settings
from estatehub.sources.polled import get_code_list_entries
from estatehub.workspace import Workspace

# Theta sketches retain 2^14 hashes: exact up to that many keys, with 0.8% standard error above it.
SKETCH_SIZE_BITS = 14


def summarize_systems(connections_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``system_name``, ``is_input`` and ``connector`` by system."""
    direction_filters = {"input": "is_input", "output": "NOT is_input"}
    count_exprs = (
        f"count_if({condition}) AS {direction}s"
        for direction, condition in direction_filters.items()
    )
    method_exprs = (
        f"sort_array(collect_set(connector) FILTER (WHERE {condition})) AS {direction}_methods"
        for direction, condition in direction_filters.items()
    )
    return (
        connections_df.groupBy("system_name")
        .agg(*map(F.expr, (*count_exprs, *method_exprs)))
        .selectExpr(
            "*",
            "CASE WHEN outputs = 0 THEN 'In Only' WHEN inputs = 0 THEN 'Out Only'"
            " ELSE 'Bidirectional' END AS direction",
        )
    )


def integration_overview(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count the inputs and outputs of each connected system and list their connector types.

    In the hub object registry, inputs are named ``stg_<system>_*`` or ``src_<system>_*``, and
    outputs are named ``snk_*_<system>``.
    """
    code_lists_df = Workspace(spark, input_dir, settings).inputs.table("code_lists")
    objects_df = get_code_list_entries(code_lists_df, "hub_object").filter(
        "code RLIKE '^(stg|src|snk)_'"
    )
    connections_df = shred(
        objects_df, "record", {"connector": text("connector")}
    ).selectExpr(
        "NOT startswith(code, 'snk_') AS is_input",
        "split_part(code, '_', IF(is_input, 2, -1)) AS system_name",
        "connector",
    )
    return summarize_systems(connections_df)


def approx_key_counts(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate distinct entities per webhook topic, by month and overall ('all'), in one scan.

    Only sketches are shuffled. The total is the union of the monthly sketches, so a key that
    appears in several months is counted once.
    """
    events_df = Workspace(spark, input_dir, settings).inputs.table("webhook_events")
    merged_sketch = F.theta_union_agg("sketch", SKETCH_SIZE_BITS)
    return (
        events_df.filter("entity_key != ''")
        .groupBy("topic", F.trunc("received_at", "month").alias("start"))
        .agg(F.theta_sketch_agg("entity_key", SKETCH_SIZE_BITS).alias("sketch"))
        .withColumn("period", F.explode(F.array(month("start"), F.lit("all"))))
        .groupBy("topic", "period")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("approx_keys"))
    )
