"""CRM data stewardship reports: duplicate company detection and ticket category suggestions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.text import bare_org_number
from estatehub.operators.classify import suggest_labels
from estatehub.operators.graphs import clusters
from estatehub.operators.joins import lookup
from estatehub.plans.hub import Hub
from estatehub.settings import Settings
from estatehub.storage.folders import scratch_folder

logger = logging.getLogger(__name__)

# Labelled tickets with an ID divisible by this are held out of training to measure accuracy.
HOLDOUT_MODULUS = 5


def party_identity_clusters(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Cluster contacts into companies, as connected components over customer and org numbers."""
    hub = Hub(spark, input_dir, settings)
    match_keys = bare_org_number("orgnr").alias("org_key"), "kundenummer"
    with scratch_folder(spark) as scratch:
        contacts_df = scratch.keep(hub.contacts.select("contact_id", *match_keys))
        members_df = clusters(
            contacts_df, "contact_id", ["kundenummer", "org_key"], scratch
        )
        sizes_df = members_df.groupBy("cluster_id").agg(
            F.expr("count(*) AS cluster_size"),
            F.expr("count(DISTINCT kundenummer) AS customer_numbers"),
        )
        parties_df = lookup(members_df, sizes_df, "cluster_id").select(
            "contact_id", *sizes_df.columns
        )
        return (
            hub.store.table("entities/parties", ["contact_id"])
            .replace(parties_df)
            .read()
        )


def compute_holdout_accuracy(suggestions_df: DataFrame) -> DataFrame:
    """Compute accuracy on the test split, alongside a majority-class baseline."""
    label_counts_df = suggestions_df.groupBy("label").agg(
        F.expr("count_if(split = 'train') AS trained"),
        F.expr("count_if(split = 'test') AS tested"),
        F.expr("count_if(split = 'test' AND suggested = label) AS right"),
    )
    return label_counts_df.selectExpr(
        "coalesce(sum(tested), 0) AS test_tickets",
        "try_divide(sum(right), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, struct(-trained, label)), sum(tested)) AS baseline",
    )


def ticket_category_suggestion(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Predict a category for every ticket from its title, and write a holdout accuracy report."""
    hub = Hub(spark, input_dir, settings)
    titles_df = hub.tickets.selectExpr(
        "ticket_id",
        "category_id AS label",
        f"""
        CASE WHEN category_id IS NULL THEN 'unlabelled'
             WHEN ticket_id % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS split
        """,
        "lower(upper(trim(coalesce(title, '')))) AS text",
    )
    suggestions_table = hub.store.table("entities/ticket_suggestions", ["ticket_id"])
    with scratch_folder(spark) as scratch:
        tickets_df = scratch.keep(titles_df)
        predictions_df = suggest_labels(
            tickets_df.filter("split = 'train'"), tickets_df, scratch
        )
        suggestions_df = suggestions_table.replace(predictions_df.drop("text")).read()
    report_path = hub.store.report(
        "ticket_suggestion_accuracy", compute_holdout_accuracy(suggestions_df)
    )
    logger.info("the accuracy of the suggestions is in %s", report_path)
    return suggestions_df
