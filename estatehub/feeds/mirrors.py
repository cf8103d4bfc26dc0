"""Feeds that filter and copy a single source. To define a new one, add an entry to `MIRRORS`."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import shred, text
from estatehub.operators.joins import union_tagged
from estatehub.operators.ranking import first_per_key
from estatehub.plans.feed import Feed
from estatehub.plans.hub import Hub
from estatehub.plans.staged import open_hub
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table


@dataclass(frozen=True)
class Mirror:
    """Configuration for a filter-and-copy feed.

    Attributes:
        name: Name of the feed and its destination table.
        system: The destination system.
        source: Returns a DataFrame with two columns: the source key and the JSON record.
        columns: The text fields to copy.
        label: SQL expression for the ``label`` column returned by `mirror_feeds`.
        where: SQL filter on ``id`` and the copied columns.
        computed: SQL expressions for columns to add or replace. If ``id`` is computed, rows are
            deduplicated on it, keeping the lowest source key.
    """

    name: str
    system: str
    source: Callable[[Hub], DataFrame]
    columns: tuple[str, ...]
    label: str
    where: str = "true"
    computed: Mapping[str, str] = field(default_factory=dict)

    def build(self, hub: Hub) -> DataFrame:
        records = (
            self.source(hub).toDF("id", "record").withColumn("source_key", F.col("id"))
        )
        df = shred(records, "record", {name: text(name) for name in self.columns})
        df = df.filter(self.where).withColumns(
            {name: F.expr(expr) for name, expr in self.computed.items()}
        )
        if "id" in self.computed:
            df = first_per_key(df, ["id"], "source_key")
        return df.drop("source_key")

    @property
    def feed(self) -> Feed:
        return Feed(
            self.name, ["id"], self.build, [Table(self.system, self.name, ["id"])]
        )


MIRRORS = (
    Mirror(
        "erp_project",
        "projects",
        lambda hub: hub.polled("erp_project"),
        ("prosjekt_navn", "sortering_3", "Origin", "prosjekt_gruppe_id"),
        label="prosjekt_navn",
    ),
    # Projects are excluded from reporting by sorting code, origin or project group.
    Mirror(
        "project_reporting",
        "projects",
        lambda hub: hub.polled("erp_project"),
        ("sortering_3", "Origin", "prosjekt_gruppe_id"),
        label="string(NULL)",
        where="(sortering_3 = '09TID' OR Origin = 'Budsjettprosjekt'"
        " OR startswith(prosjekt_gruppe_id, 'MIG')) IS NOT TRUE",
    ),
    Mirror(
        "project_process",
        "projects",
        lambda hub: hub.polled("project_process"),
        ("ProsjektId", "ProsessInstansId", "Steg"),
        label="Steg",
        where="ProsjektId IS NOT NULL AND ProsessInstansId IS NOT NULL",
    ),
    Mirror(
        "document_line",
        "portal",
        lambda hub: hub.polled("document_line"),
        ("DokumentId", "KontraktLinjeId"),
        label="KontraktLinjeId",
        where="DokumentId IS NOT NULL AND KontraktLinjeId IS NOT NULL",
    ),
    Mirror(
        "company",
        "manager",
        lambda hub: hub.code_list("company"),
        ("navn", "region"),
        label="navn",
    ),
    Mirror(
        "ticket_status",
        "portal",
        lambda hub: hub.code_list("ticket_status"),
        ("name",),
        label="name",
    ),
    Mirror(
        "target",
        "environment",
        lambda hub: hub.code_list("target"),
        ("region", "Type", "Maaltall"),
        label="Maaltall",
        where="Type IS NOT NULL AND Maaltall IS NOT NULL",
        computed={"id": "concat_ws('-', nullif(region, ''), Type)"},
    ),
    # PLED is the only non-numeric category that the destination accepts; it maps to group I.
    Mirror(
        "cost_category",
        "manager",
        lambda hub: hub.code_list("cost_category"),
        ("kategori_navn", "kategorigruppe_id"),
        label="kategorigruppe_id",
        where=r"id RLIKE r'^([0-9]+|PLED)\z'",
        computed={"kategorigruppe_id": "IF(id = 'PLED', 'I', kategorigruppe_id)"},
    ),
)


def mirror_feeds(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish all `MIRRORS` concurrently and return the feed, id and label of each published row."""
    hub = open_hub(spark, input_dir, settings)
    published_dfs = run_concurrently(
        spark, (functools.partial(mirror.feed.publish, hub) for mirror in MIRRORS)
    )
    labels_by_feed = {
        mirror.name: df.selectExpr("id", f"{mirror.label} AS label")
        for mirror, df in zip(MIRRORS, published_dfs, strict=True)
    }
    return union_tagged("feed", labels_by_feed)
