"""Materialized views of the hub's merged and aggregated entities, fed by one poll/webhook stream.

    webhooks ──┬─> projects ──> sales <──> sales by project
    polled ────┼─> area sums ──> area totals ──> properties <── energy thresholds
               └─> links to buildings and facilities ──┘

The queries are shared with the batch entities. This module determines which keys a change affects.
"""

from __future__ import annotations

import functools
import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import shred
from estatehub.functions.numbers import is_close
from estatehub.marts import buildings, sales
from estatehub.operators.changes import Delta, changes
from estatehub.operators.ranking import first_per_key
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sources import arrivals, lookups, polled, webhooks
from estatehub.sources.webhooks import PayloadLayout
from estatehub.storage.folders import scratch_folder
from estatehub.streaming import views
from estatehub.streaming.runner import for_each_batch
from estatehub.streaming.views import RunningSums, KeyScope
from estatehub.workspace import Workspace

CHANGE_LOG_SCHEMA = """
    step int, view_name string, row_key string, change string, changed_columns array<string>,
    label string, amount double
"""
AREA_SUMS = RunningSums(
    lambda df: buildings.areas(_get_entity_records(df, "area")).filter(
        "bygg_id IS NOT NULL"
    ),
    ["bygg_id"],
    buildings.AREA_MEASURES,
)
# Polled entities that are keyed by building ID.
_POLL_ONLY_ENTITIES = ("department", "building", "parcel")


class PublishedView(NamedTuple):
    """A view exposed to consumers, with the label and amount columns shown in the change log."""

    name: str
    key: str
    label: str = "NULL"
    amount: str = "NULL"


PROJECTS = PublishedView("global_project", "project_id", label="name")
SALES = PublishedView("global_sale", "sale_id", "project_name", "amount")
AREA_TOTALS = PublishedView("building_area_totals", "bygg_id", amount="total_area")
PROPERTIES = PublishedView(
    "global_property", "building_id", "owner_name", "vacant_area"
)
PUBLISHED_VIEWS = (PROJECTS, SALES, AREA_TOTALS, PROPERTIES)


def _get_entity_records(staged: DataFrame, entity: str) -> DataFrame:
    """Return one entity's records from the staged rows, excluding tombstones."""
    records_df = staged.filter(f"entity = '{entity}' AND record IS NOT NULL")
    return polled.get_keyed_records(records_df, entity, "record_id")


def _get_changed_ids(kind: str, pushed: Delta, records: Delta) -> DataFrame:
    """Return the IDs of entities of type `kind` that were changed by a webhook or a poll."""
    webhook_ids_df = pushed.rows.filter(f"topic = '{kind}'").selectExpr(
        "try_cast(entity_key AS BIGINT)"
    )
    return (
        _get_entity_records(records.rows, kind)
        .select("record_id")
        .union(webhook_ids_df)
        .toDF(f"{kind}_id")
    )


def building_links(staged: DataFrame) -> DataFrame:
    """Build secondary index entries for owners, facilities and images.

    Each entry holds a foreign key (``link``) and the entity type it references (``target``). A
    facility is indexed by each building it lists, by the unsplit list (the key for its energy
    grade), and by its own ID. Only that last entry populates ``buildings``.
    """
    fields = buildings.OWNER_FIELDS | buildings.FACILITY_FIELDS | buildings.IMAGE_FIELDS
    records_df = staged.filter(
        "entity IN ('building_owner', 'facility', 'facility_image')"
    )
    references_df = shred(
        records_df.filter("record IS NOT NULL"), "record", fields
    ).selectExpr(
        "entity",
        "record_id",
        """
        array_distinct(CASE entity WHEN 'building_owner' THEN array(owned) WHEN 'facility'
            THEN array_append(transform(split(eiendnr, ','), id -> trim(id)), eiendnr) END) AS ids
        """,
        """
        lower(CASE entity WHEN 'facility' THEN record_id WHEN 'facility_image' THEN pictured END)
        AS facility
        """,
    )
    stack_expr = "stack(2, 'facility', array(facility), ids, 'building', ids, NULL)"
    return (
        references_df.selectExpr(
            "entity", "record_id", f"{stack_expr} AS (target, links, buildings)"
        )
        .selectExpr(
            "target", "explode(links) AS link", "entity", "record_id", "buildings"
        )
        .filter("link IS NOT NULL")
    )


def to_change_log(view: PublishedView, delta: Delta, step: int) -> DataFrame:
    """Convert a view's delta to `CHANGE_LOG_SCHEMA` rows, comparing doubles with a tolerance."""

    def get_name_if_changed(name: str, data_type: str) -> Column:
        new, old = F.col(name), F.col("replaced")[name]
        within_tolerance = is_close(new, old) if data_type == "double" else F.lit(False)
        return F.when(~new.eqNullSafe(old) & ~within_tolerance.eqNullSafe(True), name)

    changed_columns = F.array_compact(
        F.array(*(get_name_if_changed(*column) for column in sorted(delta.new.dtypes)))
    )
    return (
        changes(delta.old, delta.new, [view.key], "change", "replaced")
        .withColumn(
            "names",
            F.when(F.col("change") == "update", changed_columns).otherwise(F.array()),
        )
        .filter("change != 'update' OR size(names) > 0")
        .selectExpr(
            f"{step} AS step",
            f"'{view.name}' AS view_name",
            f"string({view.key}) AS row_key",
            "change",
            "names AS changed_columns",
            f"string(IF(change = 'delete', NULL, {view.label})) AS label",
            f"double(IF(change = 'delete', NULL, {view.amount})) AS amount",
        )
    )


class MaterializedViews:
    """A store's staging tables, indexes and views. A new instance resumes from persisted state."""

    def __init__(self, run: Workspace):
        self.run, bucketed = run, run.store.bucketed
        self.webhooks = bucketed("staging/standing/webhooks", ["topic", "entity_key"])
        self.polled = bucketed("staging/standing/polled", ["entity", "record_id"])
        self.thresholds = run.store.table(
            "staging/standing/energy_thresholds", ["code"]
        )
        self.sales_by_project = bucketed(
            "state/standing/sales", ["project_id"], ["sale_id"]
        )
        self.links = bucketed(
            "state/standing/links", ["target", "link"], ["entity", "record_id"]
        )
        self.area_sums = bucketed(
            "state/standing/area_sums", AREA_SUMS.group, AREA_SUMS.key[1:]
        )
        self.views = {
            v: bucketed(f"entities/standing/{v.name}", [v.key]) for v in PUBLISHED_VIEWS
        }
        self.refused = run.store.log("quarantine/arrivals")
        self.log = run.store.log("logs/standing/changes")
        self._logged = run.store.root / "logs/standing/steps"

    def take(self, lines_df: DataFrame, batch_id: int) -> None:
        """Stage one micro-batch, refresh every view and log the resulting changes."""
        with scratch_folder(self.run.spark) as scratch:
            self._stage(
                arrivals.parse_and_sequence(
                    lines_df, self.run.settings.webhook_secret, scratch
                ),
                batch_id,
            )
        run_concurrently(self.run.spark, [self._follow_sales, self._follow_properties])
        self._record(batch_id + 1)

    def _stage(self, parsed_df: DataFrame, batch_id: int) -> None:
        requests_df = arrivals.extract_webhook_requests(parsed_df)
        accepted_df = requests_df.filter("reason IS NULL").drop("reason")
        thresholds_df = lookups.load(
            self.run, lookups.ENERGY_THRESHOLDS, keep_edition=False
        )
        steps = [
            lambda: views.merge_by_sequence(self.webhooks, accepted_df, "seq"),
            lambda: views.merge_by_sequence(
                self.polled, arrivals.extract_poll_changes(parsed_df), "seq"
            ),
            lambda: self.refused.append(webhooks.rejected(requests_df), batch_id),
            lambda: self.thresholds.sync(thresholds_df),
        ]
        run_concurrently(self.run.spark, steps)

    def _both_sides(
        self, scope: KeyScope, kind: str, layout: PayloadLayout
    ) -> list[DataFrame]:
        """Read the polled records and current webhooks for entities of type `kind`."""
        key_expr = f"string({kind}_id)"
        reads = [
            lambda: scope.read(
                self.polled, f"'{kind}' AS entity", f"{key_expr} AS record_id"
            ),
            lambda: scope.read(
                self.webhooks, f"'{kind}' AS topic", f"{key_expr} AS entity_key"
            ),
        ]
        polled_df, webhooks_df = run_concurrently(self.run.spark, reads)
        return [
            _get_entity_records(polled_df, kind),
            webhooks.from_staging(webhooks_df, kind, layout),
        ]

    def _follow_sales(self) -> None:
        """Re-merge changed IDs from both sources and propagate project renames to their sales."""
        project_view = self.views[PROJECTS]
        staging_tables = [self.webhooks, self.polled]

        def build_projects(scope: KeyScope) -> DataFrame:
            return sales.merge_projects(
                *self._both_sides(scope, "project", sales.PROJECT_FIELDS)
            )

        def get_affected_sales(
            pushed: Delta, records: Delta, project_delta: Delta
        ) -> DataFrame:
            old_df, new_df = (
                df.select("project_id", "name")
                for df in (project_delta.old, project_delta.new)
            )
            renamed_df = changes(old_df, new_df, ["project_id"]).select("project_id")
            linked_sales_df = self.sales_by_project.read_for(renamed_df).select(
                "sale_id"
            )
            return _get_changed_ids("sale", pushed, records).union(linked_sales_df)

        def build_sales(scope: KeyScope) -> DataFrame:
            sales_df = scope.keep(
                sales.merge_sales(*self._both_sides(scope, "sale", sales.SALE_FIELDS))
            )
            projects_df = scope.onward(
                lambda: sales_df.select("project_id").distinct()
            ).read(project_view)
            return sales.with_project_names(sales_df, projects_df)

        def build_index_entries(df: DataFrame) -> DataFrame:
            return df.select("project_id", "sale_id").dropna()

        views.refresh_affected_keys(
            project_view,
            staging_tables,
            functools.partial(_get_changed_ids, "project"),
            build_projects,
        )
        views.refresh_affected_keys(
            self.views[SALES],
            [*staging_tables, project_view],
            get_affected_sales,
            build_sales,
        )
        views.index(self.sales_by_project, self.views[SALES], build_index_entries)

    def _follow_areas(self) -> None:
        AREA_SUMS.maintain(self.area_sums, self.polled)
        views.refresh_affected_keys(
            self.views[AREA_TOTALS],
            [self.area_sums],
            lambda delta: delta.rows.select("bygg_id"),
            lambda scope: AREA_SUMS.totals(scope.read(self.area_sums)),
        )

    def _follow_properties(self) -> None:
        index_links = functools.partial(
            views.index, self.links, self.polled, building_links
        )
        run_concurrently(self.run.spark, [self._follow_areas, index_links])
        sources = [self.polled, self.views[AREA_TOTALS], self.thresholds]
        views.refresh_affected_keys(
            self.views[PROPERTIES], sources, self._affected_buildings, self._properties
        )

    def _affected_buildings(
        self, records: Delta, totals_delta: Delta, thresholds_delta: Delta
    ) -> DataFrame:
        links_df = building_links(records.rows)
        image_links_df = links_df.filter("entity = 'facility_image'").select(
            "target", "link"
        )
        id_dfs = [
            records.rows.filter(f"entity IN {_POLL_ONLY_ENTITIES}").select("record_id"),
            links_df.filter("target = 'building'").select("link"),
            self.links.read_for(image_links_df).select(F.explode("buildings")),
            totals_delta.rows.select("bygg_id"),
        ]
        if not thresholds_delta.is_empty:
            facility_links_df = self.links.read().filter(
                "target = 'building' AND entity = 'facility'"
            )
            id_dfs.append(facility_links_df.select("link"))
        return functools.reduce(DataFrame.union, id_dfs).toDF("building_id")

    def _members(self, scope: KeyScope) -> DataFrame:
        """Return the keys of the polled records needed for the buildings in `scope`.

        Only each building's first owner is included, as determined from the index.
        """
        links_df = scope.keep(
            scope.read(self.links, "'building' AS target", "building_id AS link")
        )
        owners_df = first_per_key(
            links_df.filter("entity = 'building_owner'"), ["link"], "record_id"
        )
        facilities_df = links_df.filter("entity = 'facility'")
        facility_keys_df = facilities_df.selectExpr(
            "'facility' AS target", "lower(record_id) AS link"
        )
        images_df = self.links.read_for(facility_keys_df).filter(
            "entity = 'facility_image'"
        )
        building_keys_df = scope.keys.selectExpr(
            f"explode(array{_POLL_ONLY_ENTITIES})", "building_id"
        )
        return (
            owners_df.union(facilities_df)
            .union(images_df)
            .select("entity", "record_id")
            .union(building_keys_df)
        )

    def _properties(self, scope: KeyScope) -> DataFrame:
        staged_df = scope.keep(
            scope.onward(lambda: self._members(scope)).read(self.polled)
        )
        erp_df = staged_df.filter(
            f"record IS NOT NULL AND entity IN {tuple(buildings.ERP_SOURCES)}"
        )
        facilities_df = buildings.facilities(_get_entity_records(staged_df, "facility"))
        return buildings.properties(
            buildings.build_erp_properties(erp_df),
            buildings.get_facility_per_building(
                facilities_df, _get_entity_records(staged_df, "facility_image")
            ),
            scope.read(self.views[AREA_TOTALS], "building_id AS bygg_id"),
            buildings.energy_grades(facilities_df, self.thresholds.read()),
        ).select(*buildings.PROPERTY_SUMMARY_COLUMNS)

    def _record(self, step: int) -> None:
        """Log each view's changes since the version recorded at the end of the previous step."""
        previous_versions = (
            json.loads(self._logged.read_text(f"{step - 1:012}")) if step > 1 else {}
        )
        change_dfs = (
            to_change_log(
                view, table.delta_since(previous_versions.get(view.name, 0)), step
            )
            for view, table in self.views.items()
        )
        self.log.append(functools.reduce(DataFrame.union, change_dfs), step)
        if not (self._logged / f"{step:012}").exists():
            current_versions = {
                view.name: table.version.number for view, table in self.views.items()
            }
            self._logged.write_text(f"{step:012}", json.dumps(current_versions))


def hub_standing_views(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Maintain projects, sales, area totals and properties from the raw lines in ``arrivals``.

    The views are stored under ``entities/standing`` and are up to date after every micro-batch
    (one ``step``). Returns each step's net changes, including the changed columns for updates.
    Lookup tables are read as of job start and apply from that run's first step.
    """
    run = Workspace(spark, input_dir, settings)
    materialized_views = MaterializedViews(run)
    lines_df = run.inputs.lines(arrivals.INPUT_NAME, run.settings.files_per_batch)
    for_each_batch(run, "standing_views", lines_df, materialized_views.take)
    return materialized_views.log.read(CHANGE_LOG_SCHEMA)
