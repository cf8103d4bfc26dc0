"""Which entity is built from what."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.marts import (
    buildings,
    credit,
    customers,
    documents,
    sales,
    tickets,
    users,
    vendors,
)
from estatehub.plans.following import (
    ALL_COLUMNS,
    Follows,
    topic_id_dependency,
    row_dependency,
    topic,
)
from estatehub.settings import Settings
from estatehub.sources import cdc, configured, lookups, polled, snapshots, webhooks
from estatehub.sources.polls import INVOICES
from estatehub.sources.webhooks import PayloadLayout
from estatehub.storage.tables import KeyedTable, CommitMarker
from estatehub.workspace import Workspace

T = TypeVar("T")
# Cuts rows down to the keys for which an entity is being built.
RowFilter = Callable[[DataFrame], DataFrame]

# The entities of `Hub` that several feeds read, and that a run of many feeds therefore stores.
SHARED_ENTITIES = (
    "pushed_contacts",
    "contacts",
    "erp_customers",
    "pushed_users",
    "users",
    "projects",
    "bureau_companies",
    "screenings",
    "vendor_assessments",
    "properties",
    "tickets",
    "ticket_messages",
    "envelopes",
)
# A ticket reaches the messages that it has lost as well as those that it carries.
_EMBEDDED_MESSAGES_DEPENDENCY = Follows(
    "entities/tickets",
    lambda _hub, versions: tickets.extract_embedded_message_ids(versions),
    ALL_COLUMNS,
)


def entity(build: Callable[[Hub], DataFrame]) -> property:
    """A DataFrame that is planned once per hub, and stored first if the hub is to keep it."""

    @functools.wraps(build)
    def get(hub: Hub) -> DataFrame:
        return hub.once(build.__name__, lambda: hub.kept(build.__name__, build(hub)))

    return property(get)


def keyed_entity(key: str, *follows: Follows) -> Callable[[Callable], property]:
    """A shared `entity` with one row per `key`, which need be built only where its sources reach.

    Its function passes each of its inputs through ``only``, as soon as they have the key.
    """

    def declare(build: Callable[[Hub, RowFilter], DataFrame]) -> property:
        @functools.wraps(build)
        def get(hub: Hub) -> DataFrame:
            name = build.__name__
            bound = functools.partial(build, hub)
            return hub.once(name, lambda: hub.renewed(name, key, follows, bound))

        return property(get)

    return declare


class Hub(Workspace):
    """The shared entities over one input folder, each built on first use.

    By default an entity is only a plan over the raw inputs, so a feed reads just the inputs and
    parses just the fields that it needs. An entity that several queries share is better written
    once and read back: to ``entities/`` in the store if it is named in `keep`, or to scratch space
    if it is named in `reuse`, which suits jobs that may run beside a refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings | None = None,
        keep: Collection[str] = (),
        reuse: Collection[str] = (),
    ):
        super().__init__(spark, input_dir, settings)
        self.keep = frozenset(keep)
        self.reuse = frozenset(reuse)
        self._locks: dict[str, threading.Lock] = {}
        self._built: dict[str, Any] = {}

    def once(self, name: str, build: Callable[[], T]) -> T:
        """The result of `build`, made a single time even if several threads ask for it."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    def kept(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows, written and read back if the hub is to keep or reuse them under this name."""
        if name in self.keep:
            return (
                self.store.table(f"entities/{name}")
                .replace(rows, self.fingerprint(rows))
                .read()
            )
        return self.scratch.keep(rows) if name in self.reuse else rows

    def renewed(
        self,
        name: str,
        key: str,
        follows: Sequence[Follows],
        build: Callable[[RowFilter], DataFrame],
    ) -> DataFrame:
        """The current rows of a `keyed_entity`. Without staging it is built for all keys."""
        return self.kept(name, build(lambda rows: rows))

    @contextmanager
    def outdated(
        self, stored: KeyedTable, query: DataFrame, follows: Sequence[Follows]
    ) -> Iterator[tuple[DataFrame | None, CommitMarker]]:
        """The keys at which a table may differ from its query, None for any, and its next mark."""
        yield None, self.fingerprint(query)

    def table(self, name: str) -> DataFrame:
        """An entity or a raw input by its name, for configuration that refers to one."""
        if isinstance(getattr(Hub, name, None), property):
            return getattr(self, name)
        return self.inputs.table(name)

    # Sources

    def webhook_events(self) -> DataFrame:
        return self.inputs.table("webhook_events")

    def webhooks(self, topic: str, layout: PayloadLayout = None) -> DataFrame:
        """The current webhook per ``entity_key``, tombstones too, with the fields of `layout`."""
        return webhooks.current(
            self.webhook_events(), self.settings.webhook_secret, topic, layout
        )

    def polled_together(self, *names: str) -> DataFrame:
        """``entity``, ``record_id`` and JSON ``record`` of several polled entities."""
        return self.inputs.table("polled_entities").filter(F.col("entity").isin(*names))

    def polled(self, name: str) -> DataFrame:
        """Typed ``record_id`` and JSON ``record`` of one polled entity."""
        return polled.get_keyed_records(self.polled_together(name), name, "record_id")

    def code_list(self, name: str) -> DataFrame:
        """Typed ``code`` and JSON ``record`` of one code list."""
        return polled.get_code_list_entries(self.inputs.table("code_lists"), name)

    def lookup(self, lookup: lookups.Lookup) -> DataFrame:
        """A typed lookup. If the hub is to keep it, the edition that was used is stored as CSV."""
        return self.once(
            lookup.name, lambda: lookups.load(self, lookup, lookup.name in self.keep)
        )

    def snapshot(self, poll: snapshots.Poll) -> DataFrame:
        """A polled table after all of its runs."""
        return self.once(
            poll.name,
            lambda: snapshots.compute_final_rows(snapshots.fetch(self, poll), poll),
        )

    def erp(self, name: str) -> DataFrame:
        """The current rows of one of the ERP's inputs."""
        return (
            self.snapshot(INVOICES)
            if name == INVOICES.source
            else self.inputs.table(name)
        )

    def configured(self, table: configured.SourceTable) -> DataFrame:
        """The staging table of any configured source, polled first."""
        self.once(f"configured {table.target}", lambda: self.stage_configured(table))
        return configured.staged(self, table).read()

    def stage_configured(self, table: configured.SourceTable) -> None:
        configured.poll_table(self, table)

    def workflow(self, source_table: str) -> DataFrame:
        """The current rows of a workflow table."""
        return cdc.get_current_rows(self.inputs.table("workflow_changes"), source_table)

    # Customers

    @keyed_entity("contact_id", topic_id_dependency("contact", "contact_id"))
    def pushed_contacts(self, only: RowFilter) -> DataFrame:
        return only(
            customers.pushed_contacts(
                self.webhooks("contact", customers.PUSHED_CONTACT_FIELDS)
            )
        )

    @entity
    def live_contacts(self) -> DataFrame:
        return self.pushed_contacts.filter("NOT is_deleted")

    @entity
    def polled_contacts(self) -> DataFrame:
        return customers.prepare_polled_contacts(self.polled("contact"))

    @keyed_entity(
        "contact_id", row_dependency("entities/pushed_contacts", "contact_id")
    )
    def contacts(self, only: RowFilter) -> DataFrame:
        pushed = customers.prepare_pushed_contacts(self.pushed_contacts)
        return customers.merge_contacts(only(pushed), only(self.polled_contacts))

    @entity
    def primary_numbers(self) -> DataFrame:
        return customers.primary_numbers(self.contacts)

    @entity
    def erp_customers(self) -> DataFrame:
        return customers.erp_customers(self.polled("customer"))

    @entity
    def customers(self) -> DataFrame:
        """A join of two stored entities. Stored itself, it would be rewritten for every change."""
        return customers.build_all_customers(self.contacts, self.erp_customers)

    # People

    @keyed_entity("person_id", topic_id_dependency("user", "person_id"))
    def pushed_users(self, only: RowFilter) -> DataFrame:
        return only(users.pushed_users(self.webhooks("user", users.PUSHED_USER_FIELDS)))

    @entity
    def interests(self) -> DataFrame:
        return users.interests(self.polled("interest"))

    @keyed_entity("person_id", row_dependency("entities/pushed_users", "person_id"))
    def users(self, only: RowFilter) -> DataFrame:
        merged = users.merge_users(only(self.pushed_users), self.polled("user"), only)
        return users.with_interest_names(merged, only(self.interests))

    @entity
    def leasing_users(self) -> DataFrame:
        return users.leasing_users(self.pushed_users, self.contacts)

    # Projects and sales

    @keyed_entity("project_id", topic_id_dependency("project", "project_id"))
    def projects(self, only: RowFilter) -> DataFrame:
        def needed(rows: DataFrame, key: str) -> DataFrame:
            return only(rows.withColumn("project_id", F.col(key))).drop("project_id")

        pushed = needed(self.webhooks("project", sales.PROJECT_FIELDS), "entity_key")
        return sales.merge_projects(needed(self.polled("project"), "record_id"), pushed)

    @entity
    def sales(self) -> DataFrame:
        merged = sales.merge_sales(
            self.polled("sale"), self.webhooks("sale", sales.SALE_FIELDS)
        )
        return sales.with_project_names(merged, self.projects)

    # Credit and vendors

    @keyed_entity("bureau_key", topic("bureau", "entity_key AS bureau_key"))
    def bureau_companies(self, only: RowFilter) -> DataFrame:
        return only(
            credit.companies(self.webhooks("bureau", credit.BUREAU_RECORD_FIELDS))
        )

    @keyed_entity("screening_key", topic("sanctions", "entity_key AS screening_key"))
    def screenings(self, only: RowFilter) -> DataFrame:
        return only(
            credit.screenings(self.webhooks("sanctions", credit.SCREENING_FIELDS))
        )

    @entity
    def credit_assessments(self) -> DataFrame:
        return credit.assessments(
            self.live_contacts, self.bureau_companies, self.screenings
        )

    @entity
    def erp_vendors(self) -> DataFrame:
        return vendors.erp_vendors(self.polled("vendor"))

    @entity
    def vendor_contacts(self) -> DataFrame:
        return vendors.vendor_contacts(self.live_contacts)

    @entity
    def vendor_assessments(self) -> DataFrame:
        return vendors.assessments(
            self.vendor_contacts,
            self.erp_vendors,
            self.bureau_companies,
            self.screenings,
        )

    @entity
    def desired_vendors(self) -> DataFrame:
        return vendors.build_desired_state(
            self.vendor_assessments, self.lookup(lookups.VENDOR_CLASSES)
        )

    # Buildings

    @entity
    def areas(self) -> DataFrame:
        return buildings.areas(self.polled("area"))

    @entity
    def facilities(self) -> DataFrame:
        return buildings.facilities(self.polled("facility"))

    @entity
    def energy_grades(self) -> DataFrame:
        return buildings.energy_grades(
            self.facilities, self.lookup(lookups.ENERGY_THRESHOLDS)
        )

    @entity
    def company_regions(self) -> DataFrame:
        return buildings.company_regions(self.code_list("company"))

    @entity
    def properties(self) -> DataFrame:
        return buildings.properties(
            buildings.build_erp_properties(
                self.polled_together(*buildings.ERP_SOURCES)
            ),
            buildings.get_facility_per_building(
                self.facilities, self.polled("facility_image")
            ),
            buildings.compute_area_totals(self.areas),
            self.energy_grades,
        )

    # Tickets

    @keyed_entity("ticket_id", topic_id_dependency("ticket", "ticket_id"))
    def tickets(self, only: RowFilter) -> DataFrame:
        return only(
            tickets.live_tickets(self.webhooks("ticket", tickets.TICKET_FIELDS))
        )

    @keyed_entity(
        "message_id",
        _EMBEDDED_MESSAGES_DEPENDENCY,
        topic_id_dependency("ticket_message", "message_id"),
    )
    def ticket_messages(self, only: RowFilter) -> DataFrame:
        embedded = tickets.extract_embedded_messages(self.tickets)
        updates = tickets.parse_message_updates(
            self.webhooks("ticket_message", tickets.MESSAGE_UPDATE_FIELDS)
        )
        return tickets.get_visible_messages(only(embedded), only(updates))

    @entity
    def ticket_categories(self) -> DataFrame:
        lists = map(
            self.code_list, ("ticket_category", "support_category", "portal_category")
        )
        return tickets.build_categories(*lists)

    # Documents

    @keyed_entity("envelope_id", topic("envelope", "entity_key AS envelope_id"))
    def envelopes(self, only: RowFilter) -> DataFrame:
        return only(
            documents.get_active_envelopes(
                self.webhooks("envelope", documents.ENVELOPE_FIELDS)
            )
        )

    @entity
    def crm_documents(self) -> DataFrame:
        return documents.get_active_crm_documents(
            self.webhooks("document", documents.CRM_DOCUMENT_FIELDS)
        )

    @entity
    def documents(self) -> DataFrame:
        return documents.merge_documents(
            self.crm_documents,
            documents.explode_envelope_documents(self.envelopes),
            documents.get_lease_per_signing_key(
                self.webhooks("lease", documents.LEASE_FIELDS)
            ),
        )
