"""Queries for the leasing system: filtered, paginated searches and customer-user lookups."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.feeds.buildings import build_building_messages, drawings
from estatehub.marts.customers import filter_active_customers
from estatehub.operators.joins import union_tagged
from estatehub.operators.ranking import first_per_key, with_row_number
from estatehub.plans.hub import Hub
from estatehub.plans.staged import open_hub
from estatehub.reports.text_index import TrigramIndex, contains
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.workspace import Workspace


@dataclass(frozen=True)
class SearchView:
    """A searchable view, defined by its row source, unique sort key and filter columns."""

    rows: Callable[[Hub], DataFrame]
    order: str
    numbers: tuple[str, ...]
    name: str = "name"
    updated: str = "timestamp(NULL)"


@dataclass(frozen=True)
class SearchRequest:
    """Search parameters. Filters are combined with AND, and null values never match."""

    view: str = "customer"
    since: str | None = None
    number: str | None = None
    name: str | None = None
    limit: int | None = None
    offset: int = 0


@dataclass(frozen=True)
class CustomerLookup:
    """A request for the first customer matching a number or name, together with its users."""

    number: str | None = None
    name: str | None = None

    def __post_init__(self):
        if not self.number and not self.name:
            raise ValueError("a customer lookup needs a number or a name")


VIEWS = {
    "customer": SearchView(
        lambda hub: filter_active_customers(hub.contacts).select(
            "contact_id", "kundenummer", "name_department", "updated"
        ),
        order="contact_id",
        numbers=("kundenummer", "contact_id"),
        name="name_department",
        updated="updated",
    ),
    "user": SearchView(
        lambda hub: hub.leasing_users,
        order="person_id",
        numbers=("kundenummer", "contact_id", "person_id"),
        updated="updated",
    ),
    "building": SearchView(
        lambda hub: build_building_messages(hub.properties)
        .filter("feed = 'leasing'")
        .drop("feed"),
        order="building_id",
        numbers=("building_id",),
    ),
    "drawing": SearchView(
        lambda hub: drawings(hub.polled("drawing"), hub.properties),
        order="drawing_id",
        numbers=("drawing_id",),
    ),
}
EXAMPLE_SEARCHES = {
    "recent": SearchRequest(
        since="2025-04-01T00:00:00Z", name="EN", offset=5, limit=100
    ),
    "by_number": SearchRequest(number="000010000", offset=-3),
}
EXAMPLE_LOOKUPS = {
    "users": SearchRequest("user", name="Ø", since="2025-04-01T00:00:00Z"),
    "buildings": SearchRequest("building", name="Ø"),
    "drawings": SearchRequest("drawing", name="Ø"),
    "customer_users": CustomerLookup(name="as"),
}
EXAMPLE_NAMES = ("WOLD",)


def _filter_by_name(hub: Hub, view_name: str, substring: str | None) -> DataFrame:
    """Filter a view by name substring, using a trigram index if the store is persistent."""
    view = VIEWS[view_name]

    def update_index() -> TrigramIndex:
        df = view.rows(hub)
        return TrigramIndex(hub.store, view_name, view.order, view.name).update(
            df, hub.fingerprint(df)
        )

    if substring is None:
        return view.rows(hub)
    if hub.store.lasts:
        return hub.once(f"index of {view_name}", update_index).containing(substring)
    return view.rows(hub).filter(contains(view.name, substring))


def apply_search_filters(hub: Hub, search: SearchRequest) -> DataFrame:
    """Return the rows of the requested view that match all filters."""
    if search.view not in VIEWS:
        raise ValueError(
            f"{search.view!r} is not readable; choose from {sorted(VIEWS)}"
        )
    view = VIEWS[search.view]
    df = _filter_by_name(hub, search.view, search.name)
    if search.since is not None:
        df = df.filter(F.expr(view.updated) >= search.since)
    if search.number is not None:
        number_cols = (F.col(name).cast("string") for name in view.numbers)
        df = df.filter(F.lit(search.number).isin(*number_cols))
    return df


def _paginate(hub: Hub, df: DataFrame, search: SearchRequest) -> DataFrame:
    """Apply offset and limit using distributed row numbers, so deep pages cost no extra."""
    sort_key = VIEWS[search.view].order
    offset = max(search.offset, 0)
    page_df = with_row_number(df, "position", sort_key, scratch=hub.scratch).filter(
        f"position > {offset}"
    )
    if search.limit is not None:
        page_df = page_df.filter(f"position <= {offset + search.limit}")
    return page_df.selectExpr(sort_key, "position", f"* EXCEPT ({sort_key}, position)")


def page(hub: Hub, search: SearchRequest) -> DataFrame:
    """Return one page of results, with each row's 1-based ``position`` in the full result set."""
    return _paginate(hub, apply_search_filters(hub, search), search)


def find_customer_and_users(hub: Hub, request: CustomerLookup) -> dict[str, DataFrame]:
    """Return the matching customer with the lowest contact ID and its users, keyed by view name.

    Users are matched on either contact ID or customer number.
    """
    search = SearchRequest("customer", **dataclasses.asdict(request))
    customer_df = _paginate(
        hub, apply_search_filters(hub, search).orderBy("contact_id").limit(1), search
    )
    contact_id, customer_number = customer_df.select(
        "contact_id", "kundenummer"
    ).first() or (None, None)
    matches_customer = (F.col("contact_id") == F.lit(contact_id)) | (
        F.col("kundenummer") == F.lit(customer_number)
    )
    users_df = apply_search_filters(hub, SearchRequest("user")).filter(matches_customer)
    return {
        "customer": customer_df,
        "user": _paginate(hub, users_df, SearchRequest("user")),
    }


def customer_search_page(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    searches: Mapping[str, SearchRequest] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Run named, filtered and paginated searches against `VIEWS`, returning all columns."""
    hub = open_hub(spark, input_dir, settings)
    pages = run_concurrently(
        spark, (functools.partial(page, hub, search) for search in searches.values())
    )
    return union_tagged("request", dict(zip(searches, pages, strict=True)))


def name_search(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    requests: Mapping[str, SearchRequest | CustomerLookup] = EXAMPLE_LOOKUPS,
) -> DataFrame:
    """Look up users, buildings, drawings or a customer with its users, returning IDs and names."""
    hub = open_hub(spark, input_dir, settings, reuse=["contacts"])

    def select_summary(view: SearchView, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"string({view.order}) AS id",
            "position",
            f"{view.name} AS name",
            f"{view.updated} AS updated",
        )

    def run_request(request: SearchRequest | CustomerLookup) -> DataFrame:
        if isinstance(request, CustomerLookup):
            matches = find_customer_and_users(hub, request)
        else:
            matches = {request.view: page(hub, request)}
        return union_tagged(
            "view_name",
            {name: select_summary(VIEWS[name], matches[name]) for name in matches},
        )

    results = run_concurrently(
        spark,
        (functools.partial(run_request, request) for request in requests.values()),
    )
    return union_tagged("request", dict(zip(requests, results, strict=True)))


def indexed_name_search(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    names: Sequence[str] = EXAMPLE_NAMES,
) -> DataFrame:
    """Search all `VIEWS` for each name, using their persisted trigram indexes.

    Each index is built on first use and then updated incrementally as its view changes.
    """
    requests = {
        f"{view}: {name}": SearchRequest(view, name=name)
        for view in VIEWS
        for name in names
    }
    return name_search(
        spark, input_dir, Workspace(spark, input_dir, settings).lasting, requests
    )


def customer_with_users(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each customer number with its oldest unexpired contact and its user IDs.

    Users inherit the customer number from their contact, so joining on it also matches that
    contact's own users. The output requires a list per customer, so only IDs are collected.
    """
    hub = open_hub(spark, input_dir, settings)
    customers_df = filter_active_customers(hub.contacts).filter(
        "kundenummer IS NOT NULL"
    )
    user_ids_df = (
        hub.leasing_users.filter("kundenummer IS NOT NULL")
        .groupBy("kundenummer")
        .agg(F.expr("sort_array(collect_list(person_id)) AS person_ids"))
    )
    return (
        first_per_key(customers_df, ["kundenummer"], "contact_id")
        .join(user_ids_df, "kundenummer", "left")
        .selectExpr(
            "kundenummer",
            "contact_id",
            "name_department",
            "coalesce(person_ids, array()) AS person_ids",
            "coalesce(array_size(person_ids), 0L) AS user_count",
        )
    )
