"""Pure-Python reference implementations of jobs without reference SQL. Each takes an input directory."""

from __future__ import annotations

import json
import math
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa

from tests.support import Site, arrow_schema, read_input, run_reference_sql

UNREADABLE = object()
DATASETS = ("contract", "customer", "guarantee", "reminder")
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
CUSTOM_FIELDS = {
    "Klassifisering": "klassifisering",
    "Org.nr.": "organisasjonsnummer",
    "Lokasjon": "lokasjon",
    "Vurderingskommentar": "evalueringskommentar",
}


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return UNREADABLE


def as_text(value):
    return (
        value if isinstance(value, str) else str(value) if type(value) is int else None
    )


def as_time(value):
    if not isinstance(value, str) or not re.fullmatch(r"(~t)?[-+:.\dTZ]{10,}", value):
        return None
    timestamp = datetime.fromisoformat(value.removeprefix("~t"))
    return (
        None
        if timestamp.year == 1
        else timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    )


def text_at(value, *paths):
    for path in paths:
        node = value
        for name in path.split("."):
            node = node.get(name) if isinstance(node, dict) else None
        if as_text(node) is not None:
            return as_text(node)
    return None


def folded(value) -> dict:
    items = value.items() if isinstance(value, dict) else {}.items()
    return {name.lower(): child for name, child in reversed(items)}


def nfc(text):
    return text and unicodedata.normalize("NFC", text)


def is_number(value) -> bool:
    return type(value) in (int, float, Decimal)


def clean_legacy_value(value):
    if isinstance(value, dict):
        result = {}
        for name, child in value.items():
            result.setdefault(
                re.sub(r"^(?!_|rdf:)[^:]*:", "", name), clean_legacy_value(child)
            )
        return result
    if isinstance(value, list):
        return [clean_legacy_value(child) for child in value]
    if isinstance(value, str) and re.fullmatch(f"~f{NUMBER_PATTERN}", value):
        return json.loads(value[2:])
    return re.sub("^~[^f]", "", value) if isinstance(value, str) else value


def read_legacy_entities(input_dir, dataset=None) -> list[dict]:
    """Return the latest non-deleted version of each entity, with its cleaned JSON in ``value``."""
    rows = [r for r in read_input(input_dir, "legacy_entities") if not r["deleted"]]
    rows.sort(
        key=lambda r: (
            r["version_at"] is not None,
            r["version_at"] or 0,
            -r["update_no"],
        )
    )
    latest = {
        (r["dataset"], r["entity_id"]): r
        for r in rows
        if dataset in (None, r["dataset"])
    }
    return [
        r | {"value": clean_legacy_value(parse(r["entity"]))} for r in latest.values()
    ]


def legacy_backfill_flat(input_dir):
    for entity in read_legacy_entities(input_dir, "contract"):
        fields = folded(entity["value"])
        rent = str(fields.get("leie")).strip(" ")
        text_columns = ("kontrakt_id", "kundenummer", "byggnummer", "kontrakt_navn")
        yield {name: as_text(fields.get(name)) for name in text_columns} | {
            "record_id": entity["entity_id"],
            "gyldig_til": as_time(fields.get("gyldig_til")),
            "leie": (
                Decimal(rent).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if re.fullmatch(NUMBER_PATTERN, rent)
                else None
            ),
        }


def payload_key(dataset, value):
    if dataset == "ticket":
        return text_at(value, "TicketId", "ticketId")
    if dataset == "sanctions":
        duns, reg_no = (
            text_at(value, f"verifiedCompany.{name}") for name in ("dunsNo", "regNo")
        )
        return f"{duns}_{reg_no or ''}" if duns else text_at(value, "reference")
    ids_path = "companyInformation.identifiers"
    duns = text_at(value, f"{ids_path}.dunsNumber", "identifikasjon.dunsnr")
    reg_no = text_at(
        value,
        f"{ids_path}.registrationNumber",
        f"{ids_path}.vatNumber",
        "identifikasjon.orgnr",
    )
    return None if duns is None else f"{duns}_{reg_no or ''}"


def legacy_backfill_payloads(input_dir):
    for dataset in ("bureau", "sanctions", "ticket"):
        entities = sorted(
            read_legacy_entities(input_dir, dataset), key=lambda e: e["update_no"]
        )
        keys = [payload_key(dataset, entity["value"]) for entity in entities]
        missing_count = keys.count(None)
        loaded = {None: {}} if missing_count else dict(zip(keys, entities, strict=True))
        for key, entity in loaded.items():
            yield {
                "dataset": dataset,
                "entity_key": key,
                "status": "aborted" if missing_count else "loaded",
                "missing_keys": missing_count,
                "entity_id": entity.get("entity_id"),
                "payload": entity.get("value"),
            }


def iter_leaves(value, path=""):
    if not isinstance(value, dict | list):
        yield path, value
        return
    for name, child in value.items() if isinstance(value, dict) else enumerate(value):
        yield from iter_leaves(
            child, f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}"
        )


def legacy_clean_values(input_dir):
    json_types = {
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
        type(None): "null",
    }
    for entity in read_legacy_entities(input_dir):
        for path, leaf in (
            iter_leaves(entity["value"]) if isinstance(entity["value"], dict) else ()
        ):
            yield {
                "dataset": entity["dataset"],
                "entity_id": entity["entity_id"],
                "path": path,
                "kind": json_types[type(leaf)],
                "text_value": {str: leaf, bool: json.dumps(leaf)}.get(type(leaf)),
                "number_value": float(leaf) if is_number(leaf) else None,
            }


def contract_feed_takeover(input_dir):
    columns = ("record_id", "kundenummer", "kontrakt_navn", "leie", "byggnummer")
    table = {
        row["record_id"]: {name: row[name] for name in columns}
        | {"action": "untouched"}
        for row in legacy_backfill_flat(input_dir)
    }
    for row in read_input(input_dir, "erp_contracts"):
        if row["kundenummer"] is not None:
            existing = table.get(row["record_id"], {})
            table[row["record_id"]] = {name: row[name] for name in columns} | {
                "leie": row["leie"] or 0,
                "byggnummer": existing.get("byggnummer"),
                "action": "updated" if existing else "inserted",
            }
    return table.values()


def read_hub_records(input_dir, dataset) -> dict:
    if dataset == "contract":
        return {row["record_id"]: row for row in read_input(input_dir, "erp_contracts")}
    polled = read_input(input_dir, "polled_entities")
    return {
        row["record_id"]: parse(row["record"])
        for row in polled
        if row["entity"] == dataset
    }


def values_match(hub, legacy) -> bool:
    if hub is None or legacy is None:
        return hub is legacy
    if isinstance(hub, datetime):
        legacy_ts = as_time(legacy)
        return legacy_ts is not None and hub.replace(
            microsecond=0
        ) == legacy_ts.replace(microsecond=0)
    if is_number(hub) or is_number(legacy):
        both_numeric = all(
            re.fullmatch(f" *{NUMBER_PATTERN} *", str(side)) for side in (hub, legacy)
        )
        return both_numeric and math.isclose(float(hub), float(legacy), rel_tol=1e-6)
    serialized = (
        v if isinstance(v, str) else json.dumps(v, default=float) for v in (hub, legacy)
    )
    return len(set(map(nfc, serialized))) == 1


def value_parity(input_dir):
    ignored_fields = {"record_id", "created", "lastupdated", "kunde_ref", "rdf:type"}
    for dataset in DATASETS:
        records = read_hub_records(input_dir, dataset)
        entities = {
            entity["entity_id"]: entity["value"]
            for entity in read_legacy_entities(input_dir, dataset)
        }
        for key in records.keys() & entities.keys():
            hub_fields = folded(records[key])
            legacy_fields = folded(entities[key])
            for name in (hub_fields.keys() | legacy_fields.keys()) - ignored_fields:
                a = hub_fields.get(name)
                b = legacy_fields.get(name)
                if not name.startswith("_") and not values_match(a, b):
                    kind = (
                        "hub_null"
                        if a is None
                        else "legacy_null" if b is None else "value"
                    )
                    yield {"dataset": dataset, "id": key, "field": name, "kind": kind}


def feed_parity(input_dir):
    lease_mapping = {
        "annual_rent": "leie",
        "shared_costs": "felleskost",
        "property_tax": "eiendomsskatt",
    }
    customer_mapping = {
        "land": "region_id",
        "epost": "kontakt_epost",
        "telefon": "kontakt_tlf",
    }
    field_mapping = (
        lease_mapping
        | customer_mapping
        | {"reminder_type": "purring_kode", "pdf_name": "pdf_filnavn"}
    )
    ignored_fields = {
        "display_name",
        "contact_id",
        "candidates",
        "due_at",
        "invoiced_at",
    }
    for feed, dataset, key_columns in [
        ("contract_feed", "contract", ["id"]),
        ("customer_portal_feed", "customer", ["kundenummer"]),
        ("reminder_feed", "reminder", ["kunde_nummer", "purring_nummer"]),
    ]:
        entities = [
            folded(entity["value"])
            | ({"id": entity["entity_id"]} if key_columns == ["id"] else {})
            for entity in read_legacy_entities(input_dir, dataset)
        ]
        rows_by_id = defaultdict(lambda: ([], []))
        for side, rows in enumerate(
            [run_reference_sql(feed, input_dir).to_pylist(), entities]
        ):
            for row in rows:
                if any(
                    key_parts := [as_text(row.get(name)) or "" for name in key_columns]
                ):
                    rows_by_id[":".join(key_parts)][side].append(row)
        for row_id, (hub_rows, legacy_rows) in rows_by_id.items():
            mismatch = {"feed": feed, "id": row_id, "field": None}
            if len(hub_rows) > 1 or len(legacy_rows) > 1:
                yield mismatch | {"kind": "repeated_key"}
            elif not hub_rows or not legacy_rows:
                yield mismatch | {"kind": "hub_only" if hub_rows else "legacy_only"}
            else:
                for name in hub_rows[0].keys() - ignored_fields:
                    a = hub_rows[0][name]
                    b = legacy_rows[0].get(field_mapping.get(name, name))
                    if not values_match(a, b):
                        kind = (
                            "hub_null"
                            if a is None
                            else "legacy_null" if b is None else "value"
                        )
                        yield mismatch | {"field": name, "kind": kind}


def legacy_cutover(input_dir):
    display_paths = {
        "contract": ["kontrakt_navn"],
        "customer": ["navn"],
        "guarantee": ["kontrakt_id"],
        "reminder": ["purring_nummer"],
        "bureau": ["risk.creditRatings.currentCreditRating.code"],
        "sanctions": ["reference"],
        "ticket": ["Title", "title"],
    }
    webhooks = run_reference_sql("current_webhooks", input_dir).to_pylist()
    for dataset, paths in display_paths.items():
        if dataset in DATASETS:
            entities = read_legacy_entities(input_dir, dataset)
            seeds = {
                e["entity_id"]: (e["entity_id"], folded(e["value"])) for e in entities
            }
            live = {
                key: row
                for key, row in read_hub_records(input_dir, dataset).items()
                if key
            }
        else:
            loaded = (
                r
                for r in legacy_backfill_payloads(input_dir)
                if r["dataset"] == dataset
            )
            seeds = {r["entity_key"]: (r["entity_id"], r["payload"]) for r in loaded}
            live = {
                r["entity_key"]: parse(r["doc"])
                for r in webhooks
                if r["topic"] == dataset
            }
        for key in filter(None, seeds | live):
            entity_id, seed = seeds.get(key, (None, None))
            if key in live:
                state = "replaced" if key in seeds else "added"
                final = live[key]
            elif live and dataset in DATASETS:
                state, final = "deleted", None
            else:
                state, final = "seeded", seed
            yield {
                "dataset": dataset,
                "row_key": key,
                "state": state,
                "entity_id": entity_id,
                "seeded_value": text_at(seed, *paths),
                "final_value": text_at(final, *paths),
            }


def parity_report(input_dir):
    differences = list(value_parity(input_dir))
    for dataset in DATASETS:
        hub_ids = set(read_hub_records(input_dir, dataset))
        legacy_ids = {
            entity["entity_id"] for entity in read_legacy_entities(input_dir, dataset)
        }
        diff_ids = [row["id"] for row in differences if row["dataset"] == dataset]
        statuses = {
            "HUB_EMPTY": not hub_ids,
            "LEGACY_EMPTY": not legacy_ids,
            "ID_MISMATCH": hub_ids != legacy_ids,
            "DIFFERENCES": diff_ids,
            "PARITY": True,
        }
        yield {
            "dataset": dataset,
            "hub_rows": len(hub_ids),
            "legacy_rows": len(legacy_ids),
            "matched": len(hub_ids & legacy_ids),
            "hub_only": len(hub_ids - legacy_ids),
            "legacy_only": len(legacy_ids - hub_ids),
            "rows_with_diffs": len(set(diff_ids)),
            "field_diffs": len(diff_ids),
            "status": next(filter(statuses.get, statuses)),
        }


def drift(hub, legacy, path="") -> set:
    if isinstance(hub, dict) and isinstance(legacy, dict):
        pairs = [
            (hub.get(n, UNREADABLE), legacy.get(n, UNREADABLE), n) for n in hub | legacy
        ]
    elif isinstance(hub, list) and isinstance(legacy, list) and len(hub) == len(legacy):
        pairs = [(a, b, "*") for a, b in zip(hub, legacy, strict=True)]
    elif is_number(hub) and is_number(legacy):
        return set() if values_match(hub, legacy) else {path}
    else:
        return (
            set() if type(hub) is type(legacy) and values_match(hub, legacy) else {path}
        )
    return set().union(*(drift(a, b, f"{path}/{name}") for a, b, name in pairs))


def read_bureau_payloads(input_dir) -> tuple[dict, dict]:
    def strip_metadata(value):
        value = parse(value) if isinstance(value, str) else value
        if not isinstance(value, dict):
            return value
        return {name: value[name] for name in value if not re.match("_|rdf:", name)}

    webhooks = run_reference_sql("webhook_ingest", input_dir).to_pylist()
    return (
        {
            r["entity_key"]: strip_metadata(parse(r["payload"]))
            for r in webhooks
            if r["topic"] == "bureau"
        },
        {
            entity["entity_id"]: strip_metadata(entity["value"])
            for entity in read_legacy_entities(input_dir, "bureau")
        },
    )


def payload_parity(input_dir):
    hub, legacy = read_bureau_payloads(input_dir)
    for key in hub | legacy:
        if key in hub and key in legacy:
            yield {
                "id": key,
                "status": "different" if drift(hub[key], legacy[key]) else "equal",
            }
        else:
            yield {"id": key, "status": "hub_only" if key in hub else "legacy_only"}


def payload_drift(input_dir):
    hub, legacy = read_bureau_payloads(input_dir)
    ids_by_path = defaultdict(list)
    for key in hub.keys() & legacy.keys():
        for path in (
            drift(hub[key], legacy[key]) if legacy[key] is not UNREADABLE else ()
        ):
            ids_by_path[path].append(key)
    return [
        {"path": p, "records": len(ids_by_path[p]), "example_id": min(ids_by_path[p])}
        for p in ids_by_path
    ]


def unkeyed_parity(input_dir):
    def count_by_fields(records):
        fields = ("navn", "by", "kundegruppe")
        return Counter(
            tuple(nfc(text_at(record, name)) for name in fields) for record in records
        )

    hub_counts = count_by_fields(read_hub_records(input_dir, "customer").values())
    legacy_counts = count_by_fields(
        entity["value"] for entity in read_legacy_entities(input_dir, "customer")
    )
    columns = ("navn", "city", "kundegruppe", "hub_count", "legacy_count")
    mismatched = (
        row
        for row in hub_counts + legacy_counts
        if hub_counts[row] != legacy_counts[row]
    )
    return [
        dict(zip(columns, (*row, hub_counts[row], legacy_counts[row]), strict=True))
        for row in mismatched
    ]


def feed_count_parity(input_dir):
    def count_rows(name):
        return run_reference_sql(name, input_dir).num_rows

    counts = {
        "contract": (
            len(read_hub_records(input_dir, "contract")),
            count_rows("contract_feed"),
        ),
        "customer": (
            count_rows("global_customer"),
            count_rows("customer_manager_feed"),
        ),
        "guarantee": (
            len(read_hub_records(input_dir, "guarantee")),
            count_rows("guarantee_feed"),
        ),
        "reminder": (
            len(read_hub_records(input_dir, "reminder")),
            count_rows("reminder_feed"),
        ),
        "invoice": (count_rows("warehouse_poll_sync"), count_rows("invoice_feed")),
    }
    exported_datasets = {
        row["dataset"] for row in read_input(input_dir, "legacy_entities")
    }
    rows = []
    for feed, (mart_count, feed_count) in counts.items():
        customer_ids = [
            text_at(entity["value"], "kundenummer")
            for entity in read_legacy_entities(input_dir, feed)
        ]
        non_null_ids = [
            customer_id for customer_id in customer_ids if customer_id is not None
        ]
        expected = len(
            {"contract": non_null_ids, "customer": set(non_null_ids)}.get(
                feed, customer_ids
            )
        )
        diff = min(mart_count - expected, feed_count - expected, key=abs)
        status = "OK" if diff == 0 else "WARN" if abs(diff) <= 5 else "MISMATCH"
        if feed not in exported_datasets:
            expected, diff, status = None, None, "SKIPPED"
        row = {"feed": feed, "mart_count": mart_count, "feed_count": feed_count}
        rows.append(row | {"expected": expected, "diff": diff, "status": status})
    rows.sort(
        key=lambda row: (1 if row["diff"] is None else -abs(row["diff"]), row["feed"])
    )
    return [row | {"position": position} for position, row in enumerate(rows, 1)]


def resolve_field_name(body: dict, name: str):
    return (
        name
        if name in body
        else next((n for n in body if n.lower() == name.lower()), None)
    )


def stringify_value(value) -> str:
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, separators=(",", ":"))


def message_key(body, names) -> str:
    while isinstance(body, dict):
        for name in filter(None, (resolve_field_name(body, name) for name in names)):
            return (
                str(body[name])
                if isinstance(body[name], bool)
                else stringify_value(body[name])
            )
        body = body.get("payload")
    return "unknown_key"


def route_messages(input_dir) -> list[dict]:
    key_by_subscription = {
        "vendor_writeback": "companyId",
        "customer_rent": "kundenummer",
        "credit": "ContactId",
        "customer": "Id",
    }
    fallback_keys = ("id", "projectId", "contactId", "kundenummer")
    queue = {
        row["message_id"]: row for row in read_input(input_dir, "outbound_messages")
    }
    for row in queue.values():
        body = row["value"] = parse(row["body"])
        key_fields = (
            key_by_subscription.get(row["subscription"], "id"),
            *fallback_keys,
        )
        row["message_key"], row["route"] = message_key(body, key_fields), "send"
        if not isinstance(body, dict):
            row["message_key"], row["route"] = None, "invalid"
        elif body.get("_deleted") is True:
            row["route"] = "deleted"
        elif key_fields[0] == "companyId" and not stringify_value(
            field(body, "companyId")
        ).strip(" "):
            row["route"] = "no_id"
    return [queue[message_id] for message_id in sorted(queue)]


def field(body: dict, name: str):
    return body.get(resolve_field_name(body, name))


def message_routing(input_dir):
    columns = ("message_id", "subscription", "message_key", "route")
    return [{name: row[name] for name in columns} for row in route_messages(input_dir)]


def vendor_messages(input_dir):
    vendor_rows = (
        row
        for row in route_messages(input_dir)
        if row["subscription"] == "vendor_writeback"
    )
    return [
        (row["message_id"], row["value"])
        for row in vendor_rows
        if row["route"] == "send"
    ]


def patch(body: dict) -> tuple[dict | None, list[tuple]]:
    """Return the patched container to send, if any, and (position, name, action, text, item) tuples."""
    field_values = {
        name: as_text(field(body, source)) for name, source in CUSTOM_FIELDS.items()
    }
    updates = {
        name.lower(): text
        for name, text in field_values.items()
        if (text or "").strip(" ")
    }
    container = field(body, "userDefinedFields")
    container = parse(container) if isinstance(container, str) else container
    has_items = (
        updates
        and isinstance(container, dict)
        and isinstance(container.get("items"), list)
    )
    actions = []
    for position, item in enumerate(container["items"] if has_items else []):
        if not isinstance(item, dict):
            continue
        name = (as_text(item.get("name")) or "").strip(" ")
        if not name:
            actions.append((position, None, "passed", None, item))
        elif text := updates.get(name.lower()):
            updated_item = {"name": name, "values": [{"text": text}]}
            actions.append((position, name, "written", text, updated_item))
        else:
            existing_values = (
                {} if item.get("values") is None else {"values": item["values"]}
            )
            actions.append(
                (position, name, "kept", None, {"name": name} | existing_values)
            )
    patched = (
        container | {"items": [action[-1] for action in actions]} if has_items else None
    )
    missing = updates.keys() - {action[1].lower() for action in actions if action[1]}
    return patched, actions + [
        (None, n, "missing", None, None) for n in field_values if n.lower() in missing
    ]


def named_field_patch(input_dir):
    columns = ("message_id", "position", "name", "action", "text_value", "item")
    for message_id, body in vendor_messages(input_dir):
        for action in patch(body)[1]:
            yield dict(zip(columns, (message_id, *action), strict=True))


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(child)
            for name, child in value.items()
            if child is not None
        }
    return [drop_nulls(child) for child in value] if isinstance(value, list) else value


def request_shaping(input_dir):
    address_fields = {
        "road": "address_road",
        "zipCode": "address_zipcode",
        "city": "address_city",
    }
    mapped_fields = (
        "companyId",
        "userDefinedFields",
        *address_fields.values(),
        *CUSTOM_FIELDS.values(),
    )
    for message_id, body in vendor_messages(input_dir):
        data = body | {resolve_field_name(body, name): None for name in mapped_fields}
        if address := drop_nulls(
            {name: field(body, source) for name, source in address_fields.items()}
        ):
            data["address"] = address
        data = drop_nulls(data | {"userDefinedFields": patch(body)[0]})
        yield {
            "message_id": message_id,
            "path": "companies/"
            + quote(stringify_value(field(body, "companyId")), safe=""),
            "properties": sorted(data),
            "address_properties": sorted(address),
            "body": {"data": data},
        }


def message_delivery(input_dir):
    last_sent = {}
    for row in route_messages(input_dir):
        ordering_key = (row["subscription"], row["message_key"])
        statuses = []
        if row["route"] != "send":
            outcome = "skipped" if row["route"] == "deleted" else "error"
        elif row["subscription"] == "lease":
            outcome = "disabled"
        elif (
            ordering_key[0] in ("customer_rent", "credit")
            and last_sent.get(ordering_key) == row["body"]
        ):
            outcome = "unchanged"
        else:
            for status in [*(row["responses"] or []), None][:4]:
                statuses.append(status or 200)
                if statuses[-1] < 500 and status not in (408, 429):
                    break
            outcome = "sent" if statuses[-1] // 100 == 2 else "failed"
            if outcome == "sent":
                last_sent[ordering_key] = row["body"]
        yield {
            name: row[name] for name in ("message_id", "subscription", "message_key")
        } | {
            "outcome": outcome,
            "attempts": len(statuses),
            "last_status": statuses[-1] if statuses else None,
            "backoff_seconds": (0, 0, 2, 6, 14)[len(statuses)],
        }


def outage_redelivery(input_dir):
    def get_first_run(row) -> int:
        return 1 + sum(
            row["published_at"] >= datetime(2025, m, 1, tzinfo=UTC) for m in (7, 10)
        )

    initial_counts = {"deliveries": 0, "attempts": 0}
    queue = [
        row | initial_counts
        for row in route_messages(input_dir)
        if row["route"] == "send"
    ]
    max_sent_id, run = {}, 0
    while queue := [row for row in queue if "outcome" not in row]:
        run += 1
        for row in (message for message in queue if get_first_run(message) <= run):
            ordering_key = row["subscription"], row["message_key"]
            responses = row["responses"] = [*filter(None, row["responses"] or ())] or [
                200
            ]
            if max_sent_id.get(ordering_key, -math.inf) > row["message_id"]:
                row["outcome"] = "superseded"
            else:
                row["deliveries"] += 1
                for _ in range(4):
                    row["attempts"] += 1
                    is_down = run == 2 and ordering_key[0] in (
                        "customer_rent",
                        "credit",
                    )
                    status = (
                        503
                        if is_down
                        else responses.pop(0) if responses[1:] else responses[0]
                    )
                    if status < 500 and status not in (408, 429):
                        break
                if status // 100 == 2:
                    row["outcome"], max_sent_id[ordering_key] = (
                        "sent",
                        row["message_id"],
                    )
                elif row["deliveries"] == 3:
                    row["outcome"] = "dead"
            if "outcome" in row:
                columns = "message_id subscription message_key outcome deliveries attempts".split()
                yield {name: row[name] for name in columns} | {"settled_run": run}


def as_sent(value):
    """Return a feed value as it appears after a JSON round trip through its message."""
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    if isinstance(value, date):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value


def topic_requests(input_dir):
    """Yield the requests that `topic_delivery` sends, omitting the body of write-back requests."""
    topics = [
        ("credit_assessment_feed", "credit_assessment_feed", "contact_id", "crm"),
        ("vendor_assessment", "vendor_assessment", "contact_id", "crm"),
        ("vendor_turnover_feed", "vendor_turnover_feed", "contact_id", "crm"),
        ("customer_rent_feed", "customer_rent_feed", "kundenummer", "crm"),
        ("project_legal_owner_feed", "project_legal_owner_feed", "project_id", "crm"),
        ("user_message_feed", "user_message_feed", "person_id", "leasing"),
        ("building_message_feeds", "building_message_feeds", "building_id", "leasing"),
        ("customer_message_feed", "customer_leasing_feed", "contact_id", "leasing"),
        (
            "vendor_writeback_delivery",
            "vendor_writeback_messages",
            "company_id",
            "facilities",
        ),
    ]
    for topic, feed, key_column, destination in topics:
        previous_rows, is_patch = {}, destination == "facilities"
        for run_no, event_filter in enumerate(
            ["received_at < '2025-10-01 00:00:00Z'", "true"], start=1
        ):
            rows = run_reference_sql(
                feed, input_dir, webhook_events=event_filter
            ).to_pylist()
            rows = {
                row[key_column]: row
                for row in rows
                if row.get("feed", "leasing") == "leasing"
            }
            for changed_key in (
                key for key in rows if rows[key] != previous_rows.get(key)
            ):
                yield {
                    "run_no": run_no,
                    "topic": topic,
                    "message_key": str(changed_key),
                    "destination": destination,
                    "method": "PATCH" if is_patch else "POST",
                    "status": 200,
                    "body": (
                        None
                        if is_patch
                        else {n: as_sent(v) for n, v in rows[changed_key].items()}
                    ),
                }
            previous_rows = rows


def cast_json_value(value, kind: pa.DataType):
    """Cast a JSON value to the given Arrow column type."""
    if pa.types.is_timestamp(kind):
        return as_time(value)
    if pa.types.is_string(kind):
        return as_text(value)
    if not re.fullmatch(NUMBER_PATTERN, number_text := str(value).strip(" ")):
        return None
    number = Decimal(number_text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return number if pa.types.is_decimal(kind) else int(number)


def build_seed_record(value) -> str:
    """Serialize a seed record, nulling an invalid guarantee ID since any guarantee with an ID counts."""
    fields = folded(value)
    return json.dumps(fields | {"garanti_id": as_text(fields.get("garanti_id"))})


def build_cutover_inputs(input_dir, env: Site, is_live: bool) -> Path:
    """Build an input directory that matches the staging data before or after cutover."""
    table_names = (
        "polled_entities",
        "code_lists",
        "erp_contracts",
        "erp_contract_lines",
        "erp_invoices",
    )
    tables = {name: read_input(input_dir, name) for name in table_names}
    events, contract_schema = read_input(input_dir, "webhook_events"), arrow_schema(
        "erp_contracts"
    )
    records = [row for row in tables["polled_entities"] if row["entity"] in DATASETS]
    if not is_live:
        records = [
            {
                "entity": name,
                "record_id": e["entity_id"],
                "record": build_seed_record(e["value"]),
            }
            for name in DATASETS[1:]
            for e in read_legacy_entities(input_dir, name)
        ]
        tables["erp_contracts"] = [
            {
                c.name: cast_json_value(folded(e["value"]).get(c.name), c.type)
                for c in contract_schema
            }
            | {"record_id": e["entity_id"]}
            for e in read_legacy_entities(input_dir, "contract")
        ]
        tables["erp_invoices"] = [
            row for row in tables["erp_invoices"] if row["run_no"] <= 2
        ]
        events = [
            row
            for row in events
            if row["topic"] not in ("bureau", "sanctions", "ticket")
        ]
    other_records = [
        row for row in tables["polled_entities"] if row["entity"] not in DATASETS
    ]
    tables["polled_entities"] = other_records + [
        row for row in records if row["record_id"]
    ]
    tables["erp_contracts"] = [
        row for row in tables["erp_contracts"] if row["record_id"]
    ]
    tables["webhook_events"] = events + [
        env.webhook(
            seed["dataset"], seed["entity_key"], seed["payload"], seq=-(2**40) - n
        )
        for n, seed in enumerate(legacy_backfill_payloads(input_dir))
    ]
    env.new_input()
    for name, rows in tables.items():
        env.land(name, *rows)
    return env.input_dir


def cutover_to_feeds(input_dir):
    feeds = {
        "customer_manager_feed": ("id", "navn"),
        "contract_feed": ("id", "display_name"),
        "contract_line_feed": ("unik_id", "byggnummer"),
        "invoice_feed": ("id", "common_id"),
        "guarantee_feed": ("id", "contract_id"),
        "reminder_feed": ("id", "kunde_nummer"),
        "vendor_assessment": ("contact_id", "rating"),
        "ticket_feed": ("external_id", "title"),
    }
    with tempfile.TemporaryDirectory() as root:
        env = Site(None, Path(root))
        input_dirs = [
            build_cutover_inputs(input_dir, env, is_live) for is_live in (False, True)
        ]
        for feed, (key_column, value_column) in feeds.items():
            old, new = (
                {r[key_column]: r for r in run_reference_sql(feed, d).to_pylist()}
                for d in input_dirs
            )
            for key in old | new:
                change = "same" if old.get(key) == new.get(key) else "update"
                yield {
                    "feed": feed,
                    "row_key": str(key),
                    "change": (
                        "insert"
                        if key not in old
                        else change if key in new else "delete"
                    ),
                    "seeded_value": old.get(key, {}).get(value_column),
                    "live_value": new.get(key, {}).get(value_column),
                }


def meter_rows(input_dir, **filters: str) -> list[dict]:
    """Return the union of all meter feeds, with each row tagged by its series."""
    rows = run_reference_sql(
        "energy_consumption_feeds", input_dir, **filters
    ).to_pylist()
    for series in ("waste", "water"):
        feed = run_reference_sql(f"{series}_consumption_feed", input_dir, **filters)
        rows += [row | {"series": series} for row in feed.to_pylist()]
    return rows


def compute_load_stats(load_no: int, before: list[dict], after: list[dict]):
    """Yield change statistics per series and month from `meter_rows` before and after a load."""
    for partition in {(row["series"], row["mnd"]) for row in before + after}:
        old, new = (
            {row["id"]: row for row in rows if (row["series"], row["mnd"]) == partition}
            for rows in (before, after)
        )
        changed_count = sum(old.get(key) != new.get(key) for key in old | new)
        yield dict(zip(("series", "mnd"), partition)) | {
            "load_no": load_no,
            "changed_rows": changed_count,
            "rewritten": changed_count > 0,
            "row_count": len(new),
            "control_total": float(
                sum(abs(Decimal(str(r["amount"] or 0))) for r in new.values())
            ),
        }
