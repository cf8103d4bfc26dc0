"""Business rule tests with handwritten cases. All names, addresses and numbers are fictitious."""

from datetime import date
from decimal import Decimal

import pytest

from estatehub.feeds import customers, leases, sales, tickets, users
from estatehub.reports import entities, search
from tests.support import spark_settings, utc, values


def contact(number, **overrides):
    return {"nameDepartment": "Firma AS", "number": number} | overrides


def test_customer_number_maps_to_latest_contact_or_falls_back_to_erp(site):
    site.poll(
        "customer", {"100": {"navn": "ERP AS"}, "200": {"navn": "Alene AS"}, "2": {}}
    )
    site.poll("contact", {2: contact("100", country="Norge"), 3: contact("300")})
    site.push(
        "contact", {1: contact("100"), 2: contact(""), 3: contact("999", _deleted=True)}
    )
    site.push("contact", {0: contact("200"), 4: contact("200", nameDepartment="  ")})
    df = site.run(customers.customer_manager_feed)
    assert values(df, "id", "kundenummer", "navn", "land") == [
        ("2", "100", "ERP AS", "Norge"),
        ("200", "200", "Alene AS", None),
        ("3", "300", "Firma AS", None),
    ]


def test_monthly_messages_skip_unchanged_months_and_resend_reactivated_customer(site):
    site.poll("contact", {9: contact("900")})
    site.push("ticket", {1: {}}, at="2025-01-31")
    history = [
        contact("A"),
        contact("A", city="x"),
        contact("A", category="Utgått"),
        contact("A"),
    ]
    for month, payload in enumerate(history, 2):
        site.push("contact", {1: payload}, at=f"2025-{month:02}-01")
    stale_event = site.webhook("contact", 1, contact("stale"), at="2025-06-01", seq=1)
    site.land("webhook_events", stale_event)
    for _ in range(2):
        sent = values(site.run(customers.customer_message_feed), "month", "contact_id")
        assert sent == [("2025-01", 9), ("2025-02", 1), ("2025-05", 1)]
    assert (
        site.store.log("topics/leasing/customer_history").read("key string").count()
        == 3
    )


def test_department_customer_number_is_null_only_when_main_contact_shares_it(site):
    departments = {
        2: contact("A", department="Vest"),
        3: contact("B", department="Drift"),
    }
    site.push("contact", {1: contact("A", department="")} | departments)
    site.poll("sale", {n: {"contactId": n} for n in (1, 2, 3)})
    df = site.run(sales.sale_feeds).filter("feed = 'manager'")
    assert values(df, "id", "kundenummer") == [("1", "A"), ("2", None), ("3", "B")]


def test_rent_counts_once_per_contract_and_area_once_per_landlord(site):
    site.poll("customer", {"C": {}, "idle": {}})
    lease = {"kontrakt_id": "K", "kundenummer": "C", "leie": Decimal(1000)}
    site.land(
        "erp_contracts", lease | {"record_id": "K.u1"}, lease | {"record_id": "K.u2"}
    )
    line = {
        "kontrakt_nummer": "K",
        "areal_ikke_medregnet": 0,
        "leie_kost_gruppe": 1,
        "antall": 0,
    }
    variations = [
        {"areal": 10.0025},
        {"areal": 5, "gyldig_til": utc("2025-06-30")},
        {"areal": 99, "antall": 1},
        {"areal": 99, "leie_kost_gruppe": None},
    ]
    site.land(
        "erp_contract_lines",
        *(line | v | {"unik_id": n} for n, v in enumerate(variations)),
    )
    assert values(site.run(customers.customer_rent_feed)) == [
        ("C", 2000, 20.01),
        ("idle", 0, 0),
    ]
    june_df = site.run(
        customers.customer_rent_feed, site.settings(as_of=date(2025, 6, 30))
    )
    assert values(june_df, "rented_area") == [0, 30.01]


def test_employees_match_active_crm_user_and_non_employees_require_dashboard(site):
    dashboard = [{"name": "Forvalterdashboard", "selected": True}]
    site.push("contact", {1: {"interests": dashboard}})
    site.poll(
        "employee", {"e1": {"epost": "Kim@x.example"}, "e2": {"epost": "a/b@x.example"}}
    )
    site.push(
        "user",
        {
            5: {"email": "kim@x.example"},
            6: {"email": "kim@x.example", "retired": True, "contactId": 1},
            7: {"email": "guest@x.example", "contactId": 1},
            8: {"email": "nobody@x.example", "contactId": 2},
        },
    )
    assert values(site.run(users.internal_user_feed).drop("name")) == [
        ("guest@x.example", False, 7),
        ("kim@x.example", True, 5),
    ]


def test_energy_grades_use_curated_lookup_and_skip_shared_facilities(site):
    def facility(buildings, consumption, fossil_share, scale=1):
        measures = {
            "energiforbruk": consumption,
            "andelfossilt": fossil_share,
            "energiskalaid": scale,
        }
        return {"eiendnr": buildings, "bygningskategori": "KONTORBYGG"} | measures

    site.poll("building", {name: {} for name in "abcdef"})
    site.poll(
        "facility",
        {
            1: facility("a", 100, 30),
            2: facility("b", 100.1, 30.1),
            3: facility("c", 999, 0),
            4: facility("d", 50, 83, scale=None),
            5: facility("e, f", 50, 10),
        },
    )
    (site.input_dir / "energy_threshold.csv").write_text(
        "code;scale;category;threshold;grade\n1;1;Kontorbygning;100;A\n2;1;Kontorbygning;200;B\n"
    )
    df = site.run(entities.global_property)
    assert values(
        df, "building_id", "facility_id", "energy_grade", "heating_class"
    ) == [
        ("a", "1", "A", 1),
        ("b", "2", "B", 2),
        ("c", "3", "G", None),
        ("d", "4", "G", 5),
        ("e", "5", None, None),
        ("f", "5", None, None),
    ]


def test_vendor_is_active_unless_blocked_by_any_source(site):
    def vendor(number, label="God", **overrides):
        fields = {"crm:15": f"[I:{number}]", "16:DisplayText": f'NO:"{label}";US:"x";'}
        return {"userDefinedFields": fields} | overrides

    classes = {"God": {"aktiv": True}, "Av;vist\n": {}, "Nei ": {"aktiv": False}}
    site.list_codes("vendor_class", classes)
    site.poll("vendor", {n: {} for n in range(1, 6)} | {6: {"leverandorsperre": 2}})
    sanctions_match = {
        "companyInput": {"regNo": "111-222"},
        "screeningSummary": {"noOfSanctionMatches": 1},
    }
    site.push("sanctions", {"s": sanctions_match})
    site.push(
        "contact",
        {1: vendor(1), 2: vendor(2, " NEI"), 3: vendor(3, "Ny"), 6: vendor(6)},
    )
    site.push("contact", {4: vendor(4, stop=True), 5: vendor(5, orgnr="111 222 MVA")})
    df = site.run(entities.vendor_desired_state)
    active_df = df.filter("is_active")
    assert values(active_df, "vendor_id", "unknown_class") == [
        ("1", False),
        ("3", True),
    ]
    assert df.count() == 6


def test_internal_duplicate_excludes_message_and_its_attachments(site):
    def message(message_id, level):
        return {
            "ejMessageId": message_id,
            "slevel": level,
            "attachments": [{"attachmentId": message_id}],
        }

    site.push(
        "ticket", {1: {"ticketMessages": [message(n, "External") for n in (1, 2, 3)]}}
    )
    assert values(site.run(tickets.ticket_attachment_feed), "attachment_id") == [
        1,
        2,
        3,
    ]
    site.push(
        "ticket", {2: {"TicketMessages": [message(1, "Internal"), message(4, None)]}}
    )
    site.push("ticket_message", {2: {"_deleted": True}})
    assert values(site.run(tickets.ticket_attachment_feed), "attachment_id") == [3]


def test_deadlines_do_not_depend_on_session_time_zone(site, spark):
    site.land("erp_contracts", {"record_id": "K.u1", "kundenummer": "C"})
    line = {
        "unik_id": 1,
        "kontrakt_nummer": "k",
        "firma": "U1",
        "frist_oppsigelse_leietaker": "6",
    }
    site.land("erp_contract_lines", line | {"gyldig_til": utc("2025-08-31T23:00")})
    with spark_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        df = site.run(leases.contract_notice_feed)
    assert values(df, "tenant_deadline", "landlord_deadline") == [
        (utc("2025-02-28T23:00"), None)
    ]


def test_search_paginates_and_rejects_disallowed_views(site):
    site.push(
        "user", {n: {"email": f"p{n}@x.example", "contactId": 7} for n in range(1, 7)}
    )
    searches = {
        "page": search.SearchRequest("user", number="7", offset=2, limit=2),
        "literal": search.SearchRequest("user", name="%"),
    }
    df = site.run(search.customer_search_page, searches=searches)
    assert values(df, "request", "person_id", "position") == [
        ("page", 3, 3),
        ("page", 4, 4),
    ]
    with pytest.raises(ValueError, match="not readable"):
        site.run(
            search.customer_search_page,
            searches={"other": search.SearchRequest("screening")},
        )
    with pytest.raises(ValueError, match="needs a number or a name"):
        search.CustomerLookup()


def test_webhook_for_person_id_zero_overrides_only_warehouse_contact_id(site):
    site.poll(
        "user", {"r": {"personid": "0", "contactid": "4", "email": "polled@x.example"}}
    )
    site.push(
        "user", {0: {"contactId": 9, "email": "pushed@x.example", "retired": True}}
    )
    assert values(site.run(users.user_customer_feeds)) == [
        ("portal", 0, 4, "polled@x.example"),
        ("warehouse", 0, 9, "polled@x.example"),
    ]
