"""Report tests using a few synthetic rows each, with hand-calculated expected results."""

import json
from decimal import Decimal

import pytest

from pawledger.days import DayRange
from pawledger.sources.pages import PARSE_TASKS_SETTING
from tests.support import (
    APRIL,
    at,
    to_multiset,
    make_response_body,
    invoice_record,
    invoice_row,
    item,
    level,
    lines,
    on,
    page,
    payment_row,
    stock_record,
    typed_row,
)


def test_refund_is_min_of_overpayment_and_duplicate_amount(report):
    cases = {
        "a": (100, 60, 40, 40),
        "b": (100, 60, 60, 40),
        "c": (-50, 10, 10),
        "d": (100, 50, 50),
        "e": (100, 60, 60),
    }
    cases["f"] = (100, 90, 80)
    invoices = [
        invoice_row(invoice_id, "2026-04-01", amounts[0])
        for invoice_id, amounts in cases.items()
    ]
    payments = [
        payment_row("p", None, paid, invoice_id=invoice_id)
        for invoice_id in cases
        for paid in cases[invoice_id][1:]
    ]
    payments.append(payment_row("r", None, 50, invoice_id="d", returned=True))
    assert report(
        "duplicate_payments", invoices=invoices, payments=payments
    ) == to_multiset(
        (invoice_id, "1", cases[invoice_id][0], paid, 1, None, refund)
        for invoice_id, paid, refund in [
            ("a", 140, 40),
            ("b", 160, 60),
            ("c", 20, 10),
            ("e", 120, 20),
        ]
    )


def test_period_bounds_are_inclusive_and_zero_change_counts_as_down(report):
    amounts_by_day = {
        "04-30T23:59": 110,
        "04-24": 10,
        "04-23T23:59": 80,
        "04-17": 20,
        "04-01": 5,
        "03-31": 450,
        "03-01": 9,
    }
    tables = {
        "invoices": [
            invoice_row(day, f"2026-{day}", amount)
            for day, amount in amounts_by_day.items()
        ],
        "payments": [
            payment_row("1", "2026-04-24", 30),
            payment_row("2", None),
            payment_row("3", "2026-04-23", 50),
        ],
        "invoice_items": [
            item("x", 7, "2026-04-30", species="canine", category="Cat food")
        ],
    }
    values = {row[:3]: row[3] for row in report("period_comparison", **tables)}
    periods = ("this_week", "last_week", "this_month", "last_month")
    assert [values[period, "revenue", ""] for period in periods] == [120, 100, 225, 450]
    assert (
        values["this_week", "species", "Others"],
        values["this_week", "species", "Canine"],
    ) == (7, 0)
    assert ("last_week", "category", "Food") not in values

    changes = {row[:3]: row[3:] for row in report("period_changes", **tables)}
    assert len(changes) == 18
    assert changes["week", "revenue", ""] == (100, 120, 20, "up")
    assert changes["week", "invoices", ""] == (2, 2, 0, "down")
    assert changes["week", "collection_rate", ""] == (50, 25, -50, "down")
    assert changes["week", "category", "Food"] == (0, 7, None, None)
    assert changes["month", "revenue", ""] == (450, 225, -50, "down")


def test_species_and_pharmacy_splits(report):
    items = [
        item("1", 10, "2026-04-01T09:00", category="Vaccine"),
        item("1", 20, "2026-04-01T09:00", patient="2", species=" Canine "),
        item("2", 5, "2026-04-30T21:00", patient="", species=None, category=None),
        item("3", 99, "2026-05-01"),
    ]
    expected_species = [
        ("Canine", 1, 2, 2, 0, 30),
        ("Feline", 0, 0, 0, 0, 0),
        ("Others", 1, 1, 0, 1, 5),
    ]
    assert report("species_breakdown", APRIL, invoice_items=items) == to_multiset(
        expected_species
    )
    expected_split = [("Pharmacy", 10, 1), ("Service", 25, 1)]
    assert report("pharmacy_service_split", APRIL, invoice_items=items) == to_multiset(
        expected_split
    )


def test_client_is_new_in_first_period_and_returning_afterwards(report):
    visits = [
        ("a", "03-05"),
        ("a", "03-09"),
        ("a", "04-01"),
        ("b", "04-01"),
        ("b", "04-01"),
        ("", "04-02"),
    ]
    line_rows = [
        {"client_id": client, "invoice_date": f"2026-{day}"} for client, day in visits
    ]
    excluded_line = {"client_id": "b", "invoice_date": "2026-01-01", "cancelled": ""}
    expected = [("day", "03-05", 1, 0), ("day", "03-09", 0, 1), ("day", "04-01", 1, 1)]
    expected += [("month", "03-01", 1, 0), ("month", "04-01", 1, 1)]
    assert report(
        "new_vs_returning_clients", invoice_lines=lines(*line_rows, excluded_line)
    ) == to_multiset(
        (grain, on(f"2026-{day}"), *counts) for grain, day, *counts in expected
    )


def test_cohort_retention_omits_inactive_months(report):
    visits = [
        ("a", "2025-12-31"),
        ("b", "2025-12-01"),
        ("c", "2025-12-09"),
        ("a", "2026-02-01"),
        ("", "2026-01-01"),
    ]
    invoices = [invoice_row(day, day, 10, client) for client, day in visits]
    invoices.append(invoice_row("x", "2025-11-01", client="a", cancelled=True))
    expected = [
        ("2025-12", 0, 3, 3, 100, 30),
        ("2025-12", 2, 3, 1, Decimal("33.3"), 10),
    ]
    assert report("cohort_retention", invoices=invoices) == to_multiset(expected)


def test_client_profile_joins_do_not_fan_out(report):
    profiles = report(
        "client_profile",
        pet_owners=[{"client_id": "1"}, {"client_id": "idle"}],
        invoices=[
            invoice_row(
                invoice_id, f"2026-04-0{invoice_id}", cancelled=invoice_id == "3"
            )
            for invoice_id in "123"
        ],
        invoice_items=[
            item("1", 5, category="Lab"),
            item("2", 5, category="Food"),
            item("3", 50, category="Bath"),
        ],
        payments=[
            payment_row(payment_id, None, 30, client_id="1", returned=payment_id == "3")
            for payment_id in "123"
        ],
        patients=[
            {"client_id": "1", "patient_id": patient}
            for patient in ("7", "7", "", None)
        ],
        appointments=[
            {"client_id": "1", "is_no_show": flag} for flag in ("yes", " 1", None)
        ],
        lab_reports=[
            {"client_id": "1", "status": status} for status in ("PENDING", "Stored")
        ],
    )
    assert profiles == to_multiset(
        [
            ("1", 2, 200, at("2026-04-02"), 60, 1, 3, 1, 1, "Food"),
            ("idle", 0, 0, None, 0, 0, 0, 0, 0, None),
        ]
    )


def test_invoice_audit_reports_each_discrepancy(report):
    invoice_date = "2026-04-10T10:00"
    duplicate_line = {
        "invoice_id": "odd",
        "sales_id": "same",
        "invoice_amount": 90,
        "cancelled": "True",
    }
    findings = report(
        "invoice_model_audit",
        invoices=[
            invoice_row(invoice_id, invoice_date)
            for invoice_id in ("sound", "odd", "bare")
        ],
        invoice_items=[
            item("sound", 100.5),
            item("odd", 100.51, "2026-04-09"),
            item("stray", 1),
        ],
        invoice_lines=lines(
            {"invoice_id": "sound", "cancelled": ""}, duplicate_line, duplicate_line
        ),
    )
    discrepancies = (
        "amount_differs",
        "flag_differs",
        "items_differ",
        "item_date_differs",
        "repeated_line",
    )
    assert findings == to_multiset(
        [
            ("stray", "missing_header", None),
            ("bare", "missing_lines", 100),
            *(("odd", name, 100) for name in discrepancies),
        ]
    )


def test_stock_alerts_and_rebalancing(report):
    stock = [
        level("1", "a", -1),
        level("2", "a", -5, 3),
        level("9", "a", 0),
        level("10", "a", 0),
        level("11", "a", 0),
    ]
    stock += [
        level("3", "a", 4, 4),
        level("4", "a", 10, 100),
        level("2", "b", 9, 4),
        level("4", "b", 500),
    ]
    expected_rankings = [("negative", "2", "1"), ("out", "10", "11"), ("low", "4", "3")]
    assert {row[:3] for row in report("stock_alerts", 2, stock=stock)} == {
        (status, rank, stock_id)
        for status, *ids in expected_rankings
        for rank, stock_id in enumerate(ids, 1)
    }
    assert report("stock_rebalancing", stock=stock) == to_multiset(
        [("2", 1, 8, 5, 5, 3), ("4", 1, 90, 500, 90, 0)]
    )


def test_lab_report_invoice_line_join_and_turnaround(report):
    common_fields = {"report_date": "2026-03-08T01:00"}
    lab_reports = [
        typed_row(
            lab_report_id="1",
            sales_id="x",
            result_date="2026-03-08T04:00",
            **common_fields,
        ),
        typed_row(
            lab_report_id="2",
            sales_id="",
            result_date="2026-03-08T02:00",
            **common_fields,
        ),
        typed_row(
            lab_report_id="3",
            sales_id=None,
            status="pending",
            result_date="2026-03-01",
            **common_fields,
        ),
    ]
    invoice_lines = lines(
        {"sales_id": "x"}, {"sales_id": "x"}, {"sales_id": ""}, {"sales_id": None}
    )
    joined_rows = report(
        "link_lab_reports", lab_reports=lab_reports, invoice_lines=invoice_lines
    )
    assert to_multiset(row[:2] for row in joined_rows.elements()) == to_multiset(
        [("1", 1), ("1", 2), ("2", None), ("3", None)]
    )
    assert report("lab_turnaround", lab_reports=lab_reports) == to_multiset(
        [(None, None, 3, 1, 2, 2, 3)]
    )


def test_product_margin_subtracts_tax_and_cost(report):
    sale = {
        "plan_item_name": "Pill",
        "quantity": 2.5,
        "purchase_cost": 20,
        "total": 118,
        "item_tax_amount": 18,
    }
    invoice_lines = lines(
        sale,
        {"plan_item_name": "Pill", "total": 50, "item_discount": 5},
        sale | {"cancelled": "TRUE"},
    )
    assert report("product_margins", invoice_lines=invoice_lines) == to_multiset(
        [("Pill", 150, 5, 50, 100, Decimal("66.7"))]
    )


@pytest.mark.parametrize("parse_tasks", ["", "3"])
def test_extracts_are_classified_as_complete_incomplete_or_unreadable(
    spark, report, parse_tasks
):
    complete_body = make_response_body([{"a": 1}] * 3, total_records=3.0)
    pages = [
        page(1, "staff", None, body=complete_body),
        page(2, "staff", None, body=complete_body, extract_id=1),
    ]
    pages += [
        page(3, "staff", None, body=make_response_body({"a": 1}, "2", 2)),
        page(4, "staff", None, body=f"{complete_body},null] x"),
    ]
    spark.conf.set(PARSE_TASKS_SETTING, parse_tasks)
    try:
        extracts = {row[1:] for row in report("extract_completeness", feed_pages=pages)}
    finally:
        spark.conf.unset(PARSE_TASKS_SETTING)
    assert extracts == {
        (1, 3, 1, 1, 3, "complete"),
        (3, 2, 2, 1, 1, "incomplete"),
        (4, 0, 0, 0, 0, "unreadable"),
    }


def test_push_replies_are_trimmed_then_split_on_pipes(report):
    fields_by_reply = {
        "\tOK|7|add|x\n": (True, "7", "add"),
        "ok| 7 |": (False, " 7 ", None),
        None: (False, None, None),
    }
    replies = [{"request_id": 1, "reply": reply} for reply in fields_by_reply] * 2
    expected = [
        (1, None, *fields, reply) for reply, fields in fields_by_reply.items()
    ] * 2
    assert report("parse_push_replies", push_replies=replies) == to_multiset(expected)


def test_statement_running_balance_spans_days_with_undated_payments_last(report):
    invoices = [
        invoice_row(invoice_id, "2026-04-02T10:00") for invoice_id in ("9", "10")
    ] + [invoice_row("1", "2026-04-01", 5)]
    invoices += [
        invoice_row("x", "2026-04-01", cancelled=True),
        invoice_row("y", "2026-04-01", client=""),
    ]
    payments = [
        payment_row("0", "2026-04-02T10:00", 200, client_id="1"),
        payment_row("1", None, 15, client_id="1"),
    ]
    summary_page = page(
        4,
        "clientaccsummary",
        None,
        client_id="1",
        body='{"ClientAccountSummary": {"Due": 1}}',
    )
    rows = sorted(
        report(
            "client_account_statements",
            invoices=invoices,
            payments=payments,
            feed_pages=[summary_page],
        )
    )
    assert [(row[1], row[3], *row[6:]) for row in rows] == [
        (1, "1", 5, 4),
        (2, "10", 105, 4),
        (3, "9", 205, 4),
        (4, "0", 5, 4),
        (5, "1", -10, 4),
    ]


def test_empty_rota_supersedes_previous_rota_but_error_response_does_not(report):
    def make_rota_page(page_id, clinic, rotas):
        return page(
            page_id,
            "staffavailability",
            None,
            clinic_id=clinic,
            body=json.dumps({"StaffRotas": rotas}),
        )

    staff = {
        "StaffAvailability": [
            {"StaffID": staff_id} for staff_id in (1, "1", "2", "", {})
        ]
    }
    appointments = [{"AppointmentID": appt_id} for appt_id in "abc"] + [
        {"AppointmentID": "d", "AppointmentStatus": "CANCEL"},
        {},
    ]
    pages = [
        make_rota_page(1, "8", staff),
        make_rota_page(2, "8", "error"),
        make_rota_page(3, "9", staff),
        make_rota_page(4, "9", {}),
    ]
    pages += [
        page(5, "appointment", appointments, clinic_id="8"),
        page(6, "appointment", appointments[:2], clinic_id="7"),
    ]
    rows = {
        (row[0], *row[2:]) for row in report("clinic_day_staffing", feed_pages=pages)
    }
    assert rows == {
        ("8", 1, 2, 1, 0.5),
        ("9", 4, 0, 0, None),
        ("7", None, None, 2, None),
    }


def test_stock_movements_skip_invalid_snapshots(report, caplog):
    snapshots = {
        "2026-05-01": [
            stock_record("1", "8", 9),
            stock_record("1", "8", 5),
            stock_record("2", "8", 2),
        ],
        "2026-05-02": [stock_record("1", "8", 70), stock_record("2", "")],
        "2026-05-03": [stock_record("1", "8", "4.998"), stock_record("3", "8", 0)],
    }
    pages = [
        page(page_id, "stock", records, day)
        for page_id, (day, records) in enumerate(snapshots.items())
    ]
    rows = sorted(report("stock_movements", feed_pages=pages))
    assert {row[2:4] for row in rows} == {
        (on("2026-05-01"), on("2026-05-03"))
    } and "2026-05-02" in caplog.text
    assert [(row[8], row[10]) for row in rows] == [
        ("used", Decimal("-0.01")),
        ("removed", -5),
        ("added", 0),
    ]


def test_invoice_history_drops_consecutive_duplicates_but_keeps_reverted_state(report):
    states = [
        (100, "false"),
        (120, "false"),
        (120, "false"),
        (120, "true"),
        (100, "false"),
    ]
    records = [
        invoice_record("1", "5/1/2026", amount, client="", cancelled=flag)
        for amount, flag in states
    ]
    pages = [
        page(day, "invoice", record, fetched=f"2026-06-0{day}")
        for day, record in enumerate(records, 1)
    ]
    rows = report(
        "invoice_change_history",
        invoices=[invoice_row("1", "2026-05-01", client=None)],
        feed_pages=pages,
    )
    june_2, june_4, june_5 = (at(f"2026-06-0{day}") for day in (2, 4, 5))
    expected = [
        (None, june_2, 100),
        (june_2, june_4, 20),
        (june_4, june_5, -120),
        (june_5, None, 100),
    ]
    assert [row[6:] for row in sorted(rows)] == expected


def test_lapse_threshold_uses_median_visit_interval_per_client(report):
    regular_visits = (
        "2026-01-01",
        "2026-01-11",
        "2026-01-11T18:00",
        "2026-01-22",
        "2026-01-23",
        "2026-03-01",
    )
    visits = {
        "due": regular_visits,
        "counter": regular_visits,
        "recent": (*regular_visits, "2026-03-02"),
        "rare": regular_visits[:4],
    }
    line_rows = [
        {
            "client_id": client,
            "invoice_id": day[:7],
            "invoice_date": day,
            "invoice_amount": 10,
        }
        for client, days in visits.items()
        for day in (*days, "2026-05-01")
    ]
    owners = [
        {"client_id": client, "is_otc_client": "true" if client == "counter" else None}
        for client in visits
    ]
    expected = ("due", None, None, None, 5, on("2026-03-01"), Decimal("10.5"), 60, 20)
    assert report(
        "lapsed_clients", pet_owners=owners, invoice_lines=lines(*line_rows)
    ) == to_multiset([expected])


def test_lift_counts_all_baskets_and_deduplicates_products_per_basket(report):
    baskets = enumerate(["aab", "abc", "abc", "a", "d"])
    line_rows = [
        {"invoice_id": str(n), "plan_item_id": product, "quantity": 1}
        for n, basket in baskets
        for product in basket
    ]
    returned_line = {"invoice_id": "3", "plan_item_id": "c", "quantity": -1}
    pairs = report(
        "products_bought_together", invoice_lines=lines(*line_rows, returned_line)
    )
    assert pairs == to_multiset([("a", "b", 3, 4, 3, 0.75, 1, 1.25)])


def test_occupancy_splits_stays_at_midnight_and_uses_half_open_intervals(report):
    intervals = [
        ("07T22:00", "09T00:00"),
        ("08T01:00", "08T03:00"),
        ("08T03:00", "08T03:30"),
        ("08T05:00", "08T05:00"),
    ]
    stays = [
        typed_row(
            appointment_status="check out",
            check_in_time=f"2026-03-{start}",
            check_out_time=f"2026-03-{end}",
        )
        for start, end in intervals
    ]
    assert report("clinic_occupancy", appointments=stays) == to_multiset(
        [
            (None, on("2026-03-07"), 1, 0, 2, 1, at("2026-03-07T22:00")),
            (None, on("2026-03-08"), 3, 1, 26.5, 2, at("2026-03-08T01:00")),
        ]
    )


def test_filtered_staffing_excludes_appointments_moved_to_another_day_or_clinic(report):
    def make_appointment_page(page_id, day, clinic, *ids):
        return page(
            page_id,
            "appointment",
            [{"AppointmentID": appt_id} for appt_id in ids],
            day,
            clinic_id=clinic,
        )

    rescheduled_pages = [
        make_appointment_page(2, "2026-05-02", "8", "a"),
        make_appointment_page(3, "2026-05-01", "9", "b"),
    ]
    pages = [
        make_appointment_page(1, "2026-05-01", "8", "a", "b", "c"),
        *rescheduled_pages,
    ]
    unfiltered_rows = report("clinic_day_staffing", feed_pages=pages)
    assert [row[4] for row in unfiltered_rows] == [1, 1, 1]
    for row in unfiltered_rows:
        assert report(
            "clinic_day_staffing", DayRange.on(row[1]), row[0], feed_pages=pages
        ) == to_multiset([row])


def test_appointment_reports_use_latest_record(report):
    def make_appointment_record(appointment_id, status, type_name):
        type_fields = {"AppointmentType": {"AppointmentTypeName": type_name}}
        return {
            "AppointmentID": appointment_id,
            "AppointmentStatus": status,
        } | type_fields

    initial = [
        make_appointment_record("1", "Pending", "Consultation"),
        make_appointment_record("2", "Pending", "Consultation"),
        make_appointment_record("", "", ""),
    ]
    updates = [
        make_appointment_record("1", "check out", "CONSULTATION"),
        make_appointment_record("2", "Cancel", ""),
        make_appointment_record("3", "Completed", {}),
    ]
    pages = [
        page(page_id, "appointment", records, "2026-06-30")
        for page_id, records in enumerate([initial, updates])
    ]
    expected_summary = [
        ("type", "CONSULTATION", 1, 1),
        ("type", "Unspecified", 2, 1),
        ("total", "", 3, 2),
    ]
    assert report("appointment_summary", feed_pages=pages) == to_multiset(
        expected_summary
    )
    expected_consultations = [("1", None, "CONSULTATION", "check out", None, None)]
    assert report("appointments_on_day", feed_pages=pages) == to_multiset(
        expected_consultations
    )


def test_footfall_range_includes_start_and_excludes_end(report):
    times = [
        "2026-05-01T08:59:59",
        "2026-05-01T09:00",
        "2026-05-02T08:59:59",
        "2026-05-02T09:00",
    ]
    visits = [
        typed_row(client_id="1", appointment_status="Check Out", check_out_time=time)
        for time in times
    ]
    footfall = report("daily_footfall", at(times[1]), at(times[3]), appointments=visits)
    assert footfall == to_multiset([(on("2026-05-01"), 1, 1), (on("2026-05-02"), 1, 1)])


def test_period_summary_and_client_shift_segments(report):
    visits = [
        ("1", "10:00", 10),
        ("1", "22:00", 20),
        ("2", "09:00", 40),
        ("2", "20:59", 80),
    ]
    tables = {
        "invoices": [
            *(
                invoice_row(str(amount), f"2026-03-10T{time}", amount, client)
                for client, time, amount in visits
            ),
            invoice_row("void", "2026-03-10T23:00", 999, "2", cancelled=True),
        ],
        "invoice_items": [
            item("10", 7, "2026-03-10T10:00"),
            item("20", 5, "2026-04-01T00:00"),
        ],
        "payments": [
            payment_row("1", "2026-03-31T23:59", 30),
            payment_row("2", "2026-03-11", 9, returned=True),
        ],
        "pet_owners": [typed_row(client_id="2", first_activity="2026-03-10T08:00")],
    }
    metrics = {"revenue": 150, "invoices": 4, "new_client_invoices": 2, "collected": 30}
    breakdown_rows = [
        ("category", "Consultation", 7),
        ("species", "Canine", 7),
        ("species", "Feline", 0),
    ]
    expected = [
        *((metric, "", value) for metric, value in metrics.items()),
        *breakdown_rows,
        ("species", "Others", 0),
    ]
    assert report("period_summary", **tables) == to_multiset(expected)
    assert [row[1:] for row in report("client_shift_segments", **tables)] == [
        (1, 2, 120, 0),
        (0,) * 4,
        (1, 2, 10, 20),
    ]
