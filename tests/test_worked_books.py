"""Report tests using one small synthetic dataset per domain, with hand-calculated expected results."""

from decimal import Decimal

import pytest

from tests.support import (
    APRIL,
    at,
    to_multiset,
    invoice_row,
    item,
    level,
    lines,
    on,
    payment_row,
    typed_row,
)

BILLING_TABLES = {
    "invoices": [
        invoice_row("first instant", "2026-04-01T00:00", 100),
        invoice_row("day begins", "2026-04-01T09:00", 50),
        invoice_row("night ends", "2026-04-30T08:59:59", 35, client="2"),
        invoice_row("day ends", "2026-04-30T20:59:59", -20, client=""),
        invoice_row("night begins", "2026-04-30T21:00", 35, client=None),
        invoice_row("cancelled", "2026-04-10", cancelled=True),
        invoice_row("too early", "2026-03-31T23:59:59"),
        invoice_row("too late", "2026-05-01"),
    ],
    "pet_owners": [
        typed_row(client_id="1", first_activity="2026-04-01T23:00"),
        typed_row(client_id="", first_activity="2026-04-30"),
        typed_row(client_id="2"),
    ],
    "payments": [
        payment_row("1", "2026-04-01", 150, payment_type_name="Cash"),
        payment_row("2", "2026-04-30T23:59", "29.9", payment_type_name=""),
        payment_row("3", "2026-04-05", -10),
        payment_row("4", "2026-04-06", 40, payment_type_name="Cash", returned=True),
        payment_row("5", None, 7, payment_type_name="cash"),
        payment_row("6", "2026-05-01", 3, payment_type_name="Cash"),
    ],
}
APRIL_BILLING_REPORTS = {
    # The collection rate is 169.90 / 200 = 84.95%, rated "good" only because the threshold applies after rounding.
    "revenue_kpis": [
        (
            5,
            200,
            3,
            2,
            3,
            3,
            Decimal("169.9"),
            1,
            40,
            Decimal("30.1"),
            40,
            85,
            Decimal("15.1"),
            40,
            60,
            "good",
        )
    ],
    "revenue_by_shift": [("Day", 2, 30), ("Night", 3, 170)],
    "daily_trend": [
        (on("2026-04-01"), 2, 150, 50, 100, 2),
        (on("2026-04-30"), 3, 50, -20, 70, 0),
    ],
    "hourly_distribution": [
        (0, 1, 100),
        (8, 1, 35),
        (9, 1, 50),
        (20, 1, -20),
        (21, 1, 35),
    ],
    "top_clients": [
        (1, "1", 2, 150, 2),
        (2, None, 1, 35, 0),
        (3, "2", 1, 35, 0),
        (4, "", 1, -20, 0),
    ],
    "client_shift_pattern": [
        ("1", 2, 1, 1, 50, 100, "both"),
        ("", 1, 1, 0, -20, 0, "day_only"),
        (None, 1, 0, 1, 0, 35, "night_only"),
        ("2", 1, 0, 1, 0, 35, "night_only"),
    ],
    "payment_methods": [
        ("Cash", "Cash", 1, 150),
        ("", "Unknown", 1, Decimal("29.9")),
        (None, "Unknown", 1, -10),
    ],
}
ALL_TIME_BILLING_REPORTS = {
    "payment_methods_gross": [
        ("Cash", 3, 193),
        ("", 1, Decimal("29.9")),
        (None, 1, -10),
        ("cash", 1, 7),
    ],
    "monthly_collections": [("2026-04", Decimal("209.9")), ("2026-05", 3), (None, 7)],
    "monthly_new_clients": [("2026-04", 2), (None, 1)],
}


def header(invoice_id, invoice_date, amount, invoice_type, **columns) -> dict:
    fields = {
        "invoice_id": invoice_id,
        "invoice_date": invoice_date,
        "invoice_amount": amount,
        "invoice_type": invoice_type,
    }
    return (
        fields
        | {"client_id": "c", "provider_name": "Dr A", "patient_species": "Canine"}
        | columns
    )


def sale_fields(name, category, quantity, total) -> dict:
    return {
        "plan_item_name": name,
        "plan_category_name": category,
        "quantity": quantity,
        "total": total,
    }


VISIT_HEADER = header("1", "2026-03-31T20:59", 100, "Service", client_first_name="Ann")
DUPLICATE_LINE = (
    VISIT_HEADER | sale_fields("X-ray", "Lab", 1, 60) | {"sales_id": "same"}
)
CONFLICTING_HEADER = VISIT_HEADER | {
    "invoice_amount": 120,
    "patient_species": "Feline",
    "provider_name": "",
}
SALES_TABLES = {
    "invoice_lines": lines(
        DUPLICATE_LINE,
        DUPLICATE_LINE,
        CONFLICTING_HEADER | sale_fields("Pill", "pharmacy", 2.5, 40),
        VISIT_HEADER | {"invoice_date": "2026-04-01T21:00", "sales_id": ""},
        header(None, None, 7, "", provider_name="Dr B", patient_species=None)
        | sale_fields("Breakfast", None, None, None),
        header("2", "2026-04-02T08:00", -10, "Pharmacy")
        | sale_fields("Pill", "Prescription 12%", -1, -10),
        header("3", "2026-05-01", 999, "Service", cancelled="")
        | sale_fields("X-ray", "Pharmacy", 9, 999),
        header("4", "2026-05-01", 999, "Service", cancelled="TRUE")
        | sale_fields("X-ray", "Pharmacy", 9, 999),
    ),
    "pet_owners": [
        {"client_id": "c", "last_name": "Rao"},
        {"client_id": "never billed"},
    ],
    "payments": [
        payment_row("1", "2026-04-01", 30, invoice_id="1", returned=True),
        payment_row("2", None, 20, invoice_id="1"),
        payment_row("on account", "2026-04-01", 7),
    ],
}
SALES_REPORTS = {
    "monthly_revenue": [("2026-03", 120), ("2026-04", 90), (None, 7)],
    "revenue_by_invoice_type": [("Service", 120), ("", 7), ("Pharmacy", -10)],
    "line_shift_split": [("Day", 1, 120), ("Night", 2, 90)],
    "revenue_by_plan_category": [
        ("Lab", 2, 120),
        ("pharmacy", 1, 40),
        (None, 1, None),
        ("Prescription 12%", 1, -10),
    ],
    "visits_by_species": [("Canine", 2), ("Feline", 1), (None, 0)],
    "provider_performance": [("Dr A", 2, 110), ("Dr B", 0, None)],
    "equipment_usage": [("X-ray", 2, 2, 120), ("Ultrasound", 1, None, None)],
    "medicine_sales": [("Pill", 1.5, 30)],
    "top_products": [
        (1, "X-ray", 2, 120),
        (2, "Pill", 1.5, 30),
        (3, "Breakfast", None, None),
    ],
    "top_clients_by_contact": [
        (1, "Ann", None, None, 1, 120),
        (2, None, None, None, 1, -3),
    ],
    "repeat_clients": [("c", None, "Rao", 2)],
    "client_last_visit": [("c", None, "Rao", None, at("2026-04-02T08:00"))],
    "outstanding_balances": [(1, "1", 120, 50, 70), (2, None, 7, 0, 7)],
}


def make_stock_row(stock_id, onhand, threshold, cost, category, sub_category) -> dict:
    product_fields = typed_row(
        purchase_cost=cost,
        plan_category_name=category,
        plan_sub_category_name=sub_category,
    )
    return level(stock_id, "a", onhand, threshold) | product_fields


# Products 2 and 3 are each worth half a cent, to check whether rounding happens before or after aggregation.
CENT = Decimal("0.01")
STOCK_ROWS = [
    make_stock_row("1", -2, 3, 10, "Food", "Dry"),
    make_stock_row("2", 0.5, 0.5, 0.01, "Diet", "Dry"),
    make_stock_row("3", 0.5, 0, 0.01, "Prescription diet", "Dry"),
    make_stock_row("4", 5, 0, -1, None, ""),
    make_stock_row("9", 0, 0, 10, "Food", ""),
    make_stock_row("10", 0, 1, 10, "Food", None),
]
STOCK_REPORTS = {
    "stock_summary": [
        ("negative", 1, Decimal("16.7"), 6, CENT),
        ("out", 2, Decimal("33.3"), 6, CENT),
        ("low", 1, Decimal("16.7"), 6, CENT),
        ("adequate", 2, Decimal("33.3"), 6, CENT),
    ],
    "top_food_stock": [
        (1, "2", "a", None, "Diet", 0.5, 0.5, CENT),
        (2, "10", "a", None, "Food", 0, 1, 0),
        (3, "9", "a", None, "Food", 0, 0, 0),
        (4, "1", "a", None, "Food", -2, 3, -20),
    ],
    "top_stock_subcategories": [(1, "Dry", 3, -1, CENT), (2, "", 2, 5, 0)],
    "reorder_list": [
        ("1", "a", None, "Food", -2, 3, None, 5),
        ("10", "a", None, "Food", 0, 1, None, 1),
    ],
    "inventory_value_by_category": [
        ("Food", 3, -20),
        ("Diet", 1, CENT),
        ("Prescription diet", 1, CENT),
    ],
}


def make_appointment_row(
    status, check_out_time, type_name, patient_id, reason, **columns
) -> dict:
    visit = {
        "appointment_type_name": type_name,
        "patient_id": patient_id,
        "reason_for_visit_name": reason,
    }
    return typed_row(
        appointment_status=status, check_out_time=check_out_time, **visit, **columns
    )


BILLED_SPECIES = [
    ("dog", "Canine"),
    ("dog", "Canine"),
    ("both", "canine"),
    ("both", "Feline"),
    (None, "Canine"),
]
CLINIC = {
    "appointments": [
        make_appointment_row(
            "check out",
            "2026-04-11T00:00",
            "OPD",
            "dog",
            "Vomiting, SKIN rash",
            client_id="1",
            is_no_show="yes",
        ),
        make_appointment_row(
            "Check Out",
            "2026-04-11T10:00",
            "opd",
            "both",
            "heart murmur",
            client_id="",
            is_no_show=" 1",
        ),
        make_appointment_row("Check Out", "2026-04-11T11:00", "", None, "skin"),
        make_appointment_row("Check Out ", "2026-04-30", "OPD", "dog", None),
        make_appointment_row(
            "Check Out", "2026-05-01T00:00", None, "never billed", "skin"
        ),
        make_appointment_row("CANCEL", None, None, "both", "fever", is_no_show="1"),
    ],
    "invoice_lines": lines(
        *(
            {"patient_id": patient_id, "patient_species": species, "cancelled": "TRUE"}
            for patient_id, species in BILLED_SPECIES
        )
    ),
    "lab_reports": [
        typed_row(
            lab_report_id="1",
            status="PENDING",
            plan_category_name="Blood",
            result_date="2026-04-02",
        ),
        typed_row(lab_report_id="2", status="Pending ", plan_category_name="Blood"),
        typed_row(lab_report_id="3", plan_category_name=""),
        typed_row(lab_report_id="4", status="Stored"),
    ],
}
CLINIC_REPORTS = {
    "daily_footfall": [(on("2026-04-11"), 2, 3)],
    "daily_appointments": [
        (on("2026-04-11"), 3),
        (on("2026-04-30"), 1),
        (on("2026-05-01"), 1),
        (None, 1),
    ],
    "appointments_by_type": [("OPD", 2), ("opd", 1), ("", 1), (None, 2)],
    "no_show_summary": [(6, 1, 2)],
    "top_conditions": [("Skin issues", 1), ("Ear issues", 1), ("Fever", 1)],
    "conditions_by_species": [
        ("Canine", "Skin issues", 1),
        *(
            (species, condition, 1)
            for species in ("canine", "Feline")
            for condition in ("Ear issues", "Fever")
        ),
    ],
    "monthly_condition_trends": [
        ("2026-04", "Skin issues", 2, Decimal("66.7"), 0, None),
        ("2026-04", "Ear issues", 1, Decimal("33.3"), 0, None),
        ("2026-05", "Skin issues", 1, 100, 2, -50),
    ],
    "lab_reports_by_category": [("Blood", 2), ("", 1), (None, 1)],
    "pending_lab_reports": [("1", None, None, None, None)],
}


@pytest.mark.parametrize("name", APRIL_BILLING_REPORTS)
def test_billing_reports_for_single_month(report, name):
    assert report(name, APRIL, **BILLING_TABLES) == to_multiset(
        APRIL_BILLING_REPORTS[name]
    )


@pytest.mark.parametrize("name", ALL_TIME_BILLING_REPORTS)
def test_billing_reports_for_all_time(report, name):
    assert report(name, **BILLING_TABLES) == to_multiset(ALL_TIME_BILLING_REPORTS[name])


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_sales_reports_with_duplicate_and_conflicting_lines(report, name):
    assert report(name, **SALES_TABLES) == to_multiset(SALES_REPORTS[name])


@pytest.mark.parametrize("name", STOCK_REPORTS)
def test_stock_reports_with_negative_and_tied_values(report, name):
    assert report(name, stock=STOCK_ROWS) == to_multiset(STOCK_REPORTS[name])


@pytest.mark.parametrize("name", CLINIC_REPORTS)
def test_appointment_and_lab_reports(report, name):
    assert report(name, **CLINIC) == to_multiset(CLINIC_REPORTS[name])


@pytest.mark.parametrize(
    "invoices, share", [(BILLING_TABLES["invoices"], 5.5), ([], 1100)]
)
def test_category_share_uses_revenue_rounded_to_whole_units(report, invoices, share):
    items = [item("1", 10.5, category="Cat food"), item("2", -4, category="Blood")]
    zero_revenue_rows = [
        (name, 0, None)
        for name in (
            "Prescription",
            "Hospitalization",
            "Consultation",
            "Grooming",
            "Others",
        )
    ]
    shares = report(
        "category_revenue_shares", APRIL, invoice_items=items, invoices=invoices
    )
    assert shares == to_multiset(
        [("Food", 10.5, share), ("Laboratory", -4, None), *zero_revenue_rows]
    )


def test_top_subcategories_breaks_ties_by_code_point_and_excludes_null_or_empty_names(
    report,
):
    amounts = {"b": 5, "B": 5, " b": 9, "": 99, None: 99}
    items = [
        item(str(name), amount) | {"plan_sub_category_name": name}
        for name, amount in amounts.items()
    ]
    assert report("top_subcategories", APRIL, 2, invoice_items=items) == to_multiset(
        [(1, " b", 9), (2, "B", 5)]
    )


def test_ageing_bucket_upper_bounds_are_inclusive(report):
    days = (
        "04-30T23:59",
        "03-31",
        "03-30",
        "03-01",
        "02-28",
        "01-30",
        "01-29",
        "05-01",
    )
    invoices = [
        invoice_row(day, f"2026-{day}", 2**index) for index, day in enumerate(days)
    ]
    invoices.append(invoice_row("overpaid", "2025-01-01", 10))
    payments = [
        payment_row("undated", None, 4, invoice_id="01-29"),
        payment_row("returned", "2026-02-01", 10, invoice_id="01-29", returned=True),
        payment_row("too late", "2026-05-01", 10, invoice_id="01-29"),
        payment_row("too much", "2025-01-01", 99, invoice_id="overpaid"),
    ]
    assert report(
        "receivables_ageing", invoices=invoices, payments=payments
    ) == to_multiset([("1", 7, 123, 3, 12, 48, 60, 91)])


def test_days_of_cover_uses_90_day_net_sales_per_clinic(report):
    stock = [level("1", "a", 30, 40), level("2", "b", -1), level("3", "a", 5)]
    stock = [
        row | {"plan_item_id": product} for row, product in zip(stock, ("p", "p", ""))
    ]
    sales = [
        ("a", "p", "01-31", 10),
        ("a", "p", "04-30T23:59", -1),
        ("a", "p", "01-30T23:59", 99),
    ]
    sales += [("b", "p", "03-01", 3), ("a", "", "03-01", 3)]
    line_rows = [
        {
            "clinic_id": clinic,
            "plan_item_id": product,
            "invoice_date": f"2026-{day}",
            "quantity": units,
        }
        for clinic, product, day, units in sales
    ]
    assert report(
        "stock_days_of_cover", stock=stock, invoice_lines=lines(*line_rows)
    ) == to_multiset(
        [
            ("1", "a", 30, 9, 300, True),
            ("2", "b", -1, 3, 0, False),
            ("3", "a", 5, 0, None, False),
        ]
    )
