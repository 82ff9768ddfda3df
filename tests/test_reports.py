"""Tests for non-obvious business rules and for parameters that the default plans do not exercise."""

from decimal import Decimal

import pytest

from pawledger.days import DayRange
from pawledger.operators.filters import filter_half_open_range
from pawledger.plans import audits, clients, front_desk, inventory, payments, revenue
from pawledger.plans.catalog import discover_plans
from pawledger.schemas import INVOICES
from tests.support import at, make_df, invoice_row, page, payment_row, collect_tuples

ORDERED_REPORTS = [
    ("daily_trend", "day", False),
    ("monthly_revenue", "month", False),
    ("daily_appointments", "day", False),
    ("payment_methods", "amount", True),
    ("revenue_by_plan_category", "revenue", True),
    ("repeat_clients", "total_visits", True),
    ("reorder_list", "shortfall", True),
    ("pending_lab_reports", "report_date", True),
    ("top_conditions", "visits", True),
]


def test_cancelled_invoice_is_excluded_from_revenue_but_included_in_category_shares(
    spark, export
):
    item = {
        "invoice_id": "1",
        "invoice_date": at("2025-05-01"),
        "item_total": Decimal(100),
        "plan_category_name": "Drugs",
    }
    data_dir = export(
        invoices=[invoice_row("1", "2025-05-01", cancelled=True)], invoice_items=[item]
    )
    assert collect_tuples(
        revenue.revenue_kpis(spark, data_dir), "revenue", "collection_band"
    ) == [(0, "poor")]
    assert revenue.category_revenue_shares(spark, data_dir).first() == (
        "Prescription",
        100,
        10_000,
    )


def test_payment_is_counted_once_for_multi_line_invoice(spark, export):
    lines = [
        {
            "id": line,
            "invoice_id": "1",
            "invoice_amount": Decimal(100),
            "cancelled": "FALSE",
        }
        for line in range(3)
    ]
    data_dir = export(
        invoice_lines=lines, payments=[payment_row("1", None, 40, invoice_id="1")]
    )
    assert collect_tuples(payments.outstanding_balances(spark, data_dir)) == [
        (1, "1", 100, 40, 60)
    ]


def test_instalments_are_not_duplicate_payments(spark, export):
    payment_rows = [
        payment_row(str(index), None, 50, invoice_id=invoice_id)
        for index, invoice_id in enumerate("1122")
    ]
    data_dir = export(
        invoices=[
            invoice_row("1", "2025-05-01", 100),
            invoice_row("2", "2025-05-01", 50),
        ],
        payments=payment_rows,
    )
    assert collect_tuples(
        payments.duplicate_payments(spark, data_dir), "invoice_id", "excess"
    ) == [("2", 50)]


def test_weekly_batch_also_flags_second_visit_as_new_client(spark, export):
    invoices = [
        invoice_row("1", "2025-03-26"),
        invoice_row("2", "2025-03-31"),
        invoice_row("3", "2025-04-01"),
    ]
    data_dir = export(
        invoices=invoices,
        pet_owners=[{"client_id": "1", "first_activity": at("2025-03-26T12:00")}],
    )
    flags = collect_tuples(
        clients.tag_new_clients(spark, data_dir).orderBy("invoice_id"),
        "new_on_day",
        "new_in_batch",
    )
    assert flags == [(True, True), (False, True), (False, False)]


def test_stock_valuations_handle_negative_values_differently(spark, export):
    stock_levels = [(2, 10), (-1, 10), (3, -1)]
    data_dir = export(
        stock=[
            {"onhand_qty": Decimal(quantity), "purchase_cost": Decimal(cost)}
            for quantity, cost in stock_levels
        ]
    )
    assert inventory.stock_summary(spark, data_dir).first().total_valuation == 20
    assert (
        inventory.inventory_value_by_category(spark, data_dir).first().inventory_value
        == 10
    )
    assert (
        audits.table_stats(spark, data_dir)
        .filter("table_name = 'stock'")
        .first()
        .amount
        == 7
    )


def test_reconciliation_reports_empty_status_when_stored_count_is_zero(spark, export):
    data_dir = export(
        feed_pages=[page(1, "payment", [])], payments=[payment_row("1", None)]
    )
    assert collect_tuples(
        audits.reconcile_source_counts(spark, data_dir), "stored_count", "status"
    ) == [(0, "EMPTY")]


def test_search_text_is_literal_and_all_filters_are_optional(spark, export):
    owners = [
        {
            "client_id": "1",
            "last_name": "O'Neil 5%",
            "first_activity": at("2025-05-01"),
        },
        {"client_id": "55"},
    ]
    patients = [
        {"patient_id": "1", "species": "FELINE"},
        {"patient_id": "2", "species": "Canine"},
    ]
    data_dir = export(pet_owners=owners, patients=patients)
    for filters in (
        {"text": "o'n"},
        {"text": "5%"},
        {"first_visit": DayRange.parse("2025-05-01")},
    ):
        assert collect_tuples(
            front_desk.search_clients(spark, data_dir, **filters), "client_id"
        ) == [("1",)]
    assert collect_tuples(
        front_desk.search_patients(spark, data_dir, species="feline"), "patient_id"
    ) == [("1",)]


def test_half_open_range_excludes_upper_bound(spark):
    invoices_df = make_df(
        spark,
        INVOICES,
        [
            invoice_row(time, f"2026-03-08T{time}")
            for time in ("01:59", "02:00", "02:30")
        ],
    )
    filtered_df = filter_half_open_range(
        invoices_df, "invoice_date", at("2026-03-08T02:00"), at("2026-03-08T02:30")
    )
    assert collect_tuples(filtered_df, "invoice_id") == [("02:00",)]


@pytest.mark.parametrize("name, column, descending", ORDERED_REPORTS)
def test_reports_are_sorted_with_nulls_as_smallest(
    spark, odd_dir, name, column, descending
):
    values = [row[column] for row in discover_plans()[name](spark, odd_dir).collect()]
    assert len(set(values)) > 1
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=descending
    )
