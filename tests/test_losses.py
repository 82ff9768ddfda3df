"""Tests for detecting upstream deletions and stock shrinkage, using synthetic data."""

from decimal import Decimal

from tests.support import (
    to_multiset,
    make_response_body,
    invoice_record,
    invoice_row,
    on,
    page,
    payment_record,
    payment_row,
    stock_record,
)


def test_record_is_reported_deleted_only_if_missing_from_complete_latest_extracts(
    report, caplog
):
    def make_invoices(*ids):
        return [invoice_record(invoice_id, "whenever") for invoice_id in ids]

    tables = {
        "invoices": [
            *(
                invoice_row(invoice_id, "2026-05-01T10:00")
                for invoice_id in ("kept", "other clinic", "re-dated")
            ),
            invoice_row("gone", "2026-05-01T23:59", 40, cancelled=True),
            invoice_row("on a cut day", "2026-05-02"),
            invoice_row("never fetched", "2026-05-03"),
        ],
        "payments": [
            payment_row("kept", "2026-05-01", 9),
            payment_row("undated", None),
        ],
        "feed_pages": [
            page(1, "invoice", make_invoices("kept", "gone"), clinic_id="8"),
            page(2, "invoice", make_invoices("kept", ""), clinic_id="8"),
            page(3, "invoice", make_invoices("kept", ""), clinic_id="8", extract_id=2),
            page(4, "invoice", make_invoices("other clinic")),
            page(
                5,
                "invoice",
                None,
                "2026-05-02",
                body=make_response_body(make_invoices("re-dated"), total_pages="2"),
            ),
            page(6, "invoice", [], "2026-05-02", clinic_id="8"),
            page(7, "payment", payment_record("gone", "5/1/2026")),
        ],
    }
    may_1, may_2 = on("2026-05-01"), on("2026-05-02")
    expected_deleted = [
        ("invoice", "gone", may_1, "1", 40, False, 2),
        ("payment", "kept", may_1, None, 9, True, 0),
    ]
    assert report("records_deleted_upstream", **tables) == to_multiset(expected_deleted)
    assert "invoice extracts are not whole: 2026-05-02" in caplog.text
    expected_coverage = [
        ("invoice", may_1, 2, 0, 2, True),
        ("invoice", may_2, 2, 1, 0, False),
        ("payment", may_1, 1, 0, 0, True),
    ]
    assert report("feed_day_coverage", **tables) == to_multiset(expected_coverage)


def test_shrinkage_is_stock_consumed_but_not_billed(report, caplog):
    def make_stock(stock_id, product_id, onhand):
        record = stock_record(stock_id, "8", onhand)
        record["Stock"]["PlanItemDetails"]["PlanItem"]["PlanItemID"] = product_id
        return record

    def make_sale(invoice_id, invoice_date, product_id, quantity, **kwargs):
        item = {"Quantity": quantity, "PlanItem": {"PlanItemID": product_id}}
        return invoice_record(invoice_id, invoice_date, items=item, **kwargs)

    sales = [
        make_sale("corrected", "5/2/2026", "gauze", 50),
        make_sale("corrected", "5/1/2026", "gauze", 4),
        make_sale("returned", "5/9/2026 23:59", "gauze", "-0.99"),
        make_sale("too late", "5/10/2026", "gauze", 1),
        make_sale("void", "5/2/2026", "gauze", 1, cancelled="TRUE"),
        make_sale("restocked", "5/2/2026", "tape", 3),
    ]
    opening_stock = [
        make_stock(1, "old", 10),
        make_stock(2, "gauze", 5),
        make_stock(3, "tape", 1),
        make_stock(4, "x", 1),
    ]
    closing_stock = [
        make_stock(1, "gauze", 4),
        make_stock(2, "gauze", 4),
        make_stock(3, "tape", 2),
        make_stock(4, "", 0),
    ]
    pages = [
        page(1, "stock", opening_stock, "2026-05-01"),
        page(2, "stock", stock_record(1, ""), "2026-05-05"),
        page(3, "stock", closing_stock, "2026-05-10"),
        page(4, "invoice", sales, clinic_id="8"),
        page(
            5, "invoice", make_sale("elsewhere", "5/2/2026", "gauze", 2), clinic_id="9"
        ),
    ]
    period = (on("2026-05-01"), on("2026-05-10"))
    cost = Decimal("2.50")
    assert report("stock_shrinkage", feed_pages=pages) == to_multiset(
        [
            (
                "8",
                "gauze",
                *period,
                7,
                Decimal("3.01"),
                Decimal("3.99"),
                cost,
                Decimal("9.98"),
            ),
            ("8", "tape", *period, -1, 3, 0, cost, 0),
        ]
    )
    assert (
        "snapshot of 2026-05-05" in caplog.text
        and "1 stock rows could not be compared" in caplog.text
    )
