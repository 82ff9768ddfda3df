"""Tests for loading synthetic feed invoices into the wide invoice lines table."""

from pyspark.sql.functions import col, lit

from pawledger.days import DayRange
from pawledger.jobs.changes import update_rows
from pawledger.jobs.lines import load_lines
from pawledger.plans.sales import monthly_revenue
from pawledger.schemas import INVOICE_LINES
from tests.support import (
    to_multiset,
    invoice_record,
    item_record,
    lines,
    page,
    collect_tuples,
)

ITEMS = [
    item_record("a", 5) | {"Quantity": "2.5 ml"},
    item_record("a", 6),
    item_record("new", 7),
]
CLINIC = {
    "invoice_lines": lines(
        {
            "invoice_id": "1",
            "sales_id": "a",
            "invoice_date": "2026-04-30",
            "invoice_no": "N1",
            "fees": 3,
        },
        {"invoice_id": "1", "sales_id": "a", "invoice_date": "2026-04-29", "fees": 4},
        {"invoice_id": "1", "sales_id": "dropped", "invoice_date": None},
        {"invoice_id": None, "sales_id": "stray", "invoice_date": "2026-04-30"},
    ),
    "pet_owners": [
        {"client_id": "1", "first_name": "Kora"},
        {"client_id": "", "first_name": "Nobody"},
    ],
    "feed_pages": [
        page(
            1,
            "invoice",
            invoice_record("1", "5/1/2026", 1, item_record("a", 1)),
            "2026-05-01",
        ),
        page(2, "invoice", invoice_record("1", "6/2/2026", 18, ITEMS), "2026-06-02"),
        page(
            3,
            "invoice",
            invoice_record("2", "6/3/2026", 9, client="", cancelled="true"),
            "2026-06-03",
        ),
    ],
}
COMPARED_COLUMNS = "invoice_id sales_id invoice_no cancelled client_first_name patient_id quantity total fees".split()
EXPECTED_MERGED_ROWS = [
    (None, "stray", None, "false", None, None, None, None, None),
    ("1", "a", "N1", "FALSE", "Kora", "7", 2.5, 5, 3),
    ("1", "a", "N1", "FALSE", "Kora", "7", 0, 6, 3),
    ("1", "new", "N1", "FALSE", "Kora", "7", 0, 7, None),
    ("2", "", None, "TRUE", None, None, None, None, None),
]


def test_load_replaces_invoice_lines_and_preserves_values_missing_from_feed(
    spark, warehouse_over
):
    warehouse = warehouse_over(**CLINIC)
    for day in ("2026-06-03", "2026-06-02", "2026-05-01"):
        load_lines(warehouse, DayRange.parse(day))
    assert to_multiset(
        collect_tuples(warehouse.read(INVOICE_LINES), *COMPARED_COLUMNS)
    ) == to_multiset(EXPECTED_MERGED_ROWS)

    load_lines(warehouse)
    merged_df = warehouse.read(INVOICE_LINES)
    ids = sorted(row.id for row in merged_df.collect())
    assert merged_df.columns == INVOICE_LINES.columns and to_multiset(
        collect_tuples(merged_df, *COMPARED_COLUMNS)
    ) == to_multiset(EXPECTED_MERGED_ROWS)
    assert ids[:2] == [1, 4] and len(set(ids)) == len(EXPECTED_MERGED_ROWS)
    assert ("2026-06", 18) in collect_tuples(
        monthly_revenue(spark, warehouse.root), "month", "revenue"
    )

    assert (
        update_rows(
            warehouse,
            INVOICE_LINES,
            col("invoice_id") == "2",
            {"expiry": lit("01/2027")},
        )
        == 1
    )
    assert to_multiset(
        collect_tuples(warehouse.read(INVOICE_LINES), *COMPARED_COLUMNS)
    ) == to_multiset(EXPECTED_MERGED_ROWS)
