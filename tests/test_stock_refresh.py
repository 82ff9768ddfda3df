from decimal import Decimal

import pytest

from pawledger.jobs.stock import StockRefreshResult, refresh_stock, rekey_stock
from pawledger.schemas import STOCK
from tests.support import page, stock_record, collect_tuples

BASE_STOCK_FIELDS = {
    "clinic_id": "8",
    "stock_name": "Old",
    **dict.fromkeys(("onhand_qty", "threshold_qty", "purchase_cost"), Decimal(9)),
}
EXISTING_STOCK_ROWS = [
    {
        "stock_consumed_id": "a",
        "stock_id": "1",
        "reorder_qty": Decimal(12),
        **BASE_STOCK_FIELDS,
    },
    {"stock_consumed_id": "b", "stock_id": "gone", **BASE_STOCK_FIELDS},
]


def test_latest_snapshot_overwrites_table(warehouse_over):
    records = [
        stock_record("1", "8", onhand=9, category="Pet Food"),
        stock_record("1", "8", onhand=0, name="Renamed"),
        stock_record("1", "9"),
        stock_record("2", {}, name=""),
    ]
    pages = [
        page(1, "stock", records, "2026-06-30"),
        page(2, "stock", stock_record("3", "8"), "2026-06-15"),
    ]
    warehouse = warehouse_over(stock=EXISTING_STOCK_ROWS, feed_pages=pages)
    assert refresh_stock(warehouse) == StockRefreshResult(fetched=4, stored=2)
    columns = (
        "stock_id",
        "clinic_id",
        "stock_name",
        "std_category",
        "stock_status",
        "reorder_qty",
    )
    assert sorted(collect_tuples(warehouse.read(STOCK), *columns)) == [
        ("1", "8", "Renamed", "Food", "out", 12),
        ("1", "9", "Gauze", "Hospitalization", "low", None),
    ]


@pytest.mark.parametrize(
    "records, reason",
    [
        ([stock_record("1", "8"), stock_record("2", {})], "name no clinic"),
        ([{}], "no usable record"),
    ],
)
def test_invalid_snapshot_is_rejected_with_reason(warehouse_over, records, reason):
    warehouse = warehouse_over(
        stock=EXISTING_STOCK_ROWS, feed_pages=[page(1, "stock", records)]
    )
    assert reason in refresh_stock(warehouse).refusal
    assert collect_tuples(warehouse.read(STOCK), "stock_name") == [("Old",), ("Old",)]


def test_empty_snapshot_truncates_table_when_allowed(warehouse_over):
    warehouse = warehouse_over(
        stock=EXISTING_STOCK_ROWS, feed_pages=[page(1, "stock", [])]
    )
    assert refresh_stock(warehouse, allow_empty=True) == StockRefreshResult(
        fetched=0, stored=0
    )
    assert warehouse.read(STOCK).isEmpty()


def test_rekey_recovers_rows_from_other_clinics(warehouse_over):
    records = [
        stock_record("1", "8", 1),
        stock_record("1", "8", 2),
        stock_record("1", "9", 4),
        stock_record("1", None, 8),
    ]
    warehouse = warehouse_over(
        stock=EXISTING_STOCK_ROWS, feed_pages=[page(1, "stock", records)]
    )
    result, collisions_df = rekey_stock(warehouse)
    assert result == StockRefreshResult(fetched=4, stored=2)
    assert collect_tuples(collisions_df) == [("1", 3, 2, 1, 4, 6)]
    assert sorted(collect_tuples(warehouse.read(STOCK), "clinic_id", "onhand_qty")) == [
        ("8", 2),
        ("9", 4),
    ]
