from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from pawledger.days import DayRange
from pawledger.jobs.changes import apply_change
from pawledger.schemas import INVOICES, PAYMENTS, STOCK
from tests.support import at, invoice_row, payment_row, collect_tuples


@pytest.fixture
def warehouse(warehouse_over):
    payments = [
        payment_row("1", "2026-04-01"),
        payment_row("2", "2026-05-01", 5),
        payment_row("3", None),
    ]
    test_warehouse = warehouse_over(
        payments=payments, invoices=[invoice_row("1", "2026-04-01T10:00")]
    )
    test_warehouse.publish(
        [test_warehouse.stage(PAYMENTS, test_warehouse.read(PAYMENTS))]
    )
    return test_warehouse


def change(warehouse, operation, where, table=PAYMENTS, **values) -> int:
    expressions = {name: expr(value) for name, value in values.items()}
    return apply_change(warehouse, table, operation, where and expr(where), expressions)


def read_payment_ids(warehouse, days=None) -> list[str]:
    return sorted(row.payment_id for row in warehouse.read(PAYMENTS, days).collect())


def test_date_update_moves_row_to_new_month_partition(warehouse):
    assert (
        change(warehouse, "update", "payment_id = '1'", payment_date="'2026-05-09'")
        == 1
    )
    assert read_payment_ids(warehouse, DayRange.parse("2026-05-01..2026-05-31")) == [
        "1",
        "2",
    ]
    assert read_payment_ids(warehouse) == ["1", "2", "3"]


def test_update_does_not_count_unchanged_rows(warehouse):
    assert change(warehouse, "update", "true", payment_amount="100") == 1


def test_delete_keeps_rows_where_condition_is_null(warehouse):
    assert change(warehouse, "delete", "payment_date < '2026-05-01'") == 1
    assert read_payment_ids(warehouse) == ["2", "3"]


def test_insert_skips_existing_keys(warehouse):
    assert change(warehouse, "insert", "true", payment_id="int(payment_id) + 1") == 1
    assert read_payment_ids(warehouse) == ["1", "2", "3", "4"]


def test_insert_computes_derived_invoice_columns(warehouse):
    values = {
        "invoice_id": "2",
        "invoice_date": "'2026-05-01 23:00'",
        "invoice_amount": "1",
        "cancelled": "false",
    }
    assert change(warehouse, "insert", None, INVOICES, **values) == 1
    assert sorted(collect_tuples(warehouse.read(INVOICES), "invoice_id", "shift")) == [
        ("1", "Day"),
        ("2", "Night"),
    ]


def test_update_recomputes_derived_columns(warehouse_over):
    stock_row = dict.fromkeys(
        ("stock_consumed_id", "stock_id", "clinic_id", "stock_name"), "1"
    )
    stock_row |= {
        "onhand_qty": Decimal(9),
        "threshold_qty": Decimal(2),
        "purchase_cost": Decimal(1),
    }
    owner = {"client_id": "1", "first_activity": at("2026-05-09T08:00")}
    warehouse = warehouse_over(
        stock=[stock_row],
        pet_owners=[owner],
        invoices=[invoice_row("1", "2026-04-01T10:00")],
    )
    for quantity, status in [("1", "low"), ("0", "out")]:
        change(warehouse, "update", "true", STOCK, onhand_qty=quantity)
        assert collect_tuples(warehouse.read(STOCK), "stock_status") == [(status,)]
    change(warehouse, "update", "true", INVOICES, invoice_date="'2026-05-09 23:00'")
    assert collect_tuples(warehouse.read(INVOICES), "shift", "is_new_client") == [
        ("Night", True)
    ]


@pytest.mark.parametrize(
    "operation, where, values",
    [
        ("update", "payment_id = '1'", {"payment_id": "2"}),
        ("update", "true", {"returned": "null"}),
        ("update", "true", {"no_such_column": "1"}),
        ("insert", "true", {"payment_id": "9"}),
        ("delete", None, {}),
        ("truncate", "true", {}),
    ],
)
def test_invalid_change_is_rejected_atomically(warehouse, operation, where, values):
    with pytest.raises(ValueError):
        change(warehouse, operation, where, **values)
    assert warehouse.version == 1
