"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.days import DayRange
from pawledger.schemas import EXPORTED_TABLES, Table

APRIL = DayRange.parse("2026-04-01..2026-04-30")

at = datetime.fromisoformat
on = date.fromisoformat


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def make_df(spark, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_export(directory: Path, **tables: list[dict]) -> str:
    directory.mkdir(exist_ok=True)
    for table in EXPORTED_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.pop(table.name, [])),
            directory / f"{table.name}.parquet",
        )
    assert not tables
    return str(directory)


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite test files with invalid bytes so that any job that reads them fails."""
    for path in paths:
        path.write_bytes(b"made-up rubbish")


def read_stored_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def to_multiset(rows) -> Counter:
    """Count rows for order-independent comparison, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def invoice_row(invoice_id, timestamp, amount=100, client="1", cancelled=False) -> dict:
    return {
        "invoice_id": invoice_id,
        "invoice_date": timestamp and at(timestamp),
        "invoice_amount": Decimal(amount),
        "cancelled": cancelled,
        "client_id": client,
    }


def payment_row(payment_id, timestamp, amount=100, **columns) -> dict:
    row = {
        "payment_id": payment_id,
        "payment_date": timestamp and at(timestamp),
        "payment_amount": Decimal(amount),
    }
    return row | {"returned": False} | columns


def typed_row(**columns) -> dict:
    """Build a row, converting numbers to decimals and parsing timestamp columns."""
    return {
        name: (
            Decimal(str(value))
            if type(value) in (int, float)
            else (
                at(value)
                if value and name.endswith(("_date", "_time", "_activity"))
                else value
            )
        )
        for name, value in columns.items()
    }


def lines(*rows: dict) -> list[dict]:
    return [
        typed_row(**{"cancelled": "false", "sales_id": f"s{n}"} | row) | {"id": n}
        for n, row in enumerate(rows, 1)
    ]


def item(
    invoice_id,
    amount,
    timestamp="2026-04-10T10:00",
    patient="1",
    species="Canine",
    category="Consultation",
) -> dict:
    base_row = {
        "invoice_id": invoice_id,
        "sales_id": str(amount),
        "patient_id": patient,
        "invoice_date": timestamp,
    }
    return typed_row(
        **base_row,
        item_total=amount,
        patient_species=species,
        plan_category_name=category,
    )


def level(stock_id, clinic_id, onhand, threshold=0) -> dict:
    return typed_row(
        stock_id=stock_id,
        clinic_id=clinic_id,
        onhand_qty=onhand,
        threshold_qty=threshold,
    )


def make_response_body(records, total_records=None, total_pages="1") -> str:
    """Build a response body containing ``records``, which may be a list, a single record or any other JSON value."""
    attributes = {"total_pages": total_pages} | (
        {} if total_records is None else {"total_records": total_records}
    )
    return json.dumps({"Result": {"@attributes": attributes, "Row": records}})


def page(
    page_id: int,
    entity: str,
    records,
    day="2026-05-01",
    fetched="2026-06-01",
    **columns,
) -> dict:
    return {
        "page_id": page_id,
        "entity": entity,
        "extract_id": page_id,
        "page_no": 1,
        "request_day": day and on(day),
        "fetched_at": at(fetched),
        "body": make_response_body(records),
    } | columns


def invoice_record(
    invoice_id, timestamp, amount="100", items=None, client="1", cancelled="FALSE"
) -> dict:
    return {
        "InvoiceDetails": {
            "InvoiceId": invoice_id,
            "InvoiceDate": timestamp,
            "InvoiceAmount": amount,
            "Cancelled": cancelled,
        },
        "Client": {"ClientID": client},
        "Patients": {
            "Patient": {
                "PatientId": "7",
                "PatientSpecies": "Canine",
                "Items": {"Item": items or {}},
            }
        },
    }


def item_record(sales_id, amount, category="Consultation", sub_category=None) -> dict:
    plan_item = {
        "PlanCategory": {"PlanCategoryName": category},
        "PlanSubCategory": {"PlanSubCategoryName": sub_category},
    }
    return {"SalesID": sales_id, "Total": amount, "PlanItem": plan_item}


def payment_record(
    payment_id, timestamp, amount="100", invoice="1", method="Cash", returned="FALSE"
) -> dict:
    return {
        "PaymentID": payment_id,
        "PaymentDate": timestamp,
        "PaymentAmount": amount,
        "Returned": returned,
        "Invoice": {"InvoiceID": invoice},
        "PaymentType": {"PaymentTypeName": method},
    }


def stock_record(
    stock_id, clinic_id, onhand="5", name="Gauze", category="Surgery"
) -> dict:
    plan_item = {"CostPrice": "2.50", "PlanCategory": {"PlanCategoryName": category}}
    return {
        "Stock": {
            "StockID": stock_id,
            "StockName": name,
            "PlanItemDetails": {"PlanItem": plan_item},
        },
        "Clinic": {"ClinicID": clinic_id},
        "OnhandQty": onhand,
        "ThresholdQty": "5",
    }
