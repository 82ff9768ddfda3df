"""Analyst tools: table samples, ad hoc SQL, bulk changes and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from pawledger.days import DayRange
from pawledger.functions.amounts import total
from pawledger.jobs.changes import apply_change
from pawledger.operators.frames import union_by_name
from pawledger.operators.table_audit import sample_rows
from pawledger.schemas import PAYMENTS, REPORTING_TABLES, get_table_by_name
from pawledger.session import new_scratch_path
from pawledger.sources.adhoc_sql import run_sql
from pawledger.sources.json_files import export_json, read_export
from pawledger.sources.warehouse import open_tables, open_warehouse, read_table

log = logging.getLogger(__name__)

MAX_SAMPLE_ROWS = 20

LARGE_INVOICE_SPEND_SQL = """
    WITH spenders AS (
        SELECT client_id, count(*) AS invoices, sum(invoice_amount) AS spend
        FROM invoices
        WHERE NOT cancelled AND invoice_amount >= :least_amount
        GROUP BY client_id
    )
    SELECT client_id, city, invoices, spend
    FROM spenders JOIN pet_owners USING (client_id)
    ORDER BY spend DESC, client_id
"""

# Each step is (operation, condition, new values): label missing payment methods, delete old returned
# payments, and insert offsetting entries for the remaining ones.
PAYMENT_CLEANUP_STEPS = (
    (
        "update",
        "payment_type_name IS NULL OR payment_type_name = ''",
        {"payment_type_name": "'Unknown'"},
    ),
    ("delete", "returned AND payment_date < TIMESTAMP_NTZ '2025-07-01'", {}),
    (
        "insert",
        "returned",
        {
            "payment_id": "payment_id || '-R'",
            "payment_amount": "-payment_amount",
            "returned": "false",
        },
    ),
)

PAYMENT_EXPORT_SCHEMA = {
    "payment_id": "string",
    "client_id": "string",
    "invoice_id": "string",
    "payment_date": "string",
    "payment_amount": "double",
    "payment_type_name": "string",
    "returned": "boolean",
}


def sample_table_rows(
    spark: SparkSession, data_dir: str, table: str | None = None, limit: int = 5
) -> DataFrame:
    """Return full sample rows from one or all reporting tables, with ``limit`` clamped to 1-20 rows per table."""
    selected_tables = (
        REPORTING_TABLES
        if table is None
        else [get_table_by_name(table, REPORTING_TABLES)]
    )
    tables = open_tables(spark, data_dir)
    sample_size = min(max(limit, 1), MAX_SAMPLE_ROWS)
    return union_by_name(
        sample_rows(tables.read(spec), sample_size).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in selected_tables
    )


def adhoc_sql_report(
    spark: SparkSession, data_dir: str, least_amount: int = 1000, limit: int = 500
) -> DataFrame:
    """Return each client's spend on large invoices, using a parameterized SQL query."""
    result = run_sql(
        spark, data_dir, LARGE_INVOICE_SPEND_SQL, {"least_amount": least_amount}, limit
    )
    log.info("%d rows in %.2f s", result.total_rows, result.seconds)
    return result.rows.withColumn("total_rows", lit(result.total_rows).cast("bigint"))


def bulk_change_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the standard cleanup steps to the payments table and return one summary row per step."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    summaries = []
    for step, (operation, condition, values) in enumerate(PAYMENT_CLEANUP_STEPS, 1):
        expressions = {column: expr(value) for column, value in values.items()}
        rows_affected = apply_change(
            warehouse, PAYMENTS, operation, expr(condition), expressions
        )
        summary = warehouse.read(PAYMENTS).agg(
            lit(step).alias("step"),
            lit(operation).alias("operation"),
            lit(rows_affected).cast("bigint").alias("rows_affected"),
            count("*").alias("rows_after"),
            count_if(col("payment_type_name") == "Unknown").alias("unknown_after"),
            total("payment_amount").alias("amount_after"),
        )
        summaries.append(summary)
    return union_by_name(summaries)


def export_payments_json(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export payments as JSON files and read them back as a downstream consumer would."""
    output_dir = output or new_scratch_path(spark, "payments_export")
    export_json(
        read_table(spark, data_dir, PAYMENTS, days).select(*PAYMENT_EXPORT_SCHEMA),
        output_dir,
    )
    return read_export(
        spark,
        output_dir,
        ", ".join(f"{name} {dtype}" for name, dtype in PAYMENT_EXPORT_SCHEMA.items()),
    )
