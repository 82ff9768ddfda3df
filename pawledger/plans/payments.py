"""Reports on payments and unpaid invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import payments
from pawledger.operators.filters import only
from pawledger.operators.front_desk import get_latest_account_summaries
from pawledger.plans.defaults import BOOKS_CLOSED, FINANCIAL_YEAR
from pawledger.schemas import FEED_PAGES, INVOICE_LINES, INVOICES, PAYMENTS
from pawledger.session import new_scratch_path
from pawledger.sources.warehouse import open_tables, read_table


def payment_methods(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return a breakdown by payment method, excluding returned payments."""
    return payments.payment_methods(read_table(spark, data_dir, PAYMENTS, days))


def payment_methods_gross(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the transaction count and amount per payment method, before returns."""
    return payments.payment_methods_gross(read_table(spark, data_dir, PAYMENTS, days))


def monthly_collections(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the amount collected per month, before returns."""
    return payments.monthly_collections(read_table(spark, data_dir, PAYMENTS, days))


def outstanding_balances(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the invoices with the largest outstanding balances."""
    tables = open_tables(spark, data_dir)
    return payments.outstanding_balances(
        tables.read(INVOICE_LINES), tables.read(PAYMENTS), limit
    )


def receivables_ageing(
    spark: SparkSession, data_dir: str, as_of: date = BOOKS_CLOSED
) -> DataFrame:
    """Return each client's outstanding balance in 30-day ageing buckets."""
    tables = open_tables(spark, data_dir)
    return payments.receivables_ageing(
        tables.read(INVOICES), tables.read(PAYMENTS), as_of
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with suspected duplicate payments, for the accounts team to review and refund."""
    tables = open_tables(spark, data_dir)
    return payments.duplicate_payments(tables.read(INVOICES), tables.read(PAYMENTS))


def client_account_statements(
    spark: SparkSession,
    data_dir: str,
    client_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write account statements (invoices, payments and running balance) for one client or all clients."""
    tables = open_tables(spark, data_dir)
    path = output or new_scratch_path(spark, "statements")
    source_dfs = map(tables.read, (INVOICES, PAYMENTS, FEED_PAGES))
    invoices_df, payments_df, pages_df = (
        only(df, "client_id", client_id) for df in source_dfs
    )
    statements = payments.build_account_statements(
        invoices_df, payments_df, get_latest_account_summaries(pages_df)
    )
    statements.write.parquet(path)
    return spark.read.schema(statements.schema).parquet(path)
