"""Revenue reports over a date range."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.jobs.daily_totals import read_totals_or_facts
from pawledger.operators import periods, revenue, tagging
from pawledger.operators.filters import filter_day_range
from pawledger.plans.defaults import BOOKS_CLOSED, FINANCIAL_YEAR
from pawledger.schemas import INVOICE_ITEMS, INVOICES, PAYMENTS, PET_OWNERS
from pawledger.sources.tables import TableSource
from pawledger.sources.warehouse import open_tables, read_table


def read_tagged_invoices(tables: TableSource, days: DayRange) -> DataFrame:
    """Read the invoices in a date range and add ``is_new_client``."""
    return _with_new_client_flag(tables.read(INVOICES, days), tables, days)


def read_invoices_or_totals(tables: TableSource, days: DayRange) -> DataFrame:
    """Like :func:`read_tagged_invoices`, but use pre-aggregated daily totals if a warehouse maintains them."""
    return _with_new_client_flag(
        read_totals_or_facts(tables, INVOICES, days), tables, days
    )


def summarise_periods(
    tables: TableSource, named_days: Mapping[str, DayRange]
) -> DataFrame:
    days = periods.get_bounding_range(named_days)
    items, payments = (
        read_totals_or_facts(tables, table, days) for table in (INVOICE_ITEMS, PAYMENTS)
    )
    return periods.period_summary(
        read_invoices_or_totals(tables, days), items, payments, named_days
    )


def revenue_kpis(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return billed, collected, returned and outstanding amounts, the average invoice and the new-client mix."""
    tables = open_tables(spark, data_dir)
    return revenue.revenue_kpis(
        read_tagged_invoices(tables, days), tables.read(PAYMENTS, days)
    )


def revenue_by_shift(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return the invoice count and revenue for the day and night shifts."""
    return revenue.revenue_by_shift(read_table(spark, data_dir, INVOICES, days))


def daily_trend(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return the invoice count, revenue, shift split and new-client invoice count per day."""
    return revenue.daily_trend(read_tagged_invoices(open_tables(spark, data_dir), days))


def hourly_distribution(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return the invoice count and revenue by hour of day, to show the clinics' peak hours."""
    return revenue.hourly_distribution(read_table(spark, data_dir, INVOICES, days))


def approx_invoice_percentiles(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return approximate invoice amount percentiles per month and shift, estimated from sketches."""
    return revenue.invoice_percentiles(read_table(spark, data_dir, INVOICES, days))


def classify_item_categories(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return each item's standard category and species group."""
    items = tagging.tag_items(read_table(spark, data_dir, INVOICE_ITEMS, days))
    return items.select(*INVOICE_ITEMS.key, "std_category", "species_group")


def species_breakdown(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return visits, patients, items by shift and revenue for dogs, cats and other animals."""
    return revenue.species_breakdown(read_table(spark, data_dir, INVOICE_ITEMS, days))


def category_revenue_shares(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return item revenue per standard category and its share of invoiced revenue."""
    tables = open_tables(spark, data_dir)
    return revenue.category_shares(
        tables.read(INVOICE_ITEMS, days), tables.read(INVOICES, days)
    )


def top_subcategories(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR, limit: int = 20
) -> DataFrame:
    """Return the top subcategories by revenue."""
    return revenue.top_subcategories(
        read_table(spark, data_dir, INVOICE_ITEMS, days), limit
    )


def pharmacy_service_split(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return revenue and invoice counts for the pharmacy versus all services."""
    return revenue.pharmacy_service_split(
        read_table(spark, data_dir, INVOICE_ITEMS, days)
    )


def period_summary(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Return totals and revenue by category and species for one date range, as (metric, label, value) rows."""
    return summarise_periods(open_tables(spark, data_dir), {str(days): days}).drop(
        "period"
    )


def period_comparison(
    spark: SparkSession, data_dir: str, as_of: date = BOOKS_CLOSED
) -> DataFrame:
    """Return totals and category and species breakdowns for the last 7 and 30 days and their prior periods."""
    return summarise_periods(
        open_tables(spark, data_dir), periods.rolling_periods(as_of)
    )


def period_changes(
    spark: SparkSession, data_dir: str, as_of: date = BOOKS_CLOSED
) -> DataFrame:
    """Return week-on-week and month-on-month changes, with their direction."""
    return periods.period_changes(period_comparison(spark, data_dir, as_of))


def _with_new_client_flag(
    invoices: DataFrame, tables: TableSource, days: DayRange
) -> DataFrame:
    """Add ``is_new_client``, joining only the owners whose first activity falls in the date range."""
    return tagging.tag_new_clients(
        invoices, filter_day_range(tables.read(PET_OWNERS), "first_activity", days)
    )
