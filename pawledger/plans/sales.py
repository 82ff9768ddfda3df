"""Sales reports from the invoice lines. Without ``days`` they cover all time, undated lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import sales
from pawledger.schemas import INVOICE_LINES
from pawledger.sources.warehouse import read_table


def monthly_revenue(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return invoiced revenue per month."""
    return sales.monthly_revenue(read_table(spark, data_dir, INVOICE_LINES, days))


def revenue_by_invoice_type(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return invoiced revenue per raw invoice type."""
    return sales.revenue_by_invoice_type(
        read_table(spark, data_dir, INVOICE_LINES, days)
    )


def line_shift_split(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the invoice count and invoiced revenue for the day and night shifts."""
    return sales.line_shift_split(read_table(spark, data_dir, INVOICE_LINES, days))


def revenue_by_plan_category(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the line count and revenue per raw category."""
    return sales.revenue_by_plan_category(
        read_table(spark, data_dir, INVOICE_LINES, days)
    )


def visits_by_species(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count active invoices per raw species value."""
    return sales.visits_by_species(read_table(spark, data_dir, INVOICE_LINES, days))


def provider_performance(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the case count and revenue per provider."""
    return sales.provider_performance(read_table(spark, data_dir, INVOICE_LINES, days))


def equipment_usage(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return usage and revenue for the X-ray, ultrasound and laser equipment."""
    return sales.equipment_usage(read_table(spark, data_dir, INVOICE_LINES, days))


def medicine_sales(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return units sold and revenue per medicine."""
    return sales.medicine_sales(read_table(spark, data_dir, INVOICE_LINES, days))


def top_products(
    spark: SparkSession, data_dir: str, days: DayRange | None = None, limit: int = 20
) -> DataFrame:
    """Return the top products and services by revenue."""
    return sales.top_products(read_table(spark, data_dir, INVOICE_LINES, days), limit)


def product_margins(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return each product's margin after tax, discounts and purchase cost."""
    return sales.product_margins(read_table(spark, data_dir, INVOICE_LINES, days))
