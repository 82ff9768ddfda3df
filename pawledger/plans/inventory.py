"""Reports on the current stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import inventory
from pawledger.plans.defaults import BOOKS_CLOSED
from pawledger.schemas import INVOICE_LINES, STOCK
from pawledger.sources.warehouse import open_tables, read_table


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of negative, out-of-stock, low and adequate stock rows, and the total valuation."""
    return inventory.stock_summary(read_table(spark, data_dir, STOCK))


def stock_alerts(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the most urgent negative, out-of-stock and low-stock rows, up to ``limit`` per status."""
    return inventory.stock_alerts(read_table(spark, data_dir, STOCK), limit)


def top_food_stock(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top food items by stock value."""
    return inventory.top_food_stock(read_table(spark, data_dir, STOCK), limit)


def top_stock_subcategories(
    spark: SparkSession, data_dir: str, limit: int = 12
) -> DataFrame:
    """Return the top subcategories by stock value."""
    return inventory.top_stock_subcategories(read_table(spark, data_dir, STOCK), limit)


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock below its reorder point, largest shortfall first."""
    return inventory.reorder_list(read_table(spark, data_dir, STOCK))


def stock_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortfalls that transfers from other clinics could cover before reordering."""
    return inventory.stock_rebalancing(read_table(spark, data_dir, STOCK))


def inventory_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book value of the stock per raw category."""
    return inventory.inventory_value_by_category(read_table(spark, data_dir, STOCK))


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: date = BOOKS_CLOSED, sales_days: int = 90
) -> DataFrame:
    """Return the days of cover for each stock row at its recent sales rate."""
    tables = open_tables(spark, data_dir)
    recent_lines = tables.read(INVOICE_LINES, DayRange.ending(as_of, sales_days))
    return inventory.days_of_cover(tables.read(STOCK), recent_lines, sales_days)
