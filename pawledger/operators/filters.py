"""Shared row filters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pawledger.days import DayRange
from pawledger.functions.tags import MEDICINE_CATEGORIES, equipment
from pawledger.functions.text import equals_any, is_non_empty


def filter_day_range(df: DataFrame, column: str, days: DayRange | None) -> DataFrame:
    """Keep rows dated within ``days``, dropping null dates. Return all rows if no range is given."""
    return df.filter(days.covers(column)) if days else df


def filter_half_open_range(
    df: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Keep rows from the wall-clock time ``start`` (inclusive) to ``end`` (exclusive)."""
    lower_bound, upper_bound = (
        lit(time.isoformat()).cast("timestamp_ntz") for time in (start, end)
    )
    return df.filter((col(column) >= lower_bound) & (col(column) < upper_bound))


def only(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. Return all rows if ``value`` is None."""
    return df if value is None else df.filter(col(column) == value)


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_non_empty(column))


def active_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.filter(~col("cancelled"))


def filter_payments_by_state(payments: DataFrame, returned: bool) -> DataFrame:
    return payments.filter(col("returned") == returned)


def exclude_returned_payments(payments: DataFrame) -> DataFrame:
    return filter_payments_by_state(payments, returned=False)


def active_lines(lines: DataFrame) -> DataFrame:
    """Keep invoice lines explicitly marked as not cancelled. Lines with a blank flag are dropped."""
    return lines.filter(equals_any("cancelled", "FALSE"))


def filter_billed_lines(lines: DataFrame) -> DataFrame:
    """Drop the header-only placeholder rows of invoices that have no lines."""
    return filter_non_blank(lines, "sales_id")


def filter_sold_lines(lines: DataFrame) -> DataFrame:
    """Keep the active, billed lines, whose ``total`` counts as revenue."""
    return filter_billed_lines(active_lines(lines))


def filter_equipment_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that bill for equipment use, adding the equipment name as ``equipment``."""
    return lines.withColumn("equipment", equipment()).filter(
        col("equipment").isNotNull()
    )


def filter_medicine_lines(lines: DataFrame) -> DataFrame:
    """Keep lines in ``MEDICINE_CATEGORIES``, which is narrower than the standard category Prescription."""
    return lines.filter(equals_any("plan_category_name", *MEDICINE_CATEGORIES))
