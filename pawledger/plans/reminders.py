"""Reminder loads and reports on reminder effectiveness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.jobs.reminders import merge_reminder_pages, seed_reminders
from pawledger.operators import reminders
from pawledger.operators.filters import filter_day_range
from pawledger.plans.defaults import BOOKS_CLOSED
from pawledger.schemas import FEED_PAGES, INVOICE_LINES, REMINDER_HISTORY, REMINDERS
from pawledger.sources.warehouse import open_tables, open_warehouse

# Fetch date range of each batch of pages. The two batches overlap and arrive out of order, newest first.
DELIVERY_RANGES = (
    DayRange(date(2026, 6, 29), date.max),
    DayRange(date.min, date(2026, 7, 1)),
)

FOLLOW_UP_DAYS = 28


def load_reminders(
    spark: SparkSession,
    data_dir: str,
    deliveries: Sequence[DayRange] = DELIVERY_RANGES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store each reminder's latest state: seed from the exported history, then merge each batch of pages in order."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, grain="day")
    seed_reminders(warehouse)
    for fetch_range in deliveries:
        merge_reminder_pages(
            warehouse,
            filter_day_range(
                warehouse.read_source(FEED_PAGES), "fetched_at", fetch_range
            ),
        )
    return warehouse.read(REMINDERS)


def reminder_follow_up(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BOOKS_CLOSED,
    window_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return whether each due reminder was followed by a patient visit, with the visit rate for its type."""
    return reminders.with_type_rates(
        _load_follow_ups(spark, data_dir, as_of, window_days)
    )


def reminder_outcomes_by_type(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BOOKS_CLOSED,
    window_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return visited, open and missed counts and the visit rate per reminder type."""
    return reminders.count_outcomes_by_type(
        _load_follow_ups(spark, data_dir, as_of, window_days)
    )


def _load_follow_ups(
    spark: SparkSession, data_dir: str, as_of: date, window_days: int
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    latest_reminders = reminders.get_latest_reminders(tables.read(REMINDER_HISTORY))
    return reminders.match_follow_up_visits(
        latest_reminders, tables.read(INVOICE_LINES), as_of, window_days
    )
