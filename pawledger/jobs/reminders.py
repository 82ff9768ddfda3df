"""Maintain the latest state of each reminder in a table partitioned by due day.

A page requested for any day can postpone a reminder, so building a due list from pages means parsing all of
them. The table is instead updated incrementally, tolerates out-of-order and repeated deliveries, and can be read
one day at a time. A companion ledger table uses page ids alone to detect which landed pages are not yet loaded.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, isnotnull, isnull, xxhash64

from pawledger.days import DayRange
from pawledger.jobs.storing import stage_upsert
from pawledger.operators.filters import filter_day_range
from pawledger.operators.frames import union_by_name
from pawledger.operators.front_desk import REMINDER_COLUMNS, reminders_due
from pawledger.operators.merge import upsert
from pawledger.operators.reminders import get_latest_reminders
from pawledger.schemas import FEED_PAGES, REMINDER_HISTORY, REMINDER_PAGES, REMINDERS
from pawledger.session import run_concurrently, persisted
from pawledger.sources.feeds import parse_reminder_records, sound
from pawledger.sources.pages import filter_by_entity
from pawledger.sources.tables import TableSource
from pawledger.sources.warehouse import Warehouse


def seed_reminders(warehouse: Warehouse) -> None:
    """Insert missing reminders from the exported history. Any version from the feed supersedes them."""
    existing_df = warehouse.read_partitions(REMINDERS)
    new_df = get_latest_reminders(warehouse.read_source(REMINDER_HISTORY)).join(
        existing_df, "reminder_id", "anti"
    )
    warehouse.publish(
        [warehouse.stage(REMINDERS, union_by_name([existing_df, new_df]))]
    )


def merge_reminder_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert the reminders in ``pages``, rewriting only the partitions they are written to or moved out of."""
    ledger_df = (
        warehouse.read(REMINDER_PAGES).unionByName(_build_ledger_rows(pages)).distinct()
    )
    with persisted(_versions(pages)) as versions:
        tasks = partial(stage_upsert, warehouse, REMINDERS, versions), partial(
            warehouse.stage, REMINDER_PAGES, ledger_df
        )
        warehouse.publish(run_concurrently(warehouse.spark, tasks))


def load_reminders_incrementally(warehouse: Warehouse) -> int:
    """Load the request days that have new reminder pages and return the number of days loaded."""
    pages = warehouse.read_source(FEED_PAGES)
    pending_days, _ = _diff_against_ledger(warehouse, pages)
    if pending_days:
        merge_reminder_pages(warehouse, _filter_by_request_days(pages, pending_days))
    return len(pending_days)


def read_stored_reminders_due(tables: TableSource, days: DayRange) -> DataFrame:
    """Read the stored reminders due on ``days``, from both history and feed, scanning only those days."""
    return tables.read(REMINDERS, days)


def read_feed_reminders_due(tables: TableSource, days: DayRange) -> DataFrame:
    """Return the reminders due on ``days`` according to the landed pages, parsing only pages not yet loaded.

    Falls back to parsing all visible pages if the table was built from pages that the reader must not see.
    """
    pages = tables.read(FEED_PAGES)
    if not (isinstance(tables, Warehouse) and tables.holds(REMINDER_PAGES)):
        return reminders_due(pages, days)
    pending_days, hidden_days = _diff_against_ledger(tables, pages)
    if hidden_days:
        return reminders_due(pages, days)
    if pending_days:
        versions = _versions(_filter_by_request_days(pages, pending_days))
        due_df = filter_day_range(
            upsert(tables.read_partitions(REMINDERS), versions, REMINDERS.key),
            "due_date",
            days,
        )
    else:
        due_df = read_stored_reminders_due(tables, days)
    return due_df.filter(isnotnull("page_id")).select(*REMINDER_COLUMNS)


def _versions(pages: DataFrame) -> DataFrame:
    records = sound(parse_reminder_records(pages)).withColumn(
        "page_id", col("version.page_id")
    )
    return records.select(*REMINDERS.columns, "version")


def _build_ledger_rows(pages: DataFrame) -> DataFrame:
    """Compute the reminder page count and page id checksum per request day, without reading page bodies."""
    grouped = filter_by_entity(pages, "reminder").groupBy("request_day")
    return grouped.agg(
        count("*").alias("pages"), bit_xor(xxhash64("page_id")).alias("checksum")
    )


def _diff_against_ledger(
    warehouse: Warehouse, pages: DataFrame
) -> tuple[set[date | None], set[date | None]]:
    """Return the request days with pages not yet loaded, and the loaded days that are absent from ``pages``."""
    tasks = _build_ledger_rows(pages).collect, warehouse.read(REMINDER_PAGES).collect
    landed_rows, loaded_rows = map(set, run_concurrently(warehouse.spark, tasks))

    def get_request_days(ledger_rows: Collection) -> set[date | None]:
        return {row.request_day for row in ledger_rows}

    return get_request_days(landed_rows - loaded_rows), get_request_days(
        loaded_rows
    ) - get_request_days(landed_rows)


def _filter_by_request_days(
    pages: DataFrame, days: Collection[date | None]
) -> DataFrame:
    in_days = col("request_day").isin([day for day in days if day])
    return pages.filter(in_days | isnull("request_day") if None in days else in_days)
