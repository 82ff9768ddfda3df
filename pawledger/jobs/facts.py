"""Load landed invoice and payment pages into the three fact tables.

Loads are idempotent and order-independent: the tables depend only on the *set* of pages loaded. Ranges may
overlap or repeat, and batch and streaming loads give the same result. The only exception is :func:`ensure_loaded`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pawledger.days import DayRange
from pawledger.functions.times import to_day
from pawledger.jobs.load_log import LogEntry, stage_log
from pawledger.jobs.stock import StockRefreshResult, refresh_stock_after
from pawledger.jobs.storing import stage_upsert
from pawledger.operators.frames import union_by_name
from pawledger.schemas import (
    FACT_TABLES,
    FEED_PAGES,
    INVOICE_ITEMS,
    INVOICES,
    LOAD_LOG,
    PAYMENTS,
    Table,
)
from pawledger.session import run_concurrently, persisted, materialize_to_parquet
from pawledger.sources import feeds
from pawledger.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

# Columns that are not updated by later versions of a row.
INSERT_ONLY_COLUMNS = {
    INVOICES: (),
    INVOICE_ITEMS: ("invoice_date",),
    PAYMENTS: ("invoice_id", "client_id", "clinic_id", "receipt_no"),
}

INITIAL_LOAD_DAYS = 30
CHUNK_DAYS = 7
CHUNKS_PER_BATCH = 8
HISTORY = "history"


@dataclass(frozen=True)
class RangeLoadResult:
    """Result of loading a date range. ``error`` is set if the load failed, in which case no table was changed."""

    days: DayRange
    records_fetched: int
    error: str | None = None


def merge_feed(warehouse: Warehouse, table: Table) -> None:
    """Merge all landed pages into one fact table, leaving the others unchanged."""
    pages = warehouse.read_source(FEED_PAGES)
    if table is INVOICE_ITEMS:
        versions = feeds.invoice_items(feeds.explode_invoice_items(pages))
    else:
        versions = feeds.sound(
            {INVOICES: feeds.invoice_records, PAYMENTS: feeds.payment_records}[table](
                pages
            )
        )
    # Skip caching on the first write, which reads the versions once. Later writes also read them to find affected partitions.
    with persisted(versions) if warehouse.holds(table) else nullcontext():
        warehouse.publish([_stage_merge(warehouse, table, versions)])


def parse_fact_records(pages: DataFrame) -> DataFrame:
    """Parse exploded invoices and payments into one DataFrame, so a single parse serves all three tables."""
    invoices = feeds.explode_invoice_items(pages).withColumn("is_payment", lit(False))
    return union_by_name(
        [invoices, feeds.payment_records(pages).withColumn("is_payment", lit(True))]
    )


def count_records_per_day(records: DataFrame) -> dict[date | None, int]:
    """Count the records from :func:`parse_fact_records` per request day, including invalid ones."""
    return dict(
        feeds.deduplicate_to_record_level(records)
        .groupBy("request_day")
        .count()
        .collect()
    )


def stage_facts(
    warehouse: Warehouse, records: DataFrame, overrule: bool = False
) -> list[StagedWrite]:
    """Stage a merge of cached or materialized :func:`parse_fact_records` output into the three fact tables."""
    invoices = records.filter(~col("is_payment"))
    versions = {
        INVOICES: feeds.sound(feeds.deduplicate_to_record_level(invoices)),
        INVOICE_ITEMS: feeds.invoice_items(invoices),
        PAYMENTS: feeds.sound(records.filter("is_payment")),
    }
    return run_concurrently(
        warehouse.spark,
        (
            partial(_stage_merge, warehouse, *item, overrule)
            for item in versions.items()
        ),
    )


def load_ranges(
    warehouse: Warehouse,
    ranges: Sequence[DayRange],
    load_type: str = "range",
    overrule: bool = False,
) -> list[RangeLoadResult]:
    """Load the pages requested for consecutive ranges in a single merge, with one log entry per range.

    The pages are parsed once and materialized to shared storage, and records are counted during that write.
    Each merge then reads only the columns it needs, and losing an executor does not trigger a re-parse.
    """
    pages = warehouse.read_source(
        FEED_PAGES, DayRange(ranges[0].first, ranges[-1].last)
    )
    observation = Observation()
    count_exprs = (
        count_if(feeds.is_first_record_row() & days.covers("request_day")).alias(
            str(days)
        )
        for days in ranges
    )
    records = materialize_to_parquet(
        parse_fact_records(pages).observe(observation, *count_exprs)
    )
    record_counts = observation.get
    staged_writes = (
        stage_facts(warehouse, records, overrule)
        if any(record_counts.values()) or load_type != HISTORY
        else []
    )
    results = [RangeLoadResult(days, record_counts[str(days)]) for days in ranges]
    entries = [
        LogEntry(load_type, result.days.first, result.days.last, result.records_fetched)
        for result in results
    ]
    warehouse.publish([*staged_writes, stage_log(warehouse, entries)])
    return results


def load_range(warehouse: Warehouse, days: DayRange) -> RangeLoadResult:
    """Load the pages that were *requested* for ``days``, regardless of the dates on their records."""
    return load_ranges(warehouse, [days])[0]


def ensure_loaded(warehouse: Warehouse, days: DayRange) -> bool:
    """Load a range if it has no invoices, and return whether it was loaded. Partial gaps are not detected.

    Because the range was requested explicitly, its records overwrite the stored ones regardless of fetch time.
    """
    if not warehouse.read(INVOICES, days).isEmpty():
        return False
    load_ranges(warehouse, [days], overrule=True)
    return True


def get_resume_day(warehouse: Warehouse, today: date) -> date:
    """Return the start of the next incremental load: the latest invoice day, which may be only partially loaded."""
    latest_partition_df = warehouse.read_partitions(
        INVOICES, warehouse.newest_partition(INVOICES)
    )
    return latest_partition_df.agg(F.max(to_day("invoice_date"))).first()[
        0
    ] or today - timedelta(days=INITIAL_LOAD_DAYS)


def run_incremental_load(
    warehouse: Warehouse, today: date, lookback_days: int = 0
) -> tuple[RangeLoadResult, StockRefreshResult]:
    """Load from :func:`get_resume_day` through today, however large the gap, then refresh the stock table.

    Corrections to earlier days are picked up only within ``lookback_days``.
    """
    start = get_resume_day(warehouse, today) - timedelta(days=lookback_days)
    return refresh_stock_after(
        warehouse, partial(load_range, warehouse, DayRange(start, today))
    )


def backfill(
    warehouse: Warehouse, days: DayRange
) -> tuple[list[RangeLoadResult], StockRefreshResult]:
    """Build the fact tables from the feed alone, logging weekly chunks, then refresh the stock table.

    Chunks are published in batches of :data:`CHUNKS_PER_BATCH`, and a restart skips those already
    logged as complete. A failed chunk is reported and skipped.
    """
    if missing_tables := [table for table in FACT_TABLES if not warehouse.holds(table)]:
        warehouse.publish([warehouse.stage_empty(table) for table in missing_tables])
    return refresh_stock_after(warehouse, partial(_load_history, warehouse, days))


def _stage_merge(
    warehouse: Warehouse, table: Table, versions: DataFrame, overrule: bool = False
) -> StagedWrite:
    return stage_upsert(
        warehouse, table, versions, INSERT_ONLY_COLUMNS[table], overrule
    )


def _load_history(warehouse: Warehouse, days: DayRange) -> list[RangeLoadResult]:
    log_df = (
        warehouse.read(LOAD_LOG).filter(col("load_type") == HISTORY)
        if warehouse.holds(LOAD_LOG)
        else None
    )
    completed = {
        DayRange(row.start_day, row.end_day): row.records_fetched
        for row in (log_df.collect() if log_df else [])
    }
    results = []
    for batch in days.chunks(CHUNK_DAYS * CHUNKS_PER_BATCH):
        for is_completed, chunks in groupby(
            batch.chunks(CHUNK_DAYS), completed.__contains__
        ):
            if is_completed:
                results += [
                    RangeLoadResult(chunk, completed[chunk]) for chunk in chunks
                ]
            else:
                results += _load_chunks_with_fallback(warehouse, list(chunks))
    return results


def _load_chunks_with_fallback(
    warehouse: Warehouse, chunks: Sequence[DayRange]
) -> list[RangeLoadResult]:
    """Load consecutive chunks in a single merge. On failure, retry each chunk individually."""
    try:
        return load_ranges(warehouse, chunks, HISTORY)
    except (PySparkException, Py4JJavaError) as error:
        if len(chunks) == 1:
            log.error("Skipped %s: %s", chunks[0], error)
            return [RangeLoadResult(chunks[0], 0, str(error))]
    return [
        result
        for chunk in chunks
        for result in _load_chunks_with_fallback(warehouse, [chunk])
    ]
