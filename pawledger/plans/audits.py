"""Read-only audits of the stored tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pawledger.days import DayRange
from pawledger.operators import deletions, feed_audit, table_audit
from pawledger.operators.frames import union_by_name
from pawledger.schemas import (
    FACT_TABLES,
    FEED_PAGES,
    INVOICE_ITEMS,
    INVOICE_LINES,
    INVOICES,
    LOAD_LOG,
    PAYMENTS,
    REPORTING_TABLES,
    STOCK,
    Table,
)
from pawledger.session import run_concurrently, cut_lineage, materialize_to_parquet
from pawledger.sources import feeds
from pawledger.sources.tables import TableSource
from pawledger.sources.warehouse import open_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompletenessResult:
    """Source-reported vs. stored ``counts``, missing columns per table, and whether a backfill is needed."""

    counts: DataFrame
    missing_columns: dict[str, list[str]]
    needs_backfill: bool

    @property
    def verdict(self) -> str:
        records_message = (
            "Records are missing; run a backfill."
            if self.needs_backfill
            else "No records are missing."
        )
        column_messages = (
            f"{table} lacks {', '.join(columns)}."
            for table, columns in self.missing_columns.items()
        )
        return " ".join([records_message, *column_messages])


def check_completeness(tables: TableSource) -> CompletenessResult:
    existing_tables = [
        table for table in (*FACT_TABLES, STOCK, LOAD_LOG) if tables.has(table)
    ]
    comparison = feed_audit.reconcile_counts(
        *map(tables.read, (FEED_PAGES, INVOICES, PAYMENTS, STOCK))
    )
    counts, *missing_columns = run_concurrently(
        tables.spark,
        [
            partial(cut_lineage, comparison),
            *(partial(tables.missing_columns, table) for table in existing_tables),
        ],
    )
    missing_by_table = {
        table.name: columns
        for table, columns in zip(existing_tables, missing_columns)
        if columns
    }
    return CompletenessResult(
        counts,
        missing_by_table,
        needs_backfill=not counts.filter(col("difference") > 0).isEmpty(),
    )


def reconcile_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source-reported record counts with stored row counts, per entity and day."""
    completeness = check_completeness(open_tables(spark, data_dir))
    log.info(completeness.verdict)
    return completeness.counts


def unloaded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request days that need loading because stored invoices, items or payments are missing or stale.

    Every column that a load would overwrite is compared. Null and empty client ids are treated as equal.
    """
    tables = open_tables(spark, data_dir)
    pages = tables.read(FEED_PAGES)

    def find_changed_days(
        entity: str, table: Table, records: DataFrame, *compare_cols: Column | str
    ) -> DataFrame:
        changed_days = feed_audit.find_unloaded_changes(
            records, tables.read(table), table.key, *compare_cols
        )
        return changed_days.select(lit(entity).alias("entity"), "*")

    invoice_cols = (
        "invoice_amount",
        "invoice_date",
        "cancelled",
        coalesce("client_id", lit("")).alias("client_id"),
    )
    item_cols = (
        "item_total",
        "patient_species",
        "plan_category_name",
        "plan_sub_category_name",
    )
    payment_cols = "payment_amount", "payment_date", "returned", "payment_type_name"
    return union_by_name(
        [
            find_changed_days(
                "invoice", INVOICES, feeds.invoice_records(pages), *invoice_cols
            ),
            find_changed_days(
                "item",
                INVOICE_ITEMS,
                feeds.invoice_items(feeds.explode_invoice_items(pages)),
                *item_cols,
            ),
            find_changed_days(
                "payment", PAYMENTS, feeds.payment_records(pages), *payment_cols
            ),
        ]
    )


def feed_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested days have complete latest invoice and payment extracts and which need refetching."""
    return deletions.compute_daily_coverage(
        _materialize_listings(open_tables(spark, data_dir))
    )


def records_deleted_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored invoices and payments that the source no longer lists, logging days skipped as incomplete."""
    tables = open_tables(spark, data_dir)
    listings = _materialize_listings(tables)
    coverage = materialize_to_parquet(deletions.compute_daily_coverage(listings))
    coverage_rows = sorted(coverage.select("entity", "day", "covered").collect())
    for entity in ("invoice", "payment"):
        if skipped_days := [
            str(row.day)
            for row in coverage_rows
            if row.entity == entity and not row.covered
        ]:
            log.warning(
                "Not judged, as the latest %s extracts are not whole: %s",
                entity,
                ", ".join(skipped_days),
            )
    covered_days = [row.day for row in coverage_rows if row.covered]
    days = DayRange(min(covered_days), max(covered_days)) if covered_days else None
    return deletions.find_deleted_records(
        listings, coverage, tables.read(INVOICES, days), tables.read(PAYMENTS, days)
    )


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and freshness statistics for each reporting table."""
    tables = open_tables(spark, data_dir)
    return table_audit.table_stats(
        {table.name: tables.read(table) for table in REPORTING_TABLES}
    )


def invoice_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with inconsistent headers, items and lines, which explain discrepancies between reports."""
    tables = open_tables(spark, data_dir)
    return table_audit.invoice_model_audit(
        *map(tables.read, (INVOICES, INVOICE_ITEMS, INVOICE_LINES))
    )


def _materialize_listings(tables: TableSource) -> DataFrame:
    """Materialize the page listings as a narrow table of mostly ids, so the pages are parsed only once."""
    return materialize_to_parquet(
        deletions.build_page_listings(tables.read(FEED_PAGES))
    )
