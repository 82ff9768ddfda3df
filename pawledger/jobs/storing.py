"""Shared helpers for write jobs: storage format conversion, key validation and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from pawledger.functions.tags import is_no_show, is_line_cancelled
from pawledger.jobs.key_ranges import key_range_summary, find_affected_partitions
from pawledger.operators.filters import filter_day_range
from pawledger.operators.merge import upsert
from pawledger.operators.table_audit import count_key_violations
from pawledger.operators.tagging import tag_invoices, tag_items, tag_shift, tag_stock
from pawledger.schemas import (
    APPOINTMENTS,
    INVOICE_ITEMS,
    INVOICE_LINES,
    INVOICES,
    PET_OWNERS,
    STOCK,
    Table,
)
from pawledger.session import run_concurrently
from pawledger.sources.warehouse import Partitions, StagedWrite, Warehouse

# Tags derived from a row's other columns or its owner. Shift is excluded because a feed invoice may have had no time of day.
DERIVED_TAGS = ("is_new_client", "species_group", "std_category", "stock_status")


def to_storage_format(
    warehouse: Warehouse, table: Table, df: DataFrame, partitions: Partitions = None
) -> DataFrame:
    """Convert rows to the warehouse format by recomputing derived tags and converting string flags to booleans.

    If all rows are known to be in ``partitions``, only owners whose first activity falls on those days are read.
    """
    df = df.drop(*DERIVED_TAGS)
    if table is INVOICES:
        days = warehouse.partitioning.days_of(partitions) if partitions else None
        return tag_invoices(
            df,
            filter_day_range(warehouse.read_source(PET_OWNERS), "first_activity", days),
        )
    if table is INVOICE_ITEMS:
        return tag_items(df)
    if table is STOCK:
        return tag_stock(df)
    if table is INVOICE_LINES:
        # Lines loaded before any bootstrap store their flags as strings, and all partitions must share one schema.
        has_string_flags = (
            warehouse.holds(table)
            and ("cancelled", "string") in warehouse.read_partitions(table, ()).dtypes
        )
        return (
            df if has_string_flags else df.withColumn("cancelled", is_line_cancelled())
        )
    if table is APPOINTMENTS:
        return df.withColumn("is_no_show", is_no_show())
    return df


def validate_keys(table: Table, df: DataFrame) -> None:
    violations = count_key_violations(df, table).first()
    if violations.repeated_keys or violations.incomplete_rows:
        raise ValueError(
            f"{table.name} would have {violations.repeated_keys} repeated keys "
            f"and {violations.incomplete_rows} rows without a required value"
        )


def stage_upsert(
    warehouse: Warehouse,
    table: Table,
    versions: DataFrame,
    keep_first: Sequence[str] = (),
    overrule: bool = False,
) -> StagedWrite:
    """Stage an upsert of row versions into a date-partitioned table, rewriting and retagging only affected partitions."""

    def merge_partitions(existing_df: DataFrame, partitions: Partitions) -> DataFrame:
        existing_df = existing_df.drop(*DERIVED_TAGS)
        existing_df = tag_shift(existing_df) if table is INVOICES else existing_df
        merged_df = upsert(
            existing_df,
            versions,
            table.key,
            keep_first,
            warehouse.version + 1,
            overrule,
        )
        return to_storage_format(warehouse, table, merged_df, partitions)

    return stage_rewrite(warehouse, table, versions, table.key, merge_partitions)


def stage_rewrite(
    warehouse: Warehouse,
    table: Table,
    incoming_df: DataFrame,
    key: Sequence[str],
    rewrite: Callable[[DataFrame, Partitions], DataFrame],
) -> StagedWrite:
    """Apply ``rewrite`` to the partitions that receive incoming rows or currently contain their ``key``.

    The table's key range summary is concurrently updated to reflect earlier writes, for use by the next job.
    """

    def stage_partitions() -> StagedWrite:
        partitions = find_affected_partitions(warehouse, table, incoming_df, key)
        return warehouse.stage(
            table,
            rewrite(warehouse.read_partitions(table, partitions), partitions),
            replacing=partitions,
        )

    staged, staged_ranges = run_concurrently(
        warehouse.spark,
        [stage_partitions, partial(key_range_summary(table, key[0]).stage, warehouse)],
    )
    return replace(staged, companions=staged_ranges)
