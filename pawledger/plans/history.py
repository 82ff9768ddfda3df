"""Change history rebuilt from the raw feed pages, which retain the versions that loads overwrite."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pawledger.days import DayRange
from pawledger.operators import feed_audit, history
from pawledger.schemas import FEED_PAGES, INVOICE_HISTORY, INVOICES
from pawledger.session import materialize_to_parquet
from pawledger.sources.feeds import (
    invoice_records,
    stock_records,
    explode_invoice_items,
    get_latest_valid_records,
)
from pawledger.sources.warehouse import open_warehouse, read_table

log = logging.getLogger(__name__)

_SALE_COLUMNS = (
    "invoice_id",
    "version",
    "fault",
    "patient_pos",
    "item_pos",
    "invoice_date",
    "cancelled",
    "clinic_id",
    "plan_item_id",
    "quantity",
)


def invoice_change_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every version of each invoice, starting from the exported row, with its revenue impact."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    exported, pages = map(warehouse.read_source, (INVOICES, FEED_PAGES))
    warehouse.publish(
        [
            warehouse.stage(
                INVOICE_HISTORY,
                history.invoice_history(exported, invoice_records(pages)),
            )
        ]
    )
    return warehouse.read(INVOICE_HISTORY)


def stock_movements(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return each clinic's stock changes between consecutive valid snapshots. Rejected snapshots are logged."""
    return history.stock_movements(
        *_get_valid_snapshots(read_table(spark, data_dir, FEED_PAGES, days))
    )


def stock_shrinkage(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return unbilled stock consumption between valid snapshots, and its cost. Exclusions are logged.

    ``days`` filters the snapshots. All invoice pages are read, since any of them may contain a correction.
    """
    records, snapshot_days = _get_valid_snapshots(
        read_table(spark, data_dir, FEED_PAGES, days)
    )
    levels = materialize_to_parquet(history.pair_stock_levels(records, snapshot_days))
    if excluded_count := levels.filter(~history.is_comparable()).count():
        log.warning(
            "%d stock rows could not be compared: they lack a product or are in just one snapshot",
            excluded_count,
        )
    items = explode_invoice_items(
        read_table(spark, data_dir, FEED_PAGES), in_detail=True
    ).select(*_SALE_COLUMNS)
    return history.stock_shrinkage(
        levels, get_latest_valid_records(materialize_to_parquet(items)), snapshot_days
    )


def _get_valid_snapshots(pages: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return the records and dates of the stock snapshots that pass the stock refresh validation."""
    is_valid_by_day = dict(
        feed_audit.validate_stock_snapshots(pages)
        .select("request_day", "accepted")
        .collect()
    )
    valid_days = [day for day in is_valid_by_day if is_valid_by_day[day]]
    for day in sorted(is_valid_by_day.keys() - valid_days):
        log.warning("Passed over the stock snapshot of %s, which is not sound", day)
    return stock_records(pages.filter(col("request_day").isin(valid_days))), valid_days
