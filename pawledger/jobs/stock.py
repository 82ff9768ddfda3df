"""Replace the stock table with the latest snapshot from the feed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, struct

from pawledger.jobs.storing import to_storage_format
from pawledger.operators.feed_audit import (
    find_key_collisions,
    snapshot_validation_metrics,
)
from pawledger.operators.inventory import STOCK_KEY
from pawledger.operators.merge import collapse_versions
from pawledger.schemas import FEED_PAGES, STOCK
from pawledger.session import run_concurrently, cut_lineage, persisted
from pawledger.sources.feeds import sound, stock_records
from pawledger.sources.pages import in_latest_snapshot
from pawledger.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

T = TypeVar("T")

_FIRST_RECORD_COLUMNS = ("plan_category_name", "plan_sub_category_name")

# A refresh does not read these columns from the feed, so they are carried forward from the previous snapshot.
_CARRY_FORWARD_COLUMNS = (
    "stock_consumed_id",
    "plan_item_id",
    "reorder_qty",
    "orderable",
    "bin_name",
)


@dataclass(frozen=True)
class StockRefreshResult:
    """The number of records fetched, and either the number of rows stored or the reason the snapshot was rejected."""

    fetched: int
    stored: int | None = None
    refusal: str | None = None


def refresh_stock(
    warehouse: Warehouse, allow_empty: bool = False
) -> StockRefreshResult:
    """Overwrite the stock table, unless the latest snapshot is empty or has a record without a clinic."""
    return _finalize_refresh(warehouse, *_prepare_refresh(warehouse, allow_empty))


def refresh_stock_after(
    warehouse: Warehouse, job: Callable[[], T]
) -> tuple[T, StockRefreshResult]:
    """Run a job, then refresh the stock table. The snapshot depends on no other table, so it is staged concurrently."""
    job_result, prepared = run_concurrently(
        warehouse.spark, [job, partial(_prepare_refresh, warehouse)]
    )
    return job_result, _finalize_refresh(warehouse, *prepared)


def rekey_stock(warehouse: Warehouse) -> tuple[StockRefreshResult, DataFrame]:
    """Rebuild a stock table that was keyed by product alone, and report that key's collisions per product.

    Records without a clinic are dropped instead of blocking the rebuild, since keeping the old table would be worse.
    """
    with persisted(_read_latest_snapshot(warehouse)) as records:
        metrics = records.agg(*snapshot_validation_metrics()).first()
        tasks = [
            partial(_stage_snapshot, warehouse, records, metrics),
            partial(cut_lineage, find_key_collisions(records)),
        ]
        prepared, collisions_df = run_concurrently(warehouse.spark, tasks)
    return _finalize_refresh(warehouse, *prepared), collisions_df


def build_stock_snapshot(records: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Build the stock table from a snapshot's records, taking the carry-forward columns from ``previous_df``."""
    valid_df = sound(records).drop("fault", "request_day", *_CARRY_FORWARD_COLUMNS)
    stock_levels_df = collapse_versions(valid_df, STOCK_KEY, _FIRST_RECORD_COLUMNS)
    carry_forward_df = (
        previous_df.groupBy(*STOCK_KEY)
        .agg(F.min(struct(*_CARRY_FORWARD_COLUMNS)).alias("old"))
        .select(*STOCK_KEY, "old.*")
    )
    return (
        stock_levels_df.join(carry_forward_df, list(STOCK_KEY), "left")
        .withColumn(
            "stock_consumed_id",
            coalesce("stock_consumed_id", concat_ws("@", *STOCK_KEY)),
        )
        .select(*STOCK.columns)
    )


def _read_latest_snapshot(warehouse: Warehouse) -> DataFrame:
    """Read the latest snapshot, repartitioning its co-located pages so one task does not parse and sort every record."""
    pages = warehouse.read_source(FEED_PAGES)
    return stock_records(pages.filter(in_latest_snapshot(pages)).repartition("page_id"))


def _prepare_refresh(
    warehouse: Warehouse, allow_empty: bool = False
) -> tuple[StockRefreshResult, StagedWrite | None]:
    with persisted(_read_latest_snapshot(warehouse)) as records:
        metrics = records.agg(*snapshot_validation_metrics()).first()
        if metrics.without_clinic:
            return (
                StockRefreshResult(
                    metrics.fetched,
                    refusal=f"{metrics.without_clinic} records name no clinic",
                ),
                None,
            )
        return _stage_snapshot(warehouse, records, metrics, allow_empty)


def _stage_snapshot(
    warehouse: Warehouse, records: DataFrame, figures: Row, allow_empty: bool = False
) -> tuple[StockRefreshResult, StagedWrite | None]:
    """Stage the snapshot and verify that its row count matches the number of distinct keys."""
    if not figures.distinct_keys and not allow_empty:
        return (
            StockRefreshResult(
                figures.fetched, refusal="the snapshot has no usable record"
            ),
            None,
        )
    staged = warehouse.stage(
        STOCK,
        to_storage_format(
            warehouse, STOCK, build_stock_snapshot(records, warehouse.read(STOCK))
        ),
    )
    row_count = warehouse.read_staged(staged).count()
    if row_count != figures.distinct_keys:
        return (
            StockRefreshResult(
                figures.fetched,
                refusal=f"wrote {row_count} rows for {figures.distinct_keys} keys",
            ),
            None,
        )
    return StockRefreshResult(figures.fetched, row_count), staged


def _finalize_refresh(
    warehouse: Warehouse, result: StockRefreshResult, staged: StagedWrite | None
) -> StockRefreshResult:
    if staged:
        warehouse.publish([staged])
        log.info(
            "Stock replaced: %d records fetched, %d rows stored",
            result.fetched,
            result.stored,
        )
    else:
        log.warning(
            "Stock kept as it was: %s (%d records fetched)",
            result.refusal,
            result.fetched,
        )
    return result
