"""Reconstruct history the stored tables do not retain: invoice versions and changes between stock snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    equal_null,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from pawledger.functions.amounts import MONEY_TOTAL, QUANTITY_TOTAL, total
from pawledger.functions.times import to_day
from pawledger.operators.filters import active_invoices
from pawledger.operators.frames import union_by_name
from pawledger.sources.feeds import sound


def invoice_history(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Build each invoice's SCD Type 2 history from its stored state onwards, with the revenue change per version.

    An unchanged fetch adds no version, but reverting to an earlier state does.
    """
    client_id = coalesce("client_id", lit("")).alias("client_id")
    state = struct("invoice_date", "invoice_amount", "cancelled", client_id).alias(
        "state"
    )
    incoming = sound(records).select("invoice_id", state, col("version").alias("fetch"))
    version_window = Window.partitionBy("invoice_id").orderBy(asc_nulls_first("fetch"))
    revenue = when(~col("state.cancelled"), col("state.invoice_amount")).otherwise(0)
    return (
        union_by_name([stored.select("invoice_id", state), incoming])
        .withColumn("previous", lag("state").over(version_window))
        .filter(~equal_null("state", "previous"))
        .select(
            "invoice_id",
            row_number().over(version_window).alias("version"),
            "state.*",
            col("fetch.fetched_at").alias("valid_from"),
            lead("fetch.fetched_at").over(version_window).alias("valid_to"),
            (revenue - zeroifnull(lag(revenue).over(version_window)))
            .cast(MONEY_TOTAL)
            .alias("revenue_change"),
        )
    )


def pair_stock_levels(records: DataFrame, snapshot_days: Sequence[date]) -> DataFrame:
    """Return stock levels ``before`` and ``after`` each 1-based snapshot ``interval``, per clinic and product.

    Each record is exploded into the interval that its snapshot ends and the one that it starts, so a
    single aggregation both selects the latest record per key and pairs consecutive snapshots.
    """
    snapshot_index = array_position(
        _snapshot_days_array(snapshot_days), col("request_day")
    ).cast("int")
    interval = col("interval")

    def get_latest_level(target_index: Column) -> Column:
        record = struct(
            "version", "stock_name", "plan_item_id", "onhand_qty", "purchase_cost"
        )
        return F.max(when(snapshot_index == target_index, record))

    return (
        sound(records)
        .withColumn("interval", explode(array(snapshot_index - 1, snapshot_index)))
        .filter(interval.between(1, len(snapshot_days) - 1))
        .groupBy("clinic_id", "stock_id", "interval")
        .agg(
            get_latest_level(interval).alias("before"),
            get_latest_level(interval + 1).alias("after"),
        )
    )


def stock_movements(records: DataFrame, snapshot_days: Sequence[date]) -> DataFrame:
    """Compute the quantity change between consecutive snapshots, per clinic and product."""
    qty_change = coalesce("after.onhand_qty", lit(0)) - coalesce(
        "before.onhand_qty", lit(0)
    )
    cost = coalesce("after.purchase_cost", "before.purchase_cost")
    movement = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(qty_change > 0, "gained")
        .when(qty_change < 0, "used")
        .otherwise("unchanged")
    )
    return pair_stock_levels(records, snapshot_days).select(
        "clinic_id",
        "stock_id",
        *_interval_bounds(snapshot_days),
        coalesce("after.stock_name", "before.stock_name").alias("stock_name"),
        col("before.onhand_qty").alias("qty_before"),
        col("after.onhand_qty").alias("qty_after"),
        qty_change.cast(QUANTITY_TOTAL).alias("qty_change"),
        movement.alias("movement"),
        cost.alias("purchase_cost"),
        (qty_change * cost).cast("decimal(28,2)").alias("value_change"),
    )


def is_comparable() -> Column:
    """Check that a :func:`pair_stock_levels` row has both levels and a product id, so it can be compared with sales."""
    return isnotnull("before") & isnotnull("after.plan_item_id")


def stock_shrinkage(
    levels: DataFrame, items: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Compute the drop in :func:`pair_stock_levels` not billed in the feed ``items``, per clinic, product and interval.

    Snapshots are taken before the business day starts, so an interval includes its first day's sales but not its
    last day's. Deliveries are not known and can mask losses, so the shrinkage is a lower bound.
    """
    qty_used = (col("before.onhand_qty") - col("after.onhand_qty")).alias("used")
    stock_usage = levels.filter(is_comparable()).select(
        "clinic_id", "interval", qty_used, "after.*"
    )
    interval = size(
        F.filter(
            _snapshot_days_array(snapshot_days),
            lambda day: day <= to_day("invoice_date"),
        )
    )
    billed_items = active_invoices(items).select(
        "clinic_id", "plan_item_id", interval.alias("interval"), "quantity"
    )
    shrinkage = greatest(col("qty_used") - col("qty_billed"), lit(0)).cast(
        QUANTITY_TOTAL
    )
    return (
        union_by_name([stock_usage, billed_items])
        .groupBy("clinic_id", "plan_item_id", "interval")
        .agg(
            F.sum("used").cast(QUANTITY_TOTAL).alias("qty_used"),
            total("quantity").cast(QUANTITY_TOTAL).alias("qty_billed"),
            F.max("purchase_cost").alias("unit_cost"),
        )
        .filter(isnotnull("qty_used"))
        .select(
            "clinic_id",
            "plan_item_id",
            *_interval_bounds(snapshot_days),
            "qty_used",
            "qty_billed",
            shrinkage.alias("shrinkage"),
            "unit_cost",
            (shrinkage * greatest("unit_cost", lit(0)))
            .cast("decimal(28,2)")
            .alias("shrinkage_value"),
        )
    )


def _snapshot_days_array(snapshot_days: Sequence[date]) -> Column:
    return lit(sorted(snapshot_days)).cast("array<date>")


def _interval_bounds(snapshot_days: Sequence[date]) -> list[Column]:
    days = _snapshot_days_array(snapshot_days)
    interval = col("interval")
    return [
        get(days, interval - 1).alias("from_day"),
        get(days, interval).alias("to_day"),
    ]
