"""Stock level and valuation reports. The stock table has one row per product and clinic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from pawledger.functions.amounts import MONEY_TOTAL, QUANTITY_TOTAL, percent, total
from pawledger.functions.tags import STOCK_STATUSES, below_reorder_point
from pawledger.operators.filters import filter_non_blank, filter_sold_lines
from pawledger.operators.frames import fill_missing_labels, get_top_rows
from pawledger.operators.tagging import tag_category, tag_stock_status

STOCK_KEY = ("stock_id", "clinic_id")
LEVEL_COLUMNS = (
    *STOCK_KEY,
    "stock_name",
    "plan_category_name",
    "onhand_qty",
    "threshold_qty",
)


def stock_value() -> Column:
    """Return quantity times cost, unrounded. The value is negative for oversold stock."""
    return col("onhand_qty") * col("purchase_cost")


def stock_summary(stock: DataFrame) -> DataFrame:
    """Return the SKU count and share per status, with the overall SKU count and valuation on every row."""
    status_totals = (
        tag_stock_status(stock)
        .groupBy("stock_status")
        .agg(count("*").alias("skus"), _on_hand_value())
    )
    global_window = Window.partitionBy()
    total_skus = F.sum("skus").over(global_window)
    return fill_missing_labels(status_totals, "stock_status", STOCK_STATUSES).select(
        "stock_status",
        "skus",
        percent(col("skus"), total_skus).alias("share_pct"),
        total_skus.alias("total_skus"),
        F.sum("value").over(global_window).cast(MONEY_TOTAL).alias("total_valuation"),
    )


def stock_alerts(stock: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top ``negative``, ``out`` and ``low`` rows, most oversold or lowest relative to threshold first.

    All three statuses are ranked in a single scan, and each task emits only its local top rows per status.
    """
    status = col("stock_status")
    oversold_qty = when(status == "negative", col("onhand_qty"))
    threshold_ratio = when(status == "low", try_divide("onhand_qty", "threshold_qty"))
    position = row_number().over(
        Window.partitionBy(status).orderBy(oversold_qty, threshold_ratio, *STOCK_KEY)
    )
    alerts = tag_stock_status(stock).filter(status.isin("negative", "out", "low"))
    ranked = alerts.select(status, position.alias("position"), *LEVEL_COLUMNS).filter(
        col("position") <= limit
    )
    return ranked.orderBy(status, "position").limit(3 * limit)


def top_food_stock(stock: DataFrame, limit: int = 20) -> DataFrame:
    food_stock = tag_category(stock).filter(col("std_category") == "Food")
    food_values = food_stock.select(*LEVEL_COLUMNS, stock_value().alias("value"))
    return _with_rounded_value(
        get_top_rows(food_values, limit, desc("value"), *STOCK_KEY)
    )


def top_stock_subcategories(stock: DataFrame, limit: int = 12) -> DataFrame:
    subcategory_totals = (
        stock.filter(isnotnull("plan_sub_category_name"))
        .groupBy(col("plan_sub_category_name").alias("sub_category"))
        .agg(
            count("*").alias("skus"),
            F.sum("onhand_qty").alias("onhand"),
            _on_hand_value(),
        )
    )
    return _with_rounded_value(
        get_top_rows(subcategory_totals, limit, desc("value"), "sub_category")
    )


def reorder_list(stock: DataFrame) -> DataFrame:
    shortfall = (col("threshold_qty") - col("onhand_qty")).cast(QUANTITY_TOTAL)
    return (
        stock.filter(below_reorder_point())
        .select(*LEVEL_COLUMNS, "reorder_qty", shortfall.alias("shortfall"))
        .orderBy(desc("shortfall"), *STOCK_KEY)
    )


def stock_rebalancing(stock: DataFrame) -> DataFrame:
    """Compute the quantities to transfer and to buy for each product below its reorder point at any clinic."""
    surplus = col("onhand_qty") - greatest("threshold_qty", lit(0))
    shortfall = total(-surplus, below_reorder_point())
    spare = total(surplus, surplus > 0)
    quantities = {
        "shortfall": shortfall,
        "spare": spare,
        "to_transfer": least(shortfall, spare),
        "to_buy": shortfall - least(shortfall, spare),
    }
    products = stock.groupBy("stock_id").agg(
        count_if(below_reorder_point()).alias("clinics_short"),
        *(
            quantity.cast(QUANTITY_TOTAL).alias(name)
            for name, quantity in quantities.items()
        ),
    )
    return products.filter(col("clinics_short") > 0)


def inventory_value_by_category(stock: DataFrame) -> DataFrame:
    """Sum book value per raw category over rows with a positive cost. Oversold stock reduces the total."""
    return (
        stock.filter(col("purchase_cost") > 0)
        .groupBy("plan_category_name")
        .agg(
            count("*").alias("skus"),
            F.sum(stock_value()).cast(MONEY_TOTAL).alias("inventory_value"),
        )
        .orderBy(desc("inventory_value"), "plan_category_name")
    )


def days_of_cover(
    stock: DataFrame, recent_lines: DataFrame, sales_days: int
) -> DataFrame:
    """Estimate days of cover per stock row from the sales rate in ``recent_lines``, which span ``sales_days`` days."""
    sales = (
        filter_non_blank(filter_sold_lines(recent_lines), "plan_item_id")
        .groupBy("clinic_id", "plan_item_id")
        .agg(F.sum("quantity").alias("units"))
    )
    onhand_unit_days = (greatest("onhand_qty", lit(0)) * sales_days).cast("double")
    return stock.join(sales, ["clinic_id", "plan_item_id"], "left").select(
        *STOCK_KEY,
        "onhand_qty",
        zeroifnull("units").alias("units_sold"),
        when(col("units") > 0, onhand_unit_days / col("units")).alias("days_of_cover"),
        below_reorder_point().alias("below_threshold"),
    )


def _on_hand_value() -> Column:
    """Sum the value of stock on hand, counting only rows with a positive quantity and a positive cost."""
    return total(
        stock_value(), (col("onhand_qty") > 0) & (col("purchase_cost") > 0)
    ).alias("value")


def _with_rounded_value(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("stock_value", col("value").cast(MONEY_TOTAL)).drop(
        "value"
    )
