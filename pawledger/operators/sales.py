"""Sales metrics from the invoice-line table.

``invoice_amount`` is denormalized onto every line. Invoice-level metrics must therefore deduplicate with
:func:`collapse_invoices`, while product, category and provider metrics sum the line-level ``total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, isnotnull

from pawledger.functions.amounts import MONEY_TOTAL, percent, total
from pawledger.functions.times import format_year_month, truncate_to_month
from pawledger.operators.filters import (
    active_lines,
    filter_equipment_lines,
    filter_medicine_lines,
    filter_non_blank,
    filter_sold_lines,
)
from pawledger.operators.frames import get_top_rows
from pawledger.operators.tagging import tag_shift


def collapse_invoices(lines: DataFrame, *dimensions: str) -> DataFrame:
    """Return one row per invoice and ``dimensions``, taking the maximum amount if the lines conflict."""
    return lines.groupBy("invoice_id", *dimensions).agg(
        F.max("invoice_amount").alias("invoice_amount")
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    return (
        collapse_invoices(active_lines(lines), "invoice_date")
        .groupBy(truncate_to_month("invoice_date").alias("month"))
        .agg(F.sum("invoice_amount").alias("revenue"))
        .withColumn("month", format_year_month("month"))
        .orderBy("month")
    )


def revenue_by_invoice_type(lines: DataFrame) -> DataFrame:
    invoices = collapse_invoices(active_lines(lines), "invoice_type")
    return invoices.groupBy("invoice_type").agg(
        F.sum("invoice_amount").alias("revenue")
    )


def line_shift_split(lines: DataFrame) -> DataFrame:
    invoices = collapse_invoices(
        active_lines(lines).filter(isnotnull("invoice_date")), "invoice_date"
    )
    by_shift = tag_shift(invoices).groupBy("shift")
    return by_shift.agg(
        count("*").alias("invoices"), F.sum("invoice_amount").alias("revenue")
    )


def revenue_by_plan_category(lines: DataFrame) -> DataFrame:
    return (
        filter_sold_lines(lines)
        .groupBy("plan_category_name")
        .agg(count("*").alias("items_sold"), F.sum("total").alias("revenue"))
        .orderBy(desc("revenue"), "plan_category_name")
    )


def visits_by_species(lines: DataFrame) -> DataFrame:
    return (
        active_lines(lines)
        .groupBy("patient_species")
        .agg(count_distinct("invoice_id").alias("visits"))
        .orderBy(desc("visits"), "patient_species")
    )


def provider_performance(lines: DataFrame) -> DataFrame:
    return (
        filter_non_blank(filter_sold_lines(lines), "provider_name")
        .groupBy("provider_name")
        .agg(
            count_distinct("invoice_id").alias("cases"), F.sum("total").alias("revenue")
        )
        .orderBy(desc("revenue"), "provider_name")
    )


def equipment_usage(lines: DataFrame) -> DataFrame:
    by_equipment = filter_equipment_lines(active_lines(lines)).groupBy("equipment")
    return by_equipment.agg(count("*").alias("line_count"), *_sales_aggregates())


def medicine_sales(lines: DataFrame) -> DataFrame:
    return (
        filter_medicine_lines(active_lines(lines))
        .groupBy("plan_item_name")
        .agg(*_sales_aggregates())
    )


def top_products(lines: DataFrame, limit: int = 20) -> DataFrame:
    product_totals = (
        filter_sold_lines(lines).groupBy("plan_item_name").agg(*_sales_aggregates())
    )
    return get_top_rows(product_totals, limit, desc("revenue"), "plan_item_name")


def product_margins(lines: DataFrame) -> DataFrame:
    """Return pre-tax revenue, discounts, purchase cost and margin per product. Null amounts are treated as 0."""
    net_revenue = total("total") - total("item_tax_amount")
    cost = total(col("quantity") * col("purchase_cost")).cast(MONEY_TOTAL)
    return (
        filter_sold_lines(lines)
        .groupBy("plan_item_name")
        .agg(
            net_revenue.cast(MONEY_TOTAL).alias("net_revenue"),
            total("item_discount").alias("discounts"),
            cost.alias("cost"),
            (net_revenue - cost).cast(MONEY_TOTAL).alias("margin"),
            percent(net_revenue - cost, net_revenue).alias("margin_pct"),
        )
    )


def _sales_aggregates() -> list[Column]:
    return [F.sum("quantity").alias("units"), F.sum("total").alias("revenue")]
