"""Derived tag columns that are stored at load time and used as grouping keys in reports.

Each tagging function returns its input unchanged if the tag columns already exist. Reports therefore
reuse the stored tags in a warehouse and derive them for a raw export.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    equal_null,
    isnotnull,
    lit,
    pmod,
)

from pawledger.functions.tags import (
    in_day_shift,
    shift_label,
    species_group,
    standardize_category,
    stock_status,
)
from pawledger.functions.times import to_day
from pawledger.operators.filters import filter_non_blank


def tag_shift(invoices: DataFrame) -> DataFrame:
    if "shift" in invoices.columns:
        return invoices
    return invoices.withColumn("shift", shift_label(in_day_shift("invoice_date")))


def tag_species(items: DataFrame) -> DataFrame:
    return (
        items
        if "species_group" in items.columns
        else items.withColumn("species_group", species_group())
    )


def tag_category(df: DataFrame) -> DataFrame:
    """Add ``std_category`` to items or stock."""
    return (
        df
        if "std_category" in df.columns
        else df.withColumn("std_category", standardize_category())
    )


def tag_stock_status(stock: DataFrame) -> DataFrame:
    return (
        stock
        if "stock_status" in stock.columns
        else stock.withColumn("stock_status", stock_status())
    )


def tag_new_clients(invoices: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``is_new_client``, which is true if the invoice is dated on the client's first activity day.

    Including the day in the join key spreads a high-volume client across partitions, and Spark's skew
    join handling splits a high-volume day. The join is not salted, because Spark would decide to
    broadcast the owners based on their size before salt replication.
    """
    if "is_new_client" in invoices.columns:
        return invoices
    first_activity_days = _get_first_activity_days(owners).withColumn(
        "matched", lit(True)
    )
    return (
        invoices.withColumn("first_day", to_day("invoice_date"))
        .join(first_activity_days, ["client_id", "first_day"], "left")
        .select(*invoices.columns, isnotnull("matched").alias("is_new_client"))
    )


def tag_invoices(invoices: DataFrame, owners: DataFrame) -> DataFrame:
    return tag_new_clients(tag_shift(invoices), owners)


def tag_items(items: DataFrame) -> DataFrame:
    return tag_category(tag_species(items))


def tag_stock(stock: DataFrame) -> DataFrame:
    return tag_stock_status(tag_category(stock))


def compare_new_client_tags(
    invoices: DataFrame, owners: DataFrame, anchor: date, batch_days: int = 7
) -> DataFrame:
    """Flag new-client invoices per day and per batch, using batches of ``batch_days`` aligned to ``anchor``.

    A loader that looks up new clients once per batch flags all their invoices in that batch, including
    repeat visits, so its results depend on the batching. Comparing the two flags measures the difference.
    """

    def get_batch_start(column: str) -> Column:
        return date_sub(column, pmod(datediff(column, lit(anchor)), batch_days))

    dated_invoices = invoices.select(
        "invoice_id", "client_id", to_day("invoice_date").alias("day")
    )
    billing_days = dated_invoices.select(col("day").alias("first_day")).distinct()
    new_clients = _get_first_activity_days(owners).join(
        billing_days, "first_day", "left_semi"
    )
    new_clients = new_clients.withColumn("batch_start", get_batch_start("first_day"))
    return (
        dated_invoices.withColumn("batch_start", get_batch_start("day"))
        .join(new_clients, ["client_id", "batch_start"], "left")
        .select(
            "invoice_id",
            "batch_start",
            equal_null("first_day", "day").alias("new_on_day"),
            isnotnull("first_day").alias("new_in_batch"),
        )
    )


def _get_first_activity_days(owners: DataFrame) -> DataFrame:
    return filter_non_blank(owners, "client_id").select(
        "client_id", to_day("first_activity").alias("first_day")
    )
