"""Pre-aggregate the fact tables into totals for dashboards.

Sums and row counts are *additive*: daily totals can be rolled up to any date range. The totals keep their
source table's column names and store the source row count in ``summed_rows``, so most reports accept
either facts or totals. Distinct counts are not additive, since clients return and an invoice's items
can span several days. They are computed exactly, over the whole range at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    create_map,
    explode,
    explode_outer,
    lit,
    when,
)

from pawledger.functions.amounts import SOURCE_ROW_COUNT, sum_money, row_count, total
from pawledger.functions.tags import SHIFTS, SPECIES_GROUPS, is_pharmacy_item
from pawledger.functions.times import to_day
from pawledger.operators.filters import active_invoices
from pawledger.operators.frames import fill_missing_labels, union_by_name
from pawledger.operators.tagging import tag_items, tag_shift

REVENUE_TYPES = ("Pharmacy", "Service")


def invoice_totals(invoices: DataFrame, daily: bool = False) -> DataFrame:
    """Aggregate amount and count by ``cancelled``, ``shift`` and ``is_new_client``, which must already be tagged."""
    date_col = "invoice_date" if daily else None
    return _aggregate_totals(
        tag_shift(invoices),
        "invoice_amount",
        date_col,
        "cancelled",
        "shift",
        "is_new_client",
    )


def item_totals(items: DataFrame, daily: bool = False) -> DataFrame:
    """Aggregate item amount and count by shift, species group, category and sub-category."""
    group_cols = "shift", "species_group", "std_category", "plan_sub_category_name"
    return _aggregate_totals(
        tag_shift(tag_items(items)),
        "item_total",
        "invoice_date" if daily else None,
        *group_cols,
    )


def method_totals(payments: DataFrame, daily: bool = False) -> DataFrame:
    """Aggregate payment amount and count by payment method and returned status."""
    return _aggregate_totals(
        payments,
        "payment_amount",
        "payment_date" if daily else None,
        "payment_type_name",
        "returned",
    )


def distinct_counts(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Count distinct ``visits`` and ``patients`` per ``label``, and distinct ``clients`` under a null label.

    A label is a species group or revenue type. All three id types share one aggregation. Partial aggregation
    reduces each task's rows to one per id, so the counter account and its empty patient id cause no skew.
    """
    flags = {group: col("species_group") == group for group in SPECIES_GROUPS} | {
        "pharmacy": is_pharmacy_item()
    }
    id_map = create_map(lit("visits"), "invoice_id", lit("patients"), "patient_id")
    billed_ids = tag_items(items).select(
        explode(id_map).alias("kind", "id"),
        *(flags[name].alias(name) for name in flags),
    )
    client_ids = active_invoices(invoices).select(
        lit("clients").alias("kind"), col("client_id").alias("id")
    )
    species = (when(col(group), group) for group in SPECIES_GROUPS)
    labels = when(
        col("kind") != "clients",
        array_compact(array(*species, _revenue_type(col("pharmacy")))),
    )
    return (
        union_by_name([billed_ids, client_ids])
        .dropna(subset="id")
        .groupBy("kind", "id")
        .agg(*(bool_or(name).alias(name) for name in flags))
        .select("kind", explode_outer(labels).alias("label"))
        .groupBy("label")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("visits", "patients", "clients")
            )
        )
    )


def species_from_totals(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the species breakdown from the results of :func:`item_totals` and :func:`distinct_counts`."""
    combined = union_by_name(
        [items, counts.withColumnRenamed("label", "species_group")]
    ).coalesce(1)
    species_totals = combined.groupBy("species_group").agg(
        total("visits").alias("visits"),
        total("patients").alias("patients"),
        *(
            row_count(items, col("shift") == shift).alias(f"{shift.lower()}_items")
            for shift in SHIFTS
        ),
        sum_money("item_total").alias("revenue"),
    )
    return fill_missing_labels(species_totals, "species_group", SPECIES_GROUPS)


def pharmacy_split_from_totals(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the pharmacy/service split from the results of :func:`item_totals` and :func:`distinct_counts`."""
    labeled_items = items.withColumn("revenue_type", _revenue_type(is_pharmacy_item()))
    combined = union_by_name(
        [labeled_items, counts.withColumnRenamed("label", "revenue_type")]
    ).coalesce(1)
    agg_exprs = sum_money("item_total").alias("revenue"), total("visits").alias(
        "invoices"
    )
    return fill_missing_labels(
        combined.groupBy("revenue_type").agg(*agg_exprs), "revenue_type", REVENUE_TYPES
    )


def _revenue_type(is_pharmacy: Column) -> Column:
    return when(is_pharmacy, REVENUE_TYPES[0]).otherwise(REVENUE_TYPES[1])


def _aggregate_totals(
    df: DataFrame, amount_col: str, date_col: str | None, *group_cols: str
) -> DataFrame:
    date_keys = [to_day(date_col).alias(date_col)] if date_col else []
    return df.groupBy(*date_keys, *group_cols).agg(
        sum_money(amount_col).alias(amount_col), row_count(df).alias(SOURCE_ROW_COUNT)
    )
