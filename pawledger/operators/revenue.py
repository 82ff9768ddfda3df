"""Revenue from invoice headers and their items.

Header reports exclude cancelled invoices. Items have no cancellation flag, so item reports include them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    inline,
    lit,
    nullifzero,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from pawledger.functions.amounts import (
    MONEY_TOTAL,
    sum_money,
    percent,
    safe_divide,
    row_count,
    total,
    round_to_whole_units,
)
from pawledger.functions.tags import (
    SHIFTS,
    SPECIES_GROUPS,
    STANDARD_CATEGORIES,
    in_day_shift,
    is_pharmacy_item,
)
from pawledger.functions.times import to_day, format_year_month, truncate_to_month
from pawledger.operators.filters import active_invoices, filter_non_blank
from pawledger.operators.frames import (
    fill_missing_labels,
    cross_join_totals,
    get_top_rows,
)
from pawledger.operators.payments import payment_totals
from pawledger.operators.tagging import tag_category, tag_shift, tag_species

# Minimum collection percentages for a date range to be rated good or neutral.
GOOD_COLLECTION_THRESHOLD = 85
NEUTRAL_COLLECTION_THRESHOLD = 60


def invoice_aggregates() -> list[Column]:
    return [count("*").alias("invoices"), total("invoice_amount").alias("revenue")]


def shift_revenue_aggregates() -> list[Column]:
    return [
        total("invoice_amount", col("shift") == shift).alias(f"{shift.lower()}_revenue")
        for shift in SHIFTS
    ]


def revenue_total(invoices: DataFrame) -> DataFrame:
    """Return one row with the count and revenue of active invoices."""
    return active_invoices(invoices).agg(*_invoice_or_summary_aggregates(invoices))


def client_mix(invoices: DataFrame) -> DataFrame:
    """Return :func:`revenue_total` plus the distinct client count and invoice counts for new and returning clients.

    Pre-aggregated input has no ``client_id`` and must supply the client count in a ``clients`` column instead.
    """
    is_new = col("is_new_client")
    client_count = (
        count_distinct("client_id")
        if "client_id" in invoices.columns
        else total("clients")
    )
    return active_invoices(invoices).agg(
        *_invoice_or_summary_aggregates(invoices),
        client_count.alias("clients"),
        row_count(invoices, is_new).alias("new_client_invoices"),
        row_count(invoices, ~is_new).alias("returning_invoices"),
    )


def revenue_kpis(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the revenue KPIs as a single row. Invoices must be tagged with ``is_new_client``.

    ``outstanding`` is total revenue minus total collections, without matching payments to invoices,
    so it can be negative for a date range in which older invoices were paid.
    """
    revenue = col("revenue")
    invoice_count = col("invoices")
    collected = col("collected")
    collection_pct = percent(collected, revenue)
    collection_band = (
        when(collection_pct >= GOOD_COLLECTION_THRESHOLD, "good")
        .when(collection_pct >= NEUTRAL_COLLECTION_THRESHOLD, "neutral")
        .otherwise("poor")
    )
    return cross_join_totals(
        client_mix(invoices), payment_totals(payments)
    ).withColumns(
        {
            "outstanding": (revenue - collected).cast(MONEY_TOTAL),
            "avg_invoice": zeroifnull(safe_divide(revenue, invoice_count, 2)).cast(
                MONEY_TOTAL
            ),
            "collection_pct": collection_pct,
            "outstanding_pct": percent(revenue - collected, revenue),
            "new_pct": percent(col("new_client_invoices"), invoice_count),
            "returning_pct": percent(col("returning_invoices"), invoice_count),
            "collection_band": collection_band,
        }
    )


def revenue_by_shift(invoices: DataFrame) -> DataFrame:
    shift_totals = (
        tag_shift(active_invoices(invoices))
        .groupBy("shift")
        .agg(*_invoice_or_summary_aggregates(invoices))
    )
    return fill_missing_labels(shift_totals, "shift", SHIFTS)


def daily_trend(invoices: DataFrame) -> DataFrame:
    """Return metrics for each day with an active invoice. Invoices must be tagged with ``is_new_client``."""
    return (
        tag_shift(active_invoices(invoices))
        .groupBy(to_day("invoice_date").alias("day"))
        .agg(
            *invoice_aggregates(),
            *shift_revenue_aggregates(),
            count_if("is_new_client").alias("new_client_invoices"),
        )
        .orderBy("day")
    )


def hourly_distribution(invoices: DataFrame) -> DataFrame:
    by_hour = active_invoices(invoices).groupBy(hour("invoice_date").alias("hour"))
    return by_hour.agg(*invoice_aggregates()).orderBy("hour")


def invoice_percentiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 invoice amounts per month and shift, with a relative rank error of ``1 / accuracy``.

    Only bounded-size sketches are shuffled, rather than the individual amounts.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("invoice_amount", list(quantiles.values()), accuracy)
    return (
        tag_shift(active_invoices(invoices))
        .groupBy(truncate_to_month("invoice_date").alias("month"), "shift")
        .agg(
            count("*").alias("invoices"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .withColumn("month", format_year_month("month"))
    )


def species_breakdown(items: DataFrame) -> DataFrame:
    """Aggregate visits, patients, items and revenue by species group. An invoice can count in several groups."""
    is_day_shift = in_day_shift("invoice_date")
    species_totals = (
        tag_species(items)
        .groupBy("species_group")
        .agg(
            count_distinct("invoice_id").alias("visits"),
            count_distinct("patient_id").alias("patients"),
            row_count(items, is_day_shift).alias("day_items"),
            row_count(items, ~is_day_shift).alias("night_items"),
            sum_money("item_total").alias("revenue"),
        )
    )
    return fill_missing_labels(species_totals, "species_group", SPECIES_GROUPS)


def category_revenue(items: DataFrame) -> DataFrame:
    category_totals = (
        tag_category(items)
        .groupBy("std_category")
        .agg(sum_money("item_total").alias("revenue"))
    )
    return fill_missing_labels(category_totals, "std_category", STANDARD_CATEGORIES)


def category_shares(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return item revenue per category as a percentage of *invoiced* revenue, so the shares may not sum to 100."""
    invoiced_revenue = coalesce(
        nullifzero(round_to_whole_units(col("revenue"))), lit(1)
    )
    denominator = revenue_total(invoices).select(invoiced_revenue).scalar()
    revenue = col("revenue")
    return category_revenue(items).withColumn(
        "share_pct",
        when(revenue > 0, percent(round_to_whole_units(revenue), denominator)),
    )


def top_subcategories(items: DataFrame, limit: int = 20) -> DataFrame:
    subcategory_totals = (
        filter_non_blank(items, "plan_sub_category_name")
        .groupBy(col("plan_sub_category_name").alias("sub_category"))
        .agg(sum_money("item_total").alias("revenue"))
    )
    return get_top_rows(subcategory_totals, limit, desc("revenue"), "sub_category")


def pharmacy_service_split(items: DataFrame) -> DataFrame:
    """Split revenue and invoice counts into Pharmacy (prescription items) and Service (all other items).

    A mixed invoice contributes revenue to both but is counted only as a Pharmacy invoice.
    """
    invoice_totals = (
        tag_category(items)
        .groupBy("invoice_id")
        .agg(
            F.sum("item_total").alias("amount"),
            F.sum(when(is_pharmacy_item(), col("item_total"))).alias("pharmacy_amount"),
        )
    )
    pharmacy_revenue = total("pharmacy_amount")
    pharmacy_invoice_count = count("pharmacy_amount")

    def build_row(revenue_type: str, revenue: Column, invoice_count: Column) -> Column:
        return struct(
            lit(revenue_type).alias("revenue_type"),
            revenue.cast(MONEY_TOTAL).alias("revenue"),
            invoice_count.alias("invoices"),
        )

    rows = array(
        build_row("Pharmacy", pharmacy_revenue, pharmacy_invoice_count),
        build_row(
            "Service",
            total("amount") - pharmacy_revenue,
            count("*") - pharmacy_invoice_count,
        ),
    )
    return invoice_totals.agg(rows.alias("rows")).select(inline("rows"))


def _invoice_or_summary_aggregates(invoices: DataFrame) -> list[Column]:
    """Return the equivalent of :func:`invoice_aggregates` for either raw or pre-aggregated invoices."""
    return [
        row_count(invoices).alias("invoices"),
        sum_money("invoice_amount").alias("revenue"),
    ]
