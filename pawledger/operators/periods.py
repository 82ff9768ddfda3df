"""Per-period metrics and period-over-period changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from pawledger.days import DayRange
from pawledger.functions.amounts import (
    MONEY_TOTAL,
    percent,
    percent_change,
    row_count,
    total,
)
from pawledger.functions.tags import SPECIES_GROUPS, STANDARD_CATEGORIES
from pawledger.functions.times import to_day
from pawledger.operators.filters import active_invoices, exclude_returned_payments
from pawledger.operators.frames import create_literal_df, union_by_name
from pawledger.operators.tagging import tag_items

# Length of each rolling span, in days.
SPAN_DAYS = {"week": 7, "month": 30}

_INVOICE_METRICS = ("revenue", "invoices", "new_client_invoices")

# The (metric, label) pairs compared for each span.
_COMPARED_METRICS = {
    "week": [
        *(
            (metric, "")
            for metric in (*_INVOICE_METRICS, "collected", "collection_rate")
        ),
        *(("category", label) for label in STANDARD_CATEGORIES),
    ],
    "month": [
        *((metric, "") for metric in _INVOICE_METRICS),
        *(("species", label) for label in SPECIES_GROUPS),
    ],
}


def rolling_periods(as_of: date) -> dict[str, DayRange]:
    """Return the ``this_week``, ``last_week``, ``this_month`` and ``last_month`` ranges, counted back from ``as_of``."""
    periods = {}
    for span, num_days in SPAN_DAYS.items():
        current = DayRange.ending(as_of, num_days)
        periods |= {f"this_{span}": current, f"last_{span}": current.previous()}
    return periods


def get_bounding_range(periods: Mapping[str, DayRange]) -> DayRange:
    return DayRange(
        min(day_range.first for day_range in periods.values()),
        max(day_range.last for day_range in periods.values()),
    )


def period_summary(
    invoices: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    periods: Mapping[str, DayRange],
) -> DataFrame:
    """Return one ``value`` per ``period``, ``metric`` and ``label``. Invoices must be tagged with ``is_new_client``.

    Periods may overlap. Each table is scanned once and aggregated by day; only the daily aggregates are
    exploded across the periods that contain them. Inputs may be raw rows or pre-aggregated daily totals.
    """
    invoice_metrics = (
        active_invoices(invoices)
        .groupBy(to_day("invoice_date").alias("day"))
        .agg(
            total("invoice_amount").alias("revenue"),
            row_count(invoices).alias("invoices"),
            row_count(invoices, col("is_new_client")).alias("new_client_invoices"),
        )
        .select(
            "day",
            _unpivot_metrics(
                *((metric, lit(""), metric) for metric in _INVOICE_METRICS)
            ),
        )
    )
    payment_metrics = (
        exclude_returned_payments(payments)
        .groupBy(to_day("payment_date").alias("day"))
        .agg(F.sum("payment_amount").alias("amount"))
        .select("day", _unpivot_metrics(("collected", lit(""), "amount")))
    )
    item_metrics = (
        tag_items(items)
        .groupBy(to_day("invoice_date").alias("day"), "std_category", "species_group")
        .agg(F.sum("item_total").alias("amount"))
        .select(
            "day",
            _unpivot_metrics(
                ("category", col("std_category"), "amount"),
                ("species", col("species_group"), "amount"),
            ),
        )
    )
    matching_periods = array_compact(
        array(
            *(
                when(day_range.covers("day"), name)
                for name, day_range in periods.items()
            )
        )
    )
    period_metrics = union_by_name(
        [invoice_metrics, payment_metrics, item_metrics]
    ).select(explode(matching_periods).alias("period"), "metric", "label", "value")

    required_metrics = [(metric, "") for metric in (*_INVOICE_METRICS, "collected")]
    required_metrics += [("species", label) for label in SPECIES_GROUPS]
    placeholder_rows = create_literal_df(
        invoices.sparkSession,
        "period string, metric string, label string",
        [
            (period, metric, label)
            for period in periods
            for metric, label in required_metrics
        ],
    )
    grouped = union_by_name([period_metrics, placeholder_rows]).groupBy(
        "period", "metric", "label"
    )
    return grouped.agg(total("value").cast(MONEY_TOTAL).alias("value"))


def period_changes(comparison: DataFrame) -> DataFrame:
    """Compare the current and previous :func:`rolling_periods` of a period summary.

    The trend is ``up`` only if the change is positive at one decimal place; no change counts as ``down``.
    """
    period, metric = col("period"), col("metric")
    pivoted = comparison.groupBy(
        substring_index(period, "_", -1).alias("span"), "metric", "label"
    ).agg(
        total("value", period.startswith("last_"))
        .cast(MONEY_TOTAL)
        .alias("previous_value"),
        total("value", period.startswith("this_"))
        .cast(MONEY_TOTAL)
        .alias("current_value"),
    )
    metric_spine = create_literal_df(
        comparison.sparkSession,
        "span string, metric string, label string",
        [
            (span, *metric_key)
            for span, metric_keys in _COMPARED_METRICS.items()
            for metric_key in metric_keys
        ],
    )

    def with_collection_rate(column: str) -> Column:
        collected, revenue = (
            F.max(when(metric == name, col(column))).over(Window.partitionBy("span"))
            for name in ("collected", "revenue")
        )
        return when(metric == "collection_rate", percent(collected, revenue)).otherwise(
            zeroifnull(column)
        )

    change_pct = percent_change(col("current_value"), col("previous_value"))
    return (
        metric_spine.join(pivoted, ["span", "metric", "label"], "left")
        .withColumns(
            {
                column: with_collection_rate(column)
                for column in ("previous_value", "current_value")
            }
        )
        .withColumns(
            {
                "change_pct": change_pct,
                "trend": when(change_pct > 0, "up").when(change_pct <= 0, "down"),
            }
        )
    )


def _unpivot_metrics(*metric_specs: tuple[str, Column, str]) -> Column:
    """Unpivot each row into one row per (metric, label, value column) tuple."""
    structs = (
        struct(
            lit(metric).alias("metric"),
            label.alias("label"),
            col(value_column).cast(MONEY_TOTAL).alias("value"),
        )
        for metric, label, value_column in metric_specs
    )
    return inline(array(*structs))
