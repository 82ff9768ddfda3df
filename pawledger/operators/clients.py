"""Client profiles, visit frequency and spend.

The shared counter account holds a large share of all billing, which skews the data by client. Facts
are therefore always aggregated before any join or window keyed on the client.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
    year,
    zeroifnull,
)

from pawledger.functions.amounts import MONEY_TOTAL, percent, total
from pawledger.functions.tags import is_no_show
from pawledger.functions.text import blank_as_null, equals_any
from pawledger.functions.times import to_day, format_year_month, truncate_to_month
from pawledger.operators.filters import (
    active_invoices,
    active_lines,
    exclude_returned_payments,
    filter_non_blank,
)
from pawledger.operators.frames import fill_missing_labels, get_top_rows
from pawledger.operators.sales import collapse_invoices
from pawledger.operators.tagging import tag_category, tag_shift

SHIFT_SEGMENTS = ("day_only", "night_only", "both")


def top_clients(invoices: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top client accounts by spend. Invoices must be tagged with ``is_new_client``."""
    account_totals = (
        active_invoices(invoices)
        .groupBy("client_id")
        .agg(
            count("*").alias("invoices"),
            F.sum("invoice_amount").alias("spend"),
            count_if("is_new_client").alias("new_client_invoices"),
        )
    )
    return get_top_rows(account_totals, limit, desc("spend"), "client_id")


def top_clients_by_contact(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top clients by spend, grouped by name and mobile number rather than by account."""
    contact_columns = ("client_first_name", "client_last_name", "mobile_phone")
    contact_totals = (
        collapse_invoices(active_lines(lines), *contact_columns)
        .groupBy(*contact_columns)
        .agg(
            count("invoice_id").alias("invoices"),
            F.sum("invoice_amount").alias("spend"),
        )
    )
    return get_top_rows(contact_totals, limit, desc("spend"), *contact_columns)


def client_shift_pattern(invoices: DataFrame) -> DataFrame:
    is_day_shift = col("shift") == "Day"
    segment = (
        when(col("night_visits") == 0, "day_only")
        .when(col("day_visits") == 0, "night_only")
        .otherwise("both")
    )
    return (
        tag_shift(active_invoices(invoices))
        .groupBy("client_id")
        .agg(
            count("*").alias("total_visits"),
            count_if(is_day_shift).alias("day_visits"),
            count_if(~is_day_shift).alias("night_visits"),
            total("invoice_amount", is_day_shift).alias("day_spend"),
            total("invoice_amount", ~is_day_shift).alias("night_spend"),
        )
        .withColumn("segment", segment)
    )


def client_shift_segments(pattern: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`client_shift_pattern` into totals for each of its three segments."""
    segment_totals = pattern.groupBy("segment").agg(
        count("*").alias("clients"),
        F.sum("total_visits").alias("visits"),
        *(
            F.sum(column).cast(MONEY_TOTAL).alias(column)
            for column in ("day_spend", "night_spend")
        ),
    )
    return fill_missing_labels(segment_totals, "segment", SHIFT_SEGMENTS)


def monthly_new_clients(owners: DataFrame) -> DataFrame:
    monthly_counts = owners.groupBy(
        truncate_to_month("first_activity").alias("month")
    ).agg(count("*").alias("new_clients"))
    return monthly_counts.withColumn("month", format_year_month("month")).orderBy(
        "month"
    )


def repeat_clients(owners: DataFrame, lines: DataFrame) -> DataFrame:
    visit_counts = (
        active_lines(lines)
        .groupBy("client_id")
        .agg(count_distinct("invoice_id").alias("total_visits"))
    )
    return (
        owners.select("client_id", "first_name", "last_name")
        .join(visit_counts.filter(col("total_visits") > 1), "client_id")
        .orderBy(desc("total_visits"), "client_id")
    )


def client_last_visit(owners: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each client's latest active invoice date. Unlike ``last_activity``, this ignores cancelled invoices."""
    last_visits = (
        active_lines(lines)
        .groupBy("client_id")
        .agg(F.max("invoice_date").alias("last_visit"))
    )
    return owners.select("client_id", "first_name", "last_name", "mobile_phone").join(
        last_visits, "client_id"
    )


def new_vs_returning_clients(lines: DataFrame) -> DataFrame:
    """Count clients per day and per month, split by whether their first-ever invoice falls in that period.

    Both grains are computed in one pass: a client is new on their first visit day, and only their
    first visit day in each month counts toward that month.
    """
    visit_days = (
        filter_non_blank(active_lines(lines), "client_id")
        .filter(isnotnull("invoice_date"))
        .select("client_id", to_day("invoice_date").alias("day"))
        .distinct()
        .withColumn(
            "previous", lag("day").over(Window.partitionBy("client_id").orderBy("day"))
        )
    )
    month = when(
        ~truncate_to_month("day").eqNullSafe(truncate_to_month("previous")),
        truncate_to_month("day"),
    )
    return (
        visit_days.withColumn("month", month)
        .unpivot("previous", ["day", "month"], "grain", "period_start")
        .filter(isnotnull("period_start"))
        .groupBy("grain", "period_start")
        .agg(
            count_if(isnull("previous")).alias("new_clients"),
            count("previous").alias("returning_clients"),
        )
    )


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, where a client's cohort is their first billed month."""
    client_months = (
        filter_non_blank(active_invoices(invoices), "client_id")
        .groupBy("client_id", truncate_to_month("invoice_date").alias("month"))
        .agg(F.sum("invoice_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
    )
    months_since = (
        (year("month") - year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    return (
        client_months.groupBy("cohort", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_clients"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            first("active_clients").over(
                Window.partitionBy("cohort").orderBy("months_since")
            ),
        )
        .select(
            format_year_month("cohort").alias("cohort"),
            "months_since",
            "cohort_size",
            "active_clients",
            percent(col("active_clients"), col("cohort_size")).alias("retention_pct"),
            "revenue",
        )
    )


def estimate_active_clients(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct clients and patients per clinic and month, per clinic, per month and overall.

    HyperLogLog sketches are built once per clinic and month, then unioned for the coarser
    grains. With ``2 ** precision`` buckets the standard error is ``1.04 / 2 ** (precision / 2)``.
    """
    id_columns = {"clients": "client_id", "patients": "patient_id"}
    sketches = (
        filter_non_blank(active_lines(lines), "clinic_id")
        .filter(isnotnull("invoice_date"))
        .groupBy("clinic_id", truncate_to_month("invoice_date").alias("month"))
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(blank_as_null(column), precision).alias(name)
                for name, column in id_columns.items()
            ),
        )
        .withColumn("month", format_year_month("month"))
    )
    level = get(
        lit(["clinic_month", "clinic", "month", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("clinic_id", "month")
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
        .select("level", "clinic_id", "month", "line_count", *id_columns)
    )


def client_profile(
    owners: DataFrame,
    invoices: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    patients: DataFrame,
    appointments: DataFrame,
    lab_reports: DataFrame,
) -> DataFrame:
    """Return one row per owner with metrics from every other table.

    Each table is first aggregated to one row per client. This prevents join fan-out and leaves
    all sides of the joins co-partitioned.
    """
    active_invoices_df = active_invoices(invoices)
    metric_dfs = [
        _aggregate_by_client(
            active_invoices_df,
            invoices=count("*"),
            spend=F.sum("invoice_amount"),
            last_visit=F.max("invoice_date"),
        ),
        _aggregate_by_client(
            exclude_returned_payments(payments), paid=F.sum("payment_amount")
        ),
        _aggregate_by_client(
            filter_non_blank(patients, "patient_id"), pets=count_distinct("patient_id")
        ),
        _aggregate_by_client(
            appointments, appointments=count("*"), no_shows=count_if(is_no_show())
        ),
        _aggregate_by_client(
            lab_reports.filter(equals_any("status", "Pending")), pending_labs=count("*")
        ),
        _top_categories(active_invoices_df, items),
    ]
    profile = reduce(
        lambda left, right: left.join(right, "client_id", "left"),
        metric_dfs,
        owners.select("client_id"),
    )
    metric_columns = [
        "invoices",
        "spend",
        "paid",
        "pets",
        "appointments",
        "no_shows",
        "pending_labs",
    ]
    return profile.withColumns({name: zeroifnull(name) for name in metric_columns})


def _aggregate_by_client(df: DataFrame, **metrics: Column) -> DataFrame:
    return df.groupBy("client_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def _top_categories(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Return each client's top standard category by spend, breaking ties by category name."""
    category_spend = (
        tag_category(items)
        .join(invoices.select("invoice_id", "client_id"), "invoice_id")
        .groupBy("client_id", "std_category")
        .agg(F.sum("item_total").alias("amount"))
    )
    return _aggregate_by_client(
        category_spend,
        top_category=min_by("std_category", struct(-col("amount"), "std_category")),
    )
