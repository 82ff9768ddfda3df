"""Data quality checks and profiling for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from pawledger.functions.amounts import MONEY_TOTAL, total
from pawledger.functions.tags import below_reorder_point, is_line_cancelled
from pawledger.functions.text import blank_as_null, equals_any
from pawledger.operators.frames import union_by_name, get_top_rows
from pawledger.operators.inventory import stock_value
from pawledger.schemas import Table

# Invoice amounts are rounded to whole units, so the sum of their items may differ by up to this much.
ROUNDING_TOLERANCE = "0.50"

_PROFILE_COLUMNS = (
    "table_name",
    "row_count",
    "earliest",
    "latest",
    "distinct_invoices",
    "active_rows",
    "cancelled_rows",
    "distinct_statuses",
    "distinct_clients",
    "distinct_categories",
    "below_threshold",
    "amount",
)


def count_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row counting duplicate keys and rows with a null in a key or required column."""
    is_incomplete = reduce(or_, map(isnull, (*table.key, *table.required)))
    key_counts = df.groupBy(*table.key).agg(
        count("*").alias("rows"), count_if(is_incomplete).alias("incomplete")
    )
    return key_counts.agg(
        count_if(col("rows") > 1).alias("repeated_keys"),
        total("incomplete").alias("incomplete_rows"),
    )


def table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the six reporting tables, keyed by name. Returns one row each with row count, date range and key metrics."""

    def date_bounds(
        start_column: str, end_column: str | None = None
    ) -> dict[str, Column]:
        return {
            "earliest": F.min(start_column),
            "latest": F.max(end_column or start_column),
        }

    category_count = count_distinct("plan_category_name")
    aggregates_by_table = {
        "invoice_lines": {
            **date_bounds("invoice_date"),
            "distinct_invoices": count_distinct("invoice_id"),
            "active_rows": count_if(equals_any("cancelled", "FALSE")),
            "cancelled_rows": count_if(equals_any("cancelled", "TRUE")),
        },
        "pet_owners": date_bounds("first_activity", "last_activity"),
        "appointments": {
            **date_bounds("check_out_time"),
            "distinct_statuses": count_distinct("appointment_status"),
        },
        "payments": {**date_bounds("payment_date"), "amount": F.sum("payment_amount")},
        "stock": {
            "distinct_categories": category_count,
            "below_threshold": count_if(below_reorder_point()),
            "amount": F.sum(stock_value()).cast(MONEY_TOTAL),
        },
        "lab_reports": {
            **date_bounds("report_date"),
            "distinct_clients": count_distinct("client_id"),
            "distinct_categories": category_count,
        },
    }
    profiles = (
        tables[table_name].agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            *(
                aggregate.alias(column_name)
                for column_name, aggregate in aggregates.items()
            ),
        )
        for table_name, aggregates in aggregates_by_table.items()
    )
    return union_by_name(profiles).select(*_PROFILE_COLUMNS)


def sample_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by the first column, each serialized as JSON.

    The cutoff is computed from that column alone and then pushed down to the scan as a filter, so the
    other columns are read only from row groups that contain a sampled row.
    """
    key = df.columns[0]
    cutoff = df.select(key).orderBy(key).limit(limit).agg(F.max(key)).scalar()
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return (
        get_top_rows(df.filter(col(key) <= cutoff), limit, key)
        .withColumns(timestamp_casts)
        .select(
            "position",
            col(key).cast("string").alias("row_key"),
            to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias(
                "row_json"
            ),
        )
    )


def invoice_model_audit(
    invoices: DataFrame, items: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile the header, item and line tables, returning one row per invoice and failed check."""
    item_summary = items.groupBy("invoice_id").agg(
        F.sum("item_total").alias("item_sum"),
        F.min("invoice_date").alias("first_item_date"),
        F.max("invoice_date").alias("last_item_date"),
    )
    sales_id = blank_as_null("sales_id")
    line_summary = (
        lines.filter(isnotnull("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            F.max("invoice_amount").alias("line_amount"),
            bool_or(is_line_cancelled()).alias("any_cancelled"),
            bool_or(~is_line_cancelled()).alias("any_active"),
            (count(sales_id) - count_distinct(sales_id)).alias("repeats"),
        )
    )

    header_amount = col("invoice_amount")
    header_date = col("invoice_date")
    mismatch_conditions = {
        "missing_lines": isnull("repeats"),
        "amount_differs": col("line_amount") != header_amount,
        "flag_differs": when(col("cancelled"), col("any_active")).otherwise(
            col("any_cancelled")
        ),
        "items_differ": F.abs(col("item_sum") - header_amount)
        > expr(ROUNDING_TOLERANCE),
        "item_date_differs": (col("first_item_date") != header_date)
        | (col("last_item_date") != header_date),
        "repeated_line": col("repeats") > 0,
    }
    failed_checks = array_compact(
        array(
            *(when(condition, name) for name, condition in mismatch_conditions.items())
        )
    )
    findings = when(col("has_header"), failed_checks).otherwise(lit(["missing_header"]))
    return (
        invoices.withColumn("has_header", lit(True))
        .join(item_summary, "invoice_id", "full")
        .join(line_summary, "invoice_id", "full")
        .select(
            "invoice_id",
            explode(findings).alias("finding"),
            header_amount.alias("header_amount"),
        )
    )
