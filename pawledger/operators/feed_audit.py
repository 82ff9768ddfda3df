"""Data quality checks on landed pages: completeness, validity and reconciliation with the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from pawledger.days import DayRange
from pawledger.functions.amounts import MONEY_TOTAL, total
from pawledger.functions.json_nodes import element_count
from pawledger.functions.times import to_day
from pawledger.operators.frames import union_by_name
from pawledger.operators.inventory import STOCK_KEY
from pawledger.operators.merge import collapse_versions
from pawledger.session import cut_lineage
from pawledger.sources.feeds import (
    invoice_records,
    payment_records,
    sound,
    stock_records,
)
from pawledger.sources.pages import (
    feed_sort_key,
    in_latest_snapshot,
    parse_envelopes,
    filter_paginated,
    filter_by_entity,
)


def extract_completeness(pages: DataFrame) -> DataFrame:
    """Compare each paginated extract's page and record counts with its declared totals. Duplicate pages count once."""
    return check_extract_completeness(with_record_count(filter_paginated(pages)))


def with_record_count(pages: DataFrame) -> DataFrame:
    """Parse the page envelopes and add a ``record_count`` column."""
    return parse_envelopes(pages).withColumn("record_count", element_count("records"))


def check_extract_completeness(pages_with_counts: DataFrame) -> DataFrame:
    """Compute :func:`extract_completeness` for pages already parsed by :func:`with_record_count`."""
    is_readable = col("readable")
    per_page = pages_with_counts.groupBy("entity", "extract_id", "page_no").agg(
        F.max("declared_records").alias("declared_records"),
        F.max("declared_pages").alias("declared_pages"),
        max_by("record_count", when(is_readable, feed_sort_key())).alias("records"),
    )
    pages_read = col("pages_read")
    is_incomplete = (pages_read < col("declared_pages")) | (
        col("records_read") < col("declared_records")
    )
    return (
        per_page.groupBy("entity", "extract_id")
        .agg(
            zeroifnull(F.max("declared_records")).alias("declared_records"),
            zeroifnull(F.max("declared_pages")).alias("declared_pages"),
            count("records").alias("pages_read"),
            total("records").alias("records_read"),
        )
        .withColumn(
            "status",
            when(pages_read == 0, "unreadable")
            .when(is_incomplete, "incomplete")
            .otherwise("complete"),
        )
    )


def find_rejected_records(pages: DataFrame) -> DataFrame:
    """Return every invoice, payment and stock record rejected during loading, with the reason and its ``raw`` text.

    An unparseable page is reported with position 0 and its full body.
    """
    reason = when(col("readable"), col("fault")).otherwise("unreadable_page")
    records = union_by_name(
        parser(pages, audit=True)
        for parser in (invoice_records, payment_records, stock_records)
    )
    location_columns = "version.page_id", col("version.record_pos").alias("position")
    return records.filter(reason.isNotNull()).select(
        *location_columns, "entity", reason.alias("reason"), "request_day", "raw"
    )


def snapshot_validation_metrics() -> list[Column]:
    """Return the aggregate expressions that determine whether a stock snapshot may overwrite the table.

    A record without a clinic has no key. Dropping it would silently lose stock, so it fails the whole
    snapshot. A snapshot with no valid records also fails.
    """
    fault = col("fault")
    missing_clinic_count = count_if(fault == "missing_clinic")
    distinct_keys = count_distinct(when(fault.isNull(), col("stock_id")), "clinic_id")
    return [
        count("*").alias("fetched"),
        count_if(fault.isin("missing_id", "missing_name")).alias("skipped"),
        missing_clinic_count.alias("without_clinic"),
        distinct_keys.alias("distinct_keys"),
        (count_if(fault.isNull()) - distinct_keys).alias("repeats"),
        ((missing_clinic_count == 0) & (distinct_keys > 0)).alias("accepted"),
    ]


def validate_stock_snapshots(pages: DataFrame) -> DataFrame:
    """Return the :func:`snapshot_validation_metrics` and page count of each daily stock snapshot."""
    snapshots = filter_by_entity(pages, "stock").filter(isnotnull("request_day"))
    page_counts = snapshots.groupBy("request_day").agg(count("*").alias("pages"))
    metrics = (
        stock_records(snapshots)
        .groupBy("request_day")
        .agg(*snapshot_validation_metrics())
    )
    return page_counts.join(metrics, "request_day", "left").fillna(0).fillna(False)


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Report, per product, the rows and quantity lost if a stock snapshot is keyed by product without the clinic."""
    per_clinic = (
        sound(records)
        .groupBy(*STOCK_KEY)
        .agg(
            count("*").alias("records"),
            F.max(struct("version", "onhand_qty")).alias("last"),
        )
    )
    return per_clinic.groupBy("stock_id").agg(
        F.sum("records").alias("fetched"),
        count("*").alias("stored"),
        (count("*") - 1).alias("recovered"),
        F.max("last")["onhand_qty"].alias("onhand_old_key"),
        F.sum("last.onhand_qty").alias("onhand_new_key"),
    )


def find_unloaded_changes(
    records: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    amount_column: str,
    *compare_columns: Column | str,
) -> DataFrame:
    """Count, per request day, the records whose latest version is ``missing`` from the table or ``outdated`` in it.

    Row counts can match while values differ, since a catch-up load never picks up corrections to earlier
    days. ``amount_change`` is the net change to ``amount_column`` that loading that day would make.
    """
    values = struct(amount_column, *compare_columns)
    latest = collapse_versions(
        sound(records).select(*key, "request_day", values.alias("fed"), "version"), key
    )
    return (
        latest.join(stored.select(*key, values.alias("held")), list(key), "left")
        .filter(~equal_null("fed", "held"))
        .groupBy("request_day")
        .agg(
            count_if(isnull("held")).alias("missing"),
            count("held").alias("outdated"),
            (total(f"fed.{amount_column}") - total(f"held.{amount_column}"))
            .cast(MONEY_TOTAL)
            .alias("amount_change"),
        )
    )


def get_source_counts(pages: DataFrame) -> DataFrame:
    """Sum the source's declared record counts per entity and request day, using each clinic's latest non-null count."""
    declared_count = col("declared_records")
    return (
        parse_envelopes(pages)
        .groupBy("entity", "request_day", "clinic_id")
        .agg(
            max_by(
                declared_count, when(declared_count.isNotNull(), feed_sort_key())
            ).alias("declared_records")
        )
        .groupBy("entity", "request_day")
        .agg(total(declared_count).alias("source_count"))
    )


def reconcile_counts(
    pages: DataFrame, invoices: DataFrame, payments: DataFrame, stock: DataFrame
) -> DataFrame:
    """Reconcile source and stored row counts per day for invoices and payments, and for the latest stock snapshot.

    Days outside a table's min/max date range are treated as not yet loaded, so their pages are not read.
    """
    entity = col("entity")
    difference = col("difference")
    dated_rows = union_by_name(
        df.select(
            lit(name).alias("entity"), to_day(date_column).alias("request_day")
        ).dropna()
        for name, df, date_column in [
            ("invoice", invoices, "invoice_date"),
            ("payment", payments, "payment_date"),
        ]
    )
    daily_counts = cut_lineage(dated_rows.groupBy("entity", "request_day").count())
    date_bounds = (
        daily_counts.groupBy("entity")
        .agg(F.min("request_day"), F.max("request_day"))
        .collect()
    )
    loaded_ranges = {name: DayRange(first, last) for name, first, last in date_bounds}

    is_empty = entity.isin(
        [name for name in ("invoice", "payment") if name not in loaded_ranges]
    )
    page_filter = in_latest_snapshot(pages) | (is_empty & isnotnull("request_day"))
    for name, day_range in loaded_ranges.items():
        page_filter |= (entity == name) & day_range.covers("request_day")

    stored_count = when(entity == "stock", stock.agg(count("*")).scalar()).otherwise(
        zeroifnull("count")
    )
    status = (
        when(is_empty, "EMPTY")
        .when(difference > 0, "INCOMPLETE")
        .when(difference < 0, "OVERFLOWN")
        .otherwise("MATCHING")
    )
    return (
        get_source_counts(pages.filter(page_filter))
        .join(daily_counts, ["entity", "request_day"], "left")
        .withColumn("stored_count", stored_count)
        .withColumn("difference", col("source_count") - col("stored_count"))
        .select(
            "entity",
            "request_day",
            "source_count",
            "stored_count",
            "difference",
            status.alias("status"),
        )
    )
