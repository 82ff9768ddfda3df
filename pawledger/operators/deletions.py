"""Detect records deleted from the source practice system. Loads never delete, so these remain in the warehouse.

A deletion can only be inferred where the latest extracts are complete. For each request day and clinic, the *current*
extract is the one containing the last page fetched, and a day is *covered* if all its current extracts are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    when,
)

from pawledger.functions.amounts import total
from pawledger.functions.feed_values import first_non_empty
from pawledger.functions.json_nodes import elements
from pawledger.functions.times import to_day
from pawledger.operators.feed_audit import with_record_count, check_extract_completeness
from pawledger.operators.frames import union_by_name
from pawledger.sources.pages import feed_sort_key, filter_by_entity

_EXTRACT_KEY = ["entity", "extract_id"]


def build_page_listings(pages: DataFrame) -> DataFrame:
    """Return the metadata, counts and record ``ids`` of each invoice and payment page, dropping the payload."""
    invoice_ids = elements(
        "records", "struct<InvoiceDetails struct<InvoiceId string>>"
    )["InvoiceDetails"]["InvoiceId"]
    payment_ids = elements("records", "struct<PaymentID string>")["PaymentID"]
    ids = when(col("entity") == "invoice", invoice_ids).otherwise(payment_ids)
    pages_with_ids = with_record_count(
        filter_by_entity(pages, "invoice", "payment")
    ).withColumn("ids", ids)
    return pages_with_ids.drop("body", "section", "records")


def compute_daily_coverage(listings: DataFrame) -> DataFrame:
    """Count current extracts, those not complete, and their records with no id, per entity and request ``day``."""
    missing_id_counts = (
        _explode_record_ids(listings)
        .groupBy(*_EXTRACT_KEY)
        .agg(count_if(isnull("record_id")).alias("unidentified"))
    )
    faulty_count = count_if(col("status") != "complete")
    return (
        _get_current_extracts(listings)
        .join(check_extract_completeness(listings), _EXTRACT_KEY)
        .join(missing_id_counts, _EXTRACT_KEY, "left")
        .groupBy("entity", "day")
        .agg(
            count("*").alias("extracts"),
            faulty_count.alias("faulty_extracts"),
            total("unidentified").alias("unidentified"),
            (faulty_count == 0).alias("covered"),
        )
    )


def find_deleted_records(
    listings: DataFrame, coverage: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return stored rows dated on a covered day whose id is absent from the current extracts of every day.

    ``unidentified`` counts that day's source records with no id. If it is nonzero, the row may be a false positive.
    """
    stored_records = union_by_name(
        df.select(
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("record_id"),
            to_day(f"{entity}_date").alias("day"),
            "client_id",
            col(f"{entity}_amount").alias("amount"),
            (~col(void_column)).alias("active"),
        )
        for entity, df, void_column in [
            ("invoice", invoices, "cancelled"),
            ("payment", payments, "returned"),
        ]
    )
    covered_records = stored_records.join(coverage.filter("covered"), ["entity", "day"])
    source_ids = _explode_record_ids(
        listings.join(_get_current_extracts(listings), _EXTRACT_KEY, "semi")
    )
    return covered_records.join(source_ids, ["entity", "record_id"], "anti").select(
        *stored_records.columns, "unidentified"
    )


def _get_current_extracts(listings: DataFrame) -> DataFrame:
    requests = listings.dropna(subset="request_day").groupBy(
        "entity", col("request_day").alias("day"), "clinic_id"
    )
    return (
        requests.agg(max_by("extract_id", feed_sort_key()).alias("extract_id"))
        .drop("clinic_id")
        .distinct()
    )


def _explode_record_ids(listings: DataFrame) -> DataFrame:
    raw_ids = listings.select(*_EXTRACT_KEY, explode("ids").alias("id"))
    return raw_ids.select(*_EXTRACT_KEY, first_non_empty("id").alias("record_id"))
