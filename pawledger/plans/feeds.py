"""Parse landed feed pages and validate their contents before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import feed_audit, feed_fields
from pawledger.schemas import FEED_PAGES, QUARANTINE
from pawledger.session import new_scratch_path
from pawledger.sources import feeds
from pawledger.sources.pages import filter_by_entity, extract_records_as_json
from pawledger.sources.warehouse import open_warehouse, read_table


def read_feed_records(
    spark: SparkSession,
    data_dir: str,
    entity: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract records from one or all paginated feeds as cleaned JSON strings, written partitioned by entity."""
    pages = read_table(spark, data_dir, FEED_PAGES)
    records = extract_records_as_json(
        filter_by_entity(pages, entity) if entity else pages
    )
    return _materialize_by_entity(
        records, output or new_scratch_path(spark, "feed_records")
    )


def flatten_invoice_items(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return one typed row per fetched version of each invoice item, with its position in the page."""
    exploded_invoices = feeds.explode_invoice_items(
        read_table(spark, data_dir, FEED_PAGES, days)
    )
    return feeds.invoice_items(exploded_invoices).select(
        "version.page_id",
        "version.record_pos",
        "patient_pos",
        "item_pos",
        "invoice_id",
        "invoice_date",
        "sales_id",
        "patient_id",
        "item_total",
        "patient_species",
        "plan_category_name",
        "plan_sub_category_name",
    )


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated extract is complete, truncated or unparseable."""
    return feed_audit.extract_completeness(read_table(spark, data_dir, FEED_PAGES))


def feed_field_drift(
    spark: SparkSession,
    data_dir: str,
    entity: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Detect schema drift in one or all paginated feeds, listing fields by JSON type and flagging added or removed ones."""
    pages = read_table(spark, data_dir, FEED_PAGES, days)
    return feed_fields.detect_schema_drift(
        feed_fields.profile_fields(filter_by_entity(pages, entity) if entity else pages)
    )


def rejected_feed_records(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the pages and records that cannot be loaded, with the rejection reason.

    Their raw text is written to the warehouse's ``quarantine`` table, overwriting rows for the same request days.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    rejected = feed_audit.find_rejected_records(
        read_table(spark, data_dir, FEED_PAGES, days)
    )
    affected_partitions = None
    if days and warehouse.holds(QUARANTINE):
        affected_partitions = {
            warehouse.partitioning.of_day(day.first) for day in days.chunks(1)
        }
        retained_rows = warehouse.read_partitions(
            QUARANTINE, affected_partitions
        ).filter(~days.covers("request_day"))
        rejected = rejected.unionByName(retained_rows)
    warehouse.publish(
        [warehouse.stage(QUARANTINE, rejected, replacing=affected_partitions)]
    )
    return warehouse.read(QUARANTINE, days).drop("request_day", "raw")


def validate_stock_snapshots(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Report whether each landed stock snapshot passes validation, with its skipped and duplicate records."""
    return feed_audit.validate_stock_snapshots(
        read_table(spark, data_dir, FEED_PAGES, days)
    )


def _materialize_by_entity(df: DataFrame, path: str) -> DataFrame:
    df.hint("rebalance", "entity").write.partitionBy("entity").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
