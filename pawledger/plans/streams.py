"""Replay an export folder through each streaming query into a new warehouse.

The results show each stream's tables after processing the full history. To consume a live landing folder, start
the streams in :mod:`pawledger.streaming` against a persistent warehouse, as ``pawledger stream`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.functions.tags import is_pharmacy_item
from pawledger.operators.tagging import tag_category
from pawledger.plans.loads import summarize_facts_by_day
from pawledger.schemas import (
    APPOINTMENTS,
    FEED_PAGES,
    INVOICE_ITEMS,
    INVOICES,
    PAYMENTS,
    PUSH_REPLIES,
    PUSH_REQUESTS,
)
from pawledger.sources.tables import ExportFolder
from pawledger.sources.warehouse import open_warehouse
from pawledger.streaming.daily_revenue import DAILY_REVENUE, start_daily_revenue
from pawledger.streaming.hourly_arrivals import HOURLY_ARRIVALS, start_hourly_arrivals
from pawledger.streaming.push_delivery import PUSH_DELIVERY, start_push_delivery
from pawledger.streaming.runner import replay_as_stream
from pawledger.streaming.warehouse_load import start_warehouse_load


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, batches: int = 3, grain: str = "day"
) -> DataFrame:
    """Stream feed pages into the fact tables and return row count, flagged count and amount per table and day.

    Flagged rows are cancelled invoices, prescription items and returned payments.
    """
    warehouse = open_warehouse(spark, data_dir, grain=grain)
    start_warehouse_load(
        warehouse, replay_as_stream(ExportFolder(spark, data_dir), FEED_PAGES, batches)
    ).awaitTermination()
    flagged_dfs = {
        INVOICES: warehouse.read(INVOICES).withColumnRenamed("cancelled", "flagged"),
        INVOICE_ITEMS: tag_category(warehouse.read(INVOICE_ITEMS)).withColumn(
            "flagged", is_pharmacy_item()
        ),
        PAYMENTS: warehouse.read(PAYMENTS).withColumnRenamed("returned", "flagged"),
    }
    return summarize_facts_by_day(flagged_dfs, "flagged")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, batches: int = 3, grain: str = "day"
) -> DataFrame:
    """Return daily revenue from streamed invoice pages, after all corrections and cancellations."""
    warehouse = open_warehouse(spark, data_dir, grain=grain)
    start_daily_revenue(
        warehouse, replay_as_stream(ExportFolder(spark, data_dir), FEED_PAGES, batches)
    ).awaitTermination()
    return warehouse.read(DAILY_REVENUE)


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, batches: int = 3, grain: str = "day"
) -> DataFrame:
    """Count check-ins per clinic and hour from streamed appointments, for staff planning."""
    warehouse = open_warehouse(spark, data_dir, grain=grain)
    start_hourly_arrivals(
        warehouse,
        replay_as_stream(ExportFolder(spark, data_dir), APPOINTMENTS, batches),
    ).awaitTermination()
    return warehouse.read(HOURLY_ARRIVALS)


def stream_push_delivery(
    spark: SparkSession, data_dir: str, batches: int = 3, grain: str = "day"
) -> DataFrame:
    """Return the delivery status of streamed push requests: delivered, failed or unanswered."""
    warehouse = open_warehouse(spark, data_dir, grain=grain)
    export = ExportFolder(spark, data_dir)
    requests, replies = (
        replay_as_stream(export, table, batches)
        for table in (PUSH_REQUESTS, PUSH_REPLIES)
    )
    start_push_delivery(warehouse, requests, replies).awaitTermination()
    return warehouse.read(PUSH_DELIVERY)
