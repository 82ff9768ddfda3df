"""Incrementally update daily revenue from a stream of landed invoice pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pawledger.functions.times import to_day
from pawledger.jobs.storing import stage_upsert
from pawledger.operators.filters import active_invoices
from pawledger.operators.revenue import invoice_aggregates, shift_revenue_aggregates
from pawledger.schemas import Table
from pawledger.session import persisted
from pawledger.sources.feeds import invoice_records, sound
from pawledger.sources.warehouse import StagedWrite, Warehouse
from pawledger.streaming.runner import start_stream

STREAMED_INVOICES = Table(
    "streamed_invoices",
    "invoice_id string, invoice_date timestamp_ntz, invoice_amount decimal(14,2), cancelled boolean, shift string",
    key=("invoice_id",),
    dated_by="invoice_date",
)

# With one row per day, this table is too small to partition.
DAILY_REVENUE = Table(
    "daily_revenue",
    "day date, invoices bigint, revenue decimal(24,2), day_revenue decimal(24,2), night_revenue decimal(24,2)",
    key=("day",),
)


def start_daily_revenue(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each invoice and recompute revenue for the affected partitions.

    Recomputing handles corrected, cancelled and re-dated invoices without tracking deltas.
    """
    invoice_versions_df = sound(invoice_records(pages)).select(
        *STREAMED_INVOICES.columns, "version"
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> list[StagedWrite]:
        with persisted(batch_df):
            if not batch_df.count():
                return []
            staged_invoices = stage_upsert(warehouse, STREAMED_INVOICES, batch_df)
        recomputed_df = (
            active_invoices(warehouse.read_staged(staged_invoices))
            .groupBy(to_day("invoice_date").alias("day"))
            .agg(*invoice_aggregates(), *shift_revenue_aggregates())
        )
        existing_df = warehouse.read(DAILY_REVENUE).withColumn(
            "invoice_date", col("day")
        )
        is_recomputed = warehouse.partitioning.of_row(STREAMED_INVOICES).isin(
            list(staged_invoices.replaces or ())
        )
        unchanged_df = existing_df.filter(~is_recomputed).drop("invoice_date")
        return [
            staged_invoices,
            warehouse.stage(DAILY_REVENUE, unchanged_df.unionByName(recomputed_df)),
        ]

    return start_stream(
        warehouse, "daily_revenue", invoice_versions_df, stage_batch, every
    )
