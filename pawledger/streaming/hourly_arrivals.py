"""Incrementally update patient arrivals per clinic and hour from a stream of appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from pawledger.functions.times import hour_start
from pawledger.schemas import Table
from pawledger.sources.warehouse import StagedWrite, Warehouse
from pawledger.streaming.runner import start_stream

HOURLY_ARRIVALS = Table(
    "hourly_arrivals",
    """clinic_id string, hour_start timestamp_ntz, arrivals bigint, first_arrival timestamp_ntz,
    last_arrival timestamp_ntz""",
    dated_by="hour_start",
)


def start_hourly_arrivals(
    warehouse: Warehouse, appointments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of check-ins into the hourly aggregates. Late data is never dropped."""
    arrivals_df = appointments.filter(isnotnull("check_in_time")).select(
        "clinic_id",
        hour_start("check_in_time").alias("hour_start"),
        lit(1).cast("bigint").alias("arrivals"),
        col("check_in_time").alias("first_arrival"),
        col("check_in_time").alias("last_arrival"),
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> list[StagedWrite]:
        affected_partitions = warehouse.partitions_holding(HOURLY_ARRIVALS, batch_df)
        hourly_df = (
            warehouse.read_partitions(HOURLY_ARRIVALS, affected_partitions)
            .unionByName(batch_df)
            .groupBy("clinic_id", "hour_start")
            .agg(
                F.sum("arrivals").alias("arrivals"),
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
            )
        )
        return [
            warehouse.stage(HOURLY_ARRIVALS, hourly_df, replacing=affected_partitions)
        ]

    return start_stream(warehouse, "hourly_arrivals", arrivals_df, stage_batch, every)
