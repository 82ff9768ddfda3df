"""Incrementally update the delivery status of outbound requests from the request and reply streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from pawledger.operators.frames import union_by_name
from pawledger.operators.push import delivery_status
from pawledger.schemas import PUSH_REPLIES, Table
from pawledger.session import run_concurrently
from pawledger.sources.warehouse import StagedWrite, Warehouse
from pawledger.streaming.runner import start_stream

PUSH_ATTEMPTS = Table("push_attempts", PUSH_REPLIES.schema, numbered_by="request_id")

PUSH_DELIVERY = Table(
    "push_delivery",
    "request_id bigint, kind string, attempts bigint, status string, delivered_at timestamp_ntz, upstream_id string",
    key=("request_id",),
    numbered_by="request_id",
)


def start_push_delivery(
    warehouse: Warehouse,
    requests: DataFrame,
    replies: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join requests with replies, regardless of arrival order.

    Replies are deduplicated and stored, so an early reply is matched once its request arrives and a duplicate
    counts once. Only requests referenced in a batch are recomputed, and only their small id partitions are rewritten.
    """
    events_df = union_by_name([requests.select("request_id", "kind"), replies])

    def stage_batch(batch_df: DataFrame, batch_id: int) -> list[StagedWrite]:
        affected_partitions = warehouse.partitions_holding(PUSH_DELIVERY, batch_df)
        attempts_df, statuses_df = (
            warehouse.read_partitions(table, affected_partitions)
            for table in (PUSH_ATTEMPTS, PUSH_DELIVERY)
        )
        request_ids_df = batch_df.select("request_id").distinct()

        def union_with_existing(
            existing_df: DataFrame, new_df: DataFrame, columns: list[str]
        ) -> DataFrame:
            return (
                union_by_name(
                    [existing_df.join(request_ids_df, "request_id", "semi"), new_df]
                )
                .select(*columns)
                .distinct()
            )

        def stage_updates(
            table: Table, existing_df: DataFrame, updates_df: DataFrame
        ) -> StagedWrite:
            return warehouse.stage(
                table,
                union_by_name(
                    [existing_df.join(request_ids_df, "request_id", "anti"), updates_df]
                ),
                replacing=affected_partitions,
            )

        affected_replies_df = union_with_existing(
            attempts_df, batch_df.filter(isnull("kind")), PUSH_ATTEMPTS.columns
        )
        affected_requests_df = union_with_existing(
            statuses_df, batch_df.filter(isnotnull("kind")), ["request_id", "kind"]
        )
        new_statuses_df = delivery_status(affected_requests_df, affected_replies_df)
        write_tasks = partial(
            stage_updates, PUSH_ATTEMPTS, attempts_df, affected_replies_df
        ), partial(stage_updates, PUSH_DELIVERY, statuses_df, new_statuses_df)
        return run_concurrently(warehouse.spark, write_tasks)

    return start_stream(warehouse, "push_delivery", events_df, stage_batch, every)
