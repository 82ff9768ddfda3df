"""Incrementally update the fact tables from a stream of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pawledger.jobs.facts import parse_fact_records, count_records_per_day, stage_facts
from pawledger.jobs.load_log import LogEntry, stage_log
from pawledger.session import persisted
from pawledger.sources.warehouse import StagedWrite, Warehouse
from pawledger.streaming.runner import start_stream


def start_warehouse_load(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of invoice and payment pages as a date-range load would, with one log entry per batch."""

    def stage_batch(batch_df: DataFrame, batch_id: int) -> list[StagedWrite]:
        with persisted(batch_df) as records_df:
            counts_by_day = count_records_per_day(records_df)
            staged_writes = stage_facts(warehouse, records_df) if counts_by_day else []
        days = [day for day in counts_by_day if day]
        log_entry = LogEntry(
            "stream",
            min(days, default=None),
            max(days, default=None),
            sum(counts_by_day.values()),
            batch_id,
        )
        return [*staged_writes, stage_log(warehouse, [log_entry])]

    return start_stream(
        warehouse, "warehouse_load", parse_fact_records(pages), stage_batch, every
    )
