"""Log of completed loads. Entries are published together with the tables they describe."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pawledger.operators.frames import create_literal_df
from pawledger.schemas import LOAD_LOG
from pawledger.sources.warehouse import StagedWrite, Warehouse


@dataclass(frozen=True)
class LogEntry:
    """A load log row. ``records_fetched`` counts invoice and payment records, including duplicate and skipped ones."""

    load_type: str
    start_day: date | None
    end_day: date | None
    records_fetched: int
    batch_id: int | None = None


def stage_log(warehouse: Warehouse, entries: Iterable[LogEntry]) -> StagedWrite:
    """Stage a write that appends entries to the log with the current UTC timestamp."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [
        (
            entry.load_type,
            entry.start_day,
            entry.end_day,
            entry.batch_id,
            now,
            "success",
            entry.records_fetched,
        )
        for entry in entries
    ]
    partitions = (
        {warehouse.partitioning.of_day(now.date())}
        if warehouse.holds(LOAD_LOG)
        else None
    )
    log_df = warehouse.read_partitions(LOAD_LOG, partitions).unionByName(
        create_literal_df(warehouse.spark, LOAD_LOG.schema, rows)
    )
    return warehouse.stage(LOAD_LOG, log_df, replacing=partitions)
