"""Incrementally maintained daily summary tables that are always up to date on read.

The warehouse tracks which partitions were rewritten since a summary was stored. A read recomputes only those
partitions and uses the stored rows for the rest, and a refresh persists the result. Loads, streams and bulk
changes therefore do not need to know which summaries exist, and a missed refresh only affects performance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pawledger.days import DayRange
from pawledger.operators.filters import filter_day_range
from pawledger.schemas import Table
from pawledger.sources.warehouse import StagedWrite, Warehouse


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a summary ``table``, computed by applying ``summarise`` to the date-partitioned source ``of``.

    The summary keeps the day under the source's date column name. It has only a few rows per day
    regardless of the source's size, so it is stored unpartitioned.
    """

    table: Table
    of: Table
    summarise: Callable[[DataFrame], DataFrame]

    def read(self, warehouse: Warehouse, days: DayRange | None = None) -> DataFrame:
        """Return the up-to-date summary, optionally filtered to ``days``."""
        stale_partitions = warehouse.changed_since(self.table, self.of)
        if stale_partitions is None:
            return self.summarise(warehouse.read(self.of, days))
        summary_df = warehouse.read(self.table).filter(
            ~warehouse.partitioning.of_row(self.of).isin(list(stale_partitions))
        )
        if to_recompute := [
            name
            for name in stale_partitions
            if not days or warehouse.partitioning.overlaps(name, days)
        ]:
            summary_df = summary_df.unionByName(
                self.summarise(warehouse.read_partitions(self.of, to_recompute))
            )
        return filter_day_range(summary_df, self.of.dated_by, days)

    def stage(self, warehouse: Warehouse) -> list[StagedWrite]:
        """Stage the writes that refresh the stored summary. Return an empty list if it is already up to date.

        No summary is stored for a table that is still read from the export, since changes to it cannot be detected.
        """
        if (
            not warehouse.holds(self.of)
            or warehouse.changed_since(self.table, self.of) == set()
        ):
            return []
        return [warehouse.stage(self.table, self.read(warehouse))]
