"""Partitioning of warehouse tables, so that a job reads and rewrites only the partitions it needs."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, substring

from pawledger.days import DayRange
from pawledger.functions.times import to_day
from pawledger.schemas import Table

# Length of the ISO date prefix used as the partition name for each grain.
GRAIN_PREFIX_LENGTHS = {"month": len("YYYY-MM"), "day": len("YYYY-MM-DD")}

# Blocks of ascending ids map round-robin to a fixed number of partitions, so recent rows share one or two.
IDS_PER_BLOCK = 1_000
NUM_ID_PARTITIONS = 16_384


@dataclass(frozen=True)
class PartitionScheme:
    """Maps rows and dates to partition names. Date partitions use a grain from :data:`GRAIN_PREFIX_LENGTHS`."""

    grain: str

    def __post_init__(self) -> None:
        if self.grain not in GRAIN_PREFIX_LENGTHS:
            raise ValueError(
                f"Unknown grain {self.grain!r}; choose from {', '.join(GRAIN_PREFIX_LENGTHS)}"
            )

    def of_row(self, table: Table) -> Column:
        if table.dated_by:
            date_prefix = substring(
                to_day(table.dated_by).cast("string"),
                1,
                GRAIN_PREFIX_LENGTHS[self.grain],
            )
            return coalesce(date_prefix, lit("undated"))
        if table.numbered_by:
            return pmod(
                floor(col(table.numbered_by) / IDS_PER_BLOCK), NUM_ID_PARTITIONS
            ).cast("string")
        return lit("all")

    def of_day(self, day: date) -> str:
        return day.isoformat()[: GRAIN_PREFIX_LENGTHS[self.grain]]

    def days_of(self, partitions: Collection[str]) -> DayRange:
        """Return the date range that spans the given date partitions. At least one partition is required."""
        first, last = (
            date.fromisoformat(f"{name}-01"[: GRAIN_PREFIX_LENGTHS["day"]])
            for name in (min(partitions), max(partitions))
        )
        month_end = last.replace(day=monthrange(last.year, last.month)[1])
        return DayRange(first, month_end if self.grain == "month" else last)

    def overlaps(self, partition: str, date_range: DayRange) -> bool:
        return (
            self.of_day(date_range.first) <= partition <= self.of_day(date_range.last)
        )
