"""Min/max page id index of landed pages, so that ingestion reads only the partitions that could contain duplicates.

A delivery's ranges are recorded before its pages are appended. They may therefore cover pages that an interrupted
run never wrote, but they never miss a page. There is one range per feed and day, regardless of the page count.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import SparkSession

from pawledger.sources.files import HadoopFileSystem

# Spark (batch and streaming) and other Parquet readers ignore names that start with an underscore.
_INDEX_DIR = "_page_ranges"

# Inclusive (min id, max id).
IdRange = Sequence[int]


@dataclass(frozen=True)
class PageRangeIndex:
    """The page id range of each partition, up to and including the given ``delivery``."""

    delivery: int
    folders: Mapping[str, IdRange]

    @classmethod
    def read(cls, spark: SparkSession, table_path: str) -> PageRangeIndex | None:
        """Read the latest index of a pages table, or return None if it has none."""
        fs = HadoopFileSystem(spark, table_path)
        names = (
            name.removesuffix(".json")
            for name in fs.children(f"{table_path}/{_INDEX_DIR}")
        )
        delivery = max((int(name) for name in names if name.isdecimal()), default=None)
        return (
            None
            if delivery is None
            else cls(delivery, json.loads(fs.read_text(_path(table_path, delivery))))
        )

    def record(self, spark: SparkSession, table_path: str) -> None:
        """Atomically commit this index as the latest. If two runs use the same delivery number, one fails."""
        HadoopFileSystem(spark, table_path).create_text(
            _path(table_path, self.delivery), json.dumps(self.folders, sort_keys=True)
        )

    def admitting(self, id_ranges: Iterable[IdRange]) -> list[str]:
        """Return the partitions whose id range overlaps any of ``id_ranges``."""
        sorted_ranges = sorted(id_ranges)
        starts = [min_id for min_id, _ in sorted_ranges]
        running_max_ends = list(
            accumulate((max_id for _, max_id in sorted_ranges), max)
        )

        def overlaps(min_id: int, max_id: int) -> bool:
            candidate_count = bisect_right(starts, max_id)
            return (
                candidate_count > 0 and running_max_ends[candidate_count - 1] >= min_id
            )

        return [
            partition
            for partition, id_range in self.folders.items()
            if overlaps(*id_range)
        ]

    def with_delivery(self, new_ranges: Mapping[str, IdRange]) -> PageRangeIndex:
        """Return the index for the next delivery, extended to cover ``new_ranges``."""
        endpoints = {
            partition: (*id_range, *self.folders.get(partition, ()))
            for partition, id_range in new_ranges.items()
        }
        merged_ranges = {
            partition: (min(ids), max(ids)) for partition, ids in endpoints.items()
        }
        return PageRangeIndex(self.delivery + 1, {**self.folders, **merged_ranges})


def _path(table_path: str, delivery: int) -> str:
    return f"{table_path}/{_INDEX_DIR}/{delivery:06d}.json"
