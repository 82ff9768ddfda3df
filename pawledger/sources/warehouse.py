"""Partitioned Parquet tables with atomic commits.

Plain Parquet cannot be updated in place. A job therefore *stages* the partitions it changes in new
folders and then *publishes* (commits) them by adding a small manifest that lists the current folders::

    <root>/_versions/0000000007.json
    <root>/invoices/<write>/part=2026-05/*.parquet

Readers see only the folders in the manifest, so a job that fails midway changes nothing, and one that
succeeds updates all its tables atomically.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pawledger.days import DayRange
from pawledger.operators.frames import create_literal_df
from pawledger.schemas import FEED_PAGES, Table
from pawledger.session import new_scratch_path
from pawledger.sources.files import HadoopFileSystem
from pawledger.sources.partitioning import PartitionScheme
from pawledger.sources.tables import ExportFolder, TableSource

# A set of partition names, or None for the whole table.
Partitions = Collection[str] | None

# Maps each partition name to its path relative to the warehouse root.
PartitionPaths = Mapping[str, str]


class WriteConflictError(RuntimeError):
    """Raised when a concurrent job committed to the same table first. Nothing was changed, so it is safe to retry."""


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write whose ``folders`` replace some of the partitions in a table's ``base`` snapshot.

    ``version`` is the warehouse version it was computed from. Any ``companions`` are published in the same commit.
    """

    table: Table
    schema: StructType
    folders: PartitionPaths
    replaces: Partitions
    base: PartitionPaths
    version: int
    companions: Sequence[StagedWrite] = ()


class Warehouse(TableSource):
    """A snapshot of the warehouse at ``root``. It opens at the latest version and advances with each of its commits.

    Tables that were never written here are read in place from ``source_dir``, so a new warehouse
    starts as a zero-copy clone of that folder. Without a source they are empty. The source and the
    ``grain`` of date partitions are persisted from the first commit on.

    Columns prefixed with an underscore are internal metadata, which :meth:`read` drops.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source_dir: str | None = None,
        grain: str = "day",
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self.version = max(self._versions(), default=0)
        initial_state = {
            "source": None,
            "grain": grain,
            "schemas": {},
            "folders": {},
            "batches": {},
        }
        self._state = (
            self._read_version(self.version) if self.version else initial_state
        )
        self.partitioning = PartitionScheme(self._state["grain"])

        source_path = (
            HadoopFileSystem(spark, str(source_dir)).absolute(str(source_dir))
            if source_dir
            else None
        )
        self._source_dir = (
            self._state["source"]
            if source_path in (None, self._files.absolute(self.root))
            else source_path
        )
        self.source = open_tables(spark, self._source_dir) if self._source_dir else None
        self._last_request_day: date | None = None

    def with_pages_until(self, cutoff_date: date) -> Warehouse:
        """Return a view of this warehouse that excludes pages whose ``request_day`` is after ``cutoff_date``."""
        view = copy.copy(self)
        view._last_request_day = cutoff_date
        return view

    def read(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        return self._visible(table, super().read(table, date_range))

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written to this warehouse, rather than being read from the source."""
        return table.name in self._state["schemas"]

    def has(self, table: Table) -> bool:
        return self.holds(table) or (self.source is not None and self.source.has(table))

    def available(self) -> list[Table]:
        """List the readable tables, including those that only jobs and streams write, such as the load log."""
        written_tables = {
            name: Table(name, self._schema(name).simpleString())
            for name in self._state["schemas"]
        }
        return list(
            (
                written_tables | {table.name: table for table in super().available()}
            ).values()
        )

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the stream's last committed batch, or -1 if there is none."""
        return self._state["batches"].get(stream_name, -1)

    def partitions_holding(self, table: Table, rows: DataFrame) -> Partitions:
        """Return the partitions to rewrite in order to change ``rows``. A table's first write is a full write."""
        if not self._folders(table):
            return None
        return {
            name
            for (name,) in rows.select(self.partitioning.of_row(table))
            .distinct()
            .collect()
        }

    def changed_since(self, derived_table: Table, table: Table) -> Partitions:
        """Return the partitions written or emptied since ``derived_table`` was computed; None (all) if it never was."""
        version = self._state.get("computed_from", {}).get(derived_table.name)
        if not version:
            return None
        previous_folders = self._read_version(version)["folders"].get(table.name, {})
        return {
            name for name, _ in previous_folders.items() ^ self._folders(table).items()
        }

    def newest_partition(self, table: Table) -> Partitions:
        """Return the partition that contains the table's latest row, assuming every row has a date."""
        return sorted(self._folders(table))[-1:] or None

    def read_partitions(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read entire partitions, including the metadata columns that a job needs in order to overwrite them."""
        if not self.holds(table):
            return self._scan(table, None)
        selected_folders = [
            folder
            for name, folder in self._folders(table).items()
            if partitions is None or name in partitions
        ]
        return self._read_folders(self._schema(table.name), selected_folders)

    def read_source(
        self, table: Table, date_range: DayRange | None = None
    ) -> DataFrame:
        """Read an externally updated table, such as the landed pages, from the export. A copy here would be stale."""
        if self.source is None:
            raise ValueError(
                f"The warehouse at {self.root} has no source folder to read {table.name} from"
            )
        read_fn = (
            self.source.read_source
            if isinstance(self.source, Warehouse)
            else self.source.read
        )
        return self._visible(table, read_fn(table, date_range))

    def read_staged(self, staged_write: StagedWrite) -> DataFrame:
        return self._read_folders(staged_write.schema, staged_write.folders.values())

    def stage(
        self, table: Table, rows: DataFrame, replacing: Partitions = None
    ) -> StagedWrite:
        """Stage rows to overwrite the given partitions. Readers do not see them until :meth:`publish`.

        Rebalancing splits skewed partitions across tasks and coalesces small ones. It cannot split one map
        task's output for a single key, and date-ordered input sends a whole file to one month, so the
        rebalance key is the day. Sorting by date lets later scans skip row groups outside their date range.
        """
        staging_dir = f"{table.name}/{uuid.uuid4().hex}"
        rebalance_cols = ["piece"] if table.dated_by or table.numbered_by else []
        (
            rows.withColumn("piece", PartitionScheme("day").of_row(table))
            .hint("rebalance", *rebalance_cols)
            .drop("piece")
            .withColumn("part", self.partitioning.of_row(table))
            .sortWithinPartitions("part", *filter(None, [table.dated_by]))
            .write.partitionBy("part")
            .parquet(f"{self.root}/{staging_dir}")
        )
        names = self._files.children(f"{self.root}/{staging_dir}")
        folders = {
            name.removeprefix("part="): f"{staging_dir}/{name}"
            for name in names
            if name.startswith("part=")
        }
        if replacing is not None and not folders.keys() <= set(replacing):
            raise RuntimeError(
                f"Rows of {table.name} lie outside the partitions that they replace"
            )
        return StagedWrite(
            table, rows.schema, folders, replacing, self._folders(table), self.version
        )

    def stage_empty(self, table: Table) -> StagedWrite:
        """Stage an empty table with its declared schema."""
        return StagedWrite(
            table,
            StructType.fromDDL(table.schema),
            {},
            None,
            self._folders(table),
            self.version,
        )

    def publish(
        self,
        staged_writes: Sequence[StagedWrite],
        batches: Mapping[str, int] | None = None,
    ) -> None:
        """Commit staged writes atomically, recording the stream ``batches`` that they came from.

        Jobs that write different tables may run concurrently. If two jobs write the same table,
        the later commit fails with :class:`WriteConflictError`.
        """
        while True:
            state = self._state_after(staged_writes, batches or {})
            try:
                self._files.create_text(
                    self._version_path(self.version + 1),
                    json.dumps(state, sort_keys=True),
                )
            except FileExistsError:
                self.refresh()
            else:
                self._state, self.version = state, self.version + 1
                return

    def refresh(self) -> None:
        """Advance to the latest version, picking up commits from other jobs."""
        while self._files.exists(self._version_path(self.version + 1)):
            self._state, self.version = (
                self._read_version(self.version + 1),
                self.version + 1,
            )

    def superseded_folders(self) -> list[str]:
        """List the folders referenced by earlier versions but not by this one.

        The library never deletes them, because a running report may still be reading one. Pass the list
        to the storage system's retention tooling.
        """

        def get_referenced_paths(state: dict) -> set[str]:
            return {
                f"{self.root}/{folder}"
                for folders in state["folders"].values()
                for folder in folders.values()
            }

        previous_paths = (
            get_referenced_paths(self._read_version(version))
            for version in self._versions()
            if version < self.version
        )
        return sorted(set().union(*previous_paths) - get_referenced_paths(self._state))

    def _visible(self, table: Table, rows: DataFrame) -> DataFrame:
        has_cutoff = table is FEED_PAGES and self._last_request_day
        return (
            rows.filter(rows.request_day <= self._last_request_day)
            if has_cutoff
            else rows
        )

    def _state_after(
        self, staged_writes: Sequence[StagedWrite], batches: Mapping[str, int]
    ) -> dict:
        state = copy.deepcopy(self._state) | {"source": self._source_dir}
        state["batches"].update(batches)
        for change in (
            write
            for staged_write in staged_writes
            for write in (staged_write, *staged_write.companions)
        ):
            if change.base != self._folders(change.table):
                raise WriteConflictError(
                    f"{change.table.name} was changed by another job meanwhile"
                )
            replaced_partitions = (
                change.base if change.replaces is None else change.replaces
            )
            unchanged_folders = {
                name: folder
                for name, folder in change.base.items()
                if name not in replaced_partitions
            }
            state["folders"][change.table.name] = {
                **unchanged_folders,
                **change.folders,
            }
            state["schemas"][change.table.name] = change.schema.jsonValue()
            state.setdefault("computed_from", {})[change.table.name] = change.version
        return state

    def _scan(self, table: Table, date_range: DayRange | None) -> DataFrame:
        if not self.holds(table):
            return (
                self.source.read(table, date_range)
                if self.has(table)
                else create_literal_df(self.spark, table.schema, [])
            )
        partitions = [
            name
            for name in self._folders(table)
            if not date_range or self.partitioning.overlaps(name, date_range)
        ]
        df = self.read_partitions(table, partitions)
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def _stored_columns(self, table: Table) -> list[str]:
        return (
            self._schema(table.name).names
            if self.holds(table)
            else self.source._stored_columns(table)
        )

    def _read_folders(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, schema, [])
        )

    def _folders(self, table: Table) -> PartitionPaths:
        return self._state["folders"].get(table.name, {})

    def _schema(self, table_name: str) -> StructType:
        return StructType.fromJson(self._state["schemas"][table_name])

    def _versions(self) -> list[int]:
        names = self._files.children(f"{self.root}/_versions")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _read_version(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._version_path(version)))

    def _version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


def open_tables(spark: SparkSession, folder: str) -> TableSource:
    """Open ``folder`` as a warehouse if it has a ``_versions`` directory, otherwise as an export folder."""
    is_warehouse = HadoopFileSystem(spark, str(folder)).exists(f"{folder}/_versions")
    return Warehouse(spark, folder) if is_warehouse else ExportFolder(spark, folder)


def read_table(
    spark: SparkSession, folder: str, table: Table, date_range: DayRange | None = None
) -> DataFrame:
    return open_tables(spark, folder).read(table, date_range)


def open_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    grain: str | None = None,
) -> Warehouse:
    """Open the warehouse at ``root`` over ``source_dir``. Without a root, create one in the shared scratch folder.

    A persistent warehouse receives many small loads, so its ``grain`` defaults to daily. A scratch warehouse
    is typically written once, so it defaults to monthly partitions, which produce fewer files.
    """
    return Warehouse(
        spark,
        root or new_scratch_path(spark, "warehouse"),
        source_dir,
        grain or ("day" if root else "month"),
    )
