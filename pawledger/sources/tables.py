"""The interface that jobs use to read tables, and a basic implementation backed by Parquet exports."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.schemas import EXPORTED_TABLES, FEED_PAGES, Table
from pawledger.sources.files import HadoopFileSystem
from pawledger.sources.landed_pages import scan_pages


class TableSource(ABC):
    """Base class for data sources that provide the clinic's tables."""

    spark: SparkSession

    def read(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``date_range``."""
        df = self._scan(table, date_range)
        return df.filter(date_range.covers(table.dated_by)) if date_range else df

    def missing_columns(self, table: Table) -> list[str]:
        """Return the declared columns missing from the stored table, or all of them if it does not exist."""
        stored_columns = set(self._stored_columns(table)) if self.has(table) else set()
        return [column for column in table.columns if column not in stored_columns]

    def available(self) -> list[Table]:
        """List the tables that can be read from this source."""
        return [table for table in EXPORTED_TABLES if self.has(table)]

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists in this source."""

    @abstractmethod
    def _scan(self, table: Table, date_range: DayRange | None) -> DataFrame:
        """Return all rows within ``date_range``. The result may also include rows outside it."""

    @abstractmethod
    def _stored_columns(self, table: Table) -> list[str]:
        """Return the column names in the stored schema of an existing table."""


class ExportFolder(TableSource):
    """A folder with one ``<table>.parquet`` file or directory per table. Only the landing step appends to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return HadoopFileSystem(self.spark, self.folder).exists(self.path(table))

    def _scan(self, table: Table, date_range: DayRange | None) -> DataFrame:
        if table is FEED_PAGES:
            return scan_pages(self.spark, self.path(table), table.schema, date_range)
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def _stored_columns(self, table: Table) -> list[str]:
        return self.spark.read.parquet(self.path(table)).columns
