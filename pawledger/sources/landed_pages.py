"""Storage layout of landed pages: one append-only partition per feed and request day::

    feed_pages.parquet/feed=invoice/day=2026-05-01/*.parquet

A job lists only the partitions for its days and reads only those for its feeds. The partition columns duplicate
``entity`` and ``request_day``, which are also stored in every file. A stream or another tool can therefore read
all files as one unpartitioned table, and files exported into the table root remain part of it.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from pawledger.days import DayRange
from pawledger.operators.frames import create_literal_df, union_by_name
from pawledger.sources.files import HadoopFileSystem

# Entities that are not safe as directory names, such as an empty string, share a fallback partition.
_SAFE_ENTITY_PATTERN = r"\A[a-z][a-z0-9_]{0,63}\z"
_OTHER_FEEDS_PARTITION = "-"

# Spark's directory name for a null partition value.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Longer ranges use a wildcard instead of enumerating each day. Spark still prunes the other partitions.
_MAX_GLOB_DAYS = 400

# Hadoop commits everything in a job's staging directory. A unique directory per job avoids
# committing files left behind by a killed job.
_STAGING_DIR_OPTION = "mapreduce.job.application.attempt.id"


def page_partition_path() -> Column:
    """Return a page's partition path, relative to the table root."""
    return format_string(
        "feed=%s/day=%s",
        _feed_partition_value(),
        coalesce(col("request_day").cast("string"), lit(_NULL_DAY_PARTITION)),
    )


def validate_layout(spark: SparkSession, table_path: str) -> None:
    """Raise if the table's layout does not support appending pages."""
    if HadoopFileSystem(spark, table_path).is_file(table_path) or has_hive_partitions(
        spark, table_path
    ):
        raise ValueError(
            f"Cannot land in {table_path}, which is a single file or is partitioned in another way"
        )


def append_pages(pages: DataFrame, table_path: str) -> None:
    """Append pages as new files. One rebalance shuffle coalesces small partitions and splits large ones."""
    (
        pages.withColumns({"feed": _feed_partition_value(), "day": col("request_day")})
        .hint("rebalance", "feed", "day")
        .sortWithinPartitions("feed", "day", "page_id")
        .write.option(_STAGING_DIR_OPTION, secrets.randbits(31))
        .parquet(table_path, "append", partitionBy=["feed", "day"])
    )


def scan_pages(
    spark: SparkSession, table_path: str, schema: str, days: DayRange | None = None
) -> DataFrame:
    """Read a superset of the pages requested for ``days``. Filters on ``entity`` or ``request_day`` prune partitions."""
    fs = HadoopFileSystem(spark, table_path)
    if not fs.matches(f"{table_path}/feed=*"):
        return spark.read.schema(schema).parquet(table_path)

    dfs = []
    partition_glob = f"{table_path}/feed=[a-z]*/day={_build_day_glob(days)}"
    if fs.matches(partition_glob):
        partitioned_df = (
            spark.read.schema(f"{schema}, feed string, day date")
            .option("basePath", table_path)
            .parquet(partition_glob)
        )
        dfs.append(
            partitioned_df.withColumns(
                {"entity": col("feed"), "request_day": col("day")}
            ).drop("feed", "day")
        )
    dfs += _scan_without_partition_discovery(
        spark, table_path, schema, [f"feed={_OTHER_FEEDS_PARTITION}"]
    )
    return union_by_name(dfs or [create_literal_df(spark, schema, [])])


def scan_partitions(
    spark: SparkSession, table_path: str, schema: str, partitions: Iterable[str]
) -> DataFrame:
    """Read the exported files and the given partitions, skipping missing ones. No other partition is listed."""
    return union_by_name(
        _scan_without_partition_discovery(spark, table_path, schema, partitions)
        or [create_literal_df(spark, schema, [])]
    )


def has_hive_partitions(spark: SparkSession, table_path: str) -> bool:
    """Return whether another tool has partitioned the table, in which case its files lack the partition columns."""
    fs = HadoopFileSystem(spark, table_path)
    return fs.matches(f"{table_path}/*=*") > fs.matches(f"{table_path}/feed=*")


def _feed_partition_value() -> Column:
    return when(col("entity").rlike(_SAFE_ENTITY_PATTERN), col("entity")).otherwise(
        _OTHER_FEEDS_PARTITION
    )


def _scan_without_partition_discovery(
    spark: SparkSession, table_path: str, schema: str, partitions: Iterable[str]
) -> list[DataFrame]:
    """Return a single scan of the exported files and the given partitions, or an empty list if none exist."""
    fs = HadoopFileSystem(spark, table_path)
    exported_files = (
        name
        for name in fs.children(table_path)
        if not name.startswith(("_", ".", "feed="))
    )
    existing_partitions = (
        name for name in partitions if fs.exists(f"{table_path}/{name}")
    )
    paths = [f"{table_path}/{name}" for name in (*exported_files, *existing_partitions)]
    return (
        [spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)]
        if paths
        else []
    )


def _build_day_glob(days: DayRange | None) -> str:
    if days is None or not 0 < days.length <= _MAX_GLOB_DAYS:
        return "*"
    return "{" + ",".join(day.first.isoformat() for day in days.chunks(1)) + "}"
