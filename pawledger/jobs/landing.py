"""Append deliveries of feed responses to the pages table that batch and streaming loads read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    zeroifnull,
)

from pawledger.days import DayRange
from pawledger.functions.amounts import total
from pawledger.operators.frames import create_literal_df
from pawledger.schemas import FEED_PAGES
from pawledger.session import materialize_to_parquet
from pawledger.sources.landed_pages import (
    append_pages,
    page_partition_path,
    validate_layout,
    scan_partitions,
    scan_pages,
)
from pawledger.sources.page_ranges import PageRangeIndex
from pawledger.sources.tables import ExportFolder

_LANDED_SCHEMA = f"{FEED_PAGES.schema}, delivery int"


@dataclass(frozen=True)
class LandingResult:
    """A delivery's sequence number and its counts of responses landed and skipped as duplicates."""

    delivery: int
    landed: int
    skipped: int


def read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export folder's pages with their ``delivery`` number. The result is empty before the first delivery."""
    export = ExportFolder(spark, data_dir)
    if not export.has(FEED_PAGES):
        return create_literal_df(spark, _LANDED_SCHEMA, [])
    return scan_pages(spark, export.path(FEED_PAGES), _LANDED_SCHEMA)


def land_responses(responses: DataFrame, data_dir: str) -> LandingResult:
    """Append new responses unmodified, deduplicated by ``page_id`` and partitioned by feed and day.

    Existing ids are read from the table itself, so an interrupted run can safely be retried under the next delivery
    number. Only partitions whose :class:`PageRangeIndex` range may contain an incoming id are scanned.
    Do not run landings concurrently. If any response lacks a required value, the whole delivery is rejected.
    These decisions use only page metadata, so the response bodies are shuffled and written just once.
    """
    spark = responses.sparkSession
    pages = responses.select(*FEED_PAGES.columns)
    table_path = ExportFolder(spark, data_dir).path(FEED_PAGES)
    validate_layout(spark, table_path)

    is_invalid = greatest(*map(isnull, (*FEED_PAGES.key, *FEED_PAGES.required)))
    metadata_df = materialize_to_parquet(
        pages.select("page_id", "entity", "request_day", is_invalid.alias("unsound"))
    )
    partition_stats = _aggregate_by_partition(
        metadata_df, count("*").alias("responses"), count_if("unsound").alias("unsound")
    )
    if invalid_count := sum(row.unsound for row in partition_stats):
        raise ValueError(
            f"The delivery has {invalid_count} responses without a required value"
        )

    current_index = PageRangeIndex.read(spark, table_path) or _compute_page_ranges(
        read_landed_pages(spark, data_dir)
    )
    updated_index = current_index.with_delivery(
        {row.folder: row.ids for row in partition_stats}
    )
    candidates_df = scan_partitions(
        spark,
        table_path,
        _LANDED_SCHEMA,
        current_index.admitting(row.ids for row in partition_stats),
    )
    id_bounds = [bound for row in partition_stats for bound in row.ids] or [0]
    new_df, skipped_count = _filter_new_pages(
        pages,
        metadata_df,
        candidates_df.filter(col("page_id").between(min(id_bounds), max(id_bounds))),
    )
    if landed_count := sum(row.responses for row in partition_stats) - skipped_count:
        updated_index.record(spark, table_path)
        append_pages(
            new_df.withColumn("delivery", lit(updated_index.delivery)), table_path
        )
    return LandingResult(updated_index.delivery, landed_count, skipped_count)


def land_table(
    spark: SparkSession, source_dir: str, data_dir: str, days: DayRange | None = None
) -> LandingResult:
    """Land the pages of another export folder, or only those requested for ``days``, without modifying the source.

    An unpartitioned export forces a full scan on every load. Landing it enables partition pruning.
    A long history can be landed one range at a time, with a final run without ``days`` to add the undated pages.
    """
    return land_responses(
        ExportFolder(spark, source_dir).read(FEED_PAGES, days), data_dir
    )


def _filter_new_pages(
    pages: DataFrame, metadata_df: DataFrame, existing_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return one page per id not in ``existing_df``, and the number skipped. ``metadata_df`` has the ids of ``pages``."""
    id_counts_df = metadata_df.groupBy("page_id").agg(count("*").alias("copies"))
    landed_ids_df = existing_df.select("page_id", lit(True).alias("landed")).distinct()
    duplicates_df = materialize_to_parquet(
        id_counts_df.join(landed_ids_df, "page_id", "left").filter(
            "landed OR copies > 1"
        )
    )
    duplicate_row_count, new_duplicate_id_count = duplicates_df.agg(
        total("copies"), count_if(isnull("landed"))
    ).first()
    new_df = pages.join(duplicates_df, "page_id", "anti")
    if new_duplicate_id_count:
        new_df = new_df.union(
            pages.join(
                duplicates_df.filter(isnull("landed")), "page_id", "semi"
            ).dropDuplicates(["page_id"])
        )
    return new_df, duplicate_row_count - new_duplicate_id_count


def _compute_page_ranges(existing_df: DataFrame) -> PageRangeIndex:
    """Build the page range index for a table that has none. This requires scanning all of its ids."""
    partition_stats = _aggregate_by_partition(
        existing_df, zeroifnull(F.max("delivery")).alias("delivery")
    )
    return PageRangeIndex(
        max((row.delivery for row in partition_stats), default=0),
        {row.folder: row.ids for row in partition_stats},
    )


def _aggregate_by_partition(pages: DataFrame, *agg_exprs: Column) -> list[Row]:
    """Collect one row per feed and day, with its min and max page id as ``ids``, plus ``agg_exprs``."""
    id_range = array(F.min("page_id"), F.max("page_id")).alias("ids")
    return (
        pages.groupBy(page_partition_path().alias("folder"))
        .agg(id_range, *agg_exprs)
        .collect()
    )
