"""Read landed files as a stream and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, unix_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from pawledger.functions.times import to_day
from pawledger.schemas import Table
from pawledger.session import new_scratch_path
from pawledger.sources.files import HadoopFileSystem
from pawledger.sources.landed_pages import has_hive_partitions
from pawledger.sources.tables import ExportFolder
from pawledger.sources.warehouse import StagedWrite, Warehouse


def landing_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder or its subfolders, using the table's declared schema."""
    # By default Spark ignores files more than a week older than the newest file, regardless of when they land.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopFileSystem(spark, folder).is_file(folder):
        # The file stream source rejects a single file path but accepts a glob that matches only that file.
        folder = f"{folder[:-1]}[{folder[-1]}]"
    elif not has_hive_partitions(spark, folder):
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(folder).select(*table.columns)


def replay_as_stream(export: ExportFolder, table: Table, batches: int = 3) -> DataFrame:
    """Replay an exported table in about ``batches`` micro-batches, to test a stream on historical data.

    A micro-batch consists of whole files, so the rows are first copied to the shared folder in that many
    chunks, regardless of the table's file layout. Chunks are roughly equal in size and ordered by date,
    null dates first, so that each batch covers a contiguous date range as it would in a live stream.
    To stream a table's files as they are, use :func:`landing_stream`.
    """
    df = export.read(table)
    folder = new_scratch_path(export.spark, table.name)
    # The hash fraction breaks ties within a day, so that even a single day can be split.
    sort_key = (
        zeroifnull(unix_date(to_day(table.dated_by)))
        + pmod(F.hash(*df.columns[:2]), 2**20) / 2**20
    )
    boundaries = df.select(sort_key.alias("place")).approxQuantile(
        "place", [n / batches for n in range(1, batches)], 0.001
    )
    for low, high in pairwise([-math.inf, *boundaries, math.inf]):
        df.filter((sort_key > low) & (sort_key <= high)).write.mode("append").parquet(
            folder
        )
    num_files = len(export.spark.read.schema(table.schema).parquet(folder).inputFiles())
    return landing_stream(export.spark, table, folder, math.ceil(num_files / batches))


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    stage_batch: Callable[[DataFrame, int], Sequence[StagedWrite]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``stage_batch`` with each micro-batch and its id, then commits the staged writes.

    The batch id is committed atomically with the tables, so a batch that Spark replays after a restart
    is detected and skipped. The checkpoint is stored under the warehouse root to keep the two in sync.
    The query processes the available data and stops, unless ``every`` sets a trigger interval such as ``"5 minutes"``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if batch_id > warehouse.last_batch(stream_name):
            warehouse.publish(
                stage_batch(batch_df, batch_id), batches={stream_name: batch_id}
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = f"{warehouse.root}/_streams/{stream_name}"
    if warehouse.last_batch(stream_name) >= 0 and not HadoopFileSystem(
        warehouse.spark, checkpoint_dir
    ).exists(checkpoint_dir):
        raise ValueError(
            f"{checkpoint_dir} is gone, so it is unknown which files the warehouse already holds"
        )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
