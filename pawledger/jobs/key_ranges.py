"""Partition pruning for key lookups, based on min/max key statistics.

Tables are partitioned by date, but a correction identifies its row by id and may have a different date. Each
table therefore keeps a summary of its id ranges per day. Ids increase over time, so the ranges are narrow
and an id typically matches only a day or two. Out-of-order ids are still found, but with less effective pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, left, length, lit

from pawledger.functions.times import to_day
from pawledger.jobs.summaries import SummarySpec
from pawledger.operators.frames import union_by_name
from pawledger.schemas import Table
from pawledger.sources.warehouse import Partitions, Warehouse

_BLOCK_PREFIX_LENGTH = 3


def key_range_summary(table: Table, column: str) -> SummarySpec:
    """Define a summary with the min and max of an id column per day and id *block*.

    Ids in a block share the same length and prefix. Blocks keep the ranges narrow: as strings, 99999 and 100000
    sort far apart, and one old row moved to a new day would otherwise widen that day's range to all of history.
    """

    def compute_ranges(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            to_day(table.dated_by).alias(table.dated_by),
            _id_block(column).alias("block"),
        )
        return grouped.agg(
            F.min(column).alias("least"), F.max(column).alias("greatest")
        )

    schema = f"{table.dated_by} date, block string, least string, greatest string"
    return SummarySpec(
        Table(f"{table.name}_{column}_ranges", schema), table, compute_ranges
    )


def find_affected_partitions(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame, key: Sequence[str]
) -> Partitions:
    """Return the target partitions of the incoming rows and the partitions that currently contain their keys.

    The latter are needed because a row whose date changed must be removed from its old partition. Only partitions
    whose :func:`key_range_summary` covers an incoming key are scanned, and only their key columns are read.
    """
    if not warehouse.newest_partition(table):
        return None
    keys_df = incoming_df.select(col(key[0]).alias("wanted"))
    in_range = (_id_block("wanted") == col("block")) & col("wanted").between(
        col("least"), col("greatest")
    )
    candidates_df = keys_df.join(
        key_range_summary(table, key[0]).read(warehouse), in_range
    )
    partition = warehouse.partitioning.of_row(table)
    partitions_df = union_by_name(
        [
            incoming_df.select(partition.alias("dated")),
            candidates_df.select(partition.alias("candidate")),
        ]
    )
    target_partitions, candidate_partitions = map(
        set, partitions_df.agg(collect_set("dated"), collect_set("candidate")).first()
    )
    if candidate_partitions <= target_partitions:
        return target_partitions
    moved_df = warehouse.read_partitions(
        table, candidate_partitions - target_partitions
    ).join(incoming_df.select(*key), list(key), "semi")
    return target_partitions | warehouse.partitions_holding(table, moved_df)


def _id_block(column: str) -> Column:
    return concat_ws(":", length(column), left(column, lit(_BLOCK_PREFIX_LENGTH)))
