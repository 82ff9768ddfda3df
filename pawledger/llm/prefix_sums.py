"""Distributed prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from pawledger.session import materialize_to_parquet


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sum_cols: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """For each ``name: column`` in ``sum_cols``, add the column's exclusive prefix sum within each group.

    Rows are range-partitioned by ``within`` and ``order_by``, so a large group spans many tasks. A row's prefix
    sum is the total of the preceding partitions plus that of the preceding rows in its own. The partitions are
    materialized first, because their bounds are sampled and would change on recomputation.
    ``order_by`` must be unique within a group, and the ``within`` columns must not be null.
    """
    partitioned = materialize_to_parquet(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = [*within, "_range"]

    preceding_ranges = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .withColumns(
            {name: zeroifnull(F.sum(name).over(preceding_ranges)) for name in sum_cols}
        )
    )

    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: col(name) + zeroifnull(F.sum(column).over(preceding_rows))
        for name, column in sum_cols.items()
    }
    return (
        partitioned.join(offsets, partition_cols)
        .withColumns(prefix_sums)
        .drop("_range")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based index in its group as ``place``. Ties in ``order_by`` get consecutive indexes.

    The rows are materialized once with a unique id as a tiebreaker. This avoids recomputing them when the range
    bounds are sampled, and lets a large number of equal rows be split across partitions.
    """
    df_with_id = materialize_to_parquet(
        df.withColumn("_serial", monotonically_increasing_id())
    )
    indexed = with_prefix_sums(
        df_with_id.withColumn("_one", lit(1)),
        [*order_by, "_serial"],
        {"place": "_one"},
        within,
    )
    return indexed.drop("_serial", "_one")
