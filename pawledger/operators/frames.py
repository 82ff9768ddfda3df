"""DataFrame helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small constant DataFrame. Arrow embeds the rows in the plan; a list would start Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_by_name(totals)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def fill_missing_labels(
    report: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per label, in the order of ``labels``, zero-filling those missing from the report."""
    labels_df = create_literal_df(
        report.sparkSession, f"place int, {column} string", enumerate(labels)
    )
    metrics = [
        zeroifnull(name).alias(name) for name in report.columns if name != column
    ]
    return (
        labels_df.join(report, column, "left")
        .orderBy("place")
        .limit(len(labels))
        .select(column, *metrics)
    )


def get_top_rows(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a 1-based ``position`` column.

    Each task emits only its local top rows, so at most ``limit`` rows reach the unpartitioned window.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def count_by(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count rows per distinct value of ``column``, most frequent first."""
    return (
        df.groupBy(column)
        .agg(count("*").alias(count_column))
        .orderBy(desc(count_column), column)
    )
