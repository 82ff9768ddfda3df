"""Stream sorted groups through Python row by row, since Spark's grouped functions cannot sort within a group."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 512


def flat_map_sorted_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[Iterator], Iterator[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the tuples it yields, prefixed with the group's ``key_cols``.

    ``df`` must be partitioned so that each group is in a single partition. ``func`` receives the group's rows as
    named tuples ordered by ``sort_cols`` and yields tuples matching the ``result_ddl`` schema. Spark's sort spills
    to disk and rows are streamed, so a group never has to fit in memory.
    """
    schema = StructType(
        [*(df.schema[name] for name in key_cols), *StructType.fromDDL(result_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    columns = [*key_cols, *(name for name in df.columns if name not in key_cols)]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", columns)
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (
            row
            for chunk in chunks
            for row in map(row_type, *(column.to_pylist() for column in chunk.columns))
        )
        groups = groupby(rows, lambda row: row[: len(key_cols)])
        results = (
            group_key + result
            for group_key, group_rows in groups
            for result in func(group_rows)
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return (
        df.select(*columns)
        .sortWithinPartitions(*key_cols, *sort_cols)
        .mapInArrow(process_partition, schema)
    )
