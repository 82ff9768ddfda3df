"""Ad hoc, read-only Spark SQL over the clinic's tables."""

from __future__ import annotations

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from pawledger.session import run_concurrently
from pawledger.sources.warehouse import open_tables

_TOKEN = re.compile(
    r"""(?P<filler>--[^\n]*|/\*.*?\*/|;)|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|\S""",
    re.DOTALL,
)


class StatementError(ValueError):
    """Raised when a statement is not a valid read-only query. No data has been modified."""


@dataclass(frozen=True)
class Answer:
    """A query result: the first ``rows``, numbered by ``position``, the total row count and the elapsed time."""

    rows: DataFrame
    total_rows: int
    seconds: float


def run_sql(
    spark: SparkSession,
    tables_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    limit: int = 500,
) -> Answer:
    """Run a query, SHOW, DESCRIBE or EXPLAIN over the tables in a directory. ``:name`` marks a named parameter.

    The first rows and the count are computed separately, so neither requires sorting the full result.
    """
    start_time = time.perf_counter()
    statement = _trim_statement(statement)
    is_metadata_command = re.match(
        r"(show|desc|describe|explain)\b", statement, re.IGNORECASE
    )
    tables = open_tables(_create_isolated_session(spark), tables_dir)
    for table in tables.available():
        tables.read(table).createTempView(table.name)
    try:
        # Only queries are valid inside parentheses, so Spark's parser rejects any statement that writes.
        result_df = tables.spark.sql(
            statement if is_metadata_command else f"({statement}\n)",
            args=dict(parameters or {}),
        )
        first_rows, total_rows = run_concurrently(
            spark, [result_df.limit(limit).toArrow, result_df.count]
        )
    except (PySparkException, Py4JJavaError) as error:
        raise StatementError(str(error)) from error
    positions = pa.array(range(1, first_rows.num_rows + 1), pa.int32())
    schema = StructType([StructField("position", IntegerType()), *result_df.schema])
    preview_df = spark.createDataFrame(
        first_rows.add_column(0, "position", positions), schema
    )
    return Answer(preview_df, total_rows, time.perf_counter() - start_time)


def _trim_statement(statement: str) -> str:
    """Strip leading and trailing comments and semicolons from a statement."""
    tokens = [token for token in _TOKEN.finditer(statement) if not token["filler"]]
    return statement[tokens[0].start() : tokens[-1].end()] if tokens else ""


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, whose temp views are isolated from the caller and other statements."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
