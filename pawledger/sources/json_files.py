"""JSON output for downstream tools: full results as JSON Lines files, and small reports as single documents."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import ArrayType, StructField, StructType

from pawledger.functions.times import format_timestamp
from pawledger.session import Planner, run_concurrently
from pawledger.sources.files import HadoopFileSystem

MAX_ROWS_PER_SECTION = 10_000

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def serialize_rows_to_json(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, including null fields."""
    return df.select(to_json(struct("*"), _KEEP_NULLS_OPTIONS))


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version directory under ``folder``, and mark it complete if the block exits without error."""
    path = f"{folder}/{max(_list_version_numbers(spark, folder), default=0) + 1:06d}"
    yield path
    HadoopFileSystem(spark, folder).create_text(f"{path}/_COMPLETE", "")


def get_latest_version_dir(spark: SparkSession, folder: str) -> str:
    """Return the highest-numbered version directory under ``folder`` that has a ``_COMPLETE`` marker."""
    fs = HadoopFileSystem(spark, folder)
    for version in sorted(_list_version_numbers(spark, folder), reverse=True):
        if fs.exists(f"{folder}/{version:06d}/_COMPLETE"):
            return f"{folder}/{version:06d}"
    raise FileNotFoundError(f"{folder} holds no complete edition")


def write_json(df: DataFrame, folder: str) -> str:
    """Write JSON Lines, with decimals as numbers and timestamps as strings, and return the output path.

    The directory must not exist yet, so consumers can read all its ``*.json`` files once ``_SUCCESS`` appears.
    """
    if HadoopFileSystem(df.sparkSession, folder).exists(folder):
        raise FileExistsError(
            f"{folder} exists already; to export to one place repeatedly, use editions"
        )
    formatted_timestamps = {
        name: format_timestamp(name)
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(formatted_timestamps).write.options(**_KEEP_NULLS_OPTIONS).json(
        folder
    )
    return folder


def export_json(df: DataFrame, folder: str) -> str:
    """Like :func:`write_json`, but versioned by :func:`new_edition`, so a failure leaves the last good export current."""
    with new_edition(df.sparkSession, folder) as path:
        return write_json(df, path)


def read_export(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest complete export in ``folder``."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(get_latest_version_dir(spark, folder))
    )


def write_json_document(
    spark: SparkSession,
    path: str,
    metadata: Mapping[str, object],
    sections: Mapping[str, Planner],
) -> DataFrame:
    """Write one JSON object with the ``metadata`` values and an array of rows for each named section.

    Sections must be summaries or top-N lists, because the document is assembled on the driver. One that
    exceeds :data:`MAX_ROWS_PER_SECTION` raises an error instead of being truncated. Sections are planned
    and run concurrently. The returned DataFrame reads them back from the file as a single row.
    """
    if HadoopFileSystem(spark, path).exists(path):
        raise FileExistsError(
            f"{path} exists already; to refresh reports at one place, publish them"
        )

    def serialize_section(name: str) -> tuple[StructField, str]:
        section_df = sections[name]()
        json_rows = [
            text
            for (text,) in serialize_rows_to_json(
                section_df.limit(MAX_ROWS_PER_SECTION + 1)
            ).collect()
        ]
        if len(json_rows) > MAX_ROWS_PER_SECTION:
            raise ValueError(
                f"{name} has more than {MAX_ROWS_PER_SECTION} rows, too many for a document; export it"
            )
        return (
            StructField(name, ArrayType(section_df.schema)),
            f"[{','.join(json_rows)}]",
        )

    serialized_sections = run_concurrently(
        spark, (partial(serialize_section, name) for name in sections)
    )
    members = {name: json.dumps(value, default=str) for name, value in metadata.items()}
    members |= {field.name: text for field, text in serialized_sections}
    document = ",".join(f"{json.dumps(name)}:{text}" for name, text in members.items())
    HadoopFileSystem(spark, path).create_text(path, f"{{{document}}}\n")
    return (
        spark.read.schema(StructType([field for field, _ in serialized_sections]))
        .option("mode", "FAILFAST")
        .json(path)
    )


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name)
        for name in HadoopFileSystem(spark, folder).children(folder)
        if name.isdecimal()
    ]
