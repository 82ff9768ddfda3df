"""Read saved API responses from the practice system as ``feed_pages`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    substring_index,
    unix_micros,
    xxhash64,
)

from pawledger.schemas import FEED_PAGES


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON Lines files under ``folder``. Each line holds one page's columns, with the body as a string.

    Dates and timestamps must be in ISO format without a time zone. A malformed line fails the read.
    """
    return spark.read.json(
        folder, FEED_PAGES.schema, mode="FAILFAST", recursiveFileLookup=True
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<page number>.json`` file under ``folder`` as one page.

    Request parameters are parsed from the Hive-style directories in the file path, for example
    ``entity=invoice/request_day=2026-05-01/clinic_id=8/extract_id=41/1.json``. Only ``entity`` and
    ``extract_id`` are required. ``page_id`` is a hash of the path and ``fetched_at`` is the modification time in UTC.
    """
    path = col("_metadata.file_path")

    def extract_path_param(name: str) -> Column:
        return nullif(regexp_extract(path, f"/{name}=([^/]+)/", 1), lit(""))

    mtime_since_epoch = make_dt_interval(
        secs=unix_micros("_metadata.file_modification_time").cast("decimal(18,0)")
        / 10**6
    )
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return files_df.select(
        xxhash64(path).alias("page_id"),
        extract_path_param("entity").alias("entity"),
        extract_path_param("extract_id").cast("bigint").alias("extract_id"),
        substring_index("_metadata.file_name", ".", 1).cast("int").alias("page_no"),
        extract_path_param("request_day").cast("date").alias("request_day"),
        extract_path_param("clinic_id").alias("clinic_id"),
        extract_path_param("client_id").alias("client_id"),
        (lit("1970-01-01").cast("timestamp_ntz") + mtime_since_epoch).alias(
            "fetched_at"
        ),
        col("value").alias("body"),
    )
