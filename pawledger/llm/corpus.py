"""Corpus table reader and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return the key for joining results back to documents. It is never null and distinguishes texts that share an id."""
    # Match the type read back from Parquet. Otherwise a join would cast the key and add a shuffle.
    return struct(doc_id(), xxhash64(sanitize_text())).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set excluded from training. Rows with a null id are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def wrap_rows_in_struct(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that ``extra_cols`` can be added without name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
