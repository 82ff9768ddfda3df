"""Deduplicate record versions to one row per key and upsert them into a stored table.

Versions are ordered by their ``version`` column, never by arrival order. Deduplication uses an aggregation,
so each task pre-aggregates its own partition and heavily skewed keys stay cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DataType

FIRST_VERSION = "_first_version"
LAST_VERSION = "_last_version"
INSERTED_BY = "_inserted_by"

# The incoming row wins a tie on the last version, so a reload restores a row that was edited manually.
_INCOMING_IS_FIRST = f"_stored IS NULL OR fed.{FIRST_VERSION} < old.{FIRST_VERSION}"
_INCOMING_IS_LAST = f"coalesce(fed.{LAST_VERSION} >= old.{LAST_VERSION}, fed.{LAST_VERSION} IS NOT NULL)"


def collapse_versions(
    versions: DataFrame, key_columns: Sequence[str], keep_first: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, taking ``keep_first`` from the first version and the rest from the last, nulls included."""
    keep_last = [
        column
        for column in versions.columns
        if column not in {*key_columns, *keep_first, "version"}
    ]
    version = col("version")
    return (
        versions.groupBy(*key_columns)
        .agg(
            F.min(struct(version.alias(FIRST_VERSION), *keep_first)).alias("first"),
            F.max(struct(version.alias(LAST_VERSION), *keep_last)).alias("last"),
        )
        .select(*key_columns, "first.*", "last.*")
    )


def upsert(
    stored: DataFrame,
    versions: DataFrame,
    key_columns: Sequence[str],
    keep_first: Sequence[str] = (),
    load_no: int = 0,
    force_overwrite: bool = False,
) -> DataFrame:
    """Upsert incoming ``versions``, which have a ``version`` column, into stored rows. Missing columns are null.

    Each merged row tracks the first and last version applied to it; a row that never came from the feed is
    treated as older than any feed version. The merge is therefore idempotent and independent of the order
    and batching of the versions. Inserted rows also record ``load_no``.
    With ``force_overwrite``, the latest incoming version replaces a stored row even if that row is newer.
    """
    version_type = versions.schema["version"].dataType
    metadata_types = {
        FIRST_VERSION: version_type,
        LAST_VERSION: version_type,
        INSERTED_BY: "int",
    }
    column_types = {
        field.name: field.dataType
        for field in stored.schema
        if field.name not in metadata_types
    }
    incoming = collapse_versions(
        _add_missing_columns(versions, column_types).select(*column_types, "version"),
        key_columns,
        keep_first,
    )
    existing = _add_missing_columns(stored, metadata_types).withColumn(
        "_stored", lit(True)
    )
    joined = existing.alias("old").join(
        incoming.alias("fed"), list(key_columns), "full"
    )
    incoming_is_last = (
        f"fed.{LAST_VERSION} IS NOT NULL" if force_overwrite else _INCOMING_IS_LAST
    )

    def build_merge_expr(column: str) -> str:
        use_incoming = (
            _INCOMING_IS_FIRST
            if column in (*keep_first, FIRST_VERSION)
            else incoming_is_last
        )
        return (
            column
            if column in key_columns
            else f"if({use_incoming}, fed.{column}, old.{column}) AS {column}"
        )

    return joined.selectExpr(
        *map(build_merge_expr, (*column_types, FIRST_VERSION, LAST_VERSION)),
        f"if(_stored, {INSERTED_BY}, {load_no}) AS {INSERTED_BY}",
    )


def _add_missing_columns(
    df: DataFrame, column_types: Mapping[str, DataType | str]
) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in column_types.items()
            if name not in df.columns
        }
    )
