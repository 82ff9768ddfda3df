"""Profile the fields and JSON types in each feed and detect schema drift.

Parsing during loads is permissive: a field renamed by the practice system is read as missing, and an amount
that becomes an object is read as zero. Profiling every field exposes such a change on the day it happens.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, transform, when

from pawledger.functions.json_nodes import (
    GUARD_CHAR,
    element_to_json,
    to_string_array,
    restore_json,
)
from pawledger.functions.times import to_day
from pawledger.session import materialize_to_parquet
from pawledger.sources.pages import parse_envelopes, filter_paginated

# Pickle this module's helpers by value, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_PATH = "$"

_PAGE_COLUMNS = ("entity", "fetch_day", "page_id")
_FIELD_PROFILE_SCHEMA = "entity string, fetch_day date, page_id bigint, field string, json_type string, occurrences bigint"

# Sentinel for a record with duplicate keys. No JSON value parses to a tuple.
_AMBIGUOUS = ()

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    type(None): "null",
    type(_AMBIGUOUS): "ambiguous",
}

_COUNTS_PER_BATCH = 10_000


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``field`` and ``json_type`` in each page's records, at any nesting depth.

    A field is a path such as ``$.Client.ClientID``. A repeatable node can be a single value or an array, so elements
    share their array's path. The JSON types are extended with ``empty`` for ``{}`` and ``ambiguous`` for a record
    with duplicate keys, which is not traversed. Each value is visited once, and only per-page counts are emitted.
    """
    records_json = transform(to_string_array("records"), _restore_record_json)
    records = parse_envelopes(filter_paginated(pages)).withColumns(
        {"fetch_day": to_day("fetched_at"), "records": records_json}
    )
    profile = materialize_to_parquet(
        records.select(*_PAGE_COLUMNS, "records").mapInArrow(
            _profile_page_batches, _FIELD_PROFILE_SCHEMA
        )
    )
    if (
        filter_paginated(pages)
        .groupBy("page_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return profile
    # Combine the counts of duplicate page ids so that each is treated as a single page.
    return profile.groupBy(*_PAGE_COLUMNS, "field", "json_type").agg(
        F.sum("occurrences").alias("occurrences")
    )


def detect_schema_drift(
    profile: DataFrame, significance_level: float = 1e-6
) -> DataFrame:
    """Return the frequency, fetch day range and ``change`` classification of each feed, field and type.

    A rare field can be missing on many days without any schema change. It is therefore marked ``appeared`` only if
    the probability that as many randomly sampled pages of its feed all fall that late is below ``significance_level``.
    Likewise, it is ``vanished`` if its pages fall too early, ``temporary`` if both hold, and otherwise ``steady``.
    """
    daily_page_counts = (
        profile.filter(col("field") == ROOT_PATH)
        .select(*_PAGE_COLUMNS)
        .distinct()
        .groupBy("entity", "fetch_day")
        .count()
    )
    feed_window = Window.partitionBy("entity")

    def cumulative_share(order: Column) -> Column:
        return F.sum("count").over(feed_window.orderBy(order)) / F.sum("count").over(
            feed_window
        )

    shares = daily_page_counts.withColumns(
        {
            "until": cumulative_share(asc("fetch_day")),
            "since": cumulative_share(desc("fetch_day")),
        }
    )
    daily_field_counts = profile.groupBy(
        "entity", "fetch_day", "field", "json_type"
    ).agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("pages"))
    starts_late, ends_early = (
        F.pow(F.max(share), F.sum("pages")) < significance_level
        for share in ("since", "until")
    )
    change = (
        when(starts_late & ends_early, "temporary")
        .when(starts_late, "appeared")
        .when(ends_early, "vanished")
        .otherwise("steady")
    )
    return (
        daily_field_counts.join(shares, ["entity", "fetch_day"])
        .groupBy("entity", "field", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("pages").alias("pages"),
            F.count("*").alias("days"),
            F.min("fetch_day").alias("first_day"),
            F.max("fetch_day").alias("last_day"),
            change.alias("change"),
        )
    )


def _restore_record_json(element: Column) -> Column:
    """Return a record as JSON. Checking for the guard character is far cheaper than restoring every record."""
    return when(~element.contains(GUARD_CHAR), element).otherwise(
        restore_json(element_to_json(element))
    )


def _profile_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each page's ``records`` to one row per field and type, with its occurrence count."""
    decoder = json.JSONDecoder(object_pairs_hook=_resolve_duplicate_keys)
    for batch in batches:
        rows = []
        for row_index, records_json in enumerate(batch["records"]):
            counts = _count_fields(
                [_try_parse_json(decoder, text) for text in records_json.as_py() or []]
            )
            rows += [
                (row_index, *field_and_type, count)
                for field_and_type, count in counts.items()
            ]
            if rows and (len(rows) >= _COUNTS_PER_BATCH or row_index == len(batch) - 1):
                row_indices, fields, *other_columns = map(pa.array, zip(*rows))
                columns = [
                    *batch.select(_PAGE_COLUMNS).take(row_indices).columns,
                    fields.cast(pa.string()),
                    *other_columns,
                ]
                yield pa.record_batch(
                    columns, names=[*_PAGE_COLUMNS, "field", "json_type", "occurrences"]
                )
                rows = []


def _count_fields(records: list) -> dict[tuple[bytes, str], int]:
    """Count a page's values by path and type. Paths are UTF-8, which unlike JSON cannot encode lone surrogates."""
    counts = defaultdict(int)
    stack = [(ROOT_PATH.encode(), list(records))]
    while stack:
        field, values = stack.pop()
        properties = defaultdict(list)
        while values:
            value = values.pop()
            counts[field, "empty" if value == {} else _JSON_TYPES[type(value)]] += 1
            if type(value) is dict:
                for key, child in value.items():
                    properties[key].append(child)
            elif type(value) is list:
                values += value
        stack += [
            (field + b"." + key.encode(errors="replace"), children)
            for key, children in properties.items()
        ]
    return counts


def _try_parse_json(decoder: json.JSONDecoder, text: str) -> object:
    try:
        return decoder.decode(text)
    except ValueError:
        return _AMBIGUOUS


def _resolve_duplicate_keys(properties: list[tuple[str, object]]) -> dict[str, object]:
    by_key = dict(properties)
    if len(by_key) < len(properties):
        raise ValueError("A key is repeated")
    return by_key
