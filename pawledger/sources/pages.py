"""Parse raw API responses from the practice system into records.

A paginated response wraps its records in a *section* whose name varies::

    {"Invoices": {"@attributes": {"total_pages": "3", "total_records": "240"}, "Invoice": [...]}}

A record can be fetched many times. Its versions are sorted in *feed order*: by fetch time, then
by page id, then by position in the page.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    coalesce,
    col,
    from_json,
    get,
    get_json_object,
    lit,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from pawledger.functions.json_nodes import (
    to_clean_json,
    element_to_json,
    to_string_array,
    elements,
    leaf_text,
    evaluate_once,
    parse_document,
    property_values,
    restore_json,
)

STAFF_AVAILABILITY = "staffavailability"
ACCOUNT_SUMMARY = "clientaccsummary"

PARSE_TASKS_SETTING = "spark.pawledger.parseTasks"

_ATTRIBUTES_KEY = "@attributes"
_JSON_OBJECT_TYPE = "map<string,string>"


def feed_sort_key(*position_cols: str) -> Column:
    """Return a feed-order sort key for pages, or for their elements if ``position_cols`` are given."""
    return struct("fetched_at", "page_id", *position_cols)


def filter_by_entity(pages: DataFrame, *entities: str) -> DataFrame:
    return pages.filter(col("entity").isin(*entities))


def filter_paginated(pages: DataFrame) -> DataFrame:
    """Exclude the two entities whose responses are single, unpaginated documents."""
    return pages.filter(~col("entity").isin(STAFF_AVAILABILITY, ACCOUNT_SUMMARY))


def get_latest_stock_date(pages: DataFrame) -> date | None:
    """Return the date of the latest stock snapshot without reading the ``body`` column."""
    return filter_by_entity(pages, "stock").agg(F.max("request_day")).first()[0]


def in_latest_snapshot(pages: DataFrame) -> Column:
    """Return a predicate for the latest stock snapshot's pages. The date is a literal to allow predicate pushdown."""
    return (col("entity") == "stock") & (
        col("request_day") == lit(get_latest_stock_date(pages))
    )


def repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition pages into the number of tasks set by :data:`PARSE_TASKS_SETTING`. If unset, skip the shuffle.

    Input splits normally determine the parallelism. Use the setting when the pages are in a single row group.
    """
    num_tasks = pages.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return pages.repartition(int(num_tasks), "page_id") if num_tasks else pages


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Parse each response envelope, adding a ``readable`` flag, the declared totals and the ``records`` node.

    The section is the first top-level value that declares ``total_pages``, and the records are under
    its first key other than ``@attributes``. Both levels are parsed as maps, which preserve key order.
    """
    # Most bodies contain only objects and are parsed once. A top-level scalar, such as a notice, needs a second parse.
    object_values = map_values(
        parse_document("body", f"map<string,{_JSON_OBJECT_TYPE}>")
    )
    raw_values = map_values(parse_document("body", _JSON_OBJECT_TYPE))
    candidates = coalesce(
        object_values,
        transform(raw_values, lambda text: from_json(text, _JSON_OBJECT_TYPE)),
    )
    sections = F.filter(
        candidates, lambda value: _get_attribute(value, "total_pages").isNotNull()
    )

    parsed_df = repartition_for_parsing(pages).withColumn(
        "section", evaluate_once(get(sections, 0))
    )
    section = col("section")
    return parsed_df.select(
        "*",
        section.isNotNull().alias("readable"),
        _parse_declared_total(section, "total_pages").alias("declared_pages"),
        _parse_declared_total(section, "total_records").alias("declared_records"),
        try_element_at(
            section, get(array_remove(map_keys(section), _ATTRIBUTES_KEY), 0)
        ).alias("records"),
    )


def explode_node(
    df: DataFrame,
    node_col: str,
    element_type: str,
    alias: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode a repeated node into one row per element, named ``alias``, with its 1-based position in ``<alias>_pos``.

    With ``keep_empty``, rows without elements are retained with null in both columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    position_col = f"{alias}_pos"
    exploded_df = df.select(
        "*", explode(elements(node_col, element_type)).alias(position_col, alias)
    )
    return exploded_df.withColumn(position_col, col(position_col) + 1)


def explode_page_records(pages: DataFrame, record_type: str) -> DataFrame:
    """Explode pages into one row per ``record``, parsed as ``record_type``, keeping the page columns."""
    return explode_node(parse_envelopes(pages), "records", record_type, "record")


def explode_records_with_raw(pages: DataFrame, record_type: str) -> DataFrame:
    """Like :func:`explode_page_records`, but add the ``raw`` text. Unreadable pages yield their body at position 0."""
    is_readable = col("readable")
    raw_records = when(is_readable, to_string_array("records")).otherwise(array("body"))
    return (
        parse_envelopes(pages)
        .select("*", posexplode(raw_records).alias("index", "raw"))
        .withColumn("record_pos", when(is_readable, col("index") + 1).otherwise(0))
        .withColumn("record", evaluate_once(from_json("raw", record_type)))
        .withColumn(
            "raw",
            when(is_readable, restore_json(element_to_json("raw"))).otherwise(
                col("raw")
            ),
        )
    )


def extract_records_as_json(pages: DataFrame) -> DataFrame:
    """Return the records of any paginated feed as cleaned JSON strings, preserving all fields, even unknown ones."""
    return (
        parse_envelopes(filter_paginated(pages))
        .select(
            "page_id",
            "entity",
            posexplode(to_string_array("records")).alias("index", "raw"),
        )
        .withColumn("record", to_clean_json(element_to_json("raw")))
        .withColumn("values", property_values("record"))
        .select(
            "page_id",
            (col("index") + 1).alias("position"),
            "entity",
            zeroifnull(array_size("values")).alias("fields"),
            zeroifnull(array_size(array_compact("values"))).alias("filled_fields"),
            "record",
        )
    )


def _get_attribute(section: Column, name: str) -> Column:
    return leaf_text(get_json_object(section[_ATTRIBUTES_KEY], f"$.{name}"))


def _parse_declared_total(section: Column, name: str) -> Column:
    """Parse a declared total as a bigint, or null if it is not a whole number. Values like ``3.0`` are accepted."""
    return regexp_replace(_get_attribute(section, name), r"\.0+\z", "").try_cast(
        "bigint"
    )
