"""Front desk reports built directly from landed pages: appointments, reminders, staff and accounts.

Appointments and reminders are deduplicated to their latest version before any other filter, so that
a filter cannot match a stale version of a postponed reminder or a rebooked visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    from_json,
    isnotnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from pawledger.days import DayRange
from pawledger.functions.amounts import total
from pawledger.functions.json_nodes import (
    to_clean_json,
    element_count,
    elements,
    is_non_empty_object,
    leaf_text,
    evaluate_once,
    parse_document,
    property_values,
)
from pawledger.functions.text import equals_any
from pawledger.operators.filters import filter_day_range, filter_non_blank, only
from pawledger.operators.frames import create_literal_df, union_by_name
from pawledger.operators.merge import collapse_versions
from pawledger.sources.feeds import (
    parse_appointment_records,
    parse_reminder_records,
    sound,
)
from pawledger.sources.pages import (
    ACCOUNT_SUMMARY,
    STAFF_AVAILABILITY,
    feed_sort_key,
    filter_by_entity,
)

# Statuses of a visit that has taken place.
COMPLETED_STATUSES = ("completed", "Check Out")

REMINDER_COLUMNS = [
    "reminder_id",
    "due_date",
    "reminder_type",
    "client_id",
    "patient_id",
]


def get_current_appointments(
    pages: DataFrame, type_name: str | None = None
) -> DataFrame:
    """Return the latest version of each appointment in ``pages``, optionally filtered by type."""
    columns = [
        "appointment_id",
        "start_time",
        "type_name",
        "status",
        "client_id",
        "patient_id",
    ]
    latest = _get_latest_records(parse_appointment_records(pages), columns)
    return (
        latest
        if type_name is None
        else latest.filter(equals_any("type_name", type_name))
    )


def reminders_due(pages: DataFrame, days: DayRange) -> DataFrame:
    return _get_latest_records(parse_reminder_records(pages), REMINDER_COLUMNS).filter(
        days.covers("due_date")
    )


def appointment_summary(pages: DataFrame) -> DataFrame:
    """Count appointments and completed visits per type, with a total row even if ``pages`` is empty."""
    counts_by_type = (
        get_current_appointments(pages)
        .groupBy(coalesce("type_name", lit("Unspecified")).alias("type_name"))
        .agg(
            count("*").alias("appointments"),
            count_if(equals_any("status", *COMPLETED_STATUSES)).alias("completed"),
        )
    )
    scopes = create_map(lit("type"), "type_name", lit("total"), lit(""))
    scoped_counts = counts_by_type.select(
        explode(scopes).alias("scope", "type_name"), "appointments", "completed"
    )
    default_total = create_literal_df(
        pages.sparkSession, "scope string, type_name string", [("total", "")]
    )
    grouped = union_by_name([scoped_counts, default_total]).groupBy(
        "scope", "type_name"
    )
    return grouped.agg(
        total("appointments").alias("appointments"),
        total("completed").alias("completed"),
    )


def extract_staff_availability(pages: DataFrame) -> DataFrame:
    """Return each availability response's entry count and its entries as cleaned JSON text."""
    return (
        _with_json_node(
            filter_by_entity(pages, STAFF_AVAILABILITY),
            "StaffRotas",
            "StaffAvailability",
        )
        .withColumn("entries", element_count("node"))
        .select(
            "page_id",
            "clinic_id",
            "request_day",
            "entries",
            when(col("entries") > 0, to_clean_json("node")).alias("document"),
        )
    )


def compute_daily_staffing(
    pages: DataFrame, days: DayRange | None = None, clinic_id: str | None = None
) -> DataFrame:
    """Count distinct staff in the latest availability response and uncancelled bookings, per clinic and request day.

    A later empty response supersedes an earlier one, but a later failed response does not. A booking counts once,
    under the clinic and day for which it was last fetched. A query filtered by ``days`` or ``clinic_id`` must
    therefore also read other appointment pages, but only those fetched since the earliest matching page.
    """

    def apply_filters(df: DataFrame) -> DataFrame:
        return only(filter_day_range(df, "request_day", days), "clinic_id", clinic_id)

    key_columns = ["clinic_id", "request_day"]
    pages = filter_non_blank(
        filter_by_entity(pages, STAFF_AVAILABILITY, "appointment"), "clinic_id"
    ).dropna(subset="request_day")
    matching_pages = apply_filters(pages)
    if matching_pages is not pages:
        pages = pages.filter(
            col("fetched_at") >= matching_pages.agg(F.min("fetched_at")).scalar()
        )
    responses = _with_json_node(
        filter_by_entity(matching_pages, STAFF_AVAILABILITY), "StaffRotas"
    ).filter(col("node").startswith("{"))
    bookings = apply_filters(
        _get_latest_records(
            parse_appointment_records(pages), ["appointment_id", "status", *key_columns]
        )
    )
    staffing = (
        union_by_name(
            [
                matching_pages.select(*key_columns),
                responses.select(
                    *key_columns,
                    struct(feed_sort_key().alias("version"), "node").alias("answer"),
                ),
                bookings.filter(~equals_any("status", "Cancel").eqNullSafe(True)),
            ]
        )
        .groupBy(*key_columns)
        .agg(F.max("answer").alias("answer"), count("appointment_id").alias("bookings"))
    )

    raw_staff_ids = array_compact(elements("node", "struct<StaffID string>")["StaffID"])
    staff_ids = array_distinct(
        transform(array_except(raw_staff_ids, lit(["", "{}"])), leaf_text)
    )
    staff_count = when(isnotnull("answer"), zeroifnull(array_size(staff_ids)))
    return staffing.withColumn(
        "node", from_json("answer.node", "map<string,string>")["StaffAvailability"]
    ).select(
        *key_columns,
        "answer.version.page_id",
        staff_count.alias("staff"),
        "bookings",
        try_divide("bookings", staff_count).alias("bookings_per_staff"),
        when(element_count("node") > 0, to_clean_json("node")).alias("document"),
    )


def get_latest_account_summaries(pages: DataFrame) -> DataFrame:
    """Return each client's latest account summary as cleaned JSON text. Failed responses never supersede it."""
    responses = _with_json_node(
        filter_non_blank(filter_by_entity(pages, ACCOUNT_SUMMARY), "client_id"),
        "ClientAccountSummary",
    )
    summary = when(
        is_non_empty_object("node"), struct(feed_sort_key().alias("version"), "node")
    )
    return (
        responses.groupBy("client_id")
        .agg(count("*").alias("responses"), F.max(summary).alias("latest"))
        .withColumn("document", to_clean_json("latest.node"))
        .select(
            "client_id",
            "responses",
            "latest.version.page_id",
            array_size(array_compact(property_values("document"))).alias(
                "filled_fields"
            ),
            "document",
        )
    )


def _get_latest_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest valid version of each record, keyed by the first of ``columns``."""
    return collapse_versions(
        sound(records).select(*columns, "version"), columns[:1]
    ).select(*columns)


def _with_json_node(pages: DataFrame, root_key: str, *nested_keys: str) -> DataFrame:
    """Add a ``node`` column with the text of the JSON value at the given key path in ``body``."""
    node = parse_document("body", "map<string,string>")[root_key]
    for key in nested_keys:
        node = from_json(node, "map<string,string>")[key]
    return pages.withColumn("node", evaluate_once(node))
