"""Vaccination and follow-up reminders, and whether they led to a visit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from pawledger.functions.text import blank_as_null, is_non_empty
from pawledger.functions.times import to_day
from pawledger.operators.filters import active_lines, filter_non_blank
from pawledger.operators.skew import with_group_aggregates

OUTCOMES = ("visited", "open", "missed")


def get_latest_reminders(history: DataFrame) -> DataFrame:
    """Return the latest version of each reminder in the exported history."""
    latest = F.max(
        struct(
            "id", "due_date", "reminder_type", "client_id", "patient_id", "clinic_id"
        )
    )
    return (
        history.groupBy("reminder_id")
        .agg(latest.alias("latest"))
        .select("reminder_id", "latest.*")
        .drop("id")
    )


def match_follow_up_visits(
    reminders: DataFrame, lines: DataFrame, as_of: date, window_days: int
) -> DataFrame:
    """Match each reminder due by ``as_of`` to the patient's first ``visit_day`` within ``window_days`` of the due date.

    The ``outcome`` is visited if there is a match, missed if the window has ``closed`` without one, and open
    otherwise. One visit may match several reminders. The range join is bucketed: dates are split into
    window-sized buckets, so each reminder joins to one small array of the patient's visit days in its
    own bucket and the next.
    """

    def date_bucket(date_column: str) -> Column:
        return floor(unix_date(date_column) / (window_days + 1))

    visits = (
        filter_non_blank(active_lines(lines), "patient_id")
        .select("patient_id", to_day("invoice_date").alias("day"))
        .filter(col("day") <= as_of)
        .withColumn(
            "stretch", explode(array(date_bucket("day") - 1, date_bucket("day")))
        )
        .groupBy("patient_id", "stretch")
        .agg(collect_set("day").alias("days"))
    )
    # Reminders without a patient are common and never match, so salt their join key to avoid skew.
    join_bucket = when(is_non_empty("patient_id"), date_bucket("due_date")).otherwise(
        F.hash("reminder_id")
    )
    due_reminders = reminders.filter(col("due_date") <= as_of).withColumn(
        "stretch", join_bucket
    )
    window_end = date_add("due_date", window_days)
    first_visit = array_min(
        F.filter("days", lambda day: day.between(col("due_date"), window_end))
    )
    outcome = (
        when(isnotnull("visit_day"), "visited")
        .when(col("closed"), "missed")
        .otherwise("open")
    )
    return (
        due_reminders.join(visits, ["patient_id", "stretch"], "left")
        .withColumns({"visit_day": first_visit, "closed": window_end <= as_of})
        .select(
            "reminder_id",
            coalesce(blank_as_null("reminder_type"), lit("Unspecified")).alias(
                "reminder_type"
            ),
            "patient_id",
            "due_date",
            "visit_day",
            outcome.alias("outcome"),
            "closed",
        )
    )


def with_type_rates(follow_ups: DataFrame) -> DataFrame:
    """Add each reminder type's closed count and visit rate to the output of :func:`match_follow_up_visits`."""
    return with_group_aggregates(
        follow_ups, "reminder_type", "reminder_id", *_visit_rate_aggregates("type_")
    ).select(*follow_ups.drop("closed").columns, "type_closed", "type_visit_rate")


def count_outcomes_by_type(follow_ups: DataFrame) -> DataFrame:
    """Count the output of :func:`match_follow_up_visits` by reminder type and outcome.

    The visit rate excludes open windows, which would bias it upward.
    """
    outcome_counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    return follow_ups.groupBy("reminder_type").agg(
        count("*").alias("reminders"), *outcome_counts, *_visit_rate_aggregates()
    )


def _visit_rate_aggregates(prefix: str = "") -> list[Column]:
    closed_count = count_if("closed")
    visited_count = count_if(col("closed") & isnotnull("visit_day"))
    return [
        closed_count.alias(f"{prefix}closed"),
        try_divide(visited_count, closed_count).alias(f"{prefix}visit_rate"),
    ]
