"""Reports on stored appointments, medical conditions and lab work.

Booked start times are often missing, so appointments are dated by check-out time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    when,
)

from pawledger.functions.amounts import percent, percent_change
from pawledger.functions.tags import condition_group, is_no_show
from pawledger.functions.text import equals_any
from pawledger.functions.times import (
    to_day,
    format_year_month,
    truncate_to_month,
    seconds_between,
)
from pawledger.operators.filters import filter_billed_lines, filter_non_blank


def daily_footfall(appointments: DataFrame) -> DataFrame:
    return (
        appointments.filter(
            equals_any("appointment_status", "Check Out") & isnotnull("check_out_time")
        )
        .groupBy(to_day("check_out_time").alias("day"))
        .agg(
            count_distinct("client_id").alias("unique_customers"),
            count("*").alias("total_visits"),
        )
        .orderBy("day")
    )


def daily_appointments(
    appointments: DataFrame, time_column: str = "check_out_time"
) -> DataFrame:
    grouped_by_day = appointments.groupBy(to_day(time_column).alias("day"))
    return grouped_by_day.agg(count("*").alias("appointments")).orderBy("day")


def no_show_summary(appointments: DataFrame) -> DataFrame:
    return appointments.agg(
        count("*").alias("total"),
        count_if(equals_any("appointment_status", "Cancel")).alias("cancelled"),
        count_if(is_no_show()).alias("no_shows"),
    )


def top_conditions(
    appointments: DataFrame, lines: DataFrame, species: str
) -> DataFrame:
    """Count visits per condition group for patients that were ever billed as ``species``."""
    patients = (
        lines.filter(equals_any("patient_species", species))
        .select("patient_id")
        .distinct()
    )
    return (
        _count_visits_per_patient(appointments)
        .join(patients, "patient_id")
        .groupBy("condition_group")
        .agg(F.sum("visits").alias("visits"))
        .orderBy(desc("visits"), "condition_group")
    )


def conditions_by_species(appointments: DataFrame, lines: DataFrame) -> DataFrame:
    """Count visits per species and condition group. A patient billed as two species counts under both."""
    patient_species = (
        filter_non_blank(lines, "patient_species")
        .select("patient_id", "patient_species")
        .distinct()
    )
    return (
        _count_visits_per_patient(appointments)
        .join(patient_species, "patient_id")
        .groupBy("patient_species", "condition_group")
        .agg(F.sum("visits").alias("visits"))
    )


def monthly_condition_trends(appointments: DataFrame) -> DataFrame:
    """Count visits per month and condition group, with their share of the month and month-over-month change."""
    monthly_visits = (
        _with_condition(appointments.filter(isnotnull("check_out_time")))
        .groupBy(truncate_to_month("check_out_time").alias("month"), "condition_group")
        .agg(count("*").alias("visits"))
    )
    condition_window = Window.partitionBy("condition_group").orderBy("month")
    is_consecutive_month = lag("month").over(condition_window) == add_months(
        "month", -1
    )
    visits = col("visits")
    trends = monthly_visits.withColumns(
        {
            "share_pct": percent(
                visits, F.sum(visits).over(Window.partitionBy("month"))
            ),
            "previous_visits": when(
                is_consecutive_month, lag(visits).over(condition_window)
            ).otherwise(0),
        }
    )
    return trends.withColumns(
        {
            "month": format_year_month("month"),
            "change_pct": percent_change(visits, col("previous_visits")),
        }
    )


def pending_lab_reports(lab_reports: DataFrame) -> DataFrame:
    return (
        lab_reports.filter(equals_any("status", "Pending"))
        .select(
            "lab_report_id",
            "patient_name",
            "client_name",
            "plan_item_name",
            "report_date",
        )
        .orderBy(desc("report_date"), "lab_report_id")
    )


def link_lab_reports(lab_reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Left-join each lab report to the lines that bill it. Unbilled reports appear once with null line columns.

    Few lines bill lab work, so a semi join filters the lines before the left join.
    """
    reports = lab_reports.select("lab_report_id", "sales_id", "status")
    line_columns = ["invoice_id", "invoice_date", "cancelled", "total"]
    billed_lines = filter_billed_lines(lines).select(
        "sales_id", col("id").alias("line_id"), *line_columns
    )
    lab_lines = billed_lines.join(
        reports.select("sales_id").distinct(), "sales_id", "semi"
    )
    joined = reports.join(lab_lines, "sales_id", "left")
    return joined.select(
        "lab_report_id", "line_id", "sales_id", "status", *line_columns
    )


def lab_turnaround(lab_reports: DataFrame) -> DataFrame:
    """Return report counts, pending counts and turnaround time in hours per clinic and category.

    A result dated before its report is a recording error and is excluded from the turnaround metrics.
    """
    seconds = seconds_between("report_date", "result_date")
    hours = when(col("result_date") >= col("report_date"), seconds / 3600)
    return lab_reports.groupBy("clinic_id", "plan_category_name").agg(
        count("*").alias("reports"),
        count_if(equals_any("status", "Pending")).alias("pending"),
        count(hours).alias("timed"),
        avg(hours).alias("mean_hours"),
        F.max(hours).alias("longest_hours"),
    )


def _with_condition(appointments: DataFrame) -> DataFrame:
    return appointments.withColumn("condition_group", condition_group()).filter(
        isnotnull("condition_group")
    )


def _count_visits_per_patient(appointments: DataFrame) -> DataFrame:
    return (
        _with_condition(appointments)
        .groupBy("patient_id", "condition_group")
        .agg(count("*").alias("visits"))
    )
