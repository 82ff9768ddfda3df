"""Reports on stored appointments, medical conditions and lab work."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import clinical
from pawledger.operators.filters import filter_half_open_range
from pawledger.operators.frames import count_by
from pawledger.plans.defaults import BOOKS_CLOSED
from pawledger.schemas import APPOINTMENTS, INVOICE_LINES, LAB_REPORTS
from pawledger.sources.warehouse import open_tables, read_table

BOOKS_END_EXCLUSIVE = datetime.combine(BOOKS_CLOSED + timedelta(days=1), time.min)


def daily_footfall(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BOOKS_END_EXCLUSIVE - timedelta(days=20),
    end: datetime = BOOKS_END_EXCLUSIVE,
) -> DataFrame:
    """Count customers and completed visits per day, for check-out times in ``[start, end)``."""
    appointments = read_table(
        spark, data_dir, APPOINTMENTS, DayRange(start.date(), end.date())
    )
    return clinical.daily_footfall(
        filter_half_open_range(appointments, "check_out_time", start, end)
    )


def daily_appointments(
    spark: SparkSession, data_dir: str, time_column: str = "check_out_time"
) -> DataFrame:
    """Count appointments per day, regardless of status."""
    return clinical.daily_appointments(
        read_table(spark, data_dir, APPOINTMENTS), time_column
    )


def appointments_by_type(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count appointments by raw appointment type."""
    return count_by(
        read_table(spark, data_dir, APPOINTMENTS, days),
        "appointment_type_name",
        "appointments",
    )


def no_show_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total appointments, cancellations and no-shows."""
    return clinical.no_show_summary(read_table(spark, data_dir, APPOINTMENTS))


def top_conditions(
    spark: SparkSession, data_dir: str, species: str = "Canine"
) -> DataFrame:
    """Return the conditions with the most visits for one species."""
    tables = open_tables(spark, data_dir)
    return clinical.top_conditions(
        tables.read(APPOINTMENTS), tables.read(INVOICE_LINES), species
    )


def conditions_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by species and condition."""
    tables = open_tables(spark, data_dir)
    return clinical.conditions_by_species(
        tables.read(APPOINTMENTS), tables.read(INVOICE_LINES)
    )


def monthly_condition_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trends per condition, to help identify seasonality and outbreaks."""
    return clinical.monthly_condition_trends(read_table(spark, data_dir, APPOINTMENTS))


def lab_reports_by_category(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count lab reports by raw category."""
    return count_by(
        read_table(spark, data_dir, LAB_REPORTS, days), "plan_category_name", "reports"
    )


def pending_lab_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab reports that have no result yet, newest first."""
    return clinical.pending_lab_reports(read_table(spark, data_dir, LAB_REPORTS))


def link_lab_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lab report to its invoice line, to identify unbilled lab work."""
    tables = open_tables(spark, data_dir)
    return clinical.link_lab_reports(
        tables.read(LAB_REPORTS), tables.read(INVOICE_LINES)
    )


def lab_turnaround(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Compute lab turnaround time by clinic and type of lab work."""
    return clinical.lab_turnaround(read_table(spark, data_dir, LAB_REPORTS, days))
