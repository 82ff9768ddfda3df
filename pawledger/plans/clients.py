"""Client reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import clients, households, tagging
from pawledger.plans.defaults import FINANCIAL_YEAR
from pawledger.plans.revenue import read_tagged_invoices
from pawledger.schemas import (
    APPOINTMENTS,
    INVOICE_ITEMS,
    INVOICE_LINES,
    INVOICES,
    LAB_REPORTS,
    PATIENTS,
    PAYMENTS,
    PET_OWNERS,
)
from pawledger.sources.warehouse import open_tables, read_table


def top_clients(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR, limit: int = 15
) -> DataFrame:
    """Return the top client accounts by spend."""
    return clients.top_clients(
        read_tagged_invoices(open_tables(spark, data_dir), days), limit
    )


def top_clients_by_contact(
    spark: SparkSession, data_dir: str, days: DayRange | None = None, limit: int = 10
) -> DataFrame:
    """Return the top clients by spend, combining accounts with the same name and mobile number."""
    return clients.top_clients_by_contact(
        read_table(spark, data_dir, INVOICE_LINES, days), limit
    )


def client_shift_pattern(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Classify each client as visiting by day, by night or both, with visits and spend per shift."""
    return clients.client_shift_pattern(read_table(spark, data_dir, INVOICES, days))


def client_shift_segments(
    spark: SparkSession, data_dir: str, days: DayRange = FINANCIAL_YEAR
) -> DataFrame:
    """Aggregate clients, visits and spend by shift segment: day only, night only or both."""
    return clients.client_shift_segments(client_shift_pattern(spark, data_dir, days))


def tag_new_clients(
    spark: SparkSession,
    data_dir: str,
    anchor: date = FINANCIAL_YEAR.first,
    batch_days: int = 7,
) -> DataFrame:
    """Compare each invoice's new-client flag under daily loads and multi-day batch loads."""
    tables = open_tables(spark, data_dir)
    return tagging.compare_new_client_tags(
        tables.read(INVOICES), tables.read(PET_OWNERS), anchor, batch_days
    )


def monthly_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client records by month of first activity."""
    return clients.monthly_new_clients(read_table(spark, data_dir, PET_OWNERS))


def repeat_clients(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return clients with more than one active invoice, most frequent first."""
    tables = open_tables(spark, data_dir)
    return clients.repeat_clients(
        tables.read(PET_OWNERS), tables.read(INVOICE_LINES, days)
    )


def client_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each client's last billed visit."""
    tables = open_tables(spark, data_dir)
    return clients.client_last_visit(
        tables.read(PET_OWNERS), tables.read(INVOICE_LINES)
    )


def new_vs_returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning clients per day and per month."""
    return clients.new_vs_returning_clients(read_table(spark, data_dir, INVOICE_LINES))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in later months for each monthly cohort of new clients."""
    return clients.cohort_retention(read_table(spark, data_dir, INVOICES))


def approx_active_clients(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Estimate distinct clients and patients per clinic, per month and overall, using sketches."""
    return clients.estimate_active_clients(
        read_table(spark, data_dir, INVOICE_LINES, days)
    )


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client summarizing billing, payments, pets, appointments and pending lab work."""
    tables = open_tables(spark, data_dir)
    input_tables = (
        PET_OWNERS,
        INVOICES,
        INVOICE_ITEMS,
        PAYMENTS,
        PATIENTS,
        APPOINTMENTS,
        LAB_REPORTS,
    )
    return clients.client_profile(*map(tables.read, input_tables))


def link_owner_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into households by shared phone numbers and email addresses, with each household's spend."""
    tables = open_tables(spark, data_dir)
    return households.link_households(tables.read(PET_OWNERS), tables.read(INVOICES))
