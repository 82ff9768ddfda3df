"""Reports for client recalls, product bundling and clinic capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import habits
from pawledger.plans.defaults import BOOKS_CLOSED
from pawledger.schemas import APPOINTMENTS, INVOICE_LINES, PET_OWNERS
from pawledger.sources.warehouse import open_tables, read_table


def lapsed_clients(
    spark: SparkSession, data_dir: str, as_of: date = BOOKS_CLOSED
) -> DataFrame:
    """Return a recall list of regular clients who are long overdue relative to their usual visit interval."""
    tables = open_tables(spark, data_dir)
    return habits.lapsed_clients(
        tables.read(PET_OWNERS), tables.read(INVOICE_LINES), as_of
    )


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    min_baskets: int = 3,
) -> DataFrame:
    """Return pairs of products and services that are billed together, with their lift."""
    return habits.find_product_pairs(
        read_table(spark, data_dir, INVOICE_LINES, days), min_baskets
    )


def clinic_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concurrent patient counts and durations per clinic and day."""
    return habits.compute_occupancy(read_table(spark, data_dir, APPOINTMENTS))
