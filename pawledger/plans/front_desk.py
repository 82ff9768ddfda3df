"""Front desk reports: daily appointments, reminders, staffing, account summaries and searches."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer, zeroifnull

from pawledger.days import DayRange
from pawledger.jobs.reminders import read_feed_reminders_due
from pawledger.operators import front_desk, search
from pawledger.operators.filters import only
from pawledger.operators.frames import union_by_name
from pawledger.plans.defaults import FINANCIAL_YEAR, TODAY
from pawledger.schemas import FEED_PAGES, PATIENTS, PET_OWNERS, STOCK
from pawledger.session import run_concurrently, cut_lineage, new_scratch_path
from pawledger.sources.json_files import write_json_document
from pawledger.sources.tables import TableSource
from pawledger.sources.warehouse import open_tables, read_table

LAST_FOUR_WEEKS = DayRange.ending(TODAY, 28)
COMING_WEEK = DayRange(TODAY, TODAY + timedelta(days=7))

# Default searches that run when no search criteria are given.
SAVED_CLIENT_SEARCHES = (
    {"text": "kor", "first_visit": FINANCIAL_YEAR},
    {"text": "100"},
)
SAVED_PATIENT_SEARCHES = (
    {
        "text": "bel",
        "species": "Canine",
        "first_seen": DayRange(date(2023, 1, 1), date(2026, 5, 31)),
    },
    {"text": "310"},
)


def appointment_summary(
    spark: SparkSession, data_dir: str, days: DayRange = LAST_FOUR_WEEKS
) -> DataFrame:
    """Count total and completed appointments in the feed, per type and overall."""
    return front_desk.appointment_summary(read_table(spark, data_dir, FEED_PAGES, days))


def appointments_on_day(
    spark: SparkSession,
    data_dir: str,
    day: date = TODAY,
    type_name: str | None = "Consultation",
) -> DataFrame:
    """Return the latest fetched appointments for one day, filtered by ``type_name`` unless it is None."""
    return front_desk.get_current_appointments(
        read_table(spark, data_dir, FEED_PAGES, DayRange.on(day)), type_name
    )


def reminders_due(
    spark: SparkSession, data_dir: str, days: DayRange = COMING_WEEK
) -> DataFrame:
    """Return the vaccination, follow-up and other reminders due in the date range."""
    return read_feed_reminders_due(open_tables(spark, data_dir), days)


def write_briefing(
    tables: TableSource, day: date, path: str, limit: int = 20
) -> tuple[DataFrame, dict[str, int]]:
    """Write a daily briefing and return its sections as one row, with each section's row count before ``limit``."""
    spark, days = tables.spark, DayRange.on(day)
    queries = {
        "appointments": front_desk.get_current_appointments(
            tables.read(FEED_PAGES, days)
        ),
        "reminders": read_feed_reminders_due(tables, days),
    }
    sections = dict(
        zip(
            queries,
            run_concurrently(
                spark, (partial(cut_lineage, df) for df in queries.values())
            ),
        )
    )
    row_counts = dict(
        zip(sections, run_concurrently(spark, (df.count for df in sections.values())))
    )
    section_planners = {
        name: partial(df.orderBy(df.columns[0]).limit, limit)
        for name, df in sections.items()
    }
    return (
        write_json_document(
            spark, path, {"day": day, "totals": row_counts}, section_planners
        ),
        row_counts,
    )


def daily_briefing(
    spark: SparkSession,
    data_dir: str,
    day: date = TODAY,
    limit: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Write a JSON document with the day's appointment and reminder counts and the first ``limit`` rows of each.

    Returns the record ids in the document. An empty section produces a single row at position 0.
    """
    path = output or new_scratch_path(spark, "briefing.json")
    document, row_counts = write_briefing(
        open_tables(spark, data_dir), day, path, limit
    )
    return union_by_name(
        document.select(posexplode_outer(f"{section}.{id_col}")).select(
            lit(section).alias("section"),
            zeroifnull(col("pos") + 1).alias("position"),
            col("col").alias("record_id"),
            lit(row_counts[section]).cast("bigint").alias("total"),
        )
        for section, id_col in (
            ("appointments", "appointment_id"),
            ("reminders", "reminder_id"),
        )
    )


def staff_availability_documents(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    clinic_id: str | None = None,
) -> DataFrame:
    """Extract staff availability from the landed responses, optionally filtered to one clinic."""
    return front_desk.extract_staff_availability(
        only(read_table(spark, data_dir, FEED_PAGES, days), "clinic_id", clinic_id)
    )


def clinic_day_staffing(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    clinic_id: str | None = None,
    with_document: bool = False,
) -> DataFrame:
    """Compare available staff with bookings per clinic and day, optionally including the availability document."""
    staffing = front_desk.compute_daily_staffing(
        read_table(spark, data_dir, FEED_PAGES), days, clinic_id
    )
    return staffing if with_document else staffing.drop("document")


def client_account_summaries(
    spark: SparkSession, data_dir: str, client_id: str | None = None
) -> DataFrame:
    """Return the latest account summary for each client, optionally filtered to one client."""
    return front_desk.get_latest_account_summaries(
        only(read_table(spark, data_dir, FEED_PAGES), "client_id", client_id)
    )


def search_clients(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    first_visit: DayRange | None = None,
) -> DataFrame:
    """Search clients by id, name or phone and by first visit date. Run the saved searches if no criteria are given."""
    owners = read_table(spark, data_dir, PET_OWNERS)
    if (text, first_visit) == (None, None):
        return union_by_name(
            search.search_clients(owners, **criteria)
            for criteria in SAVED_CLIENT_SEARCHES
        )
    return search.search_clients(owners, text or "", first_visit)


def search_patients(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    species: str | None = None,
    first_seen: DayRange | None = None,
) -> DataFrame:
    """Search patients by id or name, species and first-seen date. Run the saved searches if no criteria are given."""
    patients = read_table(spark, data_dir, PATIENTS)
    if (text, species, first_seen) == (None, None, None):
        return union_by_name(
            search.search_patients(patients, **criteria)
            for criteria in SAVED_PATIENT_SEARCHES
        )
    return search.search_patients(patients, text or "", species, first_seen)


def search_stock(
    spark: SparkSession,
    data_dir: str,
    category: str = "prescription 1",
    limit: int = 200,
) -> DataFrame:
    """Search stock levels by a substring of the category name."""
    return search.search_stock(read_table(spark, data_dir, STOCK), category, limit)
