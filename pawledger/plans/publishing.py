"""Refresh the dashboard and briefing and publish them to a fixed location."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pawledger.days import DayRange
from pawledger.functions.amounts import MONEY_TOTAL
from pawledger.jobs.daily_totals import refresh_totals
from pawledger.jobs.facts import RangeLoadResult, run_incremental_load
from pawledger.jobs.reminders import load_reminders_incrementally
from pawledger.jobs.stock import StockRefreshResult
from pawledger.operators.frames import cross_join_totals, union_by_name
from pawledger.plans.dashboards import write_dashboard
from pawledger.plans.defaults import TODAY
from pawledger.plans.front_desk import write_briefing
from pawledger.session import run_concurrently, new_scratch_path
from pawledger.sources.json_files import get_latest_version_dir, new_edition
from pawledger.sources.warehouse import Warehouse, open_warehouse

RUN_DAYS = (date(2026, 5, 31), date(2026, 6, 15), TODAY)

_DASHBOARD_HEADLINES_SCHEMA = f"""as_of date,
    revenue_kpis array<struct<
        invoices bigint, revenue {MONEY_TOTAL}, collected {MONEY_TOTAL}, new_client_invoices bigint>>,
    stock_summary array<struct<total_skus bigint, total_valuation {MONEY_TOTAL}>>"""
_BRIEFING_HEADLINES_SCHEMA = "totals struct<appointments bigint, reminders bigint>"


@dataclass(frozen=True)
class PublishResult:
    """The published version directory and the results of the preceding load and stock refresh."""

    edition: str
    load: RangeLoadResult
    stock: StockRefreshResult


def publish_reports(warehouse: Warehouse, place: str, as_of: date) -> PublishResult:
    """Catch up to a day, then publish its ``briefing.json`` and its month's ``dashboard.json`` so far.

    Both become current together, as a new edition in ``place``, so a run that fails leaves the earlier
    ones in force. A refused stock snapshot is reported, and the old stock is shown.
    """
    warehouse.refresh()
    tables = warehouse.with_pages_until(as_of)
    load_result, stock_result = run_incremental_load(tables, as_of)
    load_reminders_incrementally(tables)
    refresh_totals(tables)
    with new_edition(warehouse.spark, place) as version_dir:
        write_tasks = (
            lambda: write_dashboard(
                tables,
                DayRange(as_of.replace(day=1), as_of),
                as_of,
                f"{version_dir}/dashboard.json",
            ),
            lambda: write_briefing(tables, as_of, f"{version_dir}/briefing.json"),
        )
        run_concurrently(warehouse.spark, write_tasks)
    return PublishResult(version_dir, load_result, stock_result)


def read_published_headlines(spark: SparkSession, place: str) -> DataFrame:
    """Return one row of headline metrics from the latest version published under ``place``."""
    version_dir = get_latest_version_dir(spark, place)
    dashboard = spark.read.json(
        f"{version_dir}/dashboard.json", _DASHBOARD_HEADLINES_SCHEMA, mode="FAILFAST"
    )
    briefing = spark.read.json(
        f"{version_dir}/briefing.json", _BRIEFING_HEADLINES_SCHEMA, mode="FAILFAST"
    )
    kpis = dashboard.withColumns(
        {panel: col(panel)[0] for panel in ("revenue_kpis", "stock_summary")}
    )
    return cross_join_totals(
        kpis.select("as_of", "revenue_kpis.*", "stock_summary.*"),
        briefing.select("totals.*"),
    )


def refresh_published_reports(
    spark: SparkSession,
    data_dir: str,
    run_days: Sequence[date] = RUN_DAYS,
    warehouse_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load and publish for each day in order, and return the headline metrics read back after each run."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    output_dir = output or new_scratch_path(spark, "reports")
    headlines = []
    for day in run_days:
        publish_reports(warehouse, output_dir, day)
        headlines.append(read_published_headlines(spark, output_dir))
    return union_by_name(headlines)
