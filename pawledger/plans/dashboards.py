"""Dashboards: multiple reports computed from one snapshot of the tables and written as one JSON document."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, struct

from pawledger.days import DayRange
from pawledger.functions.amounts import QUANTITY_TOTAL
from pawledger.jobs.daily_totals import read_totals_or_facts
from pawledger.jobs.facts import load_range
from pawledger.operators import front_desk, inventory, periods, revenue, totals
from pawledger.operators.frames import union_by_name
from pawledger.operators.payments import payment_methods
from pawledger.plans.defaults import BOOKS_CLOSED, FINANCIAL_YEAR, TODAY
from pawledger.plans.revenue import read_invoices_or_totals, summarise_periods
from pawledger.schemas import FEED_PAGES, INVOICE_ITEMS, INVOICES, PAYMENTS, STOCK
from pawledger.session import Planner, persisted_together, new_scratch_path
from pawledger.sources.json_files import write_json_document
from pawledger.sources.tables import TableSource
from pawledger.sources.warehouse import open_tables, open_warehouse

QUARTER_TO_DATE = DayRange(date(2026, 4, 1), TODAY)

# The label column and primary metric column of each panel.
_PANEL_METRIC_COLUMNS = {
    "revenue_by_shift": ("shift", "revenue"),
    "species_breakdown": ("species_group", "revenue"),
    "category_revenue_shares": ("std_category", "revenue"),
    "top_subcategories": ("sub_category", "revenue"),
    "pharmacy_service_split": ("revenue_type", "revenue"),
    "payment_methods": ("method", "amount"),
    "stock_summary": ("stock_status", "skus"),
    "top_stock_subcategories": ("sub_category", "stock_value"),
    "top_food_stock": ("stock_name", "stock_value"),
    "stock_alerts": ("stock_name", "onhand_qty"),
    "period_comparison": ("period", "value"),
}
_HEADLINE_KPIS = (
    "revenue",
    "invoices",
    "collected",
    "outstanding",
    "returned_amount",
    "new_client_invoices",
    "clients",
    "collection_pct",
)


def plan_range_totals(tables: TableSource, days: DayRange) -> list[Planner]:
    """Return planners for a date range's invoice, item and payment totals and its distinct counts.

    Row counts are bounded by the number of sub-categories and payment methods, regardless of invoice volume.
    If the warehouse stores daily totals, only the distinct counts scan the fact tables.
    """
    return [
        lambda: totals.invoice_totals(read_invoices_or_totals(tables, days)),
        lambda: totals.item_totals(read_totals_or_facts(tables, INVOICE_ITEMS, days)),
        lambda: totals.method_totals(read_totals_or_facts(tables, PAYMENTS, days)),
        lambda: totals.distinct_counts(
            tables.read(INVOICES, days), tables.read(INVOICE_ITEMS, days)
        ),
    ]


@contextmanager
def dashboard_panels(
    tables: TableSource, days: DayRange, as_of: date | None = None
) -> Iterator[dict[str, Planner]]:
    """Yield a date range's panel planners by name, plus panels for the periods ending on ``as_of`` if given.

    Stock has no history, so its panels show the current state. Only the :func:`plan_range_totals` results and
    the period metrics are cached while the context is open.
    """
    period_planners = (
        [partial(summarise_periods, tables, periods.rolling_periods(as_of))]
        if as_of
        else []
    )
    with persisted_together(
        tables.spark, [*plan_range_totals(tables, days), *period_planners]
    ) as cached_dfs:
        period_panels = _period_panels(cached_dfs.pop()) if as_of else {}
        yield _range_panels(*cached_dfs) | period_panels | _stock_panels(
            tables.read(STOCK)
        )


def _range_panels(
    invoices: DataFrame, items: DataFrame, payments: DataFrame, counts: DataFrame
) -> dict[str, Planner]:
    invoices_with_clients = union_by_name(
        [invoices, counts.select("clients", lit(False).alias("cancelled"))]
    )
    # The totals are small, so coalesce to one partition and run each panel as a single task with no shuffle.
    invoices, items, payments = (
        df.coalesce(1) for df in (invoices_with_clients, items, payments)
    )
    return {
        "revenue_kpis": partial(revenue.revenue_kpis, invoices, payments),
        "revenue_by_shift": partial(revenue.revenue_by_shift, invoices),
        "species_breakdown": partial(totals.species_from_totals, items, counts),
        "category_revenue_shares": partial(revenue.category_shares, items, invoices),
        "top_subcategories": partial(revenue.top_subcategories, items),
        "pharmacy_service_split": partial(
            totals.pharmacy_split_from_totals, items, counts
        ),
        "payment_methods": partial(payment_methods, payments),
    }


def _period_panels(comparison: DataFrame) -> dict[str, Planner]:
    changes_planner = partial(periods.period_changes, comparison.coalesce(1))
    return {"period_comparison": lambda: comparison, "period_changes": changes_planner}


def _stock_panels(stock: DataFrame) -> dict[str, Planner]:
    return {
        "stock_summary": partial(inventory.stock_summary, stock),
        "top_stock_subcategories": partial(inventory.top_stock_subcategories, stock),
        "top_food_stock": partial(inventory.top_food_stock, stock),
        "stock_alerts": partial(inventory.stock_alerts, stock),
    }


def write_dashboard(
    tables: TableSource, days: DayRange, as_of: date, path: str
) -> DataFrame:
    """Write the panels for a date range and the periods ending on ``as_of``, and return the document as one row."""
    with dashboard_panels(tables, days, as_of) as panels:
        return write_json_document(
            tables.spark,
            path,
            {"from_day": days.first, "to_day": days.last, "as_of": as_of},
            panels,
        )


def business_dashboard(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = FINANCIAL_YEAR,
    as_of: date = BOOKS_CLOSED,
    output: str | None = None,
) -> DataFrame:
    """Write all panels and the period comparison in full, and return the primary metric of each panel row."""
    path = output or new_scratch_path(spark, "dashboard.json")
    document = write_dashboard(open_tables(spark, data_dir), days, as_of, path)

    kpis = col("revenue_kpis")[0]
    series = [
        _build_series(name, col(f"{name}.{label_col}"), col(f"{name}.{value_col}"))
        for name, (label_col, value_col) in _PANEL_METRIC_COLUMNS.items()
    ]
    series.append(
        _build_series(
            "revenue_kpis",
            lit(list(_HEADLINE_KPIS)),
            array(*(kpis[name] for name in _HEADLINE_KPIS)),
        )
    )
    return (
        document.withColumn(
            "period_comparison",
            F.filter("period_comparison", lambda row: row["metric"] == "revenue"),
        )
        .select(inline(array(*series)))
        .select("panel", inline(arrays_zip("label", "value")))
    )


def live_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = QUARTER_TO_DATE,
    load_first: bool = True,
    warehouse_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Optionally load a date range, write its panels and feed appointments, and return the totals as one row."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    if load_first:
        load_range(warehouse, days)
    appointments_planner = partial(
        front_desk.appointment_summary, warehouse.read(FEED_PAGES, days)
    )
    header = {"from_day": days.first, "to_day": days.last}
    with dashboard_panels(warehouse, days) as panels:
        sections = {"appointments": appointments_planner} | panels
        document = write_json_document(
            spark,
            output or new_scratch_path(spark, "live_dashboard.json"),
            header,
            sections,
        )

    kpis = col("revenue_kpis")[0]
    appointments = _find_panel_row("appointments", "scope", "total")
    metrics = {
        "invoices": kpis["invoices"],
        "revenue": kpis["revenue"],
        "day_revenue": _find_panel_row("revenue_by_shift", "shift", "Day")["revenue"],
        "night_revenue": _find_panel_row("revenue_by_shift", "shift", "Night")[
            "revenue"
        ],
        "new_client_invoices": kpis["new_client_invoices"],
        "collected": kpis["collected"],
        "pharmacy_revenue": _find_panel_row(
            "pharmacy_service_split", "revenue_type", "Pharmacy"
        )["revenue"],
        "service_revenue": _find_panel_row(
            "pharmacy_service_split", "revenue_type", "Service"
        )["revenue"],
        "stock_valuation": col("stock_summary")[0]["total_valuation"],
        "appointments": appointments["appointments"],
        "completed": appointments["completed"],
    }
    return document.select(*(metric.alias(name) for name, metric in metrics.items()))


def _build_series(panel: str, labels: Column, values: Column) -> Column:
    typed_values = values.cast(f"array<{QUANTITY_TOTAL}>")
    return struct(
        lit(panel).alias("panel"), labels.alias("label"), typed_values.alias("value")
    )


def _find_panel_row(panel: str, column: str, label: str) -> Column:
    return F.filter(panel, lambda row: row[column] == label)[0]
