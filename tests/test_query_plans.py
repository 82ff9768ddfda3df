"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from pawledger.plans.catalog import discover_plans
from pawledger.plans.dashboards import dashboard_panels
from pawledger.plans.defaults import FINANCIAL_YEAR
from pawledger.sources.warehouse import open_tables

REPORT_MODULES = (
    "revenue",
    "payments",
    "sales",
    "clients",
    "inventory",
    "clinical",
    "front_desk",
    "audits",
    "habits",
)
REPORTS = [
    name
    for name, plan in discover_plans().items()
    if plan.__module__.rpartition(".")[2] in REPORT_MODULES
]


@pytest.fixture(scope="module")
def physical_plan(spark, empty_dir):
    """Return a function that renders a physical plan as if no table were small enough to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(name, **kwargs):
        return (
            discover_plans()[name](session, empty_dir, **kwargs)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    return get_physical_plan


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_forced_broadcast_or_python_udf(physical_plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|InPandas|InArrow", physical_plan(name)
    )


def test_date_range_is_pushed_down_and_columns_are_pruned(physical_plan):
    scan = physical_plan("hourly_distribution").partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(invoice_date,2025-04-01T00:00)" in scan
    assert "LessThan(invoice_date,2026-04-01T00:00)" in scan
    assert "client_id" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "flatten_invoice_items",
        "validate_stock_snapshots",
        "extract_completeness",
        "reminders_due",
    ],
)
def test_bodies_are_parsed_in_one_step_and_entity_filter_is_pushed_down(
    physical_plan, name
):
    plan = physical_plan(name)
    assert (
        sum("from_json" in node and "body#" in node for node in plan.splitlines()) == 1
    )
    assert "entity" in plan.partition("PushedFilters")[2].partition("ReadSchema")[0]


def test_stock_alerts_scan_once_and_apply_group_limit_before_shuffle(physical_plan):
    plan = physical_plan("stock_alerts")
    assert plan.count("FileScan") == 1 and "rangepartitioning" not in plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*15, Partial", plan)


def test_link_lab_reports_scans_invoice_lines_once(physical_plan):
    assert physical_plan("link_lab_reports").count("invoice_lines.parquet") == 1


def test_dashboard_panels_share_cached_scans_for_totals_and_distinct_counts(
    spark, empty_dir
):
    scans = set()
    with dashboard_panels(open_tables(spark, empty_dir), FINANCIAL_YEAR) as panels:
        for name, panel in panels.items():
            plan = panel()._jdf.queryExecution().executedPlan().toString()
            if "stock" in name:
                assert plan.count("FileScan") == 1 and "InMemoryRelation" not in plan
            else:
                scans |= set(re.findall(r"FileScan parquet \[.*?\]", plan))
                assert plan.count("FileScan") <= 2 * plan.count("InMemoryRelation")
    assert len(scans) == len(
        [
            "invoices",
            "pet_owners",
            "invoice_items",
            "payments",
            "client ids",
            "items' ids",
        ]
    )


@pytest.mark.parametrize(
    "name, column",
    [
        ("client_account_summaries", "client_id"),
        ("staff_availability_documents", "clinic_id"),
    ],
)
def test_lookup_filter_is_pushed_down_to_every_scan(physical_plan, name, column):
    plan = physical_plan(name, **{column: "8"})
    assert plan.count(f"EqualTo({column},8)") == plan.count("FileScan") > 0


def test_staffing_clinic_filter_is_pushed_down_except_to_moved_appointments_scan(
    physical_plan,
):
    scans = [
        node
        for node in physical_plan("clinic_day_staffing", clinic_id="8").splitlines()
        if "FileScan" in node
    ]
    (unfiltered_scan,) = [scan for scan in scans if "EqualTo(clinic_id,8)" not in scan]
    assert (
        "EqualTo(entity,appointment)" in unfiltered_scan
        and "GreaterThanOrEqual(fetched_at" in unfiltered_scan
    )


@pytest.mark.parametrize(
    "name", ["top_clients", "outstanding_balances", "search_stock", "top_products"]
)
def test_top_n_reports_avoid_global_sort(physical_plan, name):
    plan = physical_plan(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
