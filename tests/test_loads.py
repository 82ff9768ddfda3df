from decimal import Decimal

import pytest
from pyspark.sql.functions import assert_true, col

from pawledger.days import DayRange
from pawledger.jobs import facts
from pawledger.plans.audits import unloaded_changes
from pawledger.plans.equivalent_sql import prepend_ctes
from pawledger.plans.feeds import rejected_feed_records
from pawledger.plans.loads import dashboard_load_on_demand
from pawledger.schemas import (
    FACT_TABLES,
    INVOICE_ITEMS,
    INVOICES,
    LOAD_LOG,
    PAYMENTS,
    QUARANTINE,
    STOCK,
)
from pawledger.sources import feeds
from pawledger.sources.warehouse import Warehouse
from tests.support import (
    at,
    to_multiset,
    connect_duckdb,
    invoice_record,
    invoice_row,
    item_record,
    on,
    page,
    payment_record,
    payment_row,
    stock_record,
    collect_tuples,
)

MAY = DayRange.parse("2026-05-01..2026-05-31")
JUNE = DayRange.parse("2026-06-01..2026-06-30")

# The June pages correct, re-date and cancel records from the May pages.
CLINIC = {
    "invoices": [
        invoice_row("old", "2026-03-10T22:00"),
        invoice_row("1", "2026-04-30T10:00"),
    ],
    "payments": [
        payment_row(
            "1",
            "2026-04-30",
            invoice_id="",
            clinic_id="8",
            receipt_no="R1",
            payment_type_name="UPI",
        )
    ],
    "pet_owners": [{"client_id": "1", "first_activity": at("2026-06-02T18:00")}],
    "feed_pages": [
        page(
            1,
            "invoice",
            invoice_record(
                "1",
                "5/1/2026 22:00",
                10,
                [item_record("a", 4, "Lab", "Blood"), item_record("b", 6)],
            ),
        ),
        page(
            2,
            "payment",
            [
                payment_record("1", "5/1/2026"),
                payment_record("2", "5/1/2026"),
                payment_record("", "5/1/2026"),
            ],
        ),
        page(
            3,
            "invoice",
            invoice_record(
                "1", "6/2/2026", 20, item_record("a", 20, "Vaccine"), cancelled="true"
            ),
            "2026-06-02",
        ),
        page(
            4,
            "payment",
            payment_record("2", "never", 7, invoice="9", method={}),
            "2026-06-02",
        ),
        page(5, "stock", stock_record("1", "8")),
    ],
}


def read_fact_tables(warehouse):
    return [to_multiset(warehouse.read(table)) for table in FACT_TABLES]


def test_load_upserts_later_record_versions(warehouse_over):
    warehouse = warehouse_over(**CLINIC)
    facts.load_range(warehouse, MAY)
    march = DayRange.parse("2026-03-10")
    march_files = warehouse.read(INVOICES, march).inputFiles()
    assert (
        collect_tuples(unloaded_changes(warehouse.spark, warehouse.root), "request_day")
        == [(on("2026-06-02"),)] * 3
    )
    facts.load_range(warehouse, JUNE)
    assert unloaded_changes(warehouse.spark, warehouse.root).isEmpty()

    assert sorted(collect_tuples(warehouse.read(INVOICES))) == [
        ("1", at("2026-06-02"), 20, True, "1", "Day", True),
        ("old", at("2026-03-10T22:00"), 100, False, "1", "Night", False),
    ]
    items_df = warehouse.read(INVOICE_ITEMS).orderBy("sales_id")
    assert collect_tuples(
        items_df, "invoice_date", "item_total", "std_category", "plan_sub_category_name"
    ) == [
        (at("2026-05-01T22:00"), 20, "Prescription", None),
        (at("2026-05-01T22:00"), 6, "Consultation", None),
    ]
    assert sorted(collect_tuples(warehouse.read(PAYMENTS))) == [
        ("1", "8", None, "", at("2026-05-01"), 100, "Cash", False, "R1"),
        ("2", None, None, "1", None, 7, None, False, None),
    ]
    log_df = warehouse.read(LOAD_LOG).orderBy("finished_at")
    assert collect_tuples(
        log_df, "load_type", "start_day", "status", "records_fetched"
    ) == [
        ("range", MAY.first, "success", 4),
        ("range", JUNE.first, "success", 2),
    ]
    assert warehouse.read(INVOICES, march).inputFiles() == march_files


def test_loads_are_idempotent_and_independent_of_order_and_partition_grain(
    spark, odd_dir, tmp_path
):
    single_load = Warehouse(spark, tmp_path / "at_once", odd_dir)
    facts.load_range(single_load, DayRange(MAY.first, JUNE.last))
    for grain, ranges in [("month", (JUNE, MAY, MAY)), ("day", (MAY, JUNE))]:
        incremental = Warehouse(spark, tmp_path / grain, odd_dir, grain)
        for days in ranges:
            facts.load_range(incremental, days)
        assert read_fact_tables(incremental) == read_fact_tables(single_load)


def test_load_interrupted_before_commit_leaves_tables_unchanged(
    spark, warehouse_over, monkeypatch
):
    warehouse = warehouse_over(**CLINIC)
    before = read_fact_tables(warehouse)

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(facts, "stage_log", raise_interrupt)
        facts.load_range(warehouse, MAY)
    reopened = Warehouse(spark, warehouse.root, warehouse.source.folder)
    assert read_fact_tables(reopened) == before
    assert facts.load_range(reopened, MAY).records_fetched == 4


def test_incremental_load_resumes_from_latest_invoice(warehouse_over):
    warehouse = warehouse_over(**CLINIC)
    first_load, refresh = facts.run_incremental_load(warehouse, JUNE.last)
    loaded_tables = read_fact_tables(warehouse)
    second_load, _ = facts.run_incremental_load(warehouse, JUNE.last, lookback_days=1)
    assert (first_load.days.first, second_load.days.first, refresh.stored) == (
        on("2026-04-30"),
        on("2026-06-01"),
        1,
    )
    assert read_fact_tables(warehouse) == loaded_tables


def test_backfill_skips_failed_chunk_and_retries_it_on_restart(
    warehouse_over, monkeypatch
):
    warehouse = warehouse_over(**CLINIC)
    days = DayRange.parse("2026-04-25..2026-06-02")
    read_payments = feeds.payment_records

    def fail_on_may_first(pages):
        return read_payments(pages).filter(
            assert_true(col("request_day") != MAY.first, "bad block").isNull()
        )

    with monkeypatch.context() as patch:
        patch.setattr(feeds, "payment_records", fail_on_may_first)
        loads, _ = facts.backfill(warehouse, days)
    assert [bool(load.error) for load in loads] == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]
    assert sorted(collect_tuples(warehouse.read(LOAD_LOG), "start_day")) == [
        (load.days.first,) for load in loads[1:]
    ]
    assert collect_tuples(warehouse.read(PAYMENTS), "payment_id", "invoice_id") == [
        ("2", "9")
    ]
    assert warehouse.holds(STOCK)

    facts.backfill(warehouse, days)
    assert sorted(
        collect_tuples(warehouse.read(PAYMENTS), "payment_id", "invoice_id")
    ) == [("1", "1"), ("2", "1")]


def test_interrupted_backfill_resumes_after_last_committed_batch(
    spark, warehouse_over, monkeypatch
):
    warehouse = warehouse_over(**CLINIC)
    days = DayRange.parse("2026-03-20..2026-06-02")
    load_ranges, start_days = facts.load_ranges, []

    def interrupt_second_call(warehouse, ranges, *args):
        start_days.append(ranges[0].first)
        if len(start_days) == 2:
            raise KeyboardInterrupt
        return load_ranges(warehouse, ranges, *args)

    monkeypatch.setattr(facts, "load_ranges", interrupt_second_call)
    with pytest.raises(KeyboardInterrupt):
        facts.backfill(warehouse, days)
    reopened = Warehouse(spark, warehouse.root)
    assert collect_tuples(reopened.read(INVOICES), "invoice_amount") == [(10,)]

    loads, _ = facts.backfill(reopened, days)
    assert start_days == [days.first, on("2026-05-15"), on("2026-05-15")]
    uninterrupted = Warehouse(
        spark, f"{warehouse.root}-unbroken", warehouse.source.folder
    )
    assert facts.backfill(uninterrupted, days)[0] == loads
    assert read_fact_tables(reopened) == read_fact_tables(uninterrupted)


def test_next_load_picks_up_late_arriving_owner(warehouse_over, export):
    warehouse = warehouse_over(**CLINIC | {"pet_owners": []})
    facts.load_range(warehouse, JUNE)
    assert collect_tuples(warehouse.read(INVOICES, JUNE), "is_new_client") == [(False,)]
    new_invoice_page = page(
        9, "invoice", invoice_record("2", "6/2/2026 23:00", client="2"), "2026-06-03"
    )
    export(**CLINIC | {"feed_pages": [new_invoice_page]})
    facts.load_range(warehouse, JUNE)
    tags = collect_tuples(
        warehouse.read(INVOICES, JUNE), "invoice_id", "shift", "is_new_client"
    )
    assert sorted(tags) == [("1", "Day", True), ("2", "Night", False)]


def test_on_demand_load_overwrites_more_recently_fetched_version(spark, export):
    pages = [
        page(
            1,
            "invoice",
            invoice_record("1", "5/1/2026", 50),
            "2026-05-01",
            fetched="2026-06-20",
        ),
        page(
            2,
            "invoice",
            invoice_record("1", "6/2/2026", 70),
            "2026-06-02",
            fetched="2026-06-03",
        ),
    ]
    result_df = dashboard_load_on_demand(spark, export(feed_pages=pages), [MAY, JUNE])
    assert collect_tuples(result_df.orderBy("request_no"), "invoices", "revenue") == [
        (1, 50),
        (1, 70),
    ]


def test_unloaded_changes_detects_change_in_any_upserted_column(spark, export):
    invoice_date = "2026-05-01T10:00"
    item = {
        "invoice_id": "2",
        "sales_id": "a",
        "patient_id": "7",
        "item_total": Decimal(4),
        "invoice_date": at(invoice_date),
    }
    feed_records = [
        invoice_record("1", "5/1/2026 10:00", client="moved"),
        invoice_record(
            "2",
            "5/1/2026 10:00",
            items=[item_record("a", 4, "Lab"), item_record("b", 6)],
            client="",
        ),
    ]
    data_dir = export(
        invoices=[
            invoice_row("1", invoice_date),
            invoice_row("2", invoice_date, client=None),
        ],
        invoice_items=[
            item | {"patient_species": "Canine", "plan_category_name": "Food"}
        ],
        payments=[payment_row("1", "2026-05-01", payment_type_name="Cash")],
        feed_pages=[
            page(1, "invoice", feed_records),
            page(2, "payment", payment_record("1", "5/1/2026", method="Card")),
        ],
    )
    changes = collect_tuples(
        unloaded_changes(spark, data_dir),
        "entity",
        "missing",
        "outdated",
        "amount_change",
    )
    assert sorted(changes) == [
        ("invoice", 0, 1, 0),
        ("item", 1, 1, 6),
        ("payment", 0, 1, 0),
    ]


def test_quarantine_writes_are_idempotent(spark, export, tmp_path):
    pages = [
        page(1, "payment", payment_record("", "")),
        page(2, "stock", {}, "2026-06-02", body=""),
    ]
    data_dir = export(feed_pages=pages)
    for days, expected_count in [(None, 2), (None, 2), (MAY, 1)]:
        assert (
            rejected_feed_records(spark, data_dir, days, tmp_path / "warehouse").count()
            == expected_count
        )
    quarantine_df = Warehouse(spark, tmp_path / "warehouse").read(QUARANTINE)
    assert sorted(collect_tuples(quarantine_df, "page_id", "reason")) == [
        (1, "missing_id"),
        (2, "unreadable_page"),
    ]


def test_on_demand_load_runs_only_for_ranges_without_invoices(spark, export, tmp_path):
    requests = [DayRange.parse("2026-04-30..2026-06-30"), MAY, JUNE, JUNE]
    result_df = dashboard_load_on_demand(
        spark, export(**CLINIC), requests, tmp_path / "warehouse"
    )
    assert collect_tuples(
        result_df.orderBy("request_no"), "loaded", "invoices", "revenue", "collected"
    ) == [
        (False, 1, 100, 100),
        (True, 1, 10, 200),
        (True, 0, 0, 0),
        (False, 0, 0, 0),
    ]
    assert Warehouse(spark, tmp_path / "warehouse").read(LOAD_LOG).count() == 2


def test_default_requests_load_only_the_range_after_stored_data(spark, sample_dir):
    totals_sql = prepend_ctes("""
        WITH merged AS (
            SELECT table_name, last(amount ORDER BY seq) AS amount
            FROM fact_versions WHERE seq = 0 OR $after_load AND request_day BETWEEN '2026-05-11' AND '2026-06-30'
            GROUP BY table_name, row_key
            HAVING NOT last(flagged ORDER BY seq) AND last(day ORDER BY day_rank) BETWEEN $from_day AND $to_day
        )
        SELECT count(*) FILTER (table_name = 'invoices'), sum(amount) FILTER (table_name = 'invoices'),
            sum(amount) FILTER (table_name = 'payments')
        FROM merged""")
    rows = sorted(dashboard_load_on_demand(spark, sample_dir).collect())
    assert [row.loaded for row in rows] == [False, True, False]
    with connect_duckdb(sample_dir) as connection:
        for row in rows:
            params = {
                "after_load": row.request_no > 1,
                "from_day": row.from_day,
                "to_day": row.to_day,
            }
            assert row[4:] == connection.execute(totals_sql, params).fetchone()
