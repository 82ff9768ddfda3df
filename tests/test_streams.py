"""Streaming tests. Each stream ingests its files in two runs, the first crashing right after publishing a batch."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pawledger.plans.equivalent_sql import get_equivalent_sql
from pawledger.schemas import (
    APPOINTMENTS,
    FACT_TABLES,
    FEED_PAGES,
    LOAD_LOG,
    PUSH_REPLIES,
    PUSH_REQUESTS,
)
from pawledger.sources.tables import ExportFolder
from pawledger.sources.warehouse import Warehouse
from pawledger.streaming import push_delivery
from pawledger.streaming.daily_revenue import DAILY_REVENUE, start_daily_revenue
from pawledger.streaming.hourly_arrivals import HOURLY_ARRIVALS, start_hourly_arrivals
from pawledger.streaming.push_delivery import PUSH_DELIVERY, start_push_delivery
from pawledger.streaming.runner import landing_stream, replay_as_stream, start_stream
from pawledger.streaming.warehouse_load import start_warehouse_load
from tests.support import (
    make_arrow_table,
    at,
    to_multiset,
    connect_duckdb,
    make_df,
    invoice_record,
    on,
    page,
    read_stored_rows,
    collect_tuples,
)


class CrashAfterPublish(Warehouse):
    """Warehouse that fails after publishing table changes but before Spark commits the micro-batch."""

    def publish(self, changes, batches=None):
        super().publish(changes, batches)
        raise ConnectionError("stopped")


def land(landing_dir, table, rows) -> None:
    """Write a late-arriving file whose modification time is a month *before* that of the previous file."""
    (landing_dir / table.name).mkdir(exist_ok=True)
    file_count = len(list(landing_dir.glob("*/*.parquet")))
    path = landing_dir / table.name / f"{file_count}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    mtime = path.stat().st_mtime - file_count * timedelta(days=30).total_seconds()
    os.utime(path, (mtime, mtime))


def run(warehouse, start_query, landing_dir, *tables) -> None:
    streams = (
        landing_stream(warehouse.spark, table, f"{landing_dir}/{table.name}")
        for table in tables
    )
    start_query(warehouse, *streams).awaitTermination()


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path):
    def crash_and_restart(start_query, *tables) -> Warehouse:
        rows_by_table = {table: read_stored_rows(odd_dir, table) for table in tables}
        for table, rows in rows_by_table.items():
            random.Random(1).shuffle(rows)
            land(tmp_path, table, rows[::2])
        with pytest.raises(StreamingQueryException, match="stopped"):
            run(
                CrashAfterPublish(spark, tmp_path / "warehouse", odd_dir),
                start_query,
                tmp_path,
                *tables,
            )

        for table, rows in rows_by_table.items():
            land(tmp_path, table, rows[1::2])
        warehouse = Warehouse(spark, tmp_path / "warehouse")
        run(warehouse, start_query, tmp_path, *tables)
        assert warehouse.version == 2
        return warehouse

    return crash_and_restart


def assert_matches_sql(df, data_dir, statement_name) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_equivalent_sql(statement_name))
        assert to_multiset(df.select(*expected.columns)) == to_multiset(
            expected.fetchall()
        )


def test_warehouse_load(interrupted, odd_dir):
    warehouse = interrupted(start_warehouse_load, FEED_PAGES)
    for table in FACT_TABLES:
        assert_matches_sql(warehouse.read(table), odd_dir, f"upsert_{table.name}")
    assert sorted(
        collect_tuples(warehouse.read(LOAD_LOG), "load_type", "batch_id")
    ) == [("stream", 0), ("stream", 1)]


def test_daily_revenue(interrupted, odd_dir):
    assert_matches_sql(
        interrupted(start_daily_revenue, FEED_PAGES).read(DAILY_REVENUE),
        odd_dir,
        "stream_daily_revenue",
    )


def test_hourly_arrivals(interrupted, odd_dir):
    warehouse = interrupted(start_hourly_arrivals, APPOINTMENTS)
    assert_matches_sql(
        warehouse.read(HOURLY_ARRIVALS), odd_dir, "stream_hourly_arrivals"
    )


def test_push_delivery(interrupted, odd_dir):
    warehouse = interrupted(start_push_delivery, PUSH_REQUESTS, PUSH_REPLIES)
    assert_matches_sql(warehouse.read(PUSH_DELIVERY), odd_dir, "stream_push_delivery")


def test_daily_revenue_row_is_deleted_when_its_only_invoice_changes_date(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for page_id, invoice_date, expected_day in [
        (1, "5/31/2026", "2026-05-31"),
        (3, "6/1/2026", "2026-06-01"),
        (2, "4/1/2026", "2026-06-01"),
    ]:
        land(
            tmp_path,
            FEED_PAGES,
            [page(page_id, "invoice", invoice_record("1", invoice_date))],
        )
        run(warehouse, start_daily_revenue, tmp_path, FEED_PAGES)
        assert collect_tuples(warehouse.read(DAILY_REVENUE)) == [
            (on(expected_day), 1, 100, 100, 0)
        ]


def test_running_stream_discovers_new_landing_partitions(spark, tmp_path):
    def write_partitioned_page(page_id, amount, day):
        pages_df = make_df(
            spark,
            FEED_PAGES,
            [page(page_id, "invoice", invoice_record("1", "5/1/2026", amount), day)],
        )
        pages_df.write.mode("append").partitionBy("entity", "request_day").parquet(
            f"{tmp_path}/pages"
        )

    warehouse = Warehouse(spark, tmp_path / "warehouse", grain="day")
    write_partitioned_page(1, 10, "2026-05-01")
    query = start_daily_revenue(
        warehouse,
        landing_stream(spark, FEED_PAGES, f"{tmp_path}/pages"),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        write_partitioned_page(2, 25, "2026-05-02")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(warehouse.read(DAILY_REVENUE), "day", "revenue") == [
        (on("2026-05-01"), 25)
    ]


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.publish([], batches={"hourly_arrivals": 0})
    land(tmp_path, APPOINTMENTS, [])
    with pytest.raises(ValueError, match="is gone"):
        run(warehouse, start_hourly_arrivals, tmp_path, APPOINTMENTS)


def test_replay_splits_single_file_into_multiple_batches(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    start_hourly_arrivals(
        warehouse,
        replay_as_stream(ExportFolder(spark, odd_dir), APPOINTMENTS, batches=3),
    ).awaitTermination()
    assert warehouse.last_batch("hourly_arrivals") == 2


@pytest.mark.parametrize(
    "days, expected", [((1, 2, 3), [{1}, {2}, {3}]), ((7,), [{7}] * 3)]
)
def test_replay_emits_equal_sized_batches_in_date_order(
    spark, export, tmp_path, days, expected
):
    pages = [
        page(n, "staff", []) | {"request_day": on(f"2026-05-0{days[n % len(days)]}")}
        for n in range(12)
    ]
    batches = []

    def record_batch(batch_df, batch_id):
        batches.append([day.day for (day,) in collect_tuples(batch_df, "request_day")])
        return []

    stream = replay_as_stream(ExportFolder(spark, export(feed_pages=pages)), FEED_PAGES)
    start_stream(
        Warehouse(spark, tmp_path / "warehouse"), "noted", stream, record_batch
    ).awaitTermination()
    assert list(map(set, batches)) == expected and list(map(len, batches)) == [4, 4, 4]


def test_multi_file_replay_matches_single_file_result(spark, odd_dir, tmp_path):
    multi_file_export = ExportFolder(spark, tmp_path / "export")
    ExportFolder(spark, odd_dir).read(APPOINTMENTS).repartition(7).write.parquet(
        multi_file_export.path(APPOINTMENTS)
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", grain="month")
    start_hourly_arrivals(
        warehouse, replay_as_stream(multi_file_export, APPOINTMENTS, batches=3)
    ).awaitTermination()
    assert warehouse.last_batch("hourly_arrivals") == 2
    assert_matches_sql(
        warehouse.read(HOURLY_ARRIVALS), odd_dir, "stream_hourly_arrivals"
    )


def test_single_day_batch_rewrites_only_its_partition(warehouse_over, tmp_path):
    warehouse, files = warehouse_over(), []
    for batch_id, days in enumerate([(1, 2, 3), (2,)]):
        records = [
            invoice_record(str(99_998 + day), f"5/{day}/2026", batch_id) for day in days
        ]
        land(tmp_path, FEED_PAGES, [page(batch_id, "invoice", records)])
        run(warehouse, start_warehouse_load, tmp_path, FEED_PAGES)
        files.append(set(warehouse.read(FACT_TABLES[0]).inputFiles()))
    assert [path.split("/")[-2] for path in files[0] ^ files[1]] == [
        "part=2026-05-02"
    ] * 2


def test_reply_recomputes_delivery_status_only_for_its_request(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    evaluated_ids = []
    original_delivery_status = push_delivery.delivery_status

    def delivery_status_spy(requests_df, replies_df):
        evaluated_ids.append(sorted(row.request_id for row in requests_df.collect()))
        return original_delivery_status(requests_df, replies_df)

    monkeypatch.setattr(push_delivery, "delivery_status", delivery_status_spy)
    land(
        tmp_path,
        PUSH_REQUESTS,
        [
            {"request_id": request_id, "kind": "client_insert"}
            for request_id in (1, 2, 5000)
        ],
    )
    files = []
    for request_id in (1, 2):
        land(
            tmp_path,
            PUSH_REPLIES,
            [
                {
                    "request_id": request_id,
                    "received_at": at("2026-05-01"),
                    "reply": "OK|7",
                }
            ],
        )
        run(warehouse, start_push_delivery, tmp_path, PUSH_REQUESTS, PUSH_REPLIES)
        files.append(set(warehouse.read(PUSH_DELIVERY).inputFiles()))
    assert evaluated_ids == [[1, 2, 5000], [2]] and len(files[0] & files[1]) == 1
    assert sorted(
        collect_tuples(warehouse.read(PUSH_DELIVERY), "request_id", "attempts")
    ) == [(1, 1), (2, 1), (5000, 0)]
