"""Tests for the partition layout of landed pages, using synthetic responses."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pawledger.cli import main
from pawledger.days import DayRange
from pawledger.jobs import facts, landing
from pawledger.jobs.landing import LandingResult, land_responses, land_table
from pawledger.schemas import FEED_PAGES, INVOICES, PET_OWNERS
from pawledger.sources.landed_pages import append_pages
from pawledger.sources.page_ranges import PageRangeIndex
from pawledger.sources.tables import ExportFolder
from pawledger.sources.warehouse import Warehouse
from pawledger.streaming.runner import landing_stream, start_stream
from tests.support import (
    make_arrow_table,
    to_multiset,
    make_df,
    invoice_record,
    page,
    corrupt_files,
    collect_tuples,
)

PAGES = [
    page(1, "invoice", invoice_record("1", "5/1/2026"), "2026-05-01"),
    page(2, "invoice", invoice_record("2", "5/2/2026"), "2026-05-02"),
    page(3, "invoice", invoice_record("3", "5/2/2026"), "2026-05-02"),
    page(4, "stock", [], "2026-05-02"),
    page(5, "staff", [], None),
]
EDGE_CASE_ENTITIES = [
    "",
    "Invoice",
    "a/b=c",
    "é",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
ID_RANGES = st.lists(
    st.lists(st.integers(0, 30), min_size=2, max_size=2).map(sorted), max_size=6
)


def land(spark, folder, pages) -> LandingResult:
    return land_responses(make_df(spark, FEED_PAGES, pages), folder)


def pages_to_multiset(pages):
    return to_multiset(tuple(map(row.get, FEED_PAGES.columns)) for row in pages)


def test_single_day_load_reads_only_matching_invoice_and_payment_partitions(
    spark, tmp_path
):
    land(spark, tmp_path, PAGES)
    pq.write_table(make_arrow_table(PET_OWNERS, []), tmp_path / "pet_owners.parquet")
    files = {
        "/".join(path.parts[-3:-1]): path
        for path in tmp_path.glob("feed_pages.parquet/*/*/*.parquet")
    }
    day = DayRange.parse("2026-05-02")
    input_files = ExportFolder(spark, tmp_path).read(FEED_PAGES, day).inputFiles()
    assert [Path(name).parent.name for name in input_files] == ["day=2026-05-02"] * 2

    corrupt_files(
        path
        for partition, path in files.items()
        if partition != "feed=invoice/day=2026-05-02"
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", tmp_path)
    assert facts.load_range(warehouse, day).records_fetched == 2
    assert sorted(collect_tuples(warehouse.read(INVOICES), "invoice_id")) == [
        ("2",),
        ("3",),
    ]
    assert (
        facts.load_range(warehouse, DayRange.parse("2026-05-09")).records_fetched == 0
    )


def test_landing_old_and_new_pages_skips_partitions_between_their_ids(spark, tmp_path):
    land(spark, tmp_path, PAGES)
    corrupt_files(tmp_path.glob("feed_pages.parquet/*/day=2026-05-02/*.parquet"))
    duplicate_id_page = page(1, "payment", [], "2026-04-09")
    assert land(
        spark,
        tmp_path,
        [duplicate_id_page, PAGES[4], page(6, "stock", [], "2026-05-02")],
    ) == LandingResult(2, 1, 2)
    assert land(spark, tmp_path, []) == LandingResult(3, 0, 0)


@given(ID_RANGES, ID_RANGES)
def test_index_selects_exactly_the_partitions_with_overlapping_id_ranges(
    stored_ranges, query_ranges
):
    ids = {
        page_id
        for min_id, max_id in query_ranges
        for page_id in range(min_id, max_id + 1)
    }
    partitions = {str(i): bounds for i, bounds in enumerate(stored_ranges)}
    overlapping = [
        name
        for name, (min_id, max_id) in partitions.items()
        if ids & set(range(min_id, max_id + 1))
    ]
    assert PageRangeIndex(1, partitions).admitting(query_ranges) == overlapping


def test_retry_completes_partial_landing(spark, tmp_path, monkeypatch):
    def fail_after_partial_write(pages, folder):
        append_pages(pages.filter("page_id <= 2"), folder)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(landing, "append_pages", fail_after_partial_write)
        land(spark, tmp_path, PAGES)
    assert land(spark, tmp_path, PAGES) == LandingResult(2, 3, 2)
    assert to_multiset(
        ExportFolder(spark, tmp_path).read(FEED_PAGES)
    ) == pages_to_multiset(PAGES)


def test_missing_range_index_is_built_once(spark, tmp_path):
    edge_case_pages = [
        page(10 + i, entity, []) for i, entity in enumerate(EDGE_CASE_ENTITIES)
    ]
    existing_df = make_df(spark, FEED_PAGES, PAGES + edge_case_pages).withColumn(
        "delivery", lit(7)
    )
    append_pages(existing_df, f"{tmp_path}/feed_pages.parquet")
    assert land(spark, tmp_path, [PAGES[0], page(6, "stock", [])]) == LandingResult(
        8, 1, 1
    )
    corrupt_files(tmp_path.glob("feed_pages.parquet/feed=invoice/*/*.parquet"))
    assert land(spark, tmp_path, PAGES[3:] + edge_case_pages) == LandingResult(9, 0, 8)


def test_table_includes_exported_files_and_edge_case_entities(spark, tmp_path):
    (tmp_path / "feed_pages.parquet").mkdir()
    pq.write_table(
        make_arrow_table(FEED_PAGES, PAGES[:2]),
        tmp_path / "feed_pages.parquet/exported.parquet",
    )
    edge_case_pages = [
        page(10 + i, entity, []) for i, entity in enumerate(EDGE_CASE_ENTITIES)
    ]
    assert land(spark, tmp_path, PAGES[1:] + edge_case_pages) == LandingResult(1, 9, 1)
    export = ExportFolder(spark, tmp_path)
    assert to_multiset(export.read(FEED_PAGES)) == pages_to_multiset(
        PAGES + edge_case_pages
    )
    assert to_multiset(
        export.read(FEED_PAGES, DayRange.parse("2026-05-02..2036-05-02"))
    ) == pages_to_multiset(PAGES[1:4])


def test_uncommitted_files_from_killed_landing_are_ignored(spark, tmp_path):
    staging_dir = (
        tmp_path / "feed_pages.parquet/_temporary/0/task_1/feed=invoice/day=2026-05-01"
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(FEED_PAGES, PAGES[:1]), staging_dir / "part-0.parquet"
    )
    assert land(spark, tmp_path, PAGES) == LandingResult(1, 5, 0)
    assert to_multiset(
        ExportFolder(spark, tmp_path).read(FEED_PAGES)
    ) == pages_to_multiset(PAGES)


def test_stream_started_before_first_landing_discovers_new_partitions(spark, tmp_path):
    (tmp_path / "feed_pages.parquet").mkdir()
    stream = landing_stream(spark, FEED_PAGES, f"{tmp_path}/feed_pages.parquet")
    collected_rows = []

    def collect_batch(batch_df, batch_id):
        collected_rows.extend(batch_df.collect())
        return []

    query = start_stream(
        Warehouse(spark, tmp_path / "warehouse"),
        "noted",
        stream,
        collect_batch,
        every="1 second",
    )
    try:
        for delivery in (PAGES[:2], PAGES[1:]):
            land(spark, tmp_path, delivery)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(collected_rows) == pages_to_multiset(PAGES)


def test_landing_rejects_single_file_table(spark, export):
    with pytest.raises(ValueError, match="single file"):
        land(spark, export(), PAGES)


def test_incremental_migration_of_flat_table_enables_partition_pruning(
    spark, export, tmp_path
):
    flat_dir = export(feed_pages=PAGES)
    partitioned_dir = tmp_path / "filed"
    day = DayRange.parse("2026-05-02")
    assert (
        main(
            ["--data", str(partitioned_dir), "adopt", flat_dir, "--days", "2026-05-02"]
        )
        == 0
    )
    assert land_table(spark, flat_dir, partitioned_dir) == LandingResult(
        2, landed=2, skipped=3
    )
    for folder in (flat_dir, partitioned_dir):
        assert to_multiset(
            ExportFolder(spark, folder).read(FEED_PAGES)
        ) == pages_to_multiset(PAGES)

    corrupt_files(
        path
        for path in partitioned_dir.glob("feed_pages.parquet/*/*/*.parquet")
        if path.parent.name != "day=2026-05-02"
    )
    assert to_multiset(
        ExportFolder(spark, partitioned_dir).read(FEED_PAGES, day)
    ) == pages_to_multiset(PAGES[1:4])
