"""End-to-end tests from synthetic saved responses to published reports."""

import json

import pytest

from pawledger.cli import main
from pawledger.jobs.landing import LandingResult, land_responses, read_landed_pages
from pawledger.plans import publishing
from pawledger.schemas import FEED_PAGES
from pawledger.sources.responses import read_saved_responses
from pawledger.sources.warehouse import Warehouse
from tests.support import (
    invoice_record,
    invoice_row,
    on,
    page,
    payment_record,
    stock_record,
    collect_tuples,
)

PAGES = [
    page(
        1,
        "invoice",
        invoice_record("2", "5/31/2026", 50),
        "2026-05-31",
        fetched="2026-03-08T02:30:00.000001",
    ),
    page(2, "invoice", invoice_record("3", "6/2/2026", 70), "2026-06-02"),
    page(3, "payment", payment_record("1", "6/20/2026", 30), "2026-06-20"),
    page(4, "stock", stock_record("1", "8", 4), "2026-05-31"),
    page(5, "stock", stock_record("1", ""), "2026-06-15"),
    page(
        6, "stock", [stock_record("1", "8", 1), stock_record("2", "8", 1)], "2026-06-30"
    ),
    page(7, "appointment", {"AppointmentID": "1"}, "2026-06-15"),
    page(8, "reminder", {"ReminderID": "1", "DueDate": "5/31/2026"}, "2026-05-31"),
    page(9, "reminder", {"ReminderID": "1", "DueDate": "6/30/2026"}, "2026-06-16"),
    page(10, "staff", None, None, body=None, clinic_id=""),
    page(11, "staff", None, body='{"cut\r\n é🙂\x00'),
]


def save(folder, pages) -> str:
    folder.mkdir()
    lines = (json.dumps(row, default=lambda value: value.isoformat()) for row in pages)
    (folder / "responses.jsonl").write_text("\n".join(lines))
    return str(folder)


def test_overlapping_deliveries_are_deduplicated_and_landed_unchanged(spark, tmp_path):
    first_dir = save(tmp_path / "first", PAGES[:5] + PAGES[:1])
    second_dir = save(tmp_path / "second", PAGES[3:])
    results = [
        land_responses(read_saved_responses(spark, path), tmp_path / "to")
        for path in (first_dir, second_dir, first_dir)
    ]
    assert results == [
        LandingResult(1, 5, 1),
        LandingResult(2, 6, 2),
        LandingResult(3, 0, 6),
    ]
    expected = [
        (*map(row.get, FEED_PAGES.columns), 1 + (row["page_id"] > 5)) for row in PAGES
    ]
    assert sorted(collect_tuples(read_landed_pages(spark, tmp_path / "to"))) == expected
    with pytest.raises(ValueError, match="without a required value"):
        land_responses(
            read_saved_responses(spark, save(tmp_path / "bad", [{"page_id": 99}])),
            tmp_path / "to",
        )


def test_cli_lands_loads_and_publishes_responses(spark, export, tmp_path):
    export()
    (tmp_path / "data").mkdir()
    for table_path in (tmp_path / "export").glob("[!f]*.parquet"):
        (tmp_path / "data" / table_path.name).write_bytes(table_path.read_bytes())
    common_args = [
        "--data",
        f"{tmp_path}/data",
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--today",
        "2026-05-31",
    ]
    assert main([*common_args, "land", save(tmp_path / "delivery", PAGES)]) == 0
    assert main([*common_args, "publish", f"{tmp_path}/reports"]) == 0
    assert collect_tuples(
        publishing.read_published_headlines(spark, f"{tmp_path}/reports"),
        "invoices",
        "revenue",
    ) == [(1, 50)]


def test_runs_respect_date_range_and_failed_publish_preserves_previous_reports(
    spark, export, tmp_path, monkeypatch
):
    data_dir = export(feed_pages=PAGES, invoices=[invoice_row("1", "2026-05-01")])
    warehouse_dir = f"{tmp_path}/warehouse"
    output_dir = f"{tmp_path}/reports"
    runs = sorted(
        collect_tuples(
            publishing.refresh_published_reports(
                spark, data_dir, warehouse_dir=warehouse_dir, output=output_dir
            )
        )
    )
    assert runs == [
        (on("2026-05-31"), 2, 150, 0, 0, 1, 10, 0, 1),
        (on("2026-06-15"), 1, 70, 0, 0, 1, 10, 1, 0),
        (on("2026-06-30"), 1, 70, 30, 0, 2, 5, 0, 1),
    ]
    publishing.publish_reports(
        Warehouse(spark, warehouse_dir), output_dir, on("2026-06-30")
    )

    def raise_disk_full(*args):
        raise OSError("disk full")

    monkeypatch.setattr(publishing, "write_dashboard", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        publishing.publish_reports(
            Warehouse(spark, warehouse_dir), output_dir, on("2026-07-01")
        )
    assert (
        collect_tuples(publishing.read_published_headlines(spark, output_dir))
        == runs[-1:]
    )
