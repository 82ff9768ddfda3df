"""Tests for stored reminders and follow-up reports. All reminders and visits are synthetic."""

import json
from pathlib import Path

from pawledger.cli import main
from pawledger.days import DayRange
from pawledger.jobs import reminders
from pawledger.plans.front_desk import write_briefing
from pawledger.schemas import FEED_PAGES, REMINDERS
from tests.support import to_multiset, make_df, lines, on, page, collect_tuples

JULY_1 = DayRange.parse("2026-07-01")
JULY_2 = DayRange.parse("2026-07-02")


def make_reminder_rows(*rows) -> list[dict]:
    columns = "reminder_id", "due_date", "reminder_type", "patient_id"
    return [
        dict(zip(columns, row)) | {"id": n, "due_date": row[1] and on(row[1])}
        for n, row in enumerate(rows)
    ]


def fed(page_id, day, **due_dates) -> dict:
    records = [
        {"ReminderID": reminder_id, "DueDate": date}
        for reminder_id, date in due_dates.items()
    ]
    return page(page_id, "reminder", records, day, clinic_id="8")


REMINDER_HISTORY = make_reminder_rows(
    ("a", "2026-05-01", "Deworming", "7"), ("old", "2026-05-01"), ("old", "2026-07-01")
)
FIRST = fed(1, "2026-06-01", a="7/1/2026", b="7/1/2026", c="7/1/2026")
SECOND = fed(2, "2026-06-02", a="7/2/2026", c="")


def due(df) -> list[str]:
    return sorted(row.reminder_id for row in df.collect())


def test_merge_and_seed_are_order_independent_and_reads_prune_partitions(
    spark, warehouse_over
):
    warehouse = warehouse_over(reminder_history=REMINDER_HISTORY)
    reminders.merge_reminder_pages(warehouse, make_df(spark, FEED_PAGES, [SECOND]))
    reminders.seed_reminders(warehouse)
    reminders.merge_reminder_pages(warehouse, make_df(spark, FEED_PAGES, [FIRST]))
    assert sorted(collect_tuples(warehouse.read(REMINDERS))) == [
        ("a", JULY_2.first, None, None, None, "8", 2),
        ("b", JULY_1.first, None, None, None, "8", 1),
        ("c", None, None, None, None, "8", 2),
        ("old", JULY_1.first, None, None, None, None, None),
    ]
    due_df = reminders.read_stored_reminders_due(warehouse, JULY_1)
    assert due(due_df) == ["b", "old"]
    assert {Path(path).parent.name for path in due_df.inputFiles()} == {
        "part=2026-07-01"
    }


def test_briefing_parses_only_pages_not_yet_loaded(warehouse_over, export, tmp_path):
    warehouse = warehouse_over(feed_pages=[FIRST])
    assert [reminders.load_reminders_incrementally(warehouse) for _ in range(2)] == [
        1,
        0,
    ]

    # Loaded pages are not parsed again, so nulling their bodies must not affect the result.
    export(feed_pages=[FIRST | {"body": None}, SECOND])
    assert due(reminders.read_feed_reminders_due(warehouse, JULY_1)) == ["b"]
    assert reminders.load_reminders_incrementally(warehouse) == 1
    export(feed_pages=[FIRST | {"body": None}, SECOND | {"body": None}])
    assert (
        write_briefing(warehouse, JULY_2.first, f"{tmp_path}/briefing.json")[1][
            "reminders"
        ]
        == 1
    )

    export(feed_pages=[FIRST, SECOND])
    assert due(
        reminders.read_feed_reminders_due(
            warehouse.with_pages_until(on("2026-06-01")), JULY_1
        )
    ) == ["a", "b", "c"]


def test_cli_loads_and_lists_reminders(export, tmp_path, capsys):
    data_dir = export(feed_pages=[FIRST, SECOND], reminder_history=REMINDER_HISTORY)
    common_args = [
        "--data",
        data_dir,
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--today",
        "2026-06-30",
    ]
    assert (
        main([*common_args, "reminders", "--seed"])
        == main([*common_args, "due", "2026-05-01", "2026-07-31"])
        == 0
    )
    load_result, *due_rows = map(json.loads, capsys.readouterr().out.splitlines())
    assert load_result == {"request_days_loaded": 2} and [
        row["reminder_id"] for row in due_rows
    ] == ["b", "old", "a"]


def test_follow_up_matches_hand_computed_results(report):
    tables = {
        "reminder_history": make_reminder_rows(
            ("last day", "2026-01-01", "Shots", "1"),
            ("same visit", "2026-01-29", "Shots", "1"),
            ("a day late", "2025-12-31", "Shots", "1"),
            ("cancelled", "2026-04-02", "Shots", "2"),
            ("still open", "2026-04-03", "", "2"),
            ("early", "2026-04-20", "Shots", "3"),
            ("no patient", "2026-01-01", "Shots", ""),
            ("postponed", "2026-01-01", "Shots", "1"),
            ("postponed", "2026-05-01", "Shots", "1"),
            ("undated", None, "Shots", "1"),
        ),
        "invoice_lines": lines(
            {"patient_id": "1", "invoice_date": "2026-01-29T23:59"},
            {"patient_id": "1", "invoice_date": "2026-02-10"},
            {"patient_id": "2", "invoice_date": "2026-04-10", "cancelled": "TRUE"},
            {"patient_id": "2", "invoice_date": "2026-05-01"},
            {"patient_id": "3", "invoice_date": "2026-04-21", "sales_id": ""},
            {"patient_id": "", "invoice_date": "2026-01-02"},
        ),
    }
    assert {row[0]: row[4:] for row in report("reminder_follow_up", **tables)} == {
        "last day": (on("2026-01-29"), "visited", 5, 0.4),
        "same visit": (on("2026-01-29"), "visited", 5, 0.4),
        "a day late": (None, "missed", 5, 0.4),
        "cancelled": (None, "missed", 5, 0.4),
        "still open": (None, "open", 0, None),
        "early": (on("2026-04-21"), "visited", 5, 0.4),
        "no patient": (None, "missed", 5, 0.4),
    }
    expected_by_type = [
        ("Shots", 6, 3, 0, 3, 5, 0.4),
        ("Unspecified", 1, 0, 1, 0, 0, None),
    ]
    assert report("reminder_outcomes_by_type", **tables) == to_multiset(
        expected_by_type
    )
