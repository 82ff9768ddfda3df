import json

import pyarrow.parquet as pq
import pytest

from pawledger.cli import main, parse_plan_arguments
from pawledger.days import DayRange
from pawledger.plans.catalog import discover_plans
from tests.support import (
    at,
    make_response_body,
    invoice_record,
    invoice_row,
    page,
    stock_record,
)


@pytest.fixture
def data_dir(export):
    invoices = [invoice_record("1", "5/1/2026"), invoice_record("2", "5/1/2026", 50)]
    reminders = [
        {"ReminderID": str(number), "DueDate": "5/1/2026"} for number in range(25)
    ]
    return export(
        invoices=[invoice_row("1", "2026-05-01T10:00")],
        appointments=[{"appointment_id": "1", "check_in_time": at("2026-05-01T10:20")}],
        feed_pages=[
            page(
                1, "invoice", None, body=make_response_body(invoices, total_records=2)
            ),
            page(2, "stock", stock_record("1", "8")),
            page(3, "reminder", reminders),
        ],
    )


@pytest.fixture
def cli(data_dir, tmp_path, capsys):
    def run_cli(*arguments):
        status = main(
            [
                "--data",
                data_dir,
                "--warehouse",
                f"{tmp_path}/warehouse",
                "--today",
                "2026-05-01",
                *map(str, arguments),
            ]
        )
        return status, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


@pytest.mark.parametrize(
    "arguments",
    [
        ["range", "5/1/2026", "2026-05-02"],
        ["range", "2026-05-01"],
        ["history", "2026-13-01"],
    ],
)
def test_invalid_date_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_default_command_loads_records_reported_missing_by_check(cli):
    status, (mismatch, verdict) = cli("check")
    assert (status, mismatch["status"], verdict) == (
        1,
        "INCOMPLETE",
        {"verdict": "Records are missing; run a backfill."},
    )
    status, (result,) = cli()
    assert (status, result["load"]["records_fetched"], result["stock"]["stored"]) == (
        0,
        2,
        1,
    )
    assert cli("check")[0] == 0
    status, (row, summary) = cli(
        "sql",
        "SELECT invoice_id FROM invoices WHERE invoice_amount = :amount",
        "amount=50",
    )
    assert (row, summary["total_rows"]) == ({"position": 1, "invoice_id": "2"}, 1)


def test_check_reports_missing_columns(cli, data_dir):
    path = f"{data_dir}/payments.parquet"
    pq.write_table(pq.read_table(path).drop_columns("payment_type_name"), path)
    assert "payments lacks payment_type_name" in cli("check")[1][-1]["verdict"]


def test_write_commands(cli):
    assert cli("history", "2026-04-20")[1][0]["chunks"][1]["records_fetched"] == 2
    assert cli("change", "invoices", "delete", "--where", "invoice_amount < 60") == (
        0,
        [{"rows_affected": 1}],
    )
    assert (
        cli("range", "2026-05-01", "2026-05-01")[1][0]["load"]["records_fetched"] == 2
    )
    assert cli("stock") == (
        0,
        [{"stock": {"fetched": 1, "stored": 1, "refusal": None}}],
    )
    assert cli("rekey")[1][0]["recovered"] == 0
    assert cli("bootstrap") == (
        0,
        [{"created": ["invoice_lines", "pet_owners", "appointments", "lab_reports"]}],
    )
    assert cli("stream", "hourly_arrivals") == (0, [{"last_batch": 0}])
    assert cli("sql", "SELECT arrivals FROM hourly_arrivals")[1][0] == {
        "position": 1,
        "arrivals": 1,
    }
    assert cli("superseded")[1][0]["folders"]


def test_dashboard_loads_empty_range_and_includes_all_panels_and_columns(
    spark, cli, tmp_path
):
    cli("change", "invoices", "delete", "--where", "true")
    assert (
        cli(
            "dashboard",
            "2026-05-01",
            "2026-05-31",
            tmp_path / "report.json",
            "--load-if-empty",
        )[0]
        == 0
    )
    document = json.loads((tmp_path / "report.json").read_text())
    assert (document["as_of"], document["revenue_kpis"][0]["revenue"]) == (
        "2026-05-01",
        150,
    )
    assert len(document["period_changes"]) == 18
    panels = {name: rows for name, rows in document.items() if isinstance(rows, list)}
    assert len(panels) == 13
    for name, rows in panels.items():
        columns = discover_plans()[name](spark, f"{tmp_path}/warehouse").columns
        assert all(list(row) == columns for row in rows)


def test_live_dashboard_defaults_to_today_and_handles_missing_appointment_feed(
    cli, tmp_path
):
    assert cli("live", tmp_path / "live.json")[0] == 0
    document = json.loads((tmp_path / "live.json").read_text())
    assert (document["from_day"], document["revenue_kpis"][0]["revenue"]) == (
        "2026-05-01",
        100,
    )
    assert document["appointments"] == [
        {"scope": "total", "type_name": "", "appointments": 0, "completed": 0}
    ]


def test_briefing_reports_totals_limits_rows_and_does_not_overwrite(cli, tmp_path):
    assert cli("briefing", tmp_path / "briefing.json")[0] == 0
    document = json.loads((tmp_path / "briefing.json").read_text())
    assert (document["day"], document["totals"]) == (
        "2026-05-01",
        {"appointments": 0, "reminders": 25},
    )
    assert [row["reminder_id"] for row in document["reminders"]] == sorted(
        map(str, range(25))
    )[:20]
    assert cli("briefing", tmp_path / "briefing.json")[0] == 2


def test_lookups_return_matching_rows_or_empty_for_unknown_ids(cli):
    assert [row["balance"] for row in cli("account", "1")[1]] == [100]
    assert (
        cli("account", "nobody") == cli("staffing", "nowhere", "2026-05-01") == (0, [])
    )


def test_run_command_executes_plan_by_name(cli):
    expected_output = [{"hour": 10, "invoices": 1, "revenue": 100}, {"total_rows": 1}]
    assert cli("run", "hourly_distribution", "days=2026-05-01") == (0, expected_output)
    assert cli("run", "reminders_due", "days=2026-05-01", "--show", 2)[1][2:] == [
        {"total_rows": 25}
    ]
    assert cli("run", "receivables_ageing")[1][0]["oldest_days"] == 0
    assert cli("run", "hourly_distribution", "weeks=1")[0] == 2


def test_plan_arguments_are_parsed_by_type_annotation():
    arguments = parse_plan_arguments(
        discover_plans()["live_dashboard_data"],
        {"days": "2026-05-01", "load_first": "False", "output": ""},
    )
    assert arguments == {
        "days": DayRange.parse("2026-05-01"),
        "load_first": False,
        "output": None,
    }


def test_plans_command_lists_every_plan_with_description(capsys):
    assert main(["plans"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(discover_plans())
