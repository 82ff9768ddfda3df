import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from pawledger.plans.analyst import sample_table_rows
from pawledger.schemas import INVOICE_LINES, PAYMENTS, REPORTING_TABLES
from pawledger.sources.adhoc_sql import StatementError, run_sql
from pawledger.sources.json_files import (
    MAX_ROWS_PER_SECTION,
    export_json,
    read_export,
    write_json_document,
)
from tests.support import make_df, payment_row, read_stored_rows, collect_tuples


def test_sample_returns_full_rows_with_smallest_keys(spark, any_dir):
    def to_json_value(value):
        return (
            value.isoformat(" ", "microseconds").rstrip("0").rstrip(".")
            if isinstance(value, datetime)
            else value
        )

    expected = {}
    for table in REPORTING_TABLES:
        (key,) = table.key
        for position, row in enumerate(
            sorted(read_stored_rows(any_dir, table), key=lambda row: row[key])[:5], 1
        ):
            expected[table.name, position, str(row[key])] = {
                name: to_json_value(value) for name, value in row.items()
            }
    samples = sample_table_rows(spark, any_dir).collect()
    assert {
        row[:3]: json.loads(row.row_json, parse_float=Decimal) for row in samples
    } == expected


@pytest.mark.parametrize("asked, given", [(-1, 1), (1000, 20)])
def test_sample_size_is_clamped(spark, odd_dir, asked, given):
    assert sample_table_rows(spark, odd_dir, "stock", asked).count() == given


def test_only_reporting_tables_can_be_sampled(spark, odd_dir):
    with pytest.raises(ValueError, match="Unknown table"):
        sample_table_rows(spark, odd_dir, "feed_pages")


def test_run_sql_limit_preserves_order_and_total_row_count(spark, odd_dir):
    statement = "SELECT id FROM invoice_lines WHERE id > :least ORDER BY id DESC -- newest first\n;"
    result = run_sql(spark, odd_dir, statement, {"least": 100}, limit=2)
    assert (collect_tuples(result.rows), result.total_rows) == (
        [(1, 600), (2, 599)],
        500,
    )
    assert result.seconds > 0


def test_run_sql_preserves_types_and_does_not_leak_temp_views(spark, odd_dir):
    statement = "SELECT *, id, array(total) AS totals, null AS nothing FROM invoice_lines WHERE id = 1"
    (line,) = (
        row for row in read_stored_rows(odd_dir, INVOICE_LINES) if row["id"] == 1
    )
    assert run_sql(spark, odd_dir, statement).rows.collect() == [
        (1, *line.values(), 1, [line["total"]], None)
    ]
    assert not spark.catalog.tableExists("invoice_lines")


@pytest.mark.parametrize(
    "statement, rows",
    [
        ("describe payments", 9),
        ("/* short form */ DESC invoices;", 5),
        ("-- what is there?\nSHOW TABLES LIKE 'push*'", 2),
        ("SELECT 1; -- that's all", 1),
        ("SELECT explode(split('a; -- b', ' '))", 3),
        ("SELECT * FROM IDENTIFIER(:name)", 600),
    ],
)
def test_run_sql_accepts_read_only_statements(spark, odd_dir, statement, rows):
    assert (
        run_sql(spark, odd_dir, statement, {"name": "invoice_lines"}).total_rows == rows
    )


def test_oversized_json_section_raises_instead_of_truncating(spark, tmp_path):
    with pytest.raises(ValueError, match="too many"):
        write_json_document(
            spark,
            f"{tmp_path}/report.json",
            {},
            {"rows": lambda: spark.range(MAX_ROWS_PER_SECTION + 1)},
        )
    assert not (tmp_path / "report.json").exists()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT no_such_column FROM payments",
        "SELECT 1 / 0 FROM payments",
        "DROP VIEW payments",
        "INSERT INTO payments SELECT * FROM payments",
        "WITH copies AS (SELECT * FROM payments) INSERT INTO payments SELECT * FROM copies",
    ],
)
def test_invalid_or_write_statement_raises_without_modifying_data(
    spark, export, statement
):
    data_dir = export(payments=[payment_row("1", None)])
    with pytest.raises(StatementError):
        run_sql(spark, data_dir, statement)
    assert len(read_stored_rows(data_dir, PAYMENTS)) == 1


def test_export_serializes_numbers_nulls_and_local_timestamps(spark, tmp_path):
    row = payment_row(
        "007", "2026-03-08T02:30:00.9", "12.50", client_id="", payment_type_name=" Zoë"
    )
    output_dir = Path(export_json(make_df(spark, PAYMENTS, [row]), str(tmp_path)))
    (line,) = "".join(
        part.read_text(encoding="utf-8") for part in output_dir.glob("part-*")
    ).splitlines()
    expected = row | {"payment_date": "2026-03-08 02:30:00", "payment_amount": 12.5}
    assert json.loads(line) == dict.fromkeys(PAYMENTS.columns) | expected


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    for payment_id in "12":
        export_json(
            make_df(spark, PAYMENTS, [payment_row(payment_id, None)]), str(tmp_path)
        )
    with pytest.raises(Exception, match="disk full"):
        export_json(
            spark.range(1).selectExpr("string(raise_error('disk full')) AS payment_id"),
            str(tmp_path),
        )
    assert collect_tuples(read_export(spark, str(tmp_path), "payment_id string")) == [
        ("2",)
    ]
