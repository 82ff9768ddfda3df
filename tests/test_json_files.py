"""Tests for JSON output as read by external tools."""

import json

import pytest

from pawledger.cli import main
from pawledger.schemas import PAYMENTS
from pawledger.sources.json_files import write_json
from tests.support import make_df, payment_row

PAYMENT_ROWS = [
    payment_row("7", "2026-05-01T09:30", "12.50", payment_type_name="Cash"),
    payment_row("8", None),
]


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in folder.glob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_write_json_writes_expected_rows_and_rejects_overwrite(spark, tmp_path):
    df = make_df(spark, PAYMENTS, PAYMENT_ROWS).select(
        "payment_id", "payment_date", "payment_amount"
    )
    write_json(df, f"{tmp_path}/paid")
    with pytest.raises(FileExistsError):
        write_json(df.limit(1), f"{tmp_path}/paid")
    assert sorted(
        read_json_lines(tmp_path / "paid"), key=lambda row: row["payment_id"]
    ) == [
        {
            "payment_id": "7",
            "payment_date": "2026-05-01 09:30:00",
            "payment_amount": 12.5,
        },
        {"payment_id": "8", "payment_date": None, "payment_amount": 100},
    ]


def test_cli_writes_unversioned_plan_output(export, tmp_path):
    command = [
        "--data",
        export(payments=PAYMENT_ROWS),
        "run",
        "payment_methods_gross",
        "--write",
        f"{tmp_path}/methods",
    ]
    assert [main(command), main(command)] == [0, 2]
    assert len(read_json_lines(tmp_path / "methods")) == 2
