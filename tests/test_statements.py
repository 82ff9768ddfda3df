"""Tests for the statement of a high-volume account, using synthetic invoices and payments."""

import random
from itertools import accumulate

from pawledger.operators.frames import create_literal_df
from pawledger.operators.payments import build_account_statements
from pawledger.schemas import INVOICES, PAYMENTS
from tests.support import make_df, invoice_row, payment_row, collect_tuples

# Includes timestamps in the session time zone's DST gap and the last representable minute.
TIMES = [
    "2026-03-08T01:59:59",
    "2026-03-08T02:30:00",
    "2026-03-08T02:30:40",
    "2026-03-08T03:10:00",
    "9999-12-31T23:59",
]


def test_running_balance_carries_across_minutes_and_null_payment_dates(spark):
    rng = random.Random(1)
    ids = sorted({str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(200)})
    ids += [f"1234{entry_id}" for entry_id in ids]
    invoices = [
        invoice_row(entry_id, rng.choice(TIMES), rng.randrange(500)) for entry_id in ids
    ]
    payments = [
        payment_row(
            entry_id,
            rng.choice([*TIMES, *[None] * 5]),
            rng.randrange(500),
            client_id="1",
        )
        for entry_id in ids
    ]
    entries = sorted(
        (
            row[f"{kind}_date"] is None,
            row[f"{kind}_date"],
            kind,
            row[f"{kind}_id"],
            sign * row[f"{kind}_amount"],
        )
        for kind, sign, rows in (("invoice", 1, invoices), ("payment", -1, payments))
        for row in rows
    )
    balances = accumulate(entry[-1] for entry in entries)
    expected = [
        (position, *entry[2:4], balance)
        for position, (entry, balance) in enumerate(zip(entries, balances), 1)
    ]

    summaries_df = create_literal_df(spark, "client_id string, page_id bigint", [])
    statement_df = build_account_statements(
        make_df(spark, INVOICES, invoices),
        make_df(spark, PAYMENTS, payments),
        summaries_df,
    )
    assert (
        sorted(
            collect_tuples(
                statement_df, "position", "entry_type", "entry_id", "balance"
            )
        )
        == expected
    )
