"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from pawledger.plans.clients import approx_active_clients
from pawledger.plans.equivalent_sql import prepend_ctes
from pawledger.plans.revenue import approx_invoice_percentiles
from tests.support import connect_duckdb


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = connection.sql(prepend_ctes("""
            SELECT clinic_id, strftime(invoice_date, '%Y-%m') AS month, count(*),
                count(DISTINCT nullif(client_id, '')), count(DISTINCT nullif(patient_id, ''))
            FROM active_lines WHERE clinic_id <> '' AND invoice_date IS NOT NULL
            GROUP BY CUBE (clinic_id, month) HAVING count(*) > 0""")).fetchall()
    estimates = {
        (row.clinic_id, row.month): row
        for row in approx_active_clients(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for clinic, month, line_count, *counts in exact:
        row = estimates[clinic, month]
        level = (
            "_".join(
                name for name, value in [("clinic", clinic), ("month", month)] if value
            )
            or "all"
        )
        assert (row.level, row.line_count) == (level, line_count)
        assert [row.clients, row.patients] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = connection.sql(prepend_ctes("""
            SELECT strftime(day, '%Y-%m'), shift, list(invoice_amount ORDER BY invoice_amount)
            FROM active_invoices GROUP BY ALL""")).fetchall()
    estimates = {
        row[:2]: row for row in approx_invoice_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for month, shift, amounts in exact:
        row, tolerance = estimates[month, shift], 0.002 * len(amounts) + 1
        assert row.invoices == len(amounts)
        for quantile, amount in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
