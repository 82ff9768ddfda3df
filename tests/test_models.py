"""Evaluate models on holdout data and check for data leakage."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from pawledger.plans.equivalent_sql import prepend_ctes
from pawledger.plans.models import (
    forecast_clinic_revenue,
    predict_no_shows,
    segment_clients,
)
from pawledger.schemas import APPOINTMENTS, INVOICE_LINES, INVOICES
from tests.support import at, to_multiset, connect_duckdb, invoice_row, read_stored_rows


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_ctes(query)).fetchall()


def area_under_roc(labels, scores) -> float:
    is_positive = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_no_show_auc_beats_appointment_type_baseline(spark, large_dir, tmp_path):
    baseline = run_duckdb_query(
        large_dir,
        """
        SELECT appointment_id, coalesce(upper(is_no_show) IN ('TRUE', '1', 'YES'), false) AS missed,
            avg(CAST(missed AS INTEGER)) FILTER (appointment_start_time < '2026-02-01')
                OVER (PARTITION BY appointment_type_name)
        FROM appointments QUALIFY appointment_start_time >= '2026-02-01'""",
    )
    predictions = predict_no_shows(spark, large_dir, output=str(tmp_path)).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        row[:2] for row in baseline
    )
    assert all(0 <= row.risk <= 1 for row in predictions)

    model_auc, baseline_auc = (
        area_under_roc(*list(zip(*rows))[1:]) for rows in (predictions, baseline)
    )
    assert model_auc > baseline_auc
    assert json.loads((tmp_path / "report.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(model_auc)


def test_post_booking_fields_do_not_leak_into_no_show_risk(spark, odd_dir, export):
    post_booking_fields = {
        "is_no_show": "TRUE",
        "appointment_status": "Cancel",
        "check_in_time": None,
        "check_out_time": None,
    }
    modified_rows = [
        (
            row | post_booking_fields
            if (row["appointment_start_time"] or at("2000-01-01")) >= at("2026-02-01")
            else row
        )
        for row in read_stored_rows(odd_dir, APPOINTMENTS)
    ]
    original_df, modified_df = (
        predict_no_shows(spark, data_dir).drop("no_show")
        for data_dir in (odd_dir, export(appointments=modified_rows))
    )
    assert to_multiset(original_df) == to_multiset(modified_df)


def test_bookings_are_scored_without_training_data(spark, export):
    data_dir = export(
        appointments=[
            {"appointment_id": "1", "appointment_start_time": at("2026-02-01")}
        ]
    )
    assert predict_no_shows(spark, data_dir).collect() == [("1", False, 0.5)]


def test_bookings_are_scored_after_session_uses_observation(spark, export):
    spark.range(1).observe(Observation(), count("*")).collect()
    data_dir = export(
        appointments=[
            {"appointment_id": "1", "appointment_start_time": at("2026-02-01")}
        ]
    )
    assert predict_no_shows(spark, data_dir).collect() == [("1", False, 0.5)]


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_forecast_actuals_and_baseline_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_duckdb_query(
        data_dir,
        """
        WITH daily AS (
            SELECT clinic_id, CAST(invoice_date AS DATE) AS sold, sum(total) AS revenue
            FROM active_lines WHERE sales_id <> '' AND clinic_id <> '' GROUP BY ALL
        ), wanted AS (
            SELECT DISTINCT clinic_id, DATE '2026-04-01' + CAST(unnest(range(28)) AS INTEGER) AS day
            FROM daily WHERE sold <= '2026-03-31'
        )
        SELECT clinic_id, day, coalesce(sum(revenue) FILTER (sold = day), 0),
            coalesce(sum(revenue) FILTER (sold BETWEEN '2026-02-04' AND '2026-03-31' AND (day - sold) % 7 = 0), 0) / 8
        FROM wanted JOIN daily USING (clinic_id) GROUP BY clinic_id, day""",
    )
    rows = forecast_clinic_revenue(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(0 <= row.forecast < float("inf") for row in rows)


def test_forecast_rmse_beats_baseline(spark, large_dir, tmp_path):
    rows = forecast_clinic_revenue(spark, large_dir, output=str(tmp_path)).collect()
    rmse_values = [
        np.sqrt(np.mean([(row[name] - float(row.actual)) ** 2 for row in rows]))
        for name in ("forecast", "baseline")
    ]
    report = json.loads((tmp_path / "report.json").read_text())
    assert rmse_values[0] < rmse_values[1]
    assert [report["forecast_rmse"], report["baseline_rmse"]] == pytest.approx(
        rmse_values
    )


def test_future_sales_do_not_leak_into_forecast(spark, odd_dir, export):
    training_rows = [
        row
        for row in read_stored_rows(odd_dir, INVOICE_LINES)
        if (row["invoice_date"] or at("2030-01-01")) < at("2026-04-01")
    ]
    original_df, training_only_df = (
        forecast_clinic_revenue(spark, data_dir).drop("actual")
        for data_dir in (odd_dir, export(invoice_lines=training_rows))
    )
    assert to_multiset(original_df) == to_multiset(training_only_df)


@pytest.fixture
def busy_counter_dir(large_dir, export):
    """Assign a third of all invoices to the counter sales account, making it an extreme outlier."""
    invoices = enumerate(read_stored_rows(large_dir, INVOICES))
    return export(
        invoices=[row if i % 3 else row | {"client_id": "100"} for i, row in invoices]
    )


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir", "busy_counter_dir"])
def test_segments_are_compact_and_numbered_by_spend(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    rows = segment_clients(spark, data_dir, output=str(tmp_path)).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        run_duckdb_query(
            data_dir,
            """
        SELECT client_id, DATE '2026-04-30' - max(day), count(*), sum(invoice_amount)
        FROM active_invoices WHERE client_id <> '' AND day <= '2026-04-30' GROUP BY client_id""",
        )
    )

    features = np.array([row[1:4] for row in rows], float)
    segments = np.array([row.segment for row in rows])
    log_features = np.log1p(features.clip(0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segment_masks = [segments == segment for segment in range(1, 6)]
    centroids = np.array([points[mask].mean(0) for mask in segment_masks])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) + 1 == segments).mean() >= 0.95
    assert ((points - centroids[segments - 1]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert np.all(np.diff([features[mask, 2].mean() for mask in segment_masks]) > 0)

    profiles = json.loads((tmp_path / "report.json").read_text())["segments"]
    assert [profile["clients"] for profile in profiles] == [
        mask.sum() for mask in segment_masks
    ]
    assert np.allclose([profile["mean_point"] for profile in profiles], centroids)


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([-3, 0, 9, 9, 80], [1, 1, 2, 2, 3]),
        ([1] * 300 + [2, 3, 4, 10**9], [1] * 300 + [2, 3, 4, 5]),
    ],
)
def test_segment_count_is_reduced_only_with_too_few_distinct_points(
    spark, export, amounts, expected
):
    invoices = [
        invoice_row(str(i), "2026-04-01", amount, str(i))
        for i, amount in enumerate(amounts)
    ]
    clients_df = segment_clients(spark, export(invoices=invoices))
    assert [row.segment for row in clients_df.orderBy("spend").collect()] == expected
