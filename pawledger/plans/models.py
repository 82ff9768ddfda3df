"""Model training and scoring. Each plan writes a JSON evaluation report to ``output``, a new directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.functions.times import to_day
from pawledger.models import forecast, no_shows, segments
from pawledger.plans.defaults import BOOKS_CLOSED, FINANCIAL_YEAR
from pawledger.schemas import APPOINTMENTS, INVOICE_LINES, INVOICES
from pawledger.session import cut_lineage, new_scratch_path
from pawledger.sources.json_files import write_json_document
from pawledger.sources.warehouse import read_table

log = logging.getLogger(__name__)

FIRST_SCORED_DAY = date(2026, 2, 1)


def predict_no_shows(
    spark: SparkSession,
    data_dir: str,
    score_from: date = FIRST_SCORED_DAY,
    output: str | None = None,
) -> DataFrame:
    """Train and save a model on appointments before ``score_from``, then score the no-show risk of the rest."""
    output_dir = output or new_scratch_path(spark, "no_shows")
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    appointment_day = to_day("appointment_start_time")
    no_shows.train_no_show_model(
        appointments.filter(appointment_day < score_from), f"{output_dir}/model"
    )
    scores = cut_lineage(
        no_shows.score_no_shows(
            appointments.filter(appointment_day >= score_from), f"{output_dir}/model"
        )
    )
    _write_report(
        spark,
        output_dir,
        {"score_from": score_from, "area_under_roc": no_shows.area_under_roc(scores)},
    )
    return scores


def forecast_clinic_revenue(
    spark: SparkSession,
    data_dir: str,
    last_known: date = FINANCIAL_YEAR.last,
    horizon_days: int = 28,
    output: str | None = None,
) -> DataFrame:
    """Forecast each clinic's daily revenue after ``last_known``, alongside a baseline and the actuals."""
    predictions = forecast.forecast_revenue(
        read_table(spark, data_dir, INVOICE_LINES), last_known, horizon_days
    )
    errors = forecast.compute_forecast_errors(predictions).first().asDict()
    _write_report(
        spark,
        output or new_scratch_path(spark, "forecast"),
        {"last_known": last_known, **errors},
    )
    return predictions


def segment_clients(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BOOKS_CLOSED,
    num_segments: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Cluster clients into segments, numbered in ascending order of spend."""
    activity = segments.compute_client_activity(
        read_table(spark, data_dir, INVOICES), as_of
    )
    clients, profiles = segments.segment_clients(activity, num_segments)
    _write_report(
        spark,
        output or new_scratch_path(spark, "segments"),
        {"as_of": as_of},
        segments=profiles,
    )
    return clients


def _write_report(
    spark: SparkSession,
    output_dir: str,
    metrics: dict[str, object],
    **sections: DataFrame,
) -> None:
    section_builders = {name: lambda df=df: df for name, df in sections.items()}
    write_json_document(spark, f"{output_dir}/report.json", metrics, section_builders)
    log.info(
        "%s/report.json: %s",
        output_dir,
        ", ".join(f"{name} {value}" for name, value in metrics.items()),
    )
