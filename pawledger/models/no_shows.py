"""Predict appointment no-show risk from features available at booking time.

A logistic regression is fitted on visit type, hour and weekday. Each client's odds are then scaled
by their smoothed ratio of observed to expected no-shows. These factors are stored in a table rather
than as model coefficients, because their number grows with the number of clients.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofweek,
    hour,
    lit,
    lower,
    trim,
)

from pawledger.functions.tags import is_no_show
from pawledger.operators.filters import filter_non_blank
from pawledger.operators.frames import create_literal_df, union_by_name
from pawledger.operators.skew import with_group_aggregates
from pawledger.session import cut_lineage

SLOT_COLUMNS = ["visit_type", "hour", "weekday"]

# Prior variance of each coefficient (L2 regularization). Shrinks rare visit types and hours toward the average.
WEIGHT_VARIANCE = 0.25

# Smoothing prior: at this many expected no-shows, a client's history has the same weight as the regression.
CLIENT_PRIOR = 1.5


def train_no_show_model(appointments: DataFrame, model_dir: str) -> None:
    """Fit the model on appointments with a known outcome and save it to a new directory."""
    spark = appointments.sparkSession
    bookings = _prepare_bookings(appointments)

    # Add one synthetic row per class so the fit is defined even for single-class or empty training data.
    synthetic_rows = create_literal_df(spark, "no_show boolean", [(False,), (True,)])
    slot_counts = cut_lineage(
        union_by_name([bookings, synthetic_rows])
        .groupBy(*SLOT_COLUMNS, "no_show")
        .count()
    )
    reg_param = 1 / (WEIGHT_VARIANCE * slot_counts.agg(F.sum("count")).first()[0])
    fitted_model = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    ).fit(
        _with_features(slot_counts).withColumn("label", col("no_show").cast("double"))
    )
    # Save and reload to drop the training summary. It references the SparkSession, which cannot be
    # serialized to tasks once a load has registered an Observation on it.
    fitted_model.save(f"{model_dir}/slots")
    model = LogisticRegressionModel.load(f"{model_dir}/slots")

    client_factor = (count_if("no_show") + CLIENT_PRIOR) / (
        F.sum("slot_risk") + CLIENT_PRIOR
    )
    history = _with_slot_risk(filter_non_blank(bookings, "client_id"), model)
    history.groupBy("client_id").agg(client_factor.alias("factor")).write.parquet(
        f"{model_dir}/clients"
    )


def score_no_shows(appointments: DataFrame, model_dir: str) -> DataFrame:
    """Score each appointment's ``risk`` with a saved model. The recorded outcome is returned but is not a feature."""
    model = LogisticRegressionModel.load(f"{model_dir}/slots")
    client_factors = appointments.sparkSession.read.schema(
        "client_id string, factor double"
    ).parquet(f"{model_dir}/clients")
    slot_risk = col("slot_risk")
    scaled_risk = slot_risk * coalesce("factor", lit(1.0))
    bookings = _with_slot_risk(_prepare_bookings(appointments), model).fillna(
        "", "client_id"
    )
    with_factors = with_group_aggregates(
        bookings,
        "client_id",
        "appointment_id",
        F.max("factor").alias("factor"),
        others=client_factors,
    )
    return with_factors.select(
        "appointment_id",
        "no_show",
        F.round(scaled_risk / (scaled_risk + 1 - slot_risk), 6).alias("risk"),
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of the no-show scores, or None unless both classes are present."""
    score_counts = cut_lineage(
        scores.groupBy("risk", col("no_show").cast("double").alias("label")).count()
    )
    if score_counts.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    ).evaluate(score_counts)


def _prepare_bookings(appointments: DataFrame) -> DataFrame:
    return appointments.select(
        "appointment_id",
        "client_id",
        is_no_show().alias("no_show"),
        lower(trim("appointment_type_name")).alias("visit_type"),
        hour("appointment_start_time").alias("hour"),
        dayofweek("appointment_start_time").alias("weekday"),
    )


def _with_features(slots: DataFrame) -> DataFrame:
    """Add hashed ``features``. Hashing needs no fitted vocabulary and gives unseen or null values no weight."""
    hasher = FeatureHasher(
        numFeatures=2**14,
        inputCols=SLOT_COLUMNS,
        categoricalCols=SLOT_COLUMNS,
        outputCol="features",
    )
    return hasher.transform(slots)


def _with_slot_risk(bookings: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    predictions = model.transform(_with_features(bookings))
    return predictions.select(
        *bookings.columns, vector_to_array("probability")[1].alias("slot_risk")
    )
