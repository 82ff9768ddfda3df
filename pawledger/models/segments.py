"""Segment clients with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from pawledger.functions.times import to_day
from pawledger.operators.filters import active_invoices, filter_non_blank
from pawledger.operators.frames import create_literal_df
from pawledger.session import run_concurrently, materialize_to_parquet

MEASURES = ("recency_days", "invoices", "spend")
RESTARTS = 3

Point = Sequence[float]


class _Cluster(NamedTuple):
    mean_spend: Decimal
    centre: Point
    clients: int
    mean_point: Point


def compute_client_activity(invoices: DataFrame, as_of: date) -> DataFrame:
    """Compute each client's :data:`MEASURES` from invoices dated on or before ``as_of``."""
    return (
        filter_non_blank(active_invoices(invoices), "client_id")
        .filter(to_day("invoice_date") <= as_of)
        .groupBy("client_id")
        .agg(
            datediff(lit(as_of), F.max(to_day("invoice_date"))).alias("recency_days"),
            count("*").alias("invoices"),
            F.sum("invoice_amount").alias("spend"),
        )
    )


def segment_clients(
    activity: DataFrame, num_segments: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the clients with their ``segment``, and each segment's size, mean spend and mean feature vector.

    Segments are numbered from 1 by ascending mean spend. Fewer than ``num_segments`` are returned
    only if there are fewer distinct feature vectors.
    """
    clients = materialize_to_parquet(activity)
    features_df = clients.withColumn("point", _standardize_features(clients))
    centroids = [
        row.point
        for row in features_df.select("point")
        .distinct()
        .limit(num_segments + 1)
        .collect()
    ]
    if len(centroids) > num_segments:
        centroids = _fit_centroids(features_df, num_segments)

    clusters = sorted(_fill_empty_clusters(features_df, centroids, num_segments))
    profiles = create_literal_df(
        clients.sparkSession,
        "segment int, clients bigint, mean_spend double, mean_point array<double>",
        [
            (segment, cluster.clients, float(cluster.mean_spend), cluster.mean_point)
            for segment, cluster in enumerate(clusters, 1)
        ],
    )
    cluster_index = (
        _nearest_centroid([cluster.centre for cluster in clusters])["index"]
        if clusters
        else lit(0)
    )
    return (
        features_df.select(*clients.columns, (cluster_index + 1).alias("segment")),
        profiles,
    )


def _standardize_features(clients: DataFrame) -> Column:
    """Log-transform the measures and scale each to zero mean and unit variance, so that none dominates."""
    log_features = [
        log1p(greatest(col(measure).cast("double"), lit(0.0))) for measure in MEASURES
    ]
    stats = clients.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    scaled = (
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    )
    return array(*scaled)


def _fit_centroids(features_df: DataFrame, num_clusters: int) -> list[Point]:
    """Run k-means with several seeds and return the centroids of the lowest-cost model.

    A single run can waste a centroid on one outlier, such as the shared counter account.
    """
    training_df = features_df.select(array_to_vector(col("point")).alias("features"))
    fit_tasks = (
        partial(
            KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.02).fit, training_df
        )
        for seed in range(RESTARTS)
    )
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to its nearest centroid and that centroid's ``index``."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {index} AS index)"
        for index, distance in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _fill_empty_clusters(
    features_df: DataFrame, centroids: list[Point], num_clusters: int
) -> list[_Cluster]:
    """Assign points to their nearest centroid and return the non-empty clusters.

    K-means can produce too few, in which case the point farthest from its centroid seeds a new cluster.
    """
    while centroids:
        rows = (
            features_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.index")
            .agg(
                avg("spend").alias("mean_spend"),
                count("*").alias("clients"),
                array(
                    *(avg(col("point")[axis]) for axis in range(len(MEASURES)))
                ).alias("mean_point"),
                F.max(struct("nearest.distance", "point")).alias("most_remote"),
            )
            .collect()
        )
        clusters = [
            _Cluster(
                row.mean_spend, centroids[row["index"]], row.clients, row.mean_point
            )
            for row in rows
        ]
        max_distance, farthest_point = max(row.most_remote for row in rows)
        if len(clusters) == num_clusters or max_distance == 0:
            return clusters
        centroids = [*(cluster.centre for cluster in clusters), farthest_point]
    return []
