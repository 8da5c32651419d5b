"""K-means customer segmentation by recency, frequency and vehicle count."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import materialize

FEATURES = ("recency_days", "visits", "vehicles")
SEEDS = range(5)


def build_customer_features(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute :data:`FEATURES` for each customer with a workshop visit on or before ``as_of``."""
    return (
        visits.filter(F.isnotnull("customer_id") & (F.col("service_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("service_date")).alias("recency_days"),
            F.count("*").alias("visits"),
            F.count_distinct(F.upper("vin")).alias("vehicles"),
        )
    )


def segment_customers(
    visits: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return each customer's features and ``segment``, numbered by ascending visit frequency.

    Features are log-transformed and standardised so that fleet customers do not dominate.
    Many customers have identical features, so k-means runs on distinct points weighted by count.
    """
    customers = materialize(build_customer_features(visits, as_of), "measures")
    points = materialize(customers.groupBy(*FEATURES).count(), "points")
    if points.count() <= num_segments:
        rank = F.row_number().over(Window.orderBy("visits", *FEATURES)) - 1
        segment_lookup = F.broadcast(points.select(*FEATURES, rank.alias("segment")))
        return customers.join(segment_lookup, list(FEATURES)).select(
            *customers.columns, "segment"
        )

    log_features = [F.log1p(name) for name in FEATURES]
    stddevs = customers.agg(*map(F.stddev_pop, log_features)).first()
    scaled = [
        value / stddev if stddev else F.lit(0.0)
        for value, stddev in zip(log_features, stddevs)
    ]
    features = array_to_vector(F.array(*scaled))
    model = _fit_kmeans(points.withColumn("features", features), num_segments)
    centroid_visits = [
        centroid[FEATURES.index("visits")] for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(centroid_visits)), key=centroid_visits.__getitem__)
    segment = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    predictions = model.transform(customers.withColumn("features", features))
    return predictions.select(*customers.columns, segment.alias("segment"))


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed in the rare case that a cluster is empty."""
    for seed in SEEDS:
        model = KMeans(k=num_segments, seed=seed, weightCol="count", tol=0.01).fit(
            points
        )
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model
