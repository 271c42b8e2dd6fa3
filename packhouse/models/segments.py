"""Clustering customers for campaigns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.reports.customers import summarize_purchases
from packhouse.session import spool

SEGMENTS = 5
RFM_METRICS = ("recency_days", "order_count", "spend")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer to one of five k-means segments by recency, frequency and spend.

    Each metric is log-transformed and standardised, so that neither the scale of KRW amounts nor outliers dominate.
    """
    customers = spool(
        summarize_purchases(spark, data_dir).select("customer_key", *RFM_METRICS)
    )
    log_metrics = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_METRICS
    ]
    means, stddevs = customers.select(
        F.array(*map(F.avg, log_metrics)), F.array(*map(F.stddev_pop, log_metrics))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(0))
    features = F.array(
        *(
            (value - mean) / (stddev or 1.0)
            for value, mean, stddev in zip(log_metrics, means, stddevs)
        )
    )
    features_df = customers.withColumn("features", array_to_vector(features))
    model = KMeans(
        k=SEGMENTS, seed=1, maxIter=15, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
