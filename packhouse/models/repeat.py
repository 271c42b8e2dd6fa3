"""Predicting which customers will order again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.plans.stored import current_lines, days_before_latest_batch
from packhouse.session import spool

WINDOW_DAYS = 28

# The features are log-transformed. All three are at least 1.
FEATURES = ("past_orders", "days_since_last", "days_since_first")


def build_customer_features(orders: DataFrame, days_ago: int) -> DataFrame:
    """Build each customer's features as of ``days_ago``, labelled by whether they ordered in the following window."""
    age = F.col("age") - days_ago
    return (
        orders.groupBy("customer_key")
        .agg(
            F.count_distinct(F.when(age > 0, F.col("order_key"))).alias("past_orders"),
            F.min(F.when(age > 0, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            F.bool_or(age.between(1 - WINDOW_DAYS, 0)).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )


def fit_score_expression(training_df: DataFrame) -> Column:
    """Fit a logistic regression of ordered_again, and return it as an expression over ``FEATURES``.

    Identical examples are aggregated into one weighted row, so solver iterations stay fast as customer counts grow.
    """
    weighted_df = spool(
        training_df.groupBy(
            *FEATURES, F.col("ordered_again").cast("int").alias("label")
        ).count()
    )
    label_counts = dict(weighted_df.groupBy("label").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        # A classifier needs both classes; fall back to the Laplace-smoothed base rate.
        return F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
    log_features = [F.log(name) for name in FEATURES]
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.array(*log_features)))
    )
    log_odds = sum(
        (
            float(weight) * value
            for weight, value in zip(model.coefficients, log_features)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase probability and actual outcome for the last four weeks of stored data.

    The model is trained one window earlier, so those weeks do not leak into its features or labels.
    """
    age = days_before_latest_batch(spark, data_dir, "order_date")
    lines = current_lines(spark, data_dir).filter("customer_key != ''")
    orders = spool(lines.select("customer_key", "order_key", age.alias("age")))
    score = fit_score_expression(build_customer_features(orders, 2 * WINDOW_DAYS))
    return build_customer_features(orders, WINDOW_DAYS).select(
        "customer_key", "past_orders", "ordered_again", score.alias("score")
    )
