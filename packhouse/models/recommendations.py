"""SKU recommendations using collaborative filtering.

The model is a three-step random walk on the purchase graph: customer -> SKU -> buyer of that SKU -> SKU. All
purchases are used, and a purchasing agent who buys everything contributes little weight to each SKU. Each step
averages vectors with one entry per SKU, partially aggregated before the shuffle, so no row pairs are generated.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.operators import joins
from packhouse.operators.ordering import with_position
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.stored import current_lines, days_before_latest_batch
from packhouse.session import spool

HELD_OUT_DAYS = 28
RECOMMENDATIONS = 5

# Probabilities are scaled and rounded before comparison, so floating-point summation order does not break ties.
_PROBABILITY_SCALE = 10**9
_BYTES_PER_PROBABILITY = 8


def _compute_transition_probabilities(histories: DataFrame, num_skus: int) -> DataFrame:
    """For each SKU index, return the probability of reaching every SKU through one of its buyers."""
    sku_indices = F.sequence(F.lit(0), F.lit(num_skus - 1))
    weight = 1 / F.size("owned")
    weights = F.transform(
        sku_indices,
        lambda index: F.when(F.array_contains("owned", index), weight).otherwise(0.0),
    )
    return (
        histories.groupBy("owned")
        .count()
        .withColumn("shares", array_to_vector(weights))
        .withColumn("number", F.explode("owned"))
        .groupBy("number")
        .agg(
            Summarizer.mean(F.col("shares"), F.col("count").cast("double")).alias(
                "chances"
            )
        )
    )


def _top_unpurchased_skus(num_skus: int) -> Column:
    """Return the highest-probability SKU indices that are not in ``owned``. Ties go to the lower index."""
    sort_keys = F.transform(
        "chances",
        lambda prob, index: index
        - F.rint(prob * _PROBABILITY_SCALE).cast("long") * num_skus,
    )
    top_keys = F.slice(F.sort_array(sort_keys), 1, F.size("owned") + RECOMMENDATIONS)
    return F.slice(
        F.array_except(
            F.transform(top_keys, lambda key: F.pmod(key, num_skus)), "owned"
        ),
        1,
        RECOMMENDATIONS,
    )


def recommend(purchases: DataFrame) -> DataFrame:
    """Given (customer_key, sku_key) rows, return each customer's top unpurchased SKUs by random walk probability.

    SKUs are indexed by descending popularity, so best-sellers are the fallback when the walk reaches too few SKUs.
    """
    distinct_purchases = spool(purchases.select("customer_key", "sku_key").distinct())
    skus = with_position(
        distinct_purchases.groupBy("sku_key").count(),
        [F.desc("count"), "sku_key"],
        "number",
        start=0,
    )
    skus = spool(skus.drop("count"))
    num_skus = max(skus.count(), 1)
    indexed_purchases = joins.lookup_small(
        distinct_purchases, skus, "sku_key", how="inner"
    )
    purchased_skus = F.sort_array(F.collect_list("number")).alias("owned")
    transitions = _compute_transition_probabilities(
        indexed_purchases.groupBy("customer_key").agg(purchased_skus), num_skus
    )

    if num_skus * num_skus * _BYTES_PER_PROBABILITY <= joins.BROADCAST_ROW_BYTES:
        # Repartition by customer before the join widens the rows. The partition count is explicit because
        # AQE would size the partitions based on the narrow rows.
        num_partitions = int(
            purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        walks = indexed_purchases.repartition(num_partitions, "customer_key").join(
            F.broadcast(transitions), "number"
        )
    else:
        walks = joins.skew_join(indexed_purchases, transitions, "number", how="inner")
    top_skus = (
        walks.groupBy("customer_key")
        .agg(
            purchased_skus,
            vector_to_array(Summarizer.mean(F.col("chances"))).alias("chances"),
        )
        .select(
            "customer_key",
            F.posexplode(_top_unpurchased_skus(num_skus)).alias("index", "number"),
        )
    )
    recommendations = joins.lookup_small(top_skus, skus, "number", how="inner")
    return recommendations.selectExpr(
        "customer_key", "index + 1 AS position", "sku_key"
    )


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new SKUs per customer, holding out the last four weeks of stored data for evaluation."""
    in_training_period = (
        days_before_latest_batch(spark, data_dir, "order_date") > HELD_OUT_DAYS
    )
    lines = current_lines(spark, data_dir).filter(
        in_training_period & (F.col("customer_key") != "")
    )
    return recommend(Catalogue(spark, data_dir).expand_to_skus(lines))
