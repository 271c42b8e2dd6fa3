"""Market basket analysis of SKUs that are frequently ordered together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.numbers import total
from packhouse.operators.itemsets import frequent_itemsets
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.stored import current_lines
from packhouse.session import spool

MIN_ORDERS = 3
MIN_SUPPORT = Fraction(1, 1000)
MAX_SKUS = 4


def frequent_sku_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four SKUs, as candidates for pre-packed boxes."""
    baskets = spool(
        Catalogue(spark, data_dir)
        .expand_to_skus(current_lines(spark, data_dir))
        .groupBy("order_key")
        .agg(F.sort_array(F.collect_set("sku_key")).alias("items"))
        .groupBy("items")
        .count()
    )
    total_orders = baskets.select(total("count")).first()[0]
    bundles = frequent_itemsets(
        baskets, max(MIN_ORDERS, math.ceil(total_orders * MIN_SUPPORT)), MAX_SKUS
    )
    return bundles.filter(F.size("itemset") > 1).select(
        F.array_join("itemset", "+").alias("bundle"),
        F.size("itemset").alias("sku_count"),
        F.col("count").alias("order_count"),
        (F.col("count") / total_orders).alias("support"),
    )
