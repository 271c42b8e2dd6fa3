"""Frequent itemset mining with a maximum itemset size.

Spark ML's FP-growth has no size limit, so one frequent basket of 30 items would make it enumerate a billion subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.joins import lookup_small, union_all
from packhouse.session import spool


def frequent_itemsets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return (itemset, count) for each sorted set of up to ``max_size`` items in at least ``min_count`` baskets.

    ``baskets`` has one row per distinct basket, with its sorted ``items`` and its occurrence ``count``. Each level
    extends the itemsets by one item later in sort order, then prunes the infrequent candidates.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), F.col("items").alias("later"), "count"
    )
    levels = []
    for size in range(max_size):
        prefixes = spool(prefixes) if size else prefixes
        candidates = prefixes.select(
            "*", F.posexplode("later").alias("index", "item")
        ).select(
            F.array_append("itemset", F.col("item")).alias("itemset"),
            F.slice("later", F.col("index") + 2, F.size("later")).alias("later"),
            "count",
        )
        counts = candidates.groupBy("itemset").agg(F.sum("count").alias("count"))
        levels.append(spool(counts.filter(F.col("count") >= min_count)))
        prefixes = lookup_small(
            candidates, levels[-1].select("itemset"), "itemset", how="left_semi"
        )
    return union_all(levels)
