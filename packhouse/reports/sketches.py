"""Approximate dashboard metrics from small, mergeable sketches, which avoid shuffling the raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.numbers import total
from packhouse.functions.times import format_month, order_date
from packhouse.operators.cells import clean_cells
from packhouse.operators.grouping import with_null_row
from packhouse.operators.joins import lookup_measured, union_all
from packhouse.plans.stored import current_lines
from packhouse.session import spool
from packhouse.sources.tables import read_exports, read_table

# 2^15 HyperLogLog buckets give a standard error of about 0.6%.
HLL_BUCKET_BITS = 15

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Minimum fraction of a table's rows for a value to count as a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.0015

# Three times the maximum possible number of heavy hitters, to allow for sketch error.
HEAVY_HITTER_CANDIDATES = 2000


def _hll_sketch_agg(column: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first because the sketch ignores ''."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_BUCKET_BITS
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per marketplace and month, with all subtotals.

    Sketches are built once at the finest grain, then merged for the subtotals.
    """
    grouping_level = F.array(*map(F.lit, ("both", "platform", "month", "total")))[
        F.grouping_id().cast("int")
    ]
    return (
        read_table(spark, data_dir, "store_orders")
        .groupBy("platform", format_month(order_date()).alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            _hll_sketch_agg(F.nullif("customer_key", F.lit(""))).alias("buyers"),
            _hll_sketch_agg(F.col("order_key")).alias("order_count"),
        )
        .transform(with_null_row)
        .cube("platform", "order_month")
        .agg(
            grouping_level.alias("level"),
            total("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in ("buyers", "order_count")
            ),
        )
        .filter("line_count > 0 OR level = 'total'")
        .fillna("all", ["platform", "order_month"])
        .select(
            "level", "platform", "order_month", "line_count", "buyers", "order_count"
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per marketplace, for setting free-shipping thresholds."""
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    priced_lines = current_lines(spark, data_dir).filter("sale_amount IS NOT NULL")
    order_values = spool(
        priced_lines.groupBy("order_key", "platform")
        .agg(F.sum("sale_amount").alias("value"))
        .drop("order_key")
    )
    estimates = order_values.groupBy("platform").agg(quantiles.alias("estimates"))

    # The sketch uses doubles, which lose precision on very large amounts, so snap to the nearest observed value.
    distances = (
        F.abs(F.col("value") - F.col("estimates")[index])
        for index in range(len(PERCENTILES))
    )
    nearest = F.array(
        *(F.min(F.struct(distance, "value"))["value"] for distance in distances)
    )
    return (
        lookup_measured(order_values, estimates, "platform", how="inner")
        .groupBy("platform")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), nearest).alias("values"),
        )
        .select("*", F.explode("values").alias("percentile", "order_value"))
        .select("platform", "percentile", "order_count", "order_value")
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the options, customers and addresses that account for at least HEAVY_HITTER_MIN_SHARE of all lines.

    A frequent-items sketch selects the candidates, and exact counts are computed only for those.
    """

    def find_heavy_hitters(table: str, column: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        top_k_expr = f"approx_top_k(xxhash64({column}), {HEAVY_HITTER_CANDIDATES}, {10 * HEAVY_HITTER_CANDIDATES}).item"
        candidate_hashes, total_rows = df.selectExpr(top_k_expr, "count(*)").first()
        return (
            df.filter(
                f"xxhash64({column}) IN ({', '.join(f'{value}L' for value in candidate_hashes or [0])})"
            )
            .groupBy(F.lit(column).alias("dimension"), F.col(column).alias("item"))
            .agg(
                F.count("*").alias("line_count"),
                F.lit(total_rows).cast("bigint").alias("total_rows"),
            )
            .filter(F.col("line_count") >= total_rows * HEAVY_HITTER_MIN_SHARE)
        )

    dimensions = {
        "option_key": "store_orders",
        "customer_key": "store_orders",
        "address": "store_deliveries",
    }
    return union_all(
        find_heavy_hitters(table, column) for column, table in dimensions.items()
    )


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column's blank count, maximum length and approximate cardinality to detect format drift."""
    unpivoted = union_all(
        with_null_row(export)
        .withColumn("platform", F.lit(marketplace.label))
        .unpivot(
            ["platform", "src_row"], list(marketplace.headers), "column_name", "cell"
        )
        for marketplace, export in read_exports(spark, data_dir).items()
    )
    cell = F.col("cell")
    return (
        clean_cells(unpivoted, ["cell"])
        .groupBy("platform", "column_name")
        .agg(
            F.count("src_row").alias("row_count"),
            F.count(F.when(cell == "", F.col("src_row"))).alias("blank_count"),
            F.max(F.length(cell)).alias("max_length"),
            F.hll_sketch_estimate(_hll_sketch_agg(F.nullif(cell, F.lit("")))).alias(
                "distinct_values"
            ),
        )
    )
