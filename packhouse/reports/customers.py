"""Customer value, retention, marketplace overlap and address history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.functions.numbers import money_total
from packhouse.functions.text import extract_digits, is_blank
from packhouse.functions.times import format_month, order_time
from packhouse.operators.joins import skew_join
from packhouse.operators.ordering import collapse_runs, with_position
from packhouse.plans.stored import (
    current_lines,
    days_before_latest_batch,
    read_joined_lines,
    with_customer,
)
from packhouse.sources.tables import read_table


def summarize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order_count, spend, first_order, last_order and recency_days for each customer."""
    return (
        current_lines(spark, data_dir)
        .filter("customer_key != ''")
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_key").alias("order_count"),
            money_total("sale_amount").alias("spend"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .withColumn(
            "recency_days", days_before_latest_batch(spark, data_dir, "last_order")
        )
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics per customer, ranked by spend. Ties share a rank."""
    summaries = summarize_purchases(spark, data_dir)
    numbered = with_position(summaries, [F.desc("spend"), "customer_key"])
    enriched = with_customer(
        numbered, read_table(spark, data_dir, "store_customers"), "customer_name"
    )
    ranked = skew_join(
        enriched,
        numbered.groupBy("spend").agg(F.min("position").alias("spend_rank")),
        "spend",
    )
    return ranked.select(
        "customer_key",
        "customer_name",
        *summaries.drop("customer_key").columns,
        "spend_rank",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention per marketplace, with cohorts defined by each customer's first order month."""
    customer_months = (
        current_lines(spark, data_dir)
        .filter("customer_key != ''")
        .select(
            "platform", "customer_key", F.trunc("order_date", "month").alias("month")
        )
        .distinct()
        .withColumn(
            "cohort",
            F.min("month").over(Window.partitionBy("customer_key", "platform")),
        )
    )
    month_offset = F.months_between("month", "cohort").cast("int")
    # Every member is active in the cohort's first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("platform", "cohort_month")
    )
    return (
        customer_months.groupBy(
            "platform",
            format_month(F.col("cohort")).alias("cohort_month"),
            month_offset.alias("months_later"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def _explode_platform_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted ``platforms`` array into one row per pair of elements, as columns ``a`` and ``b``."""
    remaining_platforms = F.slice("platforms", F.col("index") + 2, F.size("platforms"))
    return df.select("*", F.posexplode("platforms").alias("index", "a")).withColumn(
        "b", F.explode(remaining_platforms)
    )


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of marketplaces, identified by the digits of their mobile number.

    Counts are pre-aggregated per combination of marketplaces, so only a few rows are exploded into pairs.
    """
    combination_counts = (
        read_table(spark, data_dir, "store_customers")
        .groupBy(extract_digits("customer_mobile").alias("person"))
        .agg(F.sort_array(F.collect_set("platform")).alias("platforms"))
        .filter("person != ''")
        .groupBy("platforms")
        .count()
    )
    shared_counts = (
        _explode_platform_pairs(combination_counts)
        .groupBy(F.col("a").alias("platform_a"), F.col("b").alias("platform_b"))
        .agg(F.sum("count").alias("shared"))
    )
    platform_counts = (
        combination_counts.select(F.explode("platforms").alias("platform"), "count")
        .groupBy("platform")
        .agg(F.sum("count").alias("people"))
        .agg(
            F.sort_array(F.collect_list(F.struct("platform", "people"))).alias(
                "platforms"
            )
        )
    )
    return (
        _explode_platform_pairs(platform_counts)
        .select("a.platform", "b.platform", "a.people", "b.people")
        .toDF("platform_a", "platform_b", "people_a", "people_b")
        .join(shared_counts, ["platform_a", "platform_b"], "left")
        .fillna(0, ["shared"])
        .selectExpr("*", "shared / (people_a + people_b - shared) AS overlap")
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's shipping address history with periods of use. Reverting to one starts a new version."""
    lines = read_joined_lines(spark, data_dir).filter(
        (F.col("customer_key") != "") & ~is_blank("address")
    )
    timestamped = lines.withColumn("order_time", order_time())
    return collapse_runs(
        timestamped,
        key="customer_key",
        order=["order_time", "src_file", "src_row"],
        value="address",
    )
