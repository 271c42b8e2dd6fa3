"""Sales, fee and demand reports. Orders uploaded more than once are deduplicated to their latest upload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.functions.numbers import money_total, sku_quantity, total
from packhouse.functions.text import is_blank
from packhouse.functions.times import format_month
from packhouse.operators.grouping import with_null_row
from packhouse.operators.joins import lookup_small
from packhouse.operators.picks import deduplicate_sheet
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.stored import current_lines
from packhouse.schemas import MONEY_TOTAL_TYPE

TOP_OPTIONS_LIMIT = 10


def _money_totals() -> list[Column]:
    """Build the monetary aggregations. Fees use absolute values because sign conventions vary by marketplace."""
    amounts = {
        "sales": "sale_amount",
        "discounts": "discount_amount",
        "fees": F.abs("platform_fee"),
        "settlements": "settlement_amount",
        "shipping_fees": "shipping_fee",
    }
    return [money_total(amount).alias(name) for name, amount in amounts.items()]


def daily_platform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, quantity, sales, discounts, fees and settlements by order date and marketplace."""
    return (
        current_lines(spark, data_dir)
        .groupBy("order_date", "platform")
        .agg(
            F.count_distinct("order_key").alias("order_count"),
            F.count_distinct(F.nullif("customer_key", F.lit(""))).alias("buyers"),
            total("order_qty").alias("quantity"),
            *_money_totals(),
        )
    )


def settlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up settlements by marketplace and month, with subtotals, a grand total and the effective fee rate."""
    grouping_level = F.array(*map(F.lit, ("month", "platform", None, "total")))[
        F.grouping_id().cast("int")
    ]
    statement = (
        current_lines(spark, data_dir)
        .withColumn("order_month", format_month(F.col("order_date")))
        .transform(with_null_row)
        .rollup("platform", "order_month")
        .agg(
            grouping_level.alias("level"),
            F.count("order_key").alias("line_count"),
            *_money_totals(),
        )
        .filter("line_count > 0 OR level = 'total'")
        .fillna("all", ["platform", "order_month"])
    )
    fee_rate = F.try_divide(F.col("fees").cast("double"), F.col("sales").cast("double"))
    return statement.select(
        "level", *statement.drop("level").columns, fee_rate.alias("fee_rate")
    )


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose settlement is 'under' or 'over' the sale net of discount and fee, or is 'unknown'."""
    expected_amount = (
        F.col("sale_amount") - F.col("discount_amount") - F.abs("platform_fee")
    )
    discrepancy = F.col("gap")
    return (
        current_lines(spark, data_dir)
        .select(
            "src_file",
            "src_row",
            "order_key",
            "platform",
            "settlement_amount",
            expected_amount.cast(MONEY_TOTAL_TYPE).alias("expected_amount"),
            (F.col("settlement_amount") - expected_amount)
            .cast(MONEY_TOTAL_TYPE)
            .alias("gap"),
        )
        .filter(~discrepancy.eqNullSafe(0))
        .withColumn(
            "finding",
            F.when(discrepancy < 0, "under")
            .when(discrepancy > 0, "over")
            .otherwise("unknown"),
        )
    )


def top_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten options by sales for each marketplace and month."""
    rank_window = Window.partitionBy("platform", "order_month").orderBy(
        F.desc("sales"), "option_key"
    )
    top_ranked = (
        current_lines(spark, data_dir)
        .filter("option_key != ''")
        .groupBy(
            "platform",
            format_month(F.col("order_date")).alias("order_month"),
            "option_key",
        )
        .agg(
            money_total("sale_amount").alias("sales"),
            total("order_qty").alias("quantity"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= TOP_OPTIONS_LIMIT)
    )
    option_ids = deduplicate_sheet(
        Catalogue(spark, data_dir).options, ["option_key"], "option_id"
    )
    enriched = lookup_small(top_ranked, option_ids, "option_key")
    return enriched.select(
        "platform",
        "order_month",
        "position",
        "option_key",
        "option_id",
        "sales",
        "quantity",
    )


def sku_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per marketplace and SKU, allocating each line's sales in proportion to SKU units.

    Sales of options with no valid SKUs are assigned to sku_key '', which preserves each marketplace's total revenue.
    """
    sku_shares = (
        Catalogue(spark, data_dir)
        .option_skus.filter(~is_blank("sku_key") & (F.col("sku_units") > 0))
        .withColumn(
            "share",
            F.col("sku_units")
            / F.sum("sku_units").over(Window.partitionBy("option_key")),
        )
    )
    option_totals = (
        current_lines(spark, data_dir)
        .groupBy("platform", "option_key")
        .agg(
            money_total("sale_amount").alias("sales"),
            total("order_qty").alias("order_qty"),
        )
    )
    return (
        lookup_small(option_totals, sku_shares, "option_key")
        .fillna({"sku_key": "", "share": 1.0})
        .groupBy("platform", "sku_key")
        .agg(
            F.sum(sku_quantity()).alias("units"),
            F.sum(F.col("sales") * F.col("share")).alias("revenue"),
        )
    )


def daily_sku_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units per sku_key and order_date. Lines are pre-aggregated by option before SKU expansion."""
    lines = current_lines(spark, data_dir)
    option_totals = lines.groupBy("option_key", "order_date").agg(
        total("order_qty").alias("order_qty")
    )
    items = Catalogue(spark, data_dir).expand_to_skus(option_totals)
    return items.groupBy("sku_key", "order_date").agg(F.sum("sku_qty").alias("units"))


def sku_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units per SKU with trailing-week, previous-week and running totals, for restocking."""
    sku_window = Window.partitionBy("sku_key").orderBy(F.unix_date("order_date"))
    frames = {
        "week_units": (-6, 0),
        "previous_week_units": (-13, -7),
        "total_units": (Window.unboundedPreceding, 0),
    }
    window_sums = {
        name: F.zeroifnull(F.sum("units").over(sku_window.rangeBetween(*bounds)))
        for name, bounds in frames.items()
    }
    return daily_sku_units(spark, data_dir).withColumns(window_sums)
