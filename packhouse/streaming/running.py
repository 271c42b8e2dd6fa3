"""Incrementally maintained streaming aggregates. Results do not depend on the order in which rows arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.numbers import money_total, total
from packhouse.functions.times import order_time, ship_date, whole_hour
from packhouse.marketplaces import NAVER
from packhouse.plans.catalogue import Catalogue
from packhouse.schemas import ARRIVAL_ORDER_COLUMNS
from packhouse.streaming.job import RunningAggregate

LATENESS_THRESHOLD = timedelta(hours=24)


class OrderStatus(RunningAggregate):
    """Tracks each Naver order's first and current status. A late-arriving line never overwrites a newer status."""

    feeds = (NAVER.table,)
    key = ("order_key",)
    columns = """
        order_key STRING, first_status STRING, current_status STRING,
        first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, line_count BIGINT
    """

    def stream(self) -> DataFrame:
        arrival_order = F.struct(*ARRIVAL_ORDER_COLUMNS)
        return (
            self.arriving_lines()
            .filter("order_status != ''")
            .groupBy("order_key")
            .agg(
                F.min_by("order_status", arrival_order).alias("first_status"),
                F.max_by("order_status", arrival_order).alias("current_status"),
                F.min("recorded_at").alias("first_seen"),
                F.max("recorded_at").alias("last_seen"),
                F.count("*").alias("line_count"),
            )
        )


class HourlySales(RunningAggregate):
    """Aggregates sales by marketplace and order hour. Late rows update their original hour and are counted as late."""

    feeds = ("store_orders",)
    arrival_time = "recorded_at"
    key = ("platform", "hour_start")
    columns = """
        platform STRING, hour_start TIMESTAMP_NTZ,
        line_count BIGINT, quantity BIGINT, sales DECIMAL(28, 4), late_lines BIGINT
    """

    def stream(self) -> DataFrame:
        ordered_at = F.col("order_time")
        return (
            self.feed("store_orders")
            .withColumn("order_time", order_time())
            .groupBy("platform", whole_hour(ordered_at).alias("hour_start"))
            .agg(
                F.count("*").alias("line_count"),
                total("order_qty").alias("quantity"),
                money_total("sale_amount").alias("sales"),
                F.count_if(
                    F.col("recorded_at") > ordered_at + F.lit(LATENESS_THRESHOLD)
                ).alias("late_lines"),
            )
        )


class SkuDemand(RunningAggregate):
    """Aggregates units by ship date and SKU directly from the exports, so picking can start before ingestion."""

    key = ("ship_date", "sku_key")
    columns = "ship_date DATE, sku_key STRING, units BIGINT"

    def stream(self) -> DataFrame:
        catalogue = Catalogue(self.spark, self.data_dir)
        sku_lines = catalogue.expand_to_skus(
            catalogue.with_option(self.arriving_lines(), how="inner")
        )
        ship_date_col = ship_date(F.col("uploaded_at")).alias("ship_date")
        return sku_lines.groupBy(ship_date_col, "sku_key").agg(
            F.sum("sku_qty").alias("units")
        )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Naver export and return the final status table."""
    return OrderStatus.dry_run(spark, data_dir)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored order lines and return the final sales per marketplace and hour."""
    return HourlySales.dry_run(spark, data_dir)


def stream_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending exports and return the final units per ship date and SKU."""
    return SkuDemand.dry_run(spark, data_dir)
