"""Shipping reports on destinations, lead times and parcel consolidation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.functions.text import is_blank, normalize_address, plain_text
from packhouse.functions.times import order_date
from packhouse.operators.cells import clean_cells
from packhouse.operators.similarity import character_trigrams, similar_pairs
from packhouse.sources.tables import read_table

SIMILARITY_THRESHOLD = Fraction(4, 5)


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize delivery messages to plain lowercase text for matching and label printing, with and without Hangul."""
    return read_table(spark, data_dir, "store_deliveries").select(
        "src_file",
        "src_row",
        plain_text("message").alias("ascii_text"),
        plain_text("message", keep_hangul=True).alias("hangul_text"),
    )


def mixed_recipient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with multiple recipients in the same batch.

    A label takes the maximum name and mobile independently. It is mismatched if no single recipient has both.
    """
    return (
        read_table(spark, data_dir, "store_deliveries")
        .groupBy("recorded_at", "address")
        .agg(
            F.count_distinct("recipient_name", "recipient_mobile").alias("recipients"),
            F.count_distinct("order_key").alias("order_count"),
            F.max(F.struct("recipient_name", "recipient_mobile")).alias("named"),
            F.max("recipient_mobile").alias("label_mobile"),
        )
        .filter(F.col("recipients") > 1)
        .selectExpr(
            "recorded_at",
            "address",
            "recipients",
            "order_count",
            "named.recipient_name AS label_name",
            "label_mobile",
            "named.recipient_mobile != label_mobile AS mismatched",
        )
    )


def consolidation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels saved per batch by consolidating on address, and savings missed due to spelling variants."""
    return (
        read_table(spark, data_dir, "store_deliveries")
        .filter(~is_blank("address"))
        .groupBy("recorded_at", "address")
        .agg(F.count_distinct("order_key").alias("orders"))
        .groupBy("recorded_at")
        .agg(
            F.sum("orders").alias("shipments"),
            F.count("*").alias("addresses"),
            F.count_distinct(normalize_address("address")).alias("loose_addresses"),
        )
        .selectExpr(
            "*",
            "shipments - addresses AS parcels_saved",
            "addresses - loose_addresses AS parcels_missed",
        )
    )


def ship_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from order to first shipment for each platform."""
    lines, deliveries = (
        read_table(spark, data_dir, name)
        for name in ("store_orders", "store_deliveries")
    )
    order_dates = lines.groupBy("order_key", "platform").agg(
        F.min(order_date()).alias("placed")
    )
    ship_dates = deliveries.groupBy("order_key").agg(
        F.min("ship_date").alias("shipped")
    )
    platform_window = Window.partitionBy("platform")
    total_orders = F.sum("order_count")
    return (
        order_dates.join(ship_dates, "order_key")
        .groupBy("platform", F.datediff("shipped", "placed").alias("lead_days"))
        .agg(F.count("*").alias("order_count"))
        .withColumn(
            "cumulative_share",
            total_orders.over(platform_window.orderBy("lead_days"))
            / total_orders.over(platform_window),
        )
    )


def postal_zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, orders and stops per ship date and postal zone, for booking carriers.

    The zone is the first two digits of a five-digit postal code. Four-digit codes are zero-padded because
    spreadsheets strip the leading zero.
    """
    postal_code = F.col("postal_code")
    zone = F.when(
        postal_code.rlike(r"\A[0-9]{4,5}\z"),
        F.substring(F.lpad(postal_code, 5, "0"), 1, 2),
    ).otherwise("unknown")
    return (
        clean_cells(read_table(spark, data_dir, "store_deliveries"), ["postal_code"])
        .groupBy("ship_date", zone.alias("zone"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_key").alias("order_count"),
            F.count_distinct("address").alias("stops"),
        )
    )


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate address pairs by trigram similarity. Packing treats these as separate destinations."""
    addresses = (
        read_table(spark, data_dir, "store_deliveries").select("address").distinct()
    )
    trigram_sets = addresses.select(
        F.col("address").alias("name"),
        character_trigrams(normalize_address("address")).alias("members"),
    )
    return similar_pairs(trigram_sets, SIMILARITY_THRESHOLD).select(
        F.least("name_a", "name_b").alias("address_a"),
        F.greatest("name_a", "name_b").alias("address_b"),
        "similarity",
    )
