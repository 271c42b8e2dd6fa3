"""Packing and picking lists other than the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.lists import join_with_newlines, sorted_entries
from packhouse.functions.numbers import total
from packhouse.functions.text import is_blank
from packhouse.operators.grouping import aggregate
from packhouse.operators.joins import lookup_small
from packhouse.operators.ordering import with_position
from packhouse.plans.booking import DELIVERY_ROUND
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.manifest import DELIVERY_DETAIL_COLUMNS, LISTED, explode_line_items
from packhouse.plans.stored import (
    read_latest_deliveries_and_orders,
    join_deliveries_to_orders,
    read_joined_lines,
    with_customer,
)
from packhouse.sources.store import STORE_TABLES
from packhouse.sources.tables import read_table

# Columns shared by all lines of one order to one recipient.
SHIPMENT_COLUMNS = (
    *LISTED,
    "customer_key",
    "platform",
    "address",
    *DELIVERY_DETAIL_COLUMNS,
    "customer_name",
    "customer_mobile",
)

PACKING_LIST_COLUMNS = (
    "delivery_key",
    "order_key",
    "customer_key",
    "recipient_name",
    "customer_name",
    "address",
    "recipient_mobile",
    "recipient_tel",
    "customer_mobile",
    "order_qty",
    "freight_terms",
    "sku_names",
    "sku_qtys",
    "message",
    "order_id",
    "platform",
    "ship_date",
    "delivery_round",
)


def join_lines_with_customers(
    deliveries: DataFrame, orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deliveries to orders and add customer_name and customer_mobile, which are null for unknown customers."""
    return join_deliveries_to_orders(
        deliveries,
        with_customer(orders, customers, "customer_name", "customer_mobile"),
        how,
    )


def aggregate_by_option(lines: DataFrame) -> DataFrame:
    """Sum order_qty by shipment and option for lines with customer details. The sum is null if all inputs are null."""
    return lines.groupBy(*SHIPMENT_COLUMNS, "option_key").agg(
        F.sum("order_qty").alias("order_qty")
    )


def _as_packing_list(df: DataFrame) -> DataFrame:
    return df.withColumn("delivery_round", F.lit(DELIVERY_ROUND)).select(
        *PACKING_LIST_COLUMNS
    )


def order_packing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU lists per order in the latest batch, for packing each order separately.

    An order's options share a row if they have the same order quantity. SKUs are listed as they appear in the
    catalogue, not summed. An option without SKUs shows a quantity of 0, and unknown customers are excluded.
    """
    catalogue = Catalogue(spark, data_dir)
    sku_name = F.when(~is_blank("sku_name"), F.col("sku_name")).alias("name")
    options = (
        catalogue.with_sku_name(catalogue.option_skus)
        .groupBy("option_key")
        .agg(
            sorted_entries(
                "sku_key",
                "sheet_row",
                sku_name,
                F.zeroifnull("sku_units").alias("units"),
            ).alias("skus")
        )
    )
    names = F.coalesce("skus.name", F.array()).alias("names")
    units = F.coalesce("skus.units", F.array(F.lit(0))).alias("units")
    lines = join_lines_with_customers(
        *read_latest_deliveries_and_orders(spark, data_dir),
        read_table(spark, data_dir, "store_customers"),
    )
    option_totals = aggregate_by_option(
        lines.filter("customer_name IS NOT NULL")
    ).fillna(0, ["order_qty"])
    return _as_packing_list(
        lookup_small(option_totals, options, "option_key")
        .transform(
            aggregate,
            [*SHIPMENT_COLUMNS, "order_qty"],
            sorted_entries("option_key", names, units).alias("options"),
        )
        .withColumn("sku_names", join_with_newlines(F.flatten("options.names")))
        .withColumn(
            "sku_qtys",
            join_with_newlines(
                F.transform(
                    F.flatten("options.units"), lambda n: n * F.col("order_qty")
                )
            ),
        )
    )


def order_sku_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored delivery and option with parallel arrays of SKU names and units, for SQL users.

    No rows are dropped: a missing order, customer or SKU is null. Units are per option, not multiplied by order_qty.
    """
    catalogue = Catalogue(spark, data_dir)
    options = (
        catalogue.with_sku_name(catalogue.option_skus)
        .groupBy("option_key")
        .agg(
            sorted_entries(
                "sku_name", F.col("sku_units").cast("string").alias("units")
            ).alias("skus")
        )
    )
    array_of_null = F.array(F.lit(None).cast("string"))
    sku_arrays = {
        "sku_names": F.coalesce("skus.sku_name", array_of_null),
        "sku_qtys": F.coalesce("skus.units", array_of_null),
    }
    matched_order_key = F.when(F.col("order_id").isNotNull(), F.col("order_key"))
    customers, orders, deliveries = (
        read_table(spark, data_dir, name) for name in STORE_TABLES
    )
    lines = join_lines_with_customers(deliveries, orders, customers, "left").withColumn(
        "order_key", matched_order_key
    )
    return _as_packing_list(
        lookup_small(aggregate_by_option(lines), options, "option_key").withColumns(
            sku_arrays
        )
    )


def address_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch's units per address and SKU name, numbered by address and then by name descending."""
    lines = Catalogue(spark, data_dir).with_contents(
        join_deliveries_to_orders(*read_latest_deliveries_and_orders(spark, data_dir))
    )
    totals = (
        explode_line_items(lines)
        .groupBy("address", "sku_name")
        .agg(
            F.sum("sku_qty").alias("sku_qty"),
            F.count_distinct("order_key").alias("order_count"),
        )
    )
    return with_position(totals, ["address", F.desc("sku_name")])


def sku_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units to pick per ship date and SKU, with distinct order and address counts."""
    catalogue = Catalogue(spark, data_dir)
    totals = (
        catalogue.expand_to_skus(read_joined_lines(spark, data_dir))
        .groupBy("ship_date", "sku_key")
        .agg(
            total("sku_qty").alias("units"),
            F.count_distinct("order_key").alias("order_count"),
            F.count_distinct("address").alias("address_count"),
        )
    )
    pick_list = catalogue.with_sku_name(totals)
    return pick_list.select(
        "ship_date", "sku_key", "sku_name", "units", "order_count", "address_count"
    )
