"""Read-only previews of intermediate ingest and manifest results, for manually inspecting a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.operators.joins import union_all
from packhouse.operators.ordering import with_position
from packhouse.plans.booking import new_customers, with_customer_key
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.lines import read_lines
from packhouse.plans.manifest import (
    aggregate_by_address,
    explode_line_items,
    with_buyer,
)
from packhouse.plans.packing import join_lines_with_customers, aggregate_by_option
from packhouse.plans.stored import (
    read_latest_deliveries_and_orders,
    join_deliveries_to_orders,
)
from packhouse.schemas import ARRIVAL_ORDER_COLUMNS, LINE_KEY
from packhouse.sources.store import STORE_TABLES
from packhouse.sources.tables import read_latest_batch, read_table


def line_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the option, both catalogue discounts and the customer for each pending export line."""
    catalogue = Catalogue(spark, data_dir)
    lines = catalogue.with_product_discount(
        catalogue.with_option(read_lines(spark, data_dir))
    )
    enriched = with_customer_key(lines, read_table(spark, data_dir, "store_customers"))
    return enriched.select(
        *LINE_KEY,
        "option_id",
        "option_key",
        "option_discount",
        "product_discount",
        "customer_key",
    )


def sort_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that the pending exports would insert, numbered in name order."""
    pending_customers = new_customers(
        read_lines(spark, data_dir), read_table(spark, data_dir, "store_customers")
    )
    return with_position(pending_customers, ["customer_name", "customer_key"])


def sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number pending export lines by order ID (lexicographically), then by arrival, so duplicates are adjacent."""
    sort_keys = ["order_id", "platform", *ARRIVAL_ORDER_COLUMNS]
    return with_position(
        read_lines(spark, data_dir).select(
            *sort_keys, "option_id", "order_qty", "sale_amount"
        ),
        sort_keys,
    )


def max_recorded_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store table's latest batch timestamp and row count. Order and delivery timestamps should match."""
    aggregations = (
        F.max("recorded_at").alias("recorded_at"),
        F.count("*").alias("row_count"),
    )
    return union_all(
        read_latest_batch(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), *aggregations
        )
        for name in STORE_TABLES
    )


def sum_order_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest batch's quantities per shipment and option, with customer details, before SKU expansion."""
    return aggregate_by_option(
        join_lines_with_customers(
            *read_latest_deliveries_and_orders(spark, data_dir),
            read_table(spark, data_dir, "store_customers"),
        )
    )


def expand_option_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the latest batch to one row per line and SKU.

    This is the unaggregated manifest, for a depot that receives more orders than fit on a label.
    """
    catalogue = Catalogue(spark, data_dir)
    items = catalogue.with_sku_name(
        catalogue.expand_to_skus(
            join_deliveries_to_orders(
                *read_latest_deliveries_and_orders(spark, data_dir)
            )
        )
    )
    return items.select(
        "address",
        "order_key",
        "src_file",
        "src_row",
        "option_key",
        "sku_key",
        "sku_name",
        "sku_qty",
    )


def group_address_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest batch by address and SKU name, with label columns. Keeps groups with no known customer."""
    deliveries, orders = read_latest_deliveries_and_orders(spark, data_dir)
    lines = join_deliveries_to_orders(
        deliveries, with_buyer(orders, read_table(spark, data_dir, "store_customers"))
    )
    return aggregate_by_address(
        explode_line_items(Catalogue(spark, data_dir).with_contents(lines)), deliveries
    ).drop("line_count")
