"""Split the shipping manifest into consignments, for addresses with more orders than one label can list.

A standard manifest row lists every order for an address and SKU, so a buying agent's depot produces one huge row in
a single task. Splitting each address's orders into consignments first bounds the size of every list and distributes a
depot across the cluster. The same units are packed, and no order is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.operators.joins import lookup_measured
from packhouse.operators.ordering import with_position
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.manifest import (
    list_per_label,
    aggregate_by_address,
    explode_line_items,
    with_buyer,
)
from packhouse.plans.stored import (
    read_latest_deliveries_and_orders,
    join_deliveries_to_orders,
)
from packhouse.session import spool
from packhouse.sources.tables import read_table

ORDERS_PER_CONSIGNMENT = 50


def with_consignment(deliveries: DataFrame, size: int) -> DataFrame:
    """Add a 1-based consignment number per address, grouping ``size`` orders at a time in order_key order."""
    if size < 1:
        raise ValueError("A consignment must take at least one order.")
    key_columns = ["address", "order_key"]
    numbered = with_position(deliveries.select(*key_columns).distinct(), key_columns)
    address_stats = numbered.groupBy("address").agg(
        F.min("position").alias("first"), F.count("*").alias("orders")
    )
    overflow = (
        lookup_measured(
            numbered,
            address_stats.filter(F.col("orders") > size),
            "address",
            how="inner",
        )
        .selectExpr(*key_columns, f"(position - first) DIV {size} + 1 AS consignment")
        .filter("consignment > 1")
    )
    return lookup_measured(deliveries, overflow, *key_columns).fillna(
        1, ["consignment"]
    )


def build_consignments(
    deliveries: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    catalogue: Catalogue,
    size: int,
) -> DataFrame:
    """Build the manifest with a leading consignment column and at most ``size`` orders per consignment."""
    batch_columns = ["consignment"]
    group_columns = ["address", "sku_name"]
    deliveries = with_consignment(deliveries, size)
    lines = catalogue.with_contents(
        join_deliveries_to_orders(deliveries, with_buyer(orders, customers))
    )
    sums = spool(
        aggregate_by_address(explode_line_items(lines), deliveries, batch_columns)
    )
    # As in the standard manifest, keep an address and SKU if it has a known customer in any consignment.
    unmatched = (
        sums.groupBy(*group_columns)
        .agg(F.count("platform").alias("known"))
        .filter("known = 0")
    )
    return list_per_label(
        lookup_measured(sums, unmatched, *group_columns, how="left_anti").fillna(
            "", ["platform"]
        ),
        batch_columns,
    )


def consignment_manifest(
    spark: SparkSession, data_dir: str, size: int = ORDERS_PER_CONSIGNMENT
) -> DataFrame:
    """Return the latest manifest with each address's orders split into consignments to limit orders per label."""
    customers = read_table(spark, data_dir, "store_customers")
    return build_consignments(
        *read_latest_deliveries_and_orders(spark, data_dir),
        customers,
        Catalogue(spark, data_dir),
        size,
    )
