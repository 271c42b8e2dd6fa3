"""Base views of the store tables, shared by many reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.times import order_date
from packhouse.operators.joins import join_lines, lookup_small, prefilter_by_keys
from packhouse.operators.picks import (
    deduplicate_sheet,
    last_recorded_at,
    get_latest_uploads,
)
from packhouse.schemas import LINE_KEY
from packhouse.sources.tables import read_latest_batch, read_table


def join_deliveries_to_orders(
    deliveries: DataFrame,
    orders: DataFrame,
    how: str = "inner",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each delivery row to the order row from the same export line, with ``within`` as extra join keys.

    Non-key columns present on both sides are taken from ``orders``.
    """
    join_keys = list(dict.fromkeys([*LINE_KEY, *within]))
    order_value_columns = set(orders.columns) - set(join_keys)
    return join_lines(deliveries.drop(*order_value_columns), orders, join_keys, how)


def with_customer(
    df: DataFrame, customers: DataFrame, *value_columns: str
) -> DataFrame:
    """Add ``value_columns`` from the first customer row that matches each row's customer_key."""
    buyers = prefilter_by_keys(customers, df, "customer_key")
    return lookup_small(
        df, deduplicate_sheet(buyers, ["customer_key"], *value_columns), "customer_key"
    )


def read_joined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery rows of all batches, joined to their order rows."""
    return join_deliveries_to_orders(
        read_table(spark, data_dir, "store_deliveries"),
        read_table(spark, data_dir, "store_orders"),
    )


def read_latest_deliveries_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the delivery rows and order rows from each table's latest batch."""
    return read_latest_batch(spark, data_dir, "store_deliveries"), read_latest_batch(
        spark, data_dir, "store_orders"
    )


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order rows with their order_date, keeping only each order's latest upload to avoid double counting."""
    return get_latest_uploads(
        read_table(spark, data_dir, "store_orders").withColumn(
            "order_date", order_date()
        )
    )


def days_before_latest_batch(
    spark: SparkSession, data_dir: str, date_column: Column | str
) -> Column:
    """Return the days from ``date_column`` to the store's latest batch, whose date reports treat as today."""
    return F.datediff(
        last_recorded_at(read_table(spark, data_dir, "store_orders")).cast("date"),
        date_column,
    )
