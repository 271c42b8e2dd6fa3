"""Backfill order and delivery history from a spreadsheet, matching each delivery to its order line.

The two sheets of an upload were timestamped separately, with deliveries slightly later than orders, and neither
records a row's source export line.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.functions.times import as_utc_timestamp
from packhouse.jobs.ingest import Report, log_report
from packhouse.operators.joins import join_lines, skew_join, lookup_measured
from packhouse.schemas import LINE_KEY, ORDERS_SCHEMA, build_schema
from packhouse.session import LINE_CODEC, run_concurrently, spool
from packhouse.sources.spreadsheet import read_dump, with_line_positions
from packhouse.sources.store import Store, Table

MAX_TIMESTAMP_LAG = timedelta(minutes=10)


def _match_upload_times(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Map each delivery_stamp to the latest order timestamp in the preceding lag window that shares an order key.

    The range join only compares the same and previous time buckets, so it stays cheap for orders with many uploads.
    """
    bucket = F.floor(
        F.unix_seconds(as_utc_timestamp(F.col("recorded_at")))
        / MAX_TIMESTAMP_LAG.total_seconds()
    )
    order_times = orders.select(
        "order_key", bucket.alias("stretch"), F.col("recorded_at").alias("upload_time")
    )
    delivery_times = deliveries.select("order_key", "recorded_at").distinct()
    joined = skew_join(
        delivery_times.withColumn("stretch", F.explode(F.array(bucket - 1, bucket))),
        order_times.distinct(),
        "order_key",
        "stretch",
        how="inner",
    )
    matches = joined.filter(
        F.col("upload_time").between(
            F.col("recorded_at") - MAX_TIMESTAMP_LAG, F.col("recorded_at")
        )
    )
    return matches.groupBy(F.col("recorded_at").alias("delivery_stamp")).agg(
        F.max("upload_time").alias("upload_time")
    )


def _sheet_timestamps_table(store: Store) -> Table:
    """Return the table that holds the original sheet timestamp of each imported delivery row."""
    schema = build_schema(*LINE_KEY).add("delivery_stamp", "timestamp_ntz")
    return Table(
        store.deliveries.spark, f"{store.deliveries.path}_sheet_stamps", schema
    )


def import_history(
    order_dump: str, delivery_dump: str, store: Store, batch_id: str
) -> Report:
    """Import all rows of both sheets into ``store`` as one batch. Report row counts and warn about unmatched rows.

    Deliveries that share a timestamp are aligned as a group to their orders' timestamp. For each timestamp and order,
    the n-th row of each sheet is then assigned the same src_file and src_row.
    """
    spark = store.orders.spark
    dumps = {"store_orders": order_dump, "store_deliveries": delivery_dump}
    orders, deliveries = run_concurrently(
        spark, lambda table: read_dump(spark, dumps[table], table), dumps
    ).values()

    def add_orders() -> None:
        store.orders.append(
            with_line_positions(orders).select(*ORDERS_SCHEMA.names), batch_id
        )

    def add_deliveries() -> None:
        renamed = deliveries.withColumnRenamed("recorded_at", "delivery_stamp")
        with_upload_time = lookup_measured(
            renamed, _match_upload_times(orders, deliveries), "delivery_stamp"
        )
        aligned = with_upload_time.withColumn(
            "recorded_at", F.coalesce("upload_time", "delivery_stamp")
        )
        numbered = spool(
            with_line_positions(aligned).drop("place", "upload_time"), codec=LINE_CODEC
        )
        for table in (_sheet_timestamps_table(store), store.deliveries):
            table.append(numbered.select(*table.schema.names), batch_id)

    run_concurrently(spark, lambda stage: stage(), (add_orders, add_deliveries))
    imported = _join_deliveries_to_orders(
        store.orders.batch(batch_id), store.deliveries.batch(batch_id)
    )
    status_counts = dict(imported.groupBy("status").count().collect())
    paired, no_order, no_delivery = (
        status_counts.get(status, 0) for status in ("paired", "no_order", "no_delivery")
    )
    line_counts = {
        "order_lines": paired + no_delivery,
        "delivery_lines": paired + no_order,
    }
    return log_report(
        f"Batch {batch_id}, import",
        line_counts | {"no_order": no_order, "no_delivery": no_delivery},
    )


def _join_deliveries_to_orders(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("order_id"), "no_order")
        .when(F.isnull("delivery_key"), "no_delivery")
        .otherwise("paired")
    )
    return join_lines(
        deliveries, orders, LINE_KEY, "full", checked=["recorded_at"]
    ).withColumn("status", status)


def reconcile_import(store: Store, batch_id: str) -> DataFrame:
    """Return one row per matched pair or unmatched row of an import, for reconciliation with the source sheets."""
    # Both joins use the same partitioning, so each table is shuffled only once.
    deliveries = join_lines(
        store.deliveries.batch(batch_id),
        _sheet_timestamps_table(store).batch(batch_id),
        LINE_KEY,
        "left",
    )
    lines = _join_deliveries_to_orders(store.orders.batch(batch_id), deliveries)
    output_cols = (
        "status",
        "option_key",
        "order_qty",
        "sale_amount",
        "address",
        "ship_date",
        "delivery_stamp",
    )
    return lines.selectExpr(
        "recorded_at", "order_key", "src_row AS line_no", *output_cols
    )
