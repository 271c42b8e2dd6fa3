"""Jobs that merge data into the store's tables and deduplicate repeated uploads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.keys import marketplace_name
from packhouse.jobs.ingest import Batch, dry_run_batch
from packhouse.operators.joins import lookup_small, union_all
from packhouse.operators.picks import get_latest_uploads
from packhouse.plans.booking import delivery_rows, order_rows
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.lines import export_lines, read_lines
from packhouse.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, UPLOAD_KEY
from packhouse.session import run_concurrently, spool
from packhouse.sources.store import Store, Table
from packhouse.sources.tables import Exports


def union_marketplaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all marketplaces' order lines to a copy of the order table, and return it with each row's origin.

    Rows are not merged. A single write creates a separate batch for each marketplace that has order lines.
    """
    store = Store.copy_of(spark, data_dir)
    orders = order_rows(
        read_lines(spark, data_dir), store.customers.read(), Catalogue(spark, data_dir)
    )
    store.orders.append(orders, marketplace_name(F.col("platform")))
    origin = F.when(F.col("batch_id").isNull(), "stored").otherwise("export")
    return store.orders.read().select(origin.alias("origin"), *ORDERS_SCHEMA.names)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all marketplaces' buyers into a copy of the customer table, and return it with new rows flagged.

    Idempotency is verified by running the merge a second time, which must add no customers.
    """
    batch = dry_run_batch(spark, data_dir, "merge")
    lines = read_lines(spark, data_dir)
    batch.add_customers(lines)
    if missed_count := replace(batch, batch_id="check").add_customers(lines)[
        "new_customers"
    ]:
        raise RuntimeError(
            f"A second merge added {missed_count} customers. Did the exports change meanwhile?"
        )
    return batch.store.customers.read().select(
        *CUSTOMERS_SCHEMA.names, F.col("batch_id").isNotNull().alias("is_new")
    )


def upsert(source_df: DataFrame, table: Table, batch_id: str = "upsert") -> None:
    """Upsert ``source_df`` into an order or delivery table, replacing all rows of each matched order.

    The write is atomic, so no order is ever partially replaced. Source rows are written to the batches
    ``<batch_id>-updated`` and ``<batch_id>-inserted``. Existing files are not modified; ``compact`` consolidates them.
    """
    table.replace_orders(source_df, f"{batch_id}-updated", f"{batch_id}-inserted")


def _keep_latest_uploads(lines: DataFrame) -> DataFrame:
    return get_latest_uploads(lines, upload=["uploaded_at", "src_file"])


def merge_exports(exports: Exports, batch: Batch) -> None:
    """Upsert corrected or overlapping exports, keeping only the latest upload of each order they contain.

    Unlike an ingest, this does not publish a manifest. Rerun a failed merge to complete it.
    """
    store, lines = batch.store, export_lines(exports)
    batch.add_customers(lines)
    latest_lines = _keep_latest_uploads(lines)
    upsert(
        order_rows(latest_lines, store.customers.read(), batch.catalogue),
        store.orders,
        batch.batch_id,
    )
    upsert(delivery_rows(latest_lines), store.deliveries, batch.batch_id)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest upload of each exported order into a copy of the order table."""
    store = Store.copy_of(spark, data_dir)
    lines = _keep_latest_uploads(read_lines(spark, data_dir))
    upsert(
        order_rows(lines, store.customers.read(), Catalogue(spark, data_dir)),
        store.orders,
    )
    action = F.when(F.col("batch_id").isNull(), "kept").otherwise(
        F.substring_index("batch_id", "-", -1)
    )
    return store.orders.read().select(action.alias("action"), *ORDERS_SCHEMA.names)


def compact(table: Table) -> DataFrame:
    """Rewrite an order or delivery table with only each order's latest upload. Return one row per deduplicated order.

    Rows keep their batch ID, so a batch that is resumed or replayed later still overwrites its own rows.
    """
    df = table.read()
    changes = spool(
        df.groupBy("order_key", *UPLOAD_KEY)
        .count()
        .groupBy("order_key")
        .agg(
            F.count("*").alias("uploads"),
            F.max(F.struct(*UPLOAD_KEY, "count")).alias("last"),
            F.sum("count").alias("rows"),
        )
        .filter(F.col("uploads") > 1)
        .select(
            "order_key",
            "uploads",
            F.col("last.recorded_at").alias("kept_at"),
            F.col("last.src_file").alias("kept_file"),
            F.col("last.count").alias("rows_kept"),
            (F.col("rows") - F.col("last.count")).alias("rows_removed"),
        )
    )
    is_latest = (F.col("recorded_at") == F.col("kept_at")) & (
        F.col("src_file") == F.col("kept_file")
    )
    deduplicated_df = lookup_small(df, changes, "order_key").filter(
        F.col("kept_at").isNull() | is_latest
    )
    table.rewrite(deduplicated_df.select(*df.columns))
    return changes


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact copies of the order and delivery tables, and return the change log."""
    store = Store.copy_of(spark, data_dir)
    tables = {"orders": store.orders, "deliveries": store.deliveries}
    change_logs = run_concurrently(spark, lambda name: compact(tables[name]), tables)
    return union_all(
        changes.select(F.lit(name).alias("table_name"), "*")
        for name, changes in change_logs.items()
    )
