"""Ingest export lines into the customer, order and delivery tables, then publish their shipping manifest."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.numbers import total
from packhouse.functions.times import WAREHOUSE_TIME_ZONE
from packhouse.operators.joins import lookup_measured, union_all
from packhouse.operators.ordering import with_position
from packhouse.operators.tally import MetricsCollector
from packhouse.plans.booking import (
    BUYER_KEY,
    find_key_conflicts,
    delivery_rows,
    mark_premature,
    new_customers,
    order_rows,
)
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.lines import export_lines
from packhouse.plans.manifest import build_manifest
from packhouse.schemas import FIRST_SHEET_ROW, MANIFEST_SCHEMA, UPLOAD_KEY, build_schema
from packhouse.session import LINE_CODEC, new_scratch_path, run_concurrently, spool
from packhouse.sources.store import Store, Table
from packhouse.sources.tables import Exports, read_exports

log = logging.getLogger(__name__)

# Default run timestamp for ingesting the pending exports in a data directory.
BACKLOG_RUN_AT = datetime(2025, 1, 14, 18)

Report = dict[str, int]

# Report metrics that need investigation when nonzero.
WARNING_METRICS = (
    "malformed_numbers",
    "no_order",
    "no_delivery",
    "no_sku",
    "no_customer",
)


def log_report(label: str, report: Report) -> Report:
    """Log and return a report, using the warning level if any of ``WARNING_METRICS`` is nonzero."""
    log.log(
        logging.WARNING if any(map(report.get, WARNING_METRICS)) else logging.INFO,
        "%s: %s",
        label,
        report,
    )
    return report


def manifest_table(
    spark: SparkSession, path: str, group_cols: Sequence[str] = ()
) -> Table:
    """Open a manifest output table. ``group_cols`` are leading columns that identify each manifest within a batch."""
    return Table(spark, path, build_schema(*group_cols, *MANIFEST_SCHEMA.names))


@dataclass(frozen=True)
class Batch:
    """The stages of one ingest. Each is idempotent because it overwrites its previous output for ``batch_id``."""

    batch_id: str
    store: Store
    catalogue: Catalogue

    def add_customers(self, lines: DataFrame) -> Report:
        """Append new buyers after the existing customers, sorted by name within each run."""
        table = self.store.customers
        next_free_row = F.coalesce(F.max("sheet_row") + 1, F.lit(FIRST_SHEET_ROW))
        start_row, is_rerun = (
            table.read()
            .select(next_free_row, F.max(F.col("batch_id") == self.batch_id))
            .first()
        )
        new_df = new_customers(lines, table.without(self.batch_id))
        existing_dfs = []
        if is_rerun:
            # Preserve previously assigned row numbers, even if later batches exist. Only new customers go at the end.
            joined_df = spool(
                new_df.join(
                    table.batch(self.batch_id).select(*BUYER_KEY, "sheet_row"),
                    list(BUYER_KEY),
                    "left",
                )
            )
            new_df = joined_df.filter("sheet_row IS NULL").drop("sheet_row")
            existing_dfs = [joined_df.filter("sheet_row IS NOT NULL")]
        sort_cols = ["recorded_at", "customer_name", "customer_key"]
        numbered_df = union_all(
            [with_position(new_df, sort_cols, "sheet_row", start_row), *existing_dfs]
        )
        metrics = MetricsCollector()
        table.append(
            metrics.watch(numbered_df, new_customers=F.count("*")), self.batch_id
        )
        return self._report("customers", metrics)

    def add_orders(self, lines: DataFrame) -> Report:
        orders = order_rows(
            lines,
            self.store.customers.read(),
            self.catalogue,
            also=["malformed_numbers"],
        )
        metrics = MetricsCollector()
        observed_df = metrics.watch(
            orders,
            order_lines=F.count("*"),
            malformed_numbers=total("malformed_numbers"),
        )
        self.store.orders.append(observed_df.drop("malformed_numbers"), self.batch_id)
        return self._report("orders", metrics)

    def add_deliveries(self, lines: DataFrame) -> Report:
        metrics = MetricsCollector()
        self.store.deliveries.append(
            metrics.watch(delivery_rows(lines), delivery_lines=F.count("*")),
            self.batch_id,
        )
        return self._report("deliveries", metrics)

    def book(self, lines: DataFrame) -> Report:
        """Load customers first, because orders look them up, then load orders and deliveries concurrently."""
        customer_report = self.add_customers(lines)
        stages = (Batch.add_orders, Batch.add_deliveries)
        order_report, delivery_report = run_concurrently(
            lines.sparkSession, lambda stage: stage(self, lines), stages
        ).values()
        return customer_report | order_report | delivery_report

    def publish(
        self, destination: Table, per_upload_lines: DataFrame | None = None
    ) -> Report:
        """Build the manifest from this batch's stored rows and append it to ``destination``.

        Pass the batch's lines as ``per_upload_lines`` to treat each upload as a separate run that cannot see
        customers added by later uploads.
        """
        group_cols = [
            name
            for name in destination.schema.names
            if name not in MANIFEST_SCHEMA.names
        ]
        deliveries = self.store.deliveries.batch(self.batch_id)
        orders = self.store.orders.batch(self.batch_id)
        if per_upload_lines is not None:
            orders = self._without_foresight(orders, per_upload_lines)
        metrics = MetricsCollector()
        manifest = build_manifest(
            deliveries,
            orders,
            self.store.customers.read(),
            self.catalogue,
            group_cols,
            dropped=metrics,
        )
        destination.append(
            metrics.watch(manifest, manifest_rows=F.count("*")), self.batch_id
        )
        return self._report("manifest", metrics)

    def earlier_run_time(self) -> datetime | None:
        """Return the run timestamp of a previous attempt at this batch, or None if no rows were written."""
        tables = (self.store.customers, self.store.orders, self.store.deliveries)
        row = union_all(
            table.batch(self.batch_id).select("recorded_at") for table in tables
        ).first()
        return row.recorded_at if row else None

    def _without_foresight(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        conflicts = find_key_conflicts(
            self.store.customers.batch(self.batch_id), self.store.customers.read()
        )
        if conflicts.isEmpty():
            return orders
        first_run = F.min(F.struct("uploaded_at", "src_file")).alias("run")
        orders = lookup_measured(
            orders, lines.groupBy(*UPLOAD_KEY).agg(first_run), *UPLOAD_KEY
        )
        return mark_premature(
            orders,
            conflicts.join(lines.groupBy(*BUYER_KEY).agg(first_run), list(BUYER_KEY)),
        )

    def _report(self, stage: str, metrics: MetricsCollector) -> Report:
        return log_report(f"Batch {self.batch_id}, {stage}", metrics.read())


def ingest_exports(
    exports: Exports, batch: Batch, destination: Table, run_at: datetime | None = None
) -> Report:
    """Ingest ``exports`` as one batch, and return counts of rows added and rows excluded from the manifest.

    The exports are read and cleaned once. Any stage failure fails the run, and the manifest is written last, so an
    incomplete batch is never published. Rerunning the batch completes it with its original run timestamp. ``run_at``
    defaults to the current time in the warehouse time zone.
    """
    run_at = (
        batch.earlier_run_time()
        or run_at
        or datetime.now(ZoneInfo(WAREHOUSE_TIME_ZONE))
    )
    return batch.book(
        spool(export_lines(exports, run_at), codec=LINE_CODEC)
    ) | batch.publish(destination)


def dry_run_batch(spark: SparkSession, data_dir: str, batch_id: str) -> Batch:
    """Return a batch that writes to a copy of the store, leaving ``data_dir`` unchanged."""
    return Batch(batch_id, Store.copy_of(spark, data_dir), Catalogue(spark, data_dir))


def ingest_batch(
    spark: SparkSession, data_dir: str, run_at: datetime = BACKLOG_RUN_AT
) -> DataFrame:
    """Ingest all five pending exports as one batch into a copy of the store, and return the published manifest."""
    batch = dry_run_batch(spark, data_dir, "backlog")
    destination = manifest_table(spark, new_scratch_path(spark, "manifest"))
    ingest_exports(read_exports(spark, data_dir), batch, destination, run_at)
    return destination.batch(batch.batch_id)


def ingest_restart(
    spark: SparkSession, data_dir: str, run_at: datetime = BACKLOG_RUN_AT
) -> DataFrame:
    """Simulate a failure before the deliveries stage, restart and replay the batch, and return counts per table."""
    exports = read_exports(spark, data_dir)
    batch = dry_run_batch(spark, data_dir, "backlog")
    destination = manifest_table(spark, new_scratch_path(spark, "manifest"))

    lines = export_lines(exports, run_at)
    batch.add_customers(lines)
    batch.add_orders(lines)
    for attempt in ("restart", "replay"):
        log.info("Batch %s: %s", batch.batch_id, attempt)
        ingest_exports(exports, batch, destination)

    keyed_tables = {
        "customers": (batch.store.customers, "customer_key"),
        "orders": (batch.store.orders, "order_key"),
        "deliveries": (batch.store.deliveries, "delivery_key"),
        "manifest": (destination, "address"),
    }
    return union_all(
        table.read().select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            F.count("batch_id").alias("added_rows"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, (table, key) in keyed_tables.items()
    )
