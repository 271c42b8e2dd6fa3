"""Streaming deduplication of customers and orders.

Spark's streaming ``dropDuplicates`` keeps an arbitrary row of a micro-batch, not the first to arrive. These jobs
instead track each key's first arrival in streaming state, seeded with the keys in the store when the job first
starts. Each micro-batch therefore reads and writes only its own data. Each marketplace's files must arrive in upload
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.keys import customer_key
from packhouse.operators.joins import skew_join
from packhouse.plans.booking import BUYER_KEY, BUYER_DETAIL_COLUMNS
from packhouse.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    CUSTOMER_FIELDS,
    SOURCE_COLUMNS,
    build_schema,
)
from packhouse.session import cached
from packhouse.sources.files import UNLIMITED_FILE_AGE_OPTIONS, exists
from packhouse.sources.store import SUCCESS_MARKER_OPTIONS, Table
from packhouse.sources.tables import read_table
from packhouse.streaming.job import StreamJob


class _FirstSeenJob(StreamJob):
    output_mode = "update"

    def grouped_with_stored(
        self, lines: DataFrame, table_name: str, keys: Sequence[str]
    ) -> GroupedData:
        """Union the lines with a one-time snapshot of a store table's keys, flagged ``is_stored``, and group by key."""
        snapshot_dir = f"{self.work_dir}/stored_keys"
        if not exists(self.spark, f"{snapshot_dir}/_SUCCESS"):
            stored_keys = read_table(self.spark, self.data_dir, table_name).select(
                *keys
            )
            stored_keys.write.options(**SUCCESS_MARKER_OPTIONS).mode("append").parquet(
                snapshot_dir
            )
        seed_keys = (
            self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
            .schema(build_schema(*keys))
            .parquet(snapshot_dir)
        )
        return lines.unionByName(
            seed_keys.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        ).groupBy(*keys)


class NewCustomers(_FirstSeenJob):
    """Emits each buyer not yet in the store once, with the details and order key from their first order line."""

    @property
    def announced(self) -> Table:
        return self.table(
            "new_customers", build_schema(*CUSTOMER_FIELDS, "first_order_key")
        )

    def stream(self) -> DataFrame:
        # In a stream, current_timestamp() is the micro-batch timestamp, which is checkpointed and reused on retry.
        lines = self.arriving_lines().withColumn("batch_time", F.current_timestamp())
        buyers = self.grouped_with_stored(lines, "store_customers", BUYER_KEY).agg(
            F.min(
                F.struct(
                    *ARRIVAL_ORDER_COLUMNS,
                    *BUYER_DETAIL_COLUMNS,
                    F.col("order_key").alias("first_order_key"),
                )
            ).alias("first"),
            F.expr(
                "count(is_stored) = 0 AND min(batch_time) = max(batch_time) AS is_new"
            ),
        )
        first_lines = buyers.filter("is_new").select("first.*")
        return first_lines.withColumn("customer_key", customer_key()).select(
            *self.announced.schema.names
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        self.announced.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.announced.read().drop("batch_id")


class FirstUploads(_FirstSeenJob):
    """Keeps all lines from each order's first upload, dropping later uploads and orders already in the store."""

    @property
    def passed(self) -> Table:
        return self.table(
            "passed",
            build_schema("order_key", *SOURCE_COLUMNS, "option_id", "order_qty"),
        )

    def stream(self) -> DataFrame:
        """Return each micro-batch's lines, plus a row identifying the first upload of each order not in the store."""
        lines = self.arriving_lines().select(*self.passed.schema.names)
        orders = self.grouped_with_stored(lines, "store_orders", ["order_key"]).agg(
            F.min(F.struct("uploaded_at", "src_file")).alias("first_upload"),
            F.count("is_stored").alias("stored"),
        )
        return lines.unionByName(
            orders.filter("stored = 0").drop("stored"), allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            first_uploads = batch_df.filter("first_upload IS NOT NULL").select(
                "order_key", "first_upload.*"
            )
            lines = batch_df.filter("first_upload IS NULL").drop("first_upload")
            self.passed.append(
                skew_join(
                    lines, first_uploads, *first_uploads.columns, how="left_semi"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.passed.read().drop("batch_id")


def stream_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending exports and return the record emitted for each new customer."""
    return NewCustomers.dry_run(spark, data_dir)


def stream_first_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending exports and return the lines from each new order's first upload."""
    return FirstUploads.dry_run(spark, data_dir)
