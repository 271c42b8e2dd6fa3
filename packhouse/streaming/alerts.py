"""Streaming jobs that monitor the store for unmatched order and delivery lines, and for multi-order sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.times import (
    as_utc_timestamp,
    order_time,
    timestamp_ntz_literal,
)
from packhouse.operators.joins import lookup_measured
from packhouse.operators.ordering import with_session_start
from packhouse.operators.picks import last_per_key
from packhouse.schemas import LINE_KEY, build_schema
from packhouse.session import checkpoint
from packhouse.sources.store import Table
from packhouse.streaming.job import StreamJob

PAIRING_WINDOW = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=60)

_SESSION_KEY = ("customer_key", "session_start")
_MAX_TIMESTAMP = datetime(9999, 12, 31)


class UnpairedLines(StreamJob):
    """Emits an alert for each order row without a matching delivery row, and vice versa.

    This is a stream-stream outer join, with each input in recorded_at order. The watermark follows the slower stream,
    so either one may run ahead, and a row stays in state only until a match can no longer arrive. Late rows that
    fall behind the watermark are dropped and counted in a warning.
    """

    feeds = ("store_orders", "store_deliveries")
    arrival_time = "recorded_at"

    @property
    def alerts(self) -> Table:
        return self.table(
            "alerts",
            build_schema("missing", "src_file", "src_row", "order_key", "recorded_at"),
        )

    def send_heartbeat(self, event_time: datetime) -> None:
        """Mark both feeds complete up to ``event_time``, advancing the watermark to emit the alerts due by then.

        A heartbeat is a feed row with only a timestamp. Without one, idle feeds never emit their last alerts.
        """
        heartbeat_df = self.spark.range(0, 1, 1, 1).select(
            timestamp_ntz_literal(event_time).alias("recorded_at")
        )
        self.deliver(dict.fromkeys(self.feeds, heartbeat_df))

    def end_feeds(self) -> None:
        self.send_heartbeat(_MAX_TIMESTAMP)

    def stream(self) -> DataFrame:
        def read_with_watermark(feed: str, alias: str) -> DataFrame:
            recorded_at = F.col("recorded_at")
            df = self.feed(feed).select(
                *LINE_KEY,
                recorded_at.alias(f"{alias}_at"),
                as_utc_timestamp(recorded_at).alias("instant"),
            )
            return df.withWatermark(
                "instant", f"{PAIRING_WINDOW.seconds} seconds"
            ).alias(alias)

        join_conditions = [
            F.col(f"order.{name}") == F.col(f"delivery.{name}") for name in LINE_KEY
        ]
        order_ts = F.col("order.instant")
        tolerance = F.expr(f"INTERVAL {PAIRING_WINDOW.seconds} SECONDS")
        join_conditions.append(
            F.col("delivery.instant").between(
                order_ts - tolerance, order_ts + tolerance
            )
        )
        joined_df = read_with_watermark("store_orders", "order").join(
            read_with_watermark("store_deliveries", "delivery"), join_conditions, "full"
        )
        key_columns = (
            F.coalesce(f"order.{name}", f"delivery.{name}").alias(name)
            for name in LINE_KEY
        )
        return joined_df.select(*key_columns, "order_at", "delivery_at")

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        unmatched_df = batch_df.filter(
            "order_key IS NOT NULL AND (order_at IS NULL OR delivery_at IS NULL)"
        ).selectExpr(
            *LINE_KEY,
            "if(order_at IS NULL, 'order', 'delivery') AS missing",
            "coalesce(order_at, delivery_at) AS recorded_at",
        )
        self.alerts.append(unmatched_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


def _hour_bucket(time_column: str) -> Column:
    """Return the index of a timestamp's ``SESSION_GAP`` bucket. Unlike TIMESTAMP_NTZ, integers allow file skipping."""
    return F.floor(
        F.unix_seconds(as_utc_timestamp(F.col(time_column)))
        / SESSION_GAP.total_seconds()
    )


def _explode_hour_buckets(sessions_df: DataFrame, margin: int = 0) -> DataFrame:
    hours = F.sequence(F.col("first_hour") - margin, F.col("last_hour") + margin)
    return sessions_df.withColumn("hour", F.explode(hours))


class BuyerSessions(StreamJob):
    """Finds the sessions in which a customer places several orders, each within an hour of the previous one.

    Arbitrarily late rows are accepted and can merge two sessions, so no watermark could finalize a session. The job
    keeps a compact log of order times instead. Each micro-batch recomputes only the sessions adjacent to its rows,
    and writes a tombstone (a version with line_count 0) for each session that was merged into another.
    """

    feeds = ("store_orders",)
    arrival_time = "recorded_at"

    @property
    def order_times(self) -> Table:
        schema_ddl = "customer_key STRING, order_key STRING, order_time TIMESTAMP_NTZ, hour BIGINT, count BIGINT"
        return self.table("order_times", schema_ddl)

    @property
    def sessions(self) -> Table:
        bounds_ddl = "session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, first_hour BIGINT, last_hour BIGINT"
        return self.table(
            "sessions",
            f"customer_key STRING, {bounds_ddl}, order_count BIGINT, line_count BIGINT",
        )

    def stream(self) -> DataFrame:
        customer_orders_df = self.feed("store_orders").filter("customer_key != ''")
        return customer_orders_df.select(
            "customer_key", "order_key", order_time().alias("order_time")
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        order_log = self.order_times
        join_keys = ("customer_key", "hour")
        order_log.append(
            batch_df.groupBy(
                *batch_df.columns, _hour_bucket("order_time").alias("hour")
            ).count(),
            batch_id,
        )
        new_buckets_df = order_log.batch(batch_id).select(*join_keys)
        if (min_hour := new_buckets_df.select(F.min("hour")).first()[0]) is None:
            return

        recent_df = self._current(
            self.sessions.read().filter(
                f"batch_id < '{batch_id}' AND last_hour >= {min_hour - 1}"
            )
        )
        adjacent_df = lookup_measured(
            _explode_hour_buckets(recent_df, margin=1),
            new_buckets_df.distinct(),
            *join_keys,
            how="left_semi",
        )
        affected_df = checkpoint(adjacent_df.drop("hour").distinct())
        min_hour = affected_df.select(
            F.least(F.min("first_hour"), F.lit(min_hour))
        ).first()[0]
        buckets_df = (
            _explode_hour_buckets(affected_df)
            .select(*join_keys)
            .union(new_buckets_df)
            .distinct()
        )
        order_times_df = lookup_measured(
            order_log.read().filter(F.col("hour") >= min_hour),
            buckets_df,
            *join_keys,
            how="left_semi",
        )
        sessions_df = (
            with_session_start(
                order_times_df, "customer_key", "order_time", SESSION_GAP
            )
            .groupBy(*_SESSION_KEY)
            .agg(
                F.max("order_time").alias("session_end"),
                F.min("hour").alias("first_hour"),
                F.max("hour").alias("last_hour"),
                F.count_distinct("order_key").alias("order_count"),
                F.sum("count").alias("line_count"),
            )
        )
        tombstones_df = affected_df.withColumn("line_count", F.lit(0))
        self.sessions.append(
            last_per_key(
                sessions_df.unionByName(tombstones_df), _SESSION_KEY, ["line_count"]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        sessions_df = self._current(self.sessions.read()).filter("order_count > 1")
        return sessions_df.select(
            *_SESSION_KEY, "session_end", "order_count", "line_count"
        )

    @staticmethod
    def _current(versions_df: DataFrame) -> DataFrame:
        return (
            last_per_key(versions_df, _SESSION_KEY, ["batch_id"])
            .filter("line_count > 0")
            .drop("batch_id")
        )


def stream_unpaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored orders and deliveries as streams, and return every alert."""
    return UnpairedLines.dry_run(spark, data_dir)


def stream_buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order lines as a stream, and return the final sessions with at least two orders."""
    return BuyerSessions.dry_run(spark, data_dir)
