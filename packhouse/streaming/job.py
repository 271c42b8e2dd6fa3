"""Base classes for streaming jobs: input feeds, checkpointing, idempotent writes and historical backfill."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from packhouse.functions.times import as_utc_timestamp
from packhouse.marketplaces import MARKETPLACES
from packhouse.operators.joins import union_all
from packhouse.operators.picks import last_per_key
from packhouse.plans.lines import export_lines
from packhouse.schemas import TABLE_SCHEMAS
from packhouse.session import (
    is_local,
    new_scratch_path,
    run_concurrently,
    transient_spools,
)
from packhouse.sources.files import UNLIMITED_FILE_AGE_OPTIONS, ensure_dir, table_path
from packhouse.sources.store import HISTORY_BATCH, Table
from packhouse.sources.tables import (
    EXPORT_TABLES,
    read_validated_tables,
    read_export_stream,
)

log = logging.getLogger(__name__)

BATCH_PREFIX = "stream-"

# Minimum number of batches before a result table is compacted. Its deltas must also be at least as large as its base.
FOLD_FROM_BATCHES = 8

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, temporarily use one shuffle partition per core, unless the session sets a count explicitly.

    State partitions are never coalesced, and committing Spark's default of 200 would dominate each micro-batch.
    """
    if not is_local(spark) or spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def _warn_of_dropped_rows(progress: StreamingQueryProgress) -> None:
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        log.warning(
            "Micro-batch %d: %d rows came after their time had passed, and are lost",
            progress.batchId,
            dropped_count,
        )


class _JobMonitor(StreamingQueryListener):
    """Handles progress, idle and termination events for a single run of a long-running job."""

    def __init__(self, job: StreamJob, query: StreamingQuery) -> None:
        self._job, self._run_id = job, query.runId

    def onQueryStarted(self, event) -> None:
        """No-op: the listener is registered after the query has started."""

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self._run_id:
            _warn_of_dropped_rows(event.progress)

    def onQueryIdle(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._job.when_idle()

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._job.spark.streams.removeListener(self)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming query and the tables it maintains.

    The checkpoint records which files belong to each micro-batch, and each micro-batch writes under its own batch ID.
    A retry after a failure therefore overwrites its earlier output, giving exactly-once semantics.

    Attributes:
        feed_dir: Input directory. New Parquet files arrive under ``<table>.parquet`` for each table in ``feeds``.
        work_dir: Directory for the checkpoint and the job's tables. Reusing it resumes the job.
        data_dir: Directory containing the store and the catalogue.
    """

    spark: SparkSession
    feed_dir: str
    work_dir: str
    data_dir: str

    feeds: ClassVar[tuple[str, ...]] = EXPORT_TABLES
    arrival_time: ClassVar[str] = "uploaded_at"
    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of the query's output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def end_feeds(self) -> None:
        """Signal the end of input. Only jobs that wait for further input need to override this."""

    def when_idle(self) -> None:
        """Hook called when the job starts, and every few seconds while it is idle."""

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job with the given trigger, for example ``processingTime="1 minute"``."""
        query = self._start(**trigger)
        self.spark.streams.addListener(_JobMonitor(self, query))
        return query

    def catch_up(self) -> None:
        """Resume the job, process all available input, and stop."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        for progress in query.recentProgress:
            _warn_of_dropped_rows(progress)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
            with transient_spools(self.spark):
                self.write(batch_df, f"{BATCH_PREFIX}{epoch_id:012d}")

        self.when_idle()
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(**trigger)
        )
        with _local_shuffle_partitions(self.spark):
            return writer.start()

    def deliver(self, feed_dfs: Mapping[str, DataFrame]) -> None:
        """Append rows to the named feeds."""

        def append_to_feed(table_name: str) -> None:
            feed_dfs[table_name].write.mode("append").parquet(
                table_path(self.feed_dir, table_name)
            )

        run_concurrently(self.spark, append_to_feed, feed_dfs)

    def feed(self, table_name: str) -> DataFrame:
        """Read a table's incoming files as a stream. The directory may still be empty.

        Files are processed regardless of age. An export file with a missing column fails the job; fix the file in
        place and resume.
        """
        input_dir = ensure_dir(self.spark, table_path(self.feed_dir, table_name))
        reader = self.spark.readStream
        if table_name in EXPORT_TABLES:
            return read_export_stream(
                reader.options(**UNLIMITED_FILE_AGE_OPTIONS), input_dir, table_name
            )
        return (
            reader.options(**UNLIMITED_FILE_AGE_OPTIONS)
            .schema(TABLE_SCHEMAS[table_name])
            .parquet(input_dir)
        )

    def arriving_lines(self) -> DataFrame:
        """Return the valid order lines from the job's export feeds."""
        return export_lines(
            {
                market: self.feed(market.table)
                for market in MARKETPLACES
                if market.table in self.feeds
            }
        )

    def table(self, name: str, schema: StructType | str) -> Table:
        """Open a table in the job's working directory. ``schema`` may be a DDL string."""
        table_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(self.spark, f"{self.work_dir}/{name}", table_schema)

    def replay_history(self, num_chunks: int = 2, then_end: bool = False) -> None:
        """Backfill a new job from the tables in ``data_dir``.

        A stored table's files are unordered, so its rows are replayed in chunks covering equal arrival-time intervals.
        The job stops after each chunk and resumes from its checkpoint for the next.
        """
        history = read_validated_tables(self.spark, self.data_dir, self.feeds)
        arrival_ts = F.unix_seconds(as_utc_timestamp(F.col(self.arrival_time)))
        arrival_times = union_all(
            df.select(self.arrival_time) for df in history.values()
        )
        min_ts, max_ts = arrival_times.select(
            F.zeroifnull(F.min(arrival_ts)), F.zeroifnull(F.max(arrival_ts))
        ).first()
        for chunk_index in range(num_chunks):
            in_chunk = (
                F.floor((arrival_ts - min_ts) * num_chunks / (max_ts - min_ts + 1))
                == chunk_index
            )
            self.deliver(
                {table_name: df.filter(in_chunk) for table_name, df in history.items()}
            )
            if then_end and chunk_index == num_chunks - 1:
                self.end_feeds()
            self.catch_up()

    @classmethod
    def dry_run(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the job in a scratch directory over the tables in ``data_dir`` and return its final result."""
        scratch_dir = new_scratch_path(spark, "stream")
        job = cls(spark, f"{scratch_dir}/feeds", f"{scratch_dir}/work", data_dir)
        job.replay_history(then_end=True)
        return job.result()


class RunningAggregate(StreamJob):
    """A streaming aggregation whose result table is upserted by ``key``.

    There is no watermark, so late rows are never dropped. Each micro-batch writes only the keys it changed, and
    reads return the latest row per key. These deltas are compacted once they are as large as the base data, so
    neither read cost nor amortised micro-batch cost grows with the number of batches processed.
    """

    output_mode = "update"
    key: ClassVar[tuple[str, ...]]
    columns: ClassVar[str]

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        table = self.table("result", self.columns)
        table.append(batch_df, batch_id)
        has_enough_batches = len(table.batch_ids()) >= FOLD_FROM_BATCHES
        if has_enough_batches and table.stored_bytes() >= 2 * table.stored_bytes(
            HISTORY_BATCH
        ):
            # HISTORY_BATCH sorts before every micro-batch ID, so later updates take precedence.
            table.rewrite(self.result().withColumn("batch_id", F.lit(HISTORY_BATCH)))

    def result(self) -> DataFrame:
        return last_per_key(
            self.table("result", self.columns).read(), self.key, ["batch_id"]
        ).drop("batch_id")
