"""Spark session setup, and the shared scratch directory where jobs materialize intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the data, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cap file listing tasks: a stream launches one per new file, and workbooks arrive as many small files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest generates more classes than the default codegen cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The Parquet codec for order lines. They are mostly digits and Hangul, which the default codec compresses poorly.
LINE_CODEC = "zstd"

_temp_materialized_paths: ContextVar[list[str] | None] = ContextVar(
    "transient_spools", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for this library. Without ``master``, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("packhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the smallest multiple of the core count that keeps the average task within ``size_per_task``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total_size / size_per_task / cores))


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that the whole cluster shares."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="packhouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, *partition_by: str, codec: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, this does not preserve row order. In return, downstream reads get pruning and accurate size
    statistics, whereas a checkpoint inherits a size estimate that grows with every iteration of a loop.
    """
    path = new_scratch_path(rows.sparkSession, "spool")
    rows.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    if (temp_paths := _temp_materialized_paths.get()) is not None:
        temp_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def transient_spools(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``spool`` wrote inside the ``with`` block, so streams do not leak them."""
    temp_paths: list[str] = []
    token = _temp_materialized_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_materialized_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_paths):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
                path, True
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached for the actions inside a ``with`` block. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark jobs concurrently to keep the cluster utilized. Any failure is propagated."""
    items = list(items)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}
