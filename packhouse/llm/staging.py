"""Materialization of expensive intermediate results, with low memory use and eager shuffle file cleanup."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from packhouse.session import spool
from packhouse.sources.files import children, exists

LOW_RESOURCE_SETTINGS = {
    # Delete a write's shuffle files as soon as it finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default batch sizes suit rows of about 100 bytes, not whole documents.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply ``LOW_RESOURCE_SETTINGS`` to actions run in the ``with`` block, then restore the previous values."""
    original_conf = {name: spark.conf.get(name) for name in LOW_RESOURCE_SETTINGS}
    try:
        for name, value in LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that the result survives executor loss."""
    with frugally(df.sparkSession):
        return spool(df)


def load_or_materialize(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from ``checkpoint_dir``, or compute it and write it there if none exists.

    Each attempt writes to its own subdirectory, so incomplete attempts are skipped and nothing is overwritten.
    """
    attempts = (
        f"{checkpoint_dir}/{name}" for name in sorted(children(spark, checkpoint_dir))
    )
    path = next(
        (attempt for attempt in attempts if exists(spark, f"{attempt}/_SUCCESS")), None
    )
    if path is None:
        path = f"{checkpoint_dir}/attempt-{uuid.uuid4().hex}"
        df = compute()
        with frugally(spark):
            df.write.parquet(path)
    return spark.read.parquet(path)
