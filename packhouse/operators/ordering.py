"""Operators that depend on row order, without sorting a whole table or a whole key in one task.

A window function processes each window partition in a single task. These operators instead range-partition the
rows evenly, process each partition, and then carry a small amount of state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.functions.lists import join_with_newlines, sorted_entries
from packhouse.functions.times import as_utc_timestamp
from packhouse.operators.joins import skew_join
from packhouse.session import checkpoint


def _sort_into_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` and add ``_slice`` (the partition ID) and ``_id`` (consecutive within each partition).

    Range boundaries are sampled. Checkpointing fixes them, so that a retried task cannot see different ones.
    """
    id_cols = {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    return checkpoint(df.orderBy(*order).withColumns(id_cols))


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", start: int = 1
) -> DataFrame:
    """Sort ``df`` and prepend a column of consecutive row numbers. Only one count per partition is collected."""
    sorted_df = _sort_into_partitions(df, order)
    offsets = {}
    for index, first_id, row_count in sorted(
        sorted_df.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[index] = start - first_id
        start += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        f"_id + array({offsets_sql})[_slice] AS {name}", *df.columns
    )


def concat_per_partition(
    df: DataFrame, keys: Sequence[str], order: str, value: str
) -> DataFrame:
    """Sort rows and concatenate values with newlines per key and partition. Returns ``keys``, slice and text."""
    sorted_df = _sort_into_partitions(df.select(*keys, order, value), [*keys, order])
    text = join_with_newlines(sorted_entries("_id", value)[value])
    return sorted_df.groupBy(*keys, F.col("_slice").alias("slice")).agg(
        text.alias("text")
    )


def collapse_runs(
    df: DataFrame, key: str, order: Sequence[str], value: str
) -> DataFrame:
    """Collapse each key's sorted rows into consecutive runs of equal ``value``, which must not be null.

    Returns ``key``, version (from 1), ``value``, valid_from (the first ``order`` column of the run's first
    row), valid_to (the next run's valid_from) and line_count.
    """
    sorted_df = _sort_into_partitions(df.select(key, *order, value), [key, *order])

    partition_window = Window.partitionBy(key, "_slice")
    value_changed = ~F.col(value).eqNullSafe(
        F.lag(value).over(partition_window.orderBy("_id"))
    )
    runs = (
        sorted_df.withColumn(
            "_run",
            F.sum(value_changed.cast("bigint")).over(partition_window.orderBy("_id")),
        )
        .groupBy(key, "_slice", "_run", value)
        .agg(F.min(order[0]).alias("valid_from"), F.count("*").alias("line_count"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(partition_window.orderBy("_run"))
        )
    )

    # A partition boundary splits at most one key, so boundary_state has at most two rows per partition.
    key_window = Window.partitionBy(key).orderBy("_slice")
    continues_run = (
        F.col("_opens_with")
        .eqNullSafe(F.lag("_ends_with").over(key_window))
        .cast("bigint")
    )
    boundary_state = (
        runs.groupBy(key, "_slice")
        .agg(
            F.max("_run").alias("_runs"),
            F.min_by(value, "_run").alias("_opens_with"),
            F.max_by(value, "_run").alias("_ends_with"),
            F.min("valid_from").alias("_opens_at"),
        )
        .select(
            key,
            "_slice",
            (
                F.sum(F.col("_runs") - continues_run).over(key_window) - F.col("_runs")
            ).alias("_runs_before"),
            F.lead("_opens_at").over(key_window).alias("_next_opens_at"),
        )
        .filter((F.col("_runs_before") > 0) | F.col("_next_opens_at").isNotNull())
    )

    return (
        runs.join(F.broadcast(boundary_state), [key, "_slice"], "left")
        .groupBy(
            key, (F.col("_run") + F.zeroifnull("_runs_before")).alias("version"), value
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "_next_opens_at"), "_slice").alias(
                "valid_to"
            ),
            F.sum("line_count").alias("line_count"),
        )
    )


def with_session_start(
    df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add session_start. A key's consecutive rows share a session if they are at most ``gap`` apart.

    Rows in the same time bucket of length ``gap`` always share a session. The window therefore only processes one
    row per key and bucket, so its size is bounded by the time range regardless of the key's row count.
    """
    bucket = F.floor(
        F.unix_seconds(as_utc_timestamp(F.col(time_col))) / gap.total_seconds()
    )
    bucketed_df = df.withColumn("_bucket", bucket)
    key_window = Window.partitionBy(key).orderBy("_bucket")
    continues_session = F.col("_from") <= F.lag("_to").over(key_window) + F.lit(gap)
    session_starts = (
        bucketed_df.groupBy(key, "_bucket")
        .agg(F.min(time_col).alias("_from"), F.max(time_col).alias("_to"))
        .withColumn("_opens", F.when(continues_session, None).otherwise(F.col("_from")))
        .select(key, "_bucket", F.max("_opens").over(key_window).alias("session_start"))
    )
    return skew_join(bucketed_df, session_starts, key, "_bucket", how="inner").drop(
        "_bucket"
    )
