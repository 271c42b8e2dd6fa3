"""Deduplication and selection of the first, last or latest rows.

These use aggregates instead of window functions: partial aggregation reduces each key to one row per task before
the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.times import timestamp_ntz_literal
from packhouse.operators.joins import lookup_measured
from packhouse.schemas import UPLOAD_KEY


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *value_cols)).alias("_row")
    )
    return aggregated_df.select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. All columns are shuffled, so select only the required ones first."""
    return _select_one_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_one_per_key(df, keys, order, F.max)


def deduplicate_sheet(
    sheet: DataFrame, keys: Sequence[str], *values: Column | str
) -> DataFrame:
    """Deduplicate a manually maintained sheet into a lookup table, keeping the first row for each key."""
    return first_per_key(
        sheet.select(*keys, "sheet_row", *values), keys, ["sheet_row"]
    ).drop("sheet_row")


def last_recorded_at(df: DataFrame) -> Column:
    """Return the timestamp of the latest batch as a scalar subquery."""
    return df.select(F.max("recorded_at")).scalar()


def latest_batch(df: DataFrame) -> DataFrame:
    """Return all rows with the latest recorded_at, which is collected once so later actions do not recompute it."""
    latest = df.select(F.max("recorded_at")).first()[0]
    return (
        df.filter(F.col("recorded_at") == timestamp_ntz_literal(latest))
        if latest
        else df.limit(0)
    )


def get_latest_uploads(
    lines: DataFrame, upload: Sequence[str] = UPLOAD_KEY
) -> DataFrame:
    """Return all lines from each order's latest upload.

    Few orders are uploaded more than once, so only those are joined back to the lines.
    """
    upload_key = F.struct(*upload)
    reuploaded_orders = (
        lines.groupBy("order_key")
        .agg(F.min(upload_key).alias("_first"), F.max(upload_key).alias("_last"))
        .filter(F.col("_first") != F.col("_last"))
        .drop("_first")
    )
    joined = lookup_measured(lines, reuploaded_orders, "order_key")
    return joined.filter(
        F.col("_last").isNull() | (upload_key == F.col("_last"))
    ).select(*lines.columns)
