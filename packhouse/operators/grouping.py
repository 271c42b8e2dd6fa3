"""Helpers for aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` on keys with a common prefix, such as addresses and delivery keys.

    Spark uses sort-based aggregation for strings and arrays, which is only fast when the first eight bytes of the
    first key differ. Prepending a hash to the grouping keys ensures that they do.
    """
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup has a grand total. Spark returns none for empty input."""
    return rows.unionByName(
        rows.sparkSession.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
    )
