"""Ordered lists rendered as newline-separated text in a single cell.

Spark does not guarantee the order of collected values, so entries are collected as structs with the sort keys
first, then sorted before the display field is extracted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_entries(*fields: Column | str, descending: bool = False) -> Column:
    """Aggregate ``fields`` into a sorted array with one struct per row. Null fields are preserved."""
    return F.sort_array(F.collect_list(F.struct(*fields)), asc=not descending)


def sorted_distinct_entries(*fields: Column | str) -> Column:
    """Aggregate like ``sorted_entries``, but drop duplicates, starting map-side before the shuffle."""
    return F.sort_array(F.collect_set(F.struct(*fields)))


def join_with_newlines(values: Column) -> Column:
    """Join an array's values with newlines, skipping nulls."""
    return F.array_join(values.cast("array<string>"), "\n")


def join_distinct_with_newlines(values: Column) -> Column:
    """Like ``join_with_newlines``, but keep only the first occurrence of each value."""
    return join_with_newlines(F.array_distinct(values))
