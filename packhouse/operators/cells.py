"""Cleaning and parsing multiple columns at once."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from packhouse.functions.numbers import number_sql
from packhouse.functions.text import scrub_sql, strip_sql


def _transform_columns(
    df: DataFrame, columns: Collection[str], build_sql: Callable[[str], str]
) -> DataFrame:
    return df.selectExpr(
        *(
            f"{build_sql(name)} AS {name}" if name in columns else name
            for name in df.columns
        )
    )


def clean_cells(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Trim the columns and replace missing values with ''."""
    return fill_missing_cells(_transform_columns(df, columns, strip_sql), columns)


def fill_missing_cells(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace missing values in the columns with '', without trimming."""
    return _transform_columns(df, columns, scrub_sql)


def parse_numbers(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse cleaned columns as numbers. Malformed values become null."""
    return _transform_columns(df, columns, number_sql)
