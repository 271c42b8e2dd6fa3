"""Expressions for quantities and monetary amounts. Amounts are always exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.schemas import MONEY_TOTAL_TYPE

_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,14}\z"


def number_sql(cleaned: str) -> str:
    """Return SQL that parses an integer of up to 14 digits, ignoring commas. '' yields 0; invalid text yields null."""
    no_commas = f"replace({cleaned}, ',', '')"
    return f"if({no_commas} RLIKE r'{_NUMBER_PATTERN}', try_cast({no_commas} AS BIGINT), if({no_commas} = '', 0, NULL))"


def parse_number(cleaned: str) -> Column:
    return F.expr(number_sql(cleaned))


def sku_quantity(
    sku_units: Column | str = "sku_units", order_qty: Column | str = "order_qty"
) -> Column:
    """Return the number of SKU units in an order line, treating null inputs as 0."""
    return F.zeroifnull(sku_units) * F.zeroifnull(order_qty)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def money_total(amounts: Column | str) -> Column:
    return total(amounts).cast(MONEY_TOTAL_TYPE)
