"""Normalize marketplace exports to the common order line schema used by all downstream steps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.keys import option_id, order_key
from packhouse.functions.times import timestamp_ntz_literal, whole_second
from packhouse.marketplaces import MARKETPLACES, Marketplace
from packhouse.operators.cells import clean_cells, parse_numbers
from packhouse.operators.joins import union_all
from packhouse.schemas import AMOUNT_COLUMNS, MONEY_TYPE, SOURCE_COLUMNS
from packhouse.sources.tables import Exports, read_exports

TEXT_FIELDS = (
    "order_id",
    "ordered_at",
    "paid_at",
    "order_status",
    "gift",
    "customer_id",
    "customer_name",
    "customer_mobile",
    "customer_tel",
    "product_id",
    "option_name",
    "recipient_name",
    "recipient_mobile",
    "recipient_tel",
    "address",
    "postal_code",
    "message",
    "pickup_method",
)


def valid_rows(export: DataFrame, market: Marketplace) -> DataFrame:
    """Clean an export's cells and drop rows without an order id, such as totals and notes."""
    return clean_cells(export, market.headers).filter("order_id != ''")


def shared_fields(export: DataFrame, market: Marketplace) -> DataFrame:
    """Map an export's valid rows to the common schema. Amounts that are malformed or overflow become null."""
    text_exprs = {name: name for name in market.headers} | dict(market.texts)
    amount_exprs = {name: name for name in market.numbers} | dict(market.amounts)
    empty_literal = "''"
    return parse_numbers(valid_rows(export, market), market.numbers).selectExpr(
        *SOURCE_COLUMNS,
        f"'{market.label}' AS platform",
        *(
            f"{text_exprs.get(field, empty_literal)} AS {field}"
            for field in TEXT_FIELDS
        ),
        *(
            f"try_cast({amount_exprs.get(field, 0)} AS {MONEY_TYPE.simpleString()}) AS {field}"
            for field in AMOUNT_COLUMNS
        ),
        "CAST(quantity AS BIGINT) AS order_qty",
        " + ".join(f"int({name} IS NULL)" for name in market.numbers)
        + " AS malformed_numbers",
    )


def export_lines(exports: Exports, run_at: datetime | None = None) -> DataFrame:
    """Return the valid lines of all ``exports``, batch or streaming, with order_key, option_id and recorded_at.

    recorded_at is ``run_at`` if given, otherwise each line's upload time, truncated to the second.
    """
    recorded_at = whole_second(
        timestamp_ntz_literal(run_at) if run_at else F.col("uploaded_at")
    )
    lines = union_all(
        shared_fields(export, market) for market, export in exports.items()
    )
    return lines.withColumns(
        {"order_key": order_key(), "option_id": option_id(), "recorded_at": recorded_at}
    )


def read_lines(
    spark: SparkSession, data_dir: str, markets: Iterable[Marketplace] = MARKETPLACES
) -> DataFrame:
    """Return the valid lines of the pending exports in a data directory."""
    return export_lines(read_exports(spark, data_dir, markets))
