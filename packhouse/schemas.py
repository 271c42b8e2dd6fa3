"""Fixed schemas for all tables. A column name has the same type wherever it appears."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from packhouse.marketplaces import MARKETPLACES, Marketplace

MONEY_TYPE = DecimalType(18, 4)
MONEY_TOTAL_TYPE = DecimalType(28, 4)

AMOUNT_COLUMNS = (
    "sale_amount",
    "discount_amount",
    "platform_fee",
    "settlement_amount",
    "shipping_fee",
)

# Lineage columns at the start of every export row, and the same columns as a sort key for arrival order.
SOURCE_COLUMNS = ("src_file", "src_row", "uploaded_at")
ARRIVAL_ORDER_COLUMNS = ("uploaded_at", "src_file", "src_row")

# Identifies an upload in the store and defines the sort order of uploads.
UPLOAD_KEY = ("recorded_at", "src_file")

# Join key between the order row and the delivery row of the same export line.
LINE_KEY = ("order_key", "src_file", "src_row")

# Row 1 of a sheet is its header.
FIRST_SHEET_ROW = 2

_COLUMN_TYPES = {
    **dict.fromkeys(AMOUNT_COLUMNS, MONEY_TYPE),
    **dict.fromkeys(
        ("src_row", "sheet_row", "position", "order_qty", "sku_units"), LongType()
    ),
    **dict.fromkeys(("uploaded_at", "recorded_at"), TimestampNTZType()),
    "ship_date": DateType(),
    "content": BinaryType(),
    "missing_headers": ArrayType(StringType()),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from column names. Columns not listed in ``_COLUMN_TYPES`` default to string."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


CUSTOMER_FIELDS = (
    "customer_key",
    "customer_id",
    "customer_name",
    "customer_mobile",
    "customer_tel",
    "platform",
    "recorded_at",
)
CUSTOMERS_SCHEMA = build_schema("sheet_row", *CUSTOMER_FIELDS)

ORDERS_SCHEMA = build_schema(
    "order_key",
    "option_key",
    "customer_key",
    "order_id",
    "ordered_at",
    "paid_at",
    *AMOUNT_COLUMNS,
    "order_qty",
    "gift",
    "total_weight",
    "order_status",
    "platform",
    "recorded_at",
    "src_file",
    "src_row",
)

DELIVERIES_SCHEMA = build_schema(
    "delivery_key",
    "order_key",
    "address",
    "postal_code",
    "message",
    "ship_date",
    "delivery_round",
    "pickup_method",
    "pickup_date",
    "recipient_mobile",
    "recipient_tel",
    "recipient_name",
    "freight_terms",
    "freight_amount",
    "recorded_at",
    "src_file",
    "src_row",
)

# Columns printed on a shipping label. A manifest row consists of these plus the parcel's SKUs.
LABEL_COLUMNS = (
    "delivery_key",
    "order_key",
    "customer_key",
    "recipient_name",
    "customer_name",
    "address",
    "recipient_mobile",
    "recipient_tel",
    "customer_mobile",
    "freight_terms",
    "message",
    "order_id",
    "platform",
    "ship_date",
    "delivery_round",
)
MANIFEST_SCHEMA = build_schema(*LABEL_COLUMNS, "sku_names", "sku_qtys")

WORKBOOKS_SCHEMA = build_schema("src_file", "platform", "uploaded_at", "content")


def build_export_schema(marketplace: Marketplace) -> StructType:
    """Build a marketplace's export schema. Cells are strings to preserve leading zeros in IDs and postal codes."""
    return StructType(
        [
            *build_schema(*SOURCE_COLUMNS),
            *(StructField(name, StringType()) for name in marketplace.headers),
        ]
    )


TABLE_SCHEMAS = {
    **{
        marketplace.table: build_export_schema(marketplace)
        for marketplace in MARKETPLACES
    },
    "upload_workbooks": WORKBOOKS_SCHEMA,
    "store_customers": CUSTOMERS_SCHEMA,
    "store_orders": ORDERS_SCHEMA,
    "store_deliveries": DELIVERIES_SCHEMA,
    "product_options": build_schema(
        "sheet_row", "option_key", "option_id", "product_id", "option_discount"
    ),
    "option_skus": build_schema("sheet_row", "option_key", "sku_key", "sku_units"),
    "skus": build_schema("sheet_row", "sku_key", "sku_name"),
}


class SchemaError(ValueError):
    """Raised when data does not match the schema of the table it is read from or written to."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in schema order. Raise SchemaError on missing columns, extra columns or type mismatches."""
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaError(
            f"Rows lack the columns {sorted(expected - actual)} and have {sorted(actual - expected)} too many."
        )
    return df.select(*schema.names)
