"""Migration from a shared spreadsheet: convert CSV dumps of its sheets to typed tables.

The sheets have Korean headers, string-only values and an implicit row order. A multiline CSV file is read by a single
task, so a large dump must be split into several files, which are concatenated in file name order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from packhouse.functions.text import scrub_sql, strip_sql
from packhouse.operators.joins import find_hot_keys, lookup_measured, union_all
from packhouse.operators.ordering import with_position
from packhouse.schemas import FIRST_SHEET_ROW, TABLE_SCHEMAS, SchemaError
from packhouse.session import LINE_CODEC, spool
from packhouse.sources.sheets import read_csv

# Maps each column name to its sheet header. Whitespace in headers is ignored.
HEADERS = {
    "customer_key": "고객 key",
    "customer_id": "고객 id",
    "customer_name": "고객 이름",
    "customer_mobile": "고객 휴대폰",
    "customer_tel": "고객 전화번호",
    "platform": "플랫폼",
    "recorded_at": "기록 날짜",
    "order_key": "주문 key",
    "order_id": "주문 id",
    "ordered_at": "주문 날짜",
    "paid_at": "결제 날짜",
    "sale_amount": "판매금액",
    "discount_amount": "할인금액",
    "platform_fee": "플랫폼 비용",
    "settlement_amount": "정산금액",
    "shipping_fee": "배송비",
    "order_qty": "주문 수량",
    "gift": "사은품",
    "total_weight": "주문 총 무게",
    "order_status": "주문 상태",
    "delivery_key": "배송 key",
    "address": "배송 주소",
    "postal_code": "배송 우편번호",
    "message": "배송 메시지",
    "ship_date": "출고 날짜",
    "delivery_round": "해당 배송 회차",
    "pickup_method": "방문수령 여부",
    "pickup_date": "방문수령 날짜",
    "recipient_mobile": "수취자 휴대폰",
    "recipient_tel": "수취자 전화번호",
    "recipient_name": "수취자 이름",
    "freight_terms": "선착불 여부",
    "freight_amount": "선착불 금액",
    "option_key": "옵션 key",
    "option_id": "옵션 id",
    "product_id": "상품 id",
    "option_discount": "옵션 할인금액",
    "sku_key": "SKU key",
    "sku_units": "SKU 수량",
    "sku_name": "SKU 이름",
}

SHEET_TABLES = (
    "store_customers",
    "store_orders",
    "store_deliveries",
    "product_options",
    "option_skus",
    "skus",
)


def _cast_field(field: StructField) -> Column:
    """Cast a column to its declared type. Strings are unchanged, blank numbers become 0 and invalid values null."""
    if field.name not in HEADERS or isinstance(field.dataType, StringType):
        return F.col(field.name)
    cleaned_sql = scrub_sql(strip_sql(field.name))
    if isinstance(field.dataType, NumericType):
        cleaned_sql = f"coalesce(nullif(replace({cleaned_sql}, ',', ''), ''), '0')"
    return F.expr(cleaned_sql).try_cast(field.dataType).alias(field.name)


def read_dump(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a dump into typed columns, plus a ``place`` sort key that preserves the sheet's row order.

    Columns are matched by header, and extra columns are ignored.
    """
    fields = [field for field in TABLE_SCHEMAS[table_name] if field.name in HEADERS]
    raw_df = read_csv(spark, path)
    actual_headers = {"".join(header.split()): header for header in raw_df.columns}
    expected_headers = {
        field.name: "".join(HEADERS[field.name].split()) for field in fields
    }
    if missing := [
        HEADERS[name]
        for name, header in expected_headers.items()
        if header not in actual_headers
    ]:
        raise SchemaError(f"The dump of {table_name} lacks the headers {missing}.")

    # A multiline CSV file is not splittable, so these ids are consecutive within each file.
    sort_key = F.struct(
        "_metadata.file_path", F.monotonically_increasing_id().alias("id")
    ).alias("place")
    renamed_df = raw_df.select(
        sort_key,
        *(
            F.col(f"`{actual_headers[header]}`").alias(name)
            for name, header in expected_headers.items()
        ),
    )
    return spool(
        renamed_df.select("place", *map(_cast_field, fields)), codec=LINE_CODEC
    )


def _with_sheet_rows(df: DataFrame) -> DataFrame:
    """Add ``sheet_row`` using offsets from cumulative per-file row counts, which avoids a global sort."""
    file_stats_df = df.groupBy("place.file_path").agg(
        F.min("place.id").alias("first_id"), F.count("*").alias("size")
    )
    offset = (
        F.sum("size").over(Window.orderBy("file_path"))
        - F.col("size")
        - F.col("first_id")
        + FIRST_SHEET_ROW
    )
    joined_df = lookup_measured(
        df.select("*", "place.*"),
        file_stats_df.select("file_path", offset.alias("shift")),
        "file_path",
    )
    return joined_df.withColumn("sheet_row", F.col("id") + F.col("shift"))


def with_line_positions(df: DataFrame) -> DataFrame:
    """Add src_file and src_row as join keys that match the n-th row per order and timestamp across the two sheets.

    Each upload is numbered separately, so one with missing deliveries does not offset the next. Most orders need
    one shuffle and a window. Hot keys would skew that window, so their rows are numbered across many tasks.
    """
    upload_key = ["order_key", "recorded_at"]
    upload_hash = F.xxhash64(*upload_key)
    upload_window = Window.partitionBy(*upload_key).orderBy("place")
    hot_key_dfs = []
    if hot_keys := find_hot_keys(df, upload_hash):
        positioned_df = with_position(
            df.filter(upload_hash.isin(hot_keys)), [*upload_key, "place"]
        )
        offsets_df = positioned_df.groupBy(F.struct(*upload_key).alias("upload")).agg(
            F.min("position").alias("start")
        )
        joined_df = positioned_df.withColumn("upload", F.struct(*upload_key)).join(
            F.broadcast(offsets_df), "upload"
        )
        hot_key_dfs = [
            joined_df.selectExpr(*df.columns, "position - start + 1 AS src_row")
        ]
        df = df.filter(~upload_hash.isin(hot_keys))
    numbered_df = union_all(
        [
            df.withColumn("src_row", F.row_number().over(upload_window).cast("bigint")),
            *hot_key_dfs,
        ]
    )
    return numbered_df.withColumn(
        "src_file", F.concat_ws(":", F.lit("sheet"), "recorded_at", "order_key")
    )


def read_sheet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read one sheet's dump with the table's schema. Order and delivery rows without an order key are dropped.

    If those two sheets were timestamped separately, import them together with ``jobs.history.import_history``.
    """
    df = read_dump(spark, path, table_name)
    columns = TABLE_SCHEMAS[table_name].names
    numbered_df = (
        with_line_positions(df.filter("order_key != ''"))
        if "src_row" in columns
        else _with_sheet_rows(df)
    )
    return numbered_df.select(*columns)
