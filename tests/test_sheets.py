from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from packhouse.schemas import (
    DELIVERIES_SCHEMA,
    ORDERS_SCHEMA,
    SchemaError,
    build_schema,
)
from packhouse.sources.sheets import load_dumps, read_csv, write_csv
from packhouse.sources.spreadsheet import HEADERS, read_sheet, with_line_positions
from packhouse.sources.store import Table
from packhouse.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "0",
        "#",
        "\ufeff",
        "🍎",
        "\x1c",
        "\u2028",
        "NULL",
        "nan",
    ]

    def make_random_cell():
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    schema = build_schema("address", "src_row", "message")
    rows = [(make_random_cell(), i, make_random_cell()) for i in range(5000)] + [
        ("address", -1, "x" * 100_000)
    ]
    write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/csv")
    assert_same_rows(read_csv(spark, f"{tmp_path}/csv", schema).collect(), rows)


def test_dumps_load_into_a_typed_table(spark, tmp_path, awkward_dir):
    deliveries = read_table(spark, awkward_dir, "store_deliveries")
    table = Table(spark, f"{tmp_path}/table", DELIVERIES_SCHEMA)
    write_csv(deliveries.repartition(3), f"{tmp_path}/csv")
    load_dumps(f"{tmp_path}/csv", table, "dumps")
    assert_same_rows(table.batch("dumps").collect(), deliveries.collect())


@pytest.mark.parametrize(
    "text", ["sku_units,sku_key\n1,2\n", "sku_key,sku_units\nS1,two\n"]
)
def test_read_csv_fails_on_invalid_header_or_value(spark, tmp_path, text):
    (tmp_path / "dump.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), build_schema("sku_key", "sku_units")).collect()


def test_read_sheet_preserves_row_order_across_files(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        '비고,SKU이름,SKU key\r\nx,"사\n과",S2\r\n,배 ,S1\r\n'.encode()
    )
    (tmp_path / "2.csv").write_bytes(
        ("비고,SKU이름,SKU key\r\n" + "long note " * 20 + ",,007\r\n").encode()
    )
    skus = read_sheet(spark, str(tmp_path), "skus")
    assert collect_sorted_tuples(skus) == [
        (2, "S2", "사\n과"),
        (3, "S1", "배 "),
        (4, "007", ""),
    ]
    with pytest.raises(SchemaError, match="SKU 수량"):
        read_sheet(spark, str(tmp_path), "option_skus")


def test_read_order_sheet_casts_types_and_assigns_line_positions(spark, tmp_path):
    columns = [name for name in ORDERS_SCHEMA.names if name in HEADERS]
    rows = [
        HEADERS,
        {
            "order_key": "1_쿠팡",
            "sale_amount": '"30,000"',
            "platform_fee": "3498.0000000000005",
            "order_qty": "2",
        },
        {"order_key": ""},
        {
            "order_key": "1_쿠팡",
            "sale_amount": "nan",
            "order_qty": "2개",
            "recorded_at": "2024-03-10 02:30:00",
        },
        {"order_key": "1_쿠팡", "order_qty": "3", "recorded_at": "2024-03-10 02:30:00"},
    ]
    text = "\n".join(",".join(row.get(name, "") for name in columns) for row in rows)
    (tmp_path / "orders.csv").write_bytes(text.encode())
    orders = read_sheet(spark, str(tmp_path), "store_orders")
    assert collect_sorted_tuples(
        orders, "src_row", "sale_amount", "platform_fee", "order_qty", "recorded_at"
    ) == [
        (1, Decimal(0), Decimal(0), None, datetime(2024, 3, 10, 2, 30)),
        (1, Decimal(30000), Decimal(3498), 2, None),
        (2, Decimal(0), Decimal(0), 3, datetime(2024, 3, 10, 2, 30)),
    ]


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
def test_unskewed_orders_are_numbered_in_one_shuffle_without_materializing(spark):
    df = spark.range(90).selectExpr(
        "id AS place", "string(id % 30) AS order_key", "localtimestamp() AS recorded_at"
    )
    numbered_df = with_line_positions(df)
    assert dict(collect_sorted_tuples(numbered_df, "place", "src_row")) == {
        i: i // 30 + 1 for i in range(90)
    }
    assert get_physical_plan(numbered_df).count(
        "Exchange"
    ) == 1 and "ExistingRDD" not in get_physical_plan(numbered_df)


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
def test_skewed_order_is_numbered_across_partitions_even_with_null_timestamps(spark):
    timestamp_expr = (
        "if(id % 2 = 0, TIMESTAMP_NTZ '2024-12-10 09:00:00', NULL) AS recorded_at"
    )
    df = spark.range(2010).selectExpr(
        "id AS place", "if(id < 2000, 'huge', string(id)) AS order_key", timestamp_expr
    )
    numbered_rows = (
        with_line_positions(df).withColumn("task", F.spark_partition_id()).collect()
    )
    expected = [(i, i // 2 + 1 if i < 2000 else 1) for i in range(2010)]
    assert sorted((row.place, row.src_row) for row in numbered_rows) == expected
    assert max(Counter(row.task for row in numbered_rows).values()) < 500
