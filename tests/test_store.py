from __future__ import annotations

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from packhouse.marketplaces import COUPANG
from packhouse.schemas import ORDERS_SCHEMA, SOURCE_COLUMNS, SchemaError, build_schema
from packhouse.session import new_scratch_path, get_shared_dir
from packhouse.sources import tables
from packhouse.sources.store import HISTORY_BATCH, Store, Table
from packhouse.sources.tables import read_exports, read_latest_batch
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_arrow_table,
    list_data_files,
    measured,
    collect_sorted_tuples,
    write_tables,
)

SCHEMA = build_schema("sku_key", "sku_units")


@pytest.fixture
def rows(spark):
    return lambda *keys: spark.createDataFrame([(key, 1) for key in keys], SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    rows("old").write.parquet(f"{tmp_path}/history")
    return Table(spark, f"{tmp_path}/table", SCHEMA, f"{tmp_path}/history")


def test_batch_rerun_overwrites_only_its_own_partition(table, rows):
    table.append(rows("a"), "007")
    table.append(rows("b").select("sku_units", "sku_key"), "7")
    table.append(rows("c"), "007")
    assert collect_sorted_tuples(table.read()) == [
        ("b", 1, "7"),
        ("c", 1, "007"),
        ("old", 1, None),
    ]
    assert collect_sorted_tuples(table.batch("7")) == [("b", 1)]
    assert collect_sorted_tuples(table.without("7")) == [("c", 1), ("old", 1)]


def test_empty_batch_writes_no_files(table, rows):
    table.append(rows(), "nothing")
    assert list_data_files(table.path) == []
    assert table.read().count() == 1


@pytest.mark.parametrize("batch_id", ["first", "쿠팡 12/10 18:00"])
def test_empty_batch_rerun_clears_its_partition(table, rows, batch_id):
    table.append(rows("a"), batch_id)
    table.append(rows("b"), "second")
    other_batch_files = list_data_files(f"{table.path}/v0/batch_id=second")
    table.append(rows(), batch_id)
    assert [
        path for path in list_data_files(table.path) if pq.read_metadata(path).num_rows
    ] == other_batch_files
    assert collect_sorted_tuples(table.read(), "sku_key") == [("b",), ("old",)]
    assert collect_sorted_tuples(table.batch("second")) == [("b", 1)]


@pytest.mark.parametrize(
    "columns", [["sku_key"], ["*", "1 AS extra"], ["sku_key", "'1' AS sku_units"]]
)
def test_append_rejects_schema_mismatch(table, rows, columns):
    with pytest.raises(SchemaError):
        table.append(rows("a").selectExpr(*columns), "bad")


def test_failed_rewrite_leaves_table_unchanged_and_can_be_retried(table, rows):
    replacement_df = rows("a", "b").withColumn("batch_id", F.lit("all"))
    with pytest.raises(SparkRuntimeException):
        table.rewrite(replacement_df.filter("assert_true(sku_key = 'a') IS NULL"))
    assert collect_sorted_tuples(table.read(), "sku_key") == [("old",)]

    table.rewrite(replacement_df)
    table.append(rows("c"), "later")
    assert collect_sorted_tuples(table.read(), "sku_key") == [("a",), ("b",), ("c",)]


def test_append_rejects_reserved_history_batch_id(table, rows):
    table.rewrite(table.read())
    with pytest.raises(ValueError, match="history"):
        table.append(rows("a"), HISTORY_BATCH)
    assert collect_sorted_tuples(table.read()) == [("old", 1, HISTORY_BATCH)]


def test_append_to_copy_does_not_modify_source_table(spark, tmp_path, table, rows):
    table.append(rows("a"), "first")
    copy = Table(spark, f"{tmp_path}/copy", SCHEMA, table)
    copy.append(rows("b"), "first")
    assert collect_sorted_tuples(copy.read(), "sku_key") == [("a",), ("b",), ("old",)]
    assert collect_sorted_tuples(table.read(), "sku_key") == [("a",), ("old",)]


@pytest.mark.parametrize("complete_files", [0, 2])
@pytest.mark.parametrize("column", ["paid_amount", "message", *SOURCE_COLUMNS])
def test_export_is_rejected_if_any_file_is_missing_a_column(
    spark, tmp_path, column, complete_files
):
    export_dir = tmp_path / f"{COUPANG.table}.parquet"
    arrow_table = make_arrow_table(COUPANG.table, [{"message": None}])
    export_dir.mkdir()
    for i in range(complete_files):
        pq.write_table(arrow_table, export_dir / f"{i}.parquet")
    pq.write_table(arrow_table.drop_columns(column), export_dir / "changed.parquet")
    with pytest.raises(SchemaError, match=f"changed.parquet lacks the column {column}"):
        read_exports(spark, str(tmp_path), [COUPANG])


def test_schema_validation_of_valid_exports_reads_no_column_data(spark, sample_dir):
    with measured(spark) as metrics:
        export = read_exports(spark, sample_dir, [COUPANG])[COUPANG]
    assert metrics.rows_read == export.count()


def make_orders_df(spark, *keys, **overrides):
    return spark.createDataFrame(
        make_arrow_table(
            "store_orders", [{"order_key": key, **overrides} for key in keys]
        ),
        ORDERS_SCHEMA,
    )


def test_merge_writes_only_upserted_orders_and_is_atomic(spark, tmp_path):
    table = Store.open(
        spark,
        write_tables(tmp_path, store_orders=[{"order_key": key} for key in "aab"]),
    ).orders
    table.append(make_orders_df(spark, *map(str, range(1000)), "a"), "many")
    files_before = list_data_files(tmp_path)
    table.replace_orders(
        make_orders_df(spark, "a", "c", gift="new"), "updated", "inserted"
    )
    table.append(make_orders_df(spark, "a", gift="later"), "next")
    key_filter = "order_key >= 'a'"
    expected = [("a", "next"), ("a", "updated"), ("b", None), ("c", "inserted")]
    assert (
        collect_sorted_tuples(table.read().filter(key_filter), "order_key", "batch_id")
        == expected
    )
    assert set(files_before) <= set(list_data_files(tmp_path))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(list_data_files(tmp_path)) - set(files_before)
        )
        == 5
    )

    # Simulate a merge that wrote its rows but was interrupted before committing.
    uncommitted_dir = tmp_path / "store_orders" / "v0-merges" / "2"
    uncommitted_dir.mkdir()
    pq.write_table(
        pq.read_table(list_data_files(uncommitted_dir.with_name("1"))),
        uncommitted_dir / "part-0.parquet",
    )
    assert table.read().filter(key_filter).count() == 4
    table.replace_orders(
        make_orders_df(spark, "a", gift="newest"), "updated", "inserted"
    )
    table.rewrite(table.read())
    assert collect_sorted_tuples(
        table.read().filter(key_filter), "order_key", "gift"
    ) == [("a", "newest"), ("b", ""), ("c", "new")]


def test_read_latest_batch_does_not_scan_old_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SCANNED_WHOLE_BYTES", 0)
    data_dir = write_tables(
        tmp_path / "odd name 50%", store_orders=[{"order_key": "old"}] * 5000
    )
    orders = Store.open(spark, data_dir).orders
    latest_timestamp = DEFAULT_TIMESTAMP.replace(hour=20)
    orders.append(
        make_orders_df(spark, "a", "b", recorded_at=latest_timestamp), "latest"
    )
    orders.append(make_orders_df(spark, *["replayed"] * 5000), "written last")
    with measured(spark) as metrics:
        assert collect_sorted_tuples(
            read_latest_batch(spark, data_dir, "store_orders"), "order_key"
        ) == [("a",), ("b",)]
    assert metrics.rows_read < 100

    orders.replace_orders(make_orders_df(spark, "a", "b"), "updated", "inserted")
    assert read_latest_batch(spark, data_dir, "store_orders").count() == 10_002
    assert read_latest_batch(spark, data_dir, "store_deliveries").isEmpty()


def test_scratch_path_is_under_shared_dir(spark):
    assert spark.conf.get(
        "spark.checkpoint.dir", get_shared_dir(spark)
    ) in new_scratch_path(spark, "test")


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
