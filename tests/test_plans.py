"""Test the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from packhouse.operators import joins
from packhouse.operators.tally import MetricsCollector
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.manifest import (
    build_depot_list_slices,
    build_latest_manifest,
    explode_line_items,
    with_buyer,
)
from packhouse.plans.stored import (
    current_lines,
    read_latest_deliveries_and_orders,
    join_deliveries_to_orders,
)
from packhouse.queries import QUERIES
from packhouse.schemas import TABLE_SCHEMAS
from packhouse.sources.store import open_store_table
from packhouse.sources.tables import read_table
from tests.support import example
from tests.support.tables import (
    make_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Create a skewed dataset where one customer's single order holds a third of all lines."""
    data_dir = write_tables(tmp_path_factory.mktemp("skewed"), **example.TABLES)
    keys = [str(i if i % 3 else 0) for i in range(60_000)]
    lines = [
        {
            "order_key": key,
            "customer_key": key,
            "address": key,
            "option_key": "O1",
            "src_file": str(i % 2),
        }
        for i, key in enumerate(keys)
    ]
    customers = [{"customer_key": key, "customer_mobile": key} for key in set(keys)]
    tables = {
        "store_orders": lines,
        "store_deliveries": lines,
        "store_customers": customers,
    }
    for name, rows in tables.items():
        df = spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])
        open_store_table(spark, data_dir, name).append(df.repartition(4), "all")
    return data_dir


def get_scanned_columns(df, table):
    scans = re.findall(
        rf"{table}\.parquet.*ReadSchema: struct<(.*)>", get_physical_plan(df)
    )
    return {name for scan in scans for name in re.findall(r"(\w+):", scan)}


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
@pytest.mark.parametrize("name", ["manifest_sort_codes", "customer_value"])
def test_results_are_correct_after_shuffle_file_loss(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(name, awkward_dir, result_df.columns, result_df.collect())


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
def test_hot_customer_and_order_keys_are_split_across_partitions(spark, skewed_dir):
    customers_df, orders_df = (
        read_table(spark, skewed_dir, name)
        for name in ("store_customers", "store_orders")
    )
    for lines_df in (
        with_buyer(orders_df, customers_df),
        current_lines(spark, skewed_dir),
    ):
        partition_sizes = Counter(
            row.task
            for row in lines_df.withColumn("task", F.spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


@pytest.mark.usefixtures("many_partitions")
def test_depot_lists_are_built_in_parallel_and_not_used_as_grouping_keys(
    spark, tmp_path
):
    keys = [str(i // 2) for i in range(24_000)]
    base_line = {
        "customer_key": "010-1_쿠팡",
        "address": "depot",
        "option_key": "O1",
        "order_qty": 1,
    }
    lines = [
        base_line
        | {"delivery_key": f"배송_{key}_", "order_key": f"{key}_", "order_id": key[-3:]}
        for key in keys
    ]
    data_dir = write_tables(
        tmp_path, **example.TABLES, store_orders=lines, store_deliveries=lines
    )

    manifest_df = build_latest_manifest(spark, data_dir)
    sorted_order_keys = sorted({f"{key}_" for key in keys})
    order_ids = dict.fromkeys(key[:-1][-3:] for key in sorted_order_keys)
    expected_row = ("\n".join(sorted_order_keys), "\n".join(order_ids), "24000")
    assert collect_sorted_tuples(manifest_df, "order_key", "order_id", "sku_qtys") == [
        expected_row
    ]
    assert not re.search(
        r"(hashpartitioning\(|keys?=\[)[^])]*order_key", get_physical_plan(manifest_df)
    )

    items_df = explode_line_items(
        Catalogue(spark, data_dir).with_contents(
            join_deliveries_to_orders(
                *read_latest_deliveries_and_orders(spark, data_dir)
            )
        )
    )
    slices = build_depot_list_slices(items_df, ["address", "sku_name"]).collect()
    assert max(row.text.count("\n") for row in slices) < len(sorted_order_keys) / 2


def test_manifest_runs_in_jvm_and_shuffles_large_customer_table(
    spark, configure, monkeypatch, large_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 200_000)
    plan = get_physical_plan(build_latest_manifest(spark, large_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)
    broadcasts = set(
        re.findall(r"BroadcastHashJoin \[([a-z_]+).*\], (\w+), BuildRight", plan)
    )
    assert broadcasts == {
        ("option_key", "Inner"),
        ("sku_key", "Inner"),
        ("_key_hash", "LeftSemi"),
    }
    assert re.search(r"SortMergeJoin \[_key_hash\S+ customer_key", plan)


def test_latest_batch_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(build_latest_manifest(spark, sample_dir))
    for table in ("store_orders", "store_deliveries"):
        assert re.search(
            rf"{table}\.parquet.*PushedFilters: \[[^]]*EqualTo\(recorded_at", plan
        )


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
@pytest.mark.parametrize("depot_lines", [0, 30])
def test_non_depot_addresses_are_shuffled_once_and_all_unmatched_customers_are_counted(
    spark, tmp_path, depot_lines
):
    address_customer_pairs = [
        ("A", "010-1_쿠팡"),
        ("B", "stranger"),
        *[("depot", "010-1_쿠팡"), ("dock", "stranger")] * depot_lines,
    ]
    lines = [
        {"address": address, "customer_key": key, "option_key": "O1", "order_qty": 1}
        for address, key in address_customer_pairs
    ]
    data_dir = write_tables(
        tmp_path, **example.TABLES, store_orders=lines, store_deliveries=lines
    )
    drop_metrics = MetricsCollector()
    manifest_df = build_latest_manifest(spark, data_dir, drop_metrics)

    assert sum(int(row.sku_qtys) for row in manifest_df.collect()) == 1 + depot_lines
    assert drop_metrics.read()["no_customer"] == 1 + depot_lines
    assert (
        len(
            re.findall(
                r"hashpartitioning\(address#\d+, \d+\)", get_physical_plan(manifest_df)
            )
        )
        == 1
    )
    assert len(
        re.findall(r"hashpartitioning\(.*digests", get_physical_plan(manifest_df))
    ) == (1 if depot_lines else 0)


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
def test_delivery_join_colocates_adjacent_lines_and_splits_large_order_across_partitions(
    spark,
):
    lines_df = spark.range(4000).selectExpr(
        "'1' AS order_key", "'a.xlsx' AS src_file", "id AS src_row"
    )
    orders_df = lines_df.filter("src_row != 1").withColumn(
        "order_qty", F.col("src_row")
    )
    joined_rows = (
        join_deliveries_to_orders(lines_df.filter("src_row != 2"), orders_df, "full")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert sorted((row.src_row, row.order_qty) for row in joined_rows) == [
        (n, None if n == 1 else n) for n in range(4000)
    ]
    assert len({row.task for row in joined_rows if row.src_row < 16}) == 1
    assert max(Counter(row.task for row in joined_rows).values()) < 0.2 * len(
        joined_rows
    )
