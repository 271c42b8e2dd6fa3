from __future__ import annotations

from collections import Counter

import pytest

from packhouse.plans.consignments import consignment_manifest
from packhouse.plans.manifest import build_latest_manifest
from tests.support import example
from tests.support.tables import collect_sorted_tuples, write_tables


def units(manifest):
    units_by_address = Counter()
    for row in manifest:
        units_by_address[row.address] += sum(map(int, row.sku_qtys.split("\n")))
    return units_by_address


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_small_consignments_preserve_units_per_address(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = consignment_manifest(spark, data_dir, size=2).collect()
    assert max(row.consignment for row in rows) > 1
    assert max(len(row.order_key.split("\n")) for row in rows) <= 2
    assert units(rows) == units(build_latest_manifest(spark, data_dir).collect())


def test_orders_are_not_split_and_customer_match_applies_across_consignments(
    spark, tmp_path
):
    lines = [
        ("1", "010-1_쿠팡", "O1"),
        ("2", "stranger", "O1"),
        ("2", "stranger", "O1"),
        ("3", "stranger", "O1"),
        ("4", "stranger", "O3"),
    ]
    orders = [
        dict(zip(("order_key", "customer_key", "option_key"), line), order_qty=1)
        for line in lines
    ]
    deliveries = [{"order_key": key, "address": "depot"} for key, *_ in lines]
    data_dir = write_tables(
        tmp_path, **example.TABLES, store_orders=orders, store_deliveries=deliveries
    )

    actual = collect_sorted_tuples(
        consignment_manifest(spark, data_dir, size=2),
        "consignment",
        "order_key",
        "sku_names",
        "sku_qtys",
    )
    assert actual == [(1, "1\n2", "사과", "3"), (2, "3", "사과", "1")]
