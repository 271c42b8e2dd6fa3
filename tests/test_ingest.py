from __future__ import annotations

import csv
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from packhouse.jobs import maintenance
from packhouse.jobs.ingest import Batch, ingest_batch, ingest_exports, manifest_table
from packhouse.jobs.quarantine import validate_exports
from packhouse.marketplaces import COUPANG
from packhouse.operators.tally import MetricsCollector
from packhouse.plans.catalogue import Catalogue
from packhouse.plans.lines import export_lines
from packhouse.plans.manifest import (
    build_latest_manifest,
    shipping_manifest_order_match,
)
from packhouse.sources.store import Store
from packhouse.sources.tables import read_exports, read_table
from tests.support import example
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    measured,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.workbooks import drop


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", **example.TABLES)


@pytest.fixture
def batch(spark, data_dir):
    return Batch("evening", Store.open(spark, data_dir), Catalogue(spark, data_dir))


@pytest.fixture
def destination(spark, tmp_path):
    return manifest_table(spark, f"{tmp_path}/manifests")


@pytest.fixture
def exports(spark, data_dir):
    return read_exports(spark, data_dir, [COUPANG])


def collect_table_contents(batch, destination):
    return [
        collect_sorted_tuples(table.read())
        for table in (*vars(batch.store).values(), destination)
    ]


def test_failed_batch_is_not_published_and_retry_keeps_original_timestamp(
    exports, batch, destination, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Batch, "add_deliveries", fail)
        ingest_exports(exports, batch, destination, example.RUN_AT)
    assert destination.read().isEmpty()

    ingest_exports(exports, batch, destination)
    assert (
        collect_sorted_tuples(batch.store.deliveries.read(), "recorded_at")
        == [(example.RUN_AT,)] * 5
    )
    assert (
        collect_sorted_tuples(destination.read(), *example.MANIFEST_COLUMNS)
        == example.EXPECTED_MANIFEST
    )


def test_replaying_earlier_batch_is_idempotent(exports, batch, destination):
    ingest_exports(exports, batch, destination, example.RUN_AT)
    next_exports = {COUPANG: exports[COUPANG].replace("010-4", "010-9")}
    report = ingest_exports(
        next_exports,
        replace(batch, batch_id="next"),
        destination,
        example.RUN_AT + timedelta(days=1),
    )
    assert (report["new_customers"], report["order_lines"]) == (1, 5)

    before = collect_table_contents(batch, destination)
    ingest_exports(exports, batch, destination)
    assert collect_table_contents(batch, destination) == before


@pytest.mark.parametrize("rewrite", ["compact", "upsert"])
def test_resuming_batch_after_rewrite_creates_no_duplicates(
    exports, batch, destination, rewrite
):
    orders = batch.store.orders
    batch.add_orders(export_lines(exports, example.RUN_AT))
    if rewrite == "compact":
        maintenance.compact(orders)
    else:
        maintenance.upsert(orders.batch("none"), orders)

    ingest_exports(exports, batch, destination)
    assert collect_sorted_tuples(orders.read(), "src_row", "recorded_at") == [
        (row, example.RUN_AT) for row in range(2, 7)
    ]
    assert (
        collect_sorted_tuples(destination.read(), *example.MANIFEST_COLUMNS)
        == example.EXPECTED_MANIFEST
    )


@pytest.mark.parametrize(
    ("orders_at", "wanted"),
    [
        (DEFAULT_TIMESTAMP, (1, 1, 1)),
        (DEFAULT_TIMESTAMP + timedelta(days=1), (5, 0, 0)),
    ],
)
def test_dropped_lines_are_counted_by_reason(spark, tmp_path, orders_at, wanted):
    lines = [
        ("A", "010-1_쿠팡", "O2"),
        ("A", "stranger", "O2"),
        ("B", "stranger", "O2"),
        ("B", "010-1_쿠팡", "O9"),
    ]
    orders = [
        {"customer_key": customer, "option_key": option}
        for _, customer, option in lines
    ]
    orders.append({"order_key": "without a delivery", "recorded_at": orders_at})
    deliveries = [{"address": address} for address, *_ in [*lines, ("C",)]]
    data_dir = write_tables(
        tmp_path, **example.TABLES, store_orders=orders, store_deliveries=deliveries
    )
    drop_metrics = MetricsCollector()
    build_latest_manifest(spark, data_dir, drop_metrics).collect()
    assert drop_metrics.read() == dict(
        zip(("no_order", "no_sku", "no_customer"), wanted)
    )


def test_upsert_replaces_whole_orders_and_is_idempotent(spark, tmp_path):
    existing_rows = [{"order_key": key, "gift": "old"} for key in ("a", "a", "b", "b")]
    orders = Store.open(
        spark, write_tables(tmp_path / "old", store_orders=existing_rows)
    ).orders
    updates_dir = write_tables(
        tmp_path / "new",
        store_orders=[{"order_key": key, "gift": "new"} for key in ("b", "c")],
    )
    for _ in range(2):
        maintenance.upsert(read_table(spark, updates_dir, "store_orders"), orders)
        assert collect_sorted_tuples(orders.read(), "order_key", "gift") == [
            ("a", "old"),
            ("a", "old"),
            ("b", "new"),
            ("c", "new"),
        ]


def test_compaction_keeps_latest_upload_per_order_and_is_idempotent(spark, awkward_dir):
    table = Store.copy_of(spark, awkward_dir).deliveries
    rows = table.read().drop("batch_id").collect()
    latest_uploads = dict(
        sorted((row.order_key, (row.recorded_at, row.src_file)) for row in rows)
    )
    expected_rows = [
        row
        for row in rows
        if (row.recorded_at, row.src_file) == latest_uploads[row.order_key]
    ]

    assert sum(row.rows_removed for row in maintenance.compact(table).collect()) == len(
        rows
    ) - len(expected_rows)
    assert maintenance.compact(table).isEmpty()
    assert_same_rows(table.read().drop("batch_id").collect(), expected_rows)


def test_each_export_row_is_either_accepted_or_quarantined_unchanged(
    spark, tmp_path, awkward_dir
):
    exports = read_exports(spark, awkward_dir)
    quarantined_df = validate_exports(exports, f"{tmp_path}/screened")
    for marketplace, export_df in exports.items():
        quarantined_rows = (
            quarantined_df.filter(quarantined_df.platform == marketplace.label)
            .select(*export_df.columns)
            .collect()
        )
        accepted_df = spark.read.parquet(
            f"{tmp_path}/screened/verdict=accepted"
        ).filter(f"export = '{marketplace.table}'")
        assert_same_rows(
            quarantined_rows + accepted_df.select(*export_df.columns).collect(),
            export_df.collect(),
        )


def test_replay_with_additional_customers_keeps_sheet_rows_unique(exports, batch):
    lines_df = export_lines(exports, example.RUN_AT)
    batch.add_customers(lines_df.filter("customer_name = 'Lee'"))
    replace(batch, batch_id="next").add_customers(
        lines_df.filter("customer_name = 'Park'")
    )
    batch.add_customers(lines_df)
    added_df = batch.store.customers.read().filter("batch_id IS NOT NULL")
    assert collect_sorted_tuples(added_df, "sheet_row", "customer_name") == [
        (4, "Lee"),
        (5, "Park"),
        (6, "Choi"),
    ]


def test_ingest_reads_export_once_and_logs_data_quality_warnings(
    spark, exports, batch, destination, caplog
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda row: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    ingest_exports(
        {COUPANG: exports[COUPANG].filter(count_reads_udf("src_row"))},
        batch,
        destination,
        example.RUN_AT,
    )
    assert rows_read.value == len(example.LINES)
    warnings = " ".join(
        record.message for record in caplog.records if record.levelname == "WARNING"
    )
    assert (
        "'malformed_numbers': 1" in warnings
        and "'no_sku': 1" in warnings
        and "new_customers" not in warnings
    )


def test_ingest_stays_within_spark_job_budget(spark, sample_dir):
    with measured(spark) as metrics:
        ingest_batch(spark, sample_dir)
    assert metrics.jobs < 35
