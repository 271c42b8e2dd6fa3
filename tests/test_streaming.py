"""Test that final streaming results match the batch query regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
import random
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from packhouse.marketplaces import COUPANG
from packhouse.sources.files import children
from packhouse.streaming import job as streaming_job
from packhouse.streaming.alerts import BuyerSessions, UnpairedLines
from packhouse.streaming.running import HourlySales, OrderStatus, SkuDemand
from tests.support import example
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_arrow_table,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.workbooks import drop

ORDER_INDEPENDENT_JOBS = {
    "stream_order_status": OrderStatus,
    "stream_hourly_sales": HourlySales,
    "stream_sku_demand": SkuDemand,
    "stream_buyer_sessions": BuyerSessions,
}


def write_feed_file(tmp_path, table_name, arrow_table, days_old=0):
    table_dir = tmp_path / "feeds" / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, path := table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    os.utime(path, (0, time.time() - days_old * 86_400))


def make_job(job_cls, spark, tmp_path, data_dir):
    return job_cls(spark, f"{tmp_path}/feeds", f"{tmp_path}/work", data_dir)


def crash_before_commit(job, monkeypatch):
    """Fail a micro-batch after it writes its output but before it commits to the checkpoint."""
    original_write = type(job).write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(type(job), "write", write_and_fail)
        job.catch_up()


@pytest.mark.parametrize("column", ["quantity", "message", "src_row"])
def test_missing_column_fails_stream_until_file_is_fixed(spark, tmp_path, column):
    job = make_job(
        SkuDemand, spark, tmp_path, write_tables(tmp_path / "data", **example.TABLES)
    )
    export = make_arrow_table(COUPANG.table, example.LINES)
    write_feed_file(tmp_path, COUPANG.table, export.drop_columns(column))
    with pytest.raises(StreamingQueryException, match=f"lacks the column {column}"):
        job.catch_up()
    assert job.result().isEmpty()

    pq.write_table(export, f"{job.feed_dir}/{COUPANG.table}.parquet/0.parquet")
    job.catch_up()
    assert collect_sorted_tuples(job.result(), "sku_key", "units") == [
        ("S1", 6),
        ("S2", 3),
    ]


def test_unpaired_alert_is_emitted_only_after_watermark_passes(
    spark, tmp_path, empty_dir
):
    job = make_job(UnpairedLines, spark, tmp_path, empty_dir)
    write_feed_file(
        tmp_path,
        "store_orders",
        make_arrow_table(
            "store_orders", [{"order_key": "paired"}, {"order_key": "alone"}]
        ),
    )
    job.send_heartbeat(DEFAULT_TIMESTAMP + timedelta(minutes=10))
    job.catch_up()
    assert job.result().isEmpty()

    on_time_delivery = {
        "order_key": "paired",
        "recorded_at": DEFAULT_TIMESTAMP + timedelta(minutes=10),
    }
    write_feed_file(
        tmp_path,
        "store_deliveries",
        make_arrow_table("store_deliveries", [on_time_delivery]),
    )
    job.send_heartbeat(DEFAULT_TIMESTAMP + timedelta(hours=1))
    job.catch_up()
    assert collect_sorted_tuples(job.result(), "missing", "order_key") == [
        ("delivery", "alone")
    ]


def test_compaction_bounds_result_table_size(spark, tmp_path, empty_dir, monkeypatch):
    monkeypatch.setattr(streaming_job, "FOLD_FROM_BATCHES", 2)
    job = make_job(OrderStatus, spark, tmp_path, empty_dir)
    for i in range(4):
        status_update = {"order_id": "1", "order_status": str(i), "src_row": i}
        write_feed_file(
            tmp_path, "naver_export", make_arrow_table("naver_export", [status_update])
        )
        if i == 2:
            crash_before_commit(job, monkeypatch)
        job.catch_up()
    assert collect_sorted_tuples(
        job.result(), "first_status", "current_status", "line_count"
    ) == [("0", "3", 4)]
    assert job.table("result", job.columns).read().count() <= 2


def test_late_row_logs_warning(spark, tmp_path, empty_dir, caplog):
    job = make_job(UnpairedLines, spark, tmp_path, empty_dir)
    job.send_heartbeat(DEFAULT_TIMESTAMP + timedelta(hours=1))
    job.catch_up()
    write_feed_file(
        tmp_path,
        "store_orders",
        make_arrow_table("store_orders", [{"order_key": "late"}]),
    )
    job.catch_up()
    assert "1 rows came after their time had passed" in caplog.text
