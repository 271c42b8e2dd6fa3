"""Helpers for writing small test datasets and comparing results."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from packhouse import expected
from packhouse.schemas import TABLE_SCHEMAS

DEFAULT_TIMESTAMP = datetime(2024, 12, 10, 9)

_DEFAULTS = {
    "src_file": "upload.xlsx",
    "uploaded_at": DEFAULT_TIMESTAMP,
    "recorded_at": DEFAULT_TIMESTAMP,
    "ship_date": date(2024, 12, 10),
}


def make_arrow_table(name, rows):
    """Build an Arrow table from partial rows.

    Omitted fields default to sequential row numbers, the values in ``_DEFAULTS``,
    '' for other strings and null for numbers.
    """
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    string_defaults = {field.name: "" for field in schema if field.type == pa.string()}
    filled_rows = [
        {
            **string_defaults,
            **_DEFAULTS,
            "src_row": row_number,
            "sheet_row": row_number,
            **row,
        }
        for row_number, row in enumerate(rows, 2)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual_rows, expected_rows):
    """Assert that the rows match in any order, comparing floats with a small tolerance."""

    def approximate_floats(row):
        return tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-6)
                if isinstance(value, float)
                else value
            )
            for value in row
        )

    assert _sort_rows(actual_rows) == [
        approximate_floats(row) for row in _sort_rows(expected_rows)
    ]


def assert_matches_sql(query_name, data_dir, columns, rows):
    sql_result = connect_duckdb(data_dir).execute(expected.sql(query_name))
    assert columns == [column[0] for column in sql_result.description]
    assert_same_rows(rows, sql_result.fetchall())


def get_physical_plan(df):
    """Return the physical plan as text. After an action on the DataFrame, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def list_data_files(directory):
    return sorted(Path(str(directory).removeprefix("file:")).rglob("part-*"))


@contextmanager
def measured(spark):
    """Collect Spark metrics for a ``with`` block: job count, rows read from and written to files, and rows shuffled."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace(jobs=0, rows_read=0, rows_written=0, rows_shuffled=0)
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    metrics.jobs = len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            attempt = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += attempt.inputRecords()
            metrics.rows_written += attempt.outputRecords()
            metrics.rows_shuffled += attempt.shuffleWriteRecords()
