"""Readers for the named Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from packhouse.functions.times import timestamp_ntz_literal
from packhouse.marketplaces import MARKETPLACES, Marketplace
from packhouse.operators.joins import union_all
from packhouse.operators.picks import latest_batch
from packhouse.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS, SchemaError, build_schema
from packhouse.sources.files import exists, is_input_size_within, table_path
from packhouse.sources.listing import find_latest_files
from packhouse.sources.store import STORE_TABLES, open_store_table

Exports = dict[Marketplace, DataFrame]

EXPORT_TABLES = tuple(market.table for market in MARKETPLACES)

# The default value for a column missing from a file. It sorts after all text, so min/max statistics prune the files
# that have the column. XML forbids U+FFFF, so it cannot collide with a workbook value.
_MISSING_COLUMN_SENTINEL = "'\U0010ffff\uffffabsent'"

# Up to this size, scanning a table's timestamp column is faster than launching tasks to read its footers.
SCANNED_WHOLE_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A store table includes the batches that jobs have appended to it."""
    if name in STORE_TABLES and exists(
        spark, (table := open_store_table(spark, data_dir, name)).path
    ):
        return table.read().drop("batch_id")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_latest_batch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a store table's rows with the latest recorded_at.

    Spark does not skip files on TIMESTAMP_NTZ predicates, so footer statistics are used to find that batch's files.
    The other files are read only if a merge has since replaced the entire batch.
    """
    df = read_table(spark, data_dir, name)
    if not is_input_size_within(df, SCANNED_WHOLE_BYTES):
        max_recorded_at, file_filter = find_latest_files(df, "recorded_at")
        pruned_df = (
            open_store_table(spark, data_dir, name).read(file_filter).drop("batch_id")
        )
        if (
            max_recorded_at
            and not pruned_df.filter(
                F.col("recorded_at") >= timestamp_ntz_literal(max_recorded_at)
            ).isEmpty()
        ):
            df = pruned_df
    return latest_batch(df)


def _read_with_missing_sentinel(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    """Read missing columns as a sentinel. A plain schema would read them as null and record their amounts as 0."""
    default_metadata = {
        "CURRENT_DEFAULT": _MISSING_COLUMN_SENTINEL,
        "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL,
    }
    data_columns = (
        column for column in TABLE_SCHEMAS[name].names if column not in SOURCE_COLUMNS
    )
    fields = (
        StructField(column, StringType(), metadata=default_metadata)
        for column in data_columns
    )
    return reader.schema(StructType([*build_schema(*SOURCE_COLUMNS), *fields])).parquet(
        path
    )


def _is_missing_expr(column: str) -> str:
    return (
        f"{column} IS NULL"
        if column in SOURCE_COLUMNS
        else f"{column} = {_MISSING_COLUMN_SENTINEL}"
    )


def _missing_column_message_expr(column: str) -> str:
    return f"concat(_metadata.file_path, ' lacks the column {column}.')"


def read_export_stream(reader: DataStreamReader, path: str, name: str) -> DataFrame:
    """Read an export as a stream that fails if any file is missing a column."""
    when_clauses = " ".join(
        f"WHEN {_is_missing_expr(column)} THEN {_missing_column_message_expr(column)}"
        for column in TABLE_SCHEMAS[name].names
    )
    checked_df = _read_with_missing_sentinel(reader, path, name).selectExpr(
        "*", f"CASE {when_clauses} END AS fault"
    )
    return checked_df.filter("if(fault IS NULL, true, raise_error(fault))").drop(
        "fault"
    )


def _require_all_columns(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Raise SchemaError if any export file is missing a column. For valid files, only the source columns are read."""

    def build_checks(name: str) -> Iterator[DataFrame]:
        df = _read_with_missing_sentinel(spark.read, table_path(data_dir, name), name)
        for columns in (
            SOURCE_COLUMNS,
            [column for column in df.columns if column not in SOURCE_COLUMNS],
        ):
            when_clauses = " ".join(
                f"WHEN {_is_missing_expr(column)} THEN {_missing_column_message_expr(column)}"
                for column in columns
            )
            yield df.filter(" OR ".join(map(_is_missing_expr, columns))).selectExpr(
                f"CASE {when_clauses} END AS fault"
            )

    checks = [check for name in names for check in build_checks(name)]
    if checks and (first_error := union_all(checks).orderBy("fault").first()):
        raise SchemaError(first_error.fault)


def read_validated_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables by name, failing if any file of an export table is missing a column."""
    _require_all_columns(
        spark, data_dir, (name for name in names if name in EXPORT_TABLES)
    )
    return {name: read_table(spark, data_dir, name) for name in names}


def read_exports(
    spark: SparkSession, data_dir: str, markets: Iterable[Marketplace] = MARKETPLACES
) -> Exports:
    """Read marketplace exports with their all-string schemas. A missing column is an error."""
    markets = list(markets)
    return dict(
        zip(
            markets,
            read_validated_tables(
                spark, data_dir, [market.table for market in markets]
            ).values(),
        )
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir`` as a Spark SQL temporary view of the same name."""
    for name in TABLE_SCHEMAS:
        if name in STORE_TABLES:
            open_store_table(spark, data_dir, name).read().drop(
                "batch_id"
            ).createOrReplaceTempView(name)
        elif exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
