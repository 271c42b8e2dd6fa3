"""Validate exports and quarantine rows that cannot be loaded or shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.marketplaces import Marketplace
from packhouse.operators.cells import clean_cells, parse_numbers
from packhouse.operators.joins import union_all
from packhouse.session import new_scratch_path
from packhouse.sources.tables import Exports, read_exports


def with_validation_errors(export_df: DataFrame, marketplace: Marketplace) -> DataFrame:
    """Add a ``faults`` array to the raw rows, with a (column_name, problem, raw_value) struct per invalid value.

    A row without an order ID is not an order line, so its other columns are not validated.
    """

    def build_error_expr(column: str, error_code: str) -> str:
        return f"struct('{column}' AS column_name, '{error_code}' AS problem, raw.{column} AS raw_value)"

    checks = [
        f"if({name} IS NULL, {build_error_expr(name, 'bad_number')}, NULL)"
        for name in marketplace.numbers
    ]
    checks.append(
        f"if(address = '', {build_error_expr('address', 'no_address')}, NULL)"
    )
    missing_id_errors = f"array({build_error_expr('order_id', 'no_order_id')})"
    column_errors = f"array_compact(array({', '.join(checks)}))"
    cleaned_df = clean_cells(
        export_df.withColumn("raw", F.struct("*")),
        ["order_id", "address", *marketplace.numbers],
    )
    parsed_df = parse_numbers(cleaned_df, marketplace.numbers)
    return parsed_df.selectExpr(
        "raw.*", f"if(order_id = '', {missing_id_errors}, {column_errors}) AS faults"
    )


def validate_exports(exports: Exports, output_dir: str) -> DataFrame:
    """Validate and write all raw export rows to ``output_dir``, and return the quarantined rows with their errors.

    ``verdict=quarantined`` is the quarantine table, and each ``verdict=accepted/export=<name>`` is a table with that
    export's schema. A single partitioned write creates all the tables, so each row is written to exactly one.
    """
    validated_dfs = (
        with_validation_errors(export_df, marketplace).withColumns(
            {"platform": F.lit(marketplace.label), "export": F.lit(marketplace.table)}
        )
        for marketplace, export_df in exports.items()
    )
    status = F.when(F.size("faults") > 0, "quarantined").otherwise("accepted")
    df = union_all(validated_dfs, fill_missing=True).withColumn("verdict", status)
    df.write.partitionBy("verdict", "export").parquet(output_dir)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(output_dir)
        .filter(F.col("verdict") == "quarantined")
    )


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending exports and return one row per error: missing order ID, invalid number or missing address."""
    quarantined_df = validate_exports(
        read_exports(spark, data_dir), new_scratch_path(spark, "screened")
    )
    return quarantined_df.select("platform", "src_file", "src_row", F.inline("faults"))
