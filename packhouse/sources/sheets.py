"""Spreadsheet-compatible CSV reading and writing that round-trips every cell unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from packhouse.sources.store import Table

# RFC 4180 quoting. Spark's defaults would escape with a backslash and trim cells.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, output_dir: str, codec: str | None = None) -> None:
    """Write one CSV file per partition, each with a header, to a new directory. File names sort in row order.

    A ``codec`` such as 'gzip' compresses the files. ``read_csv`` infers the codec from the file extension.
    """
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(output_dir, compression=codec)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. With auto-detection, Spark's CSV reader rewrites carriage returns in cells."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files. A header that differs from ``schema``, or a cell of the wrong type, fails the job.

    Without a schema, column names come from the header and all columns are strings.
    """
    strict_options = {"enforceSchema": "false", "mode": "FAILFAST"}
    reader = spark.read.options(
        **_CSV_OPTIONS,
        **strict_options,
        lineSep=_detect_line_separator(spark, path),
        multiLine="true",
    )
    return reader.csv(path, schema).fillna("")


def load_dumps(path: str, table: Table, batch_id: str) -> None:
    """Read CSV dumps that match the table's schema and append them as one batch."""
    table.append(read_csv(table.spark, path, table.schema), batch_id)
