"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# By default, a stream ignores files modified over a week before the newest one, which would skip restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def _get_fs_and_path(
    spark: SparkSession, location: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def ensure_dir(spark: SparkSession, directory: str) -> str:
    """Create a directory if it does not exist, and return its path."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        fs.mkdirs(path)
    return directory


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_dir_size_bytes(spark: SparkSession, directory: str) -> int:
    fs, path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame with a ``uri`` column, without fetching the list from the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def is_input_size_within(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` is backed by files whose total size is at most ``max_bytes``."""
    spark, total_bytes = df.sparkSession, 0
    for uri in df.inputFiles():
        fs, path = _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
        total_bytes += fs.getFileStatus(path).getLen()
        if total_bytes > max_bytes:
            return False
    return total_bytes > 0
