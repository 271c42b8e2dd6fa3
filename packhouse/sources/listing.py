"""Distributed file listing and reading, for metadata Spark's readers do not expose. Listings are never collected.

Tasks access the files through PyArrow, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from packhouse.functions.numbers import total
from packhouse.operators.tally import MetricsCollector
from packhouse.session import checkpoint, compute_task_count
from packhouse.sources.files import input_files, qualify_path

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)

# Directories down to this depth are repartitioned across the cluster. Each deeper subtree is listed by one task.
_REPARTITIONED_LEVELS = 2
_CONTENT_BYTES_PER_BATCH = 256 << 10

# Spark sends rows to Python in batches of thousands, so only the task size bounds how many files are in memory at once.
CONTENT_BYTES_PER_TASK = 2 << 20


def _get_file_system(spark: SparkSession, directory: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(qualify_path(spark, directory), safe="/:@").replace("s3a://", "s3://", 1)
    )


def _repartition_by_path(entries_df: DataFrame) -> DataFrame:
    return entries_df.repartition(
        entries_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively, returning path (relative, with a leading slash), modificationTime and length."""
    fs, root = _get_file_system(spark, directory)

    def expand_directories(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["length"].is_valid()).cast(_LISTING_SCHEMA)
            for path in batch.filter(batch["length"].is_null())["path"].to_pylist():
                file_infos = fs.get_file_info(
                    FileSelector(root + path, recursive=recursive)
                )
                entries = [
                    (info.path.removeprefix(root), info.mtime, info.size)
                    for info in file_infos
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(_LISTING_SCHEMA))
                )

    # A null length marks a directory.
    entries_df = spark.sql(
        "SELECT '' AS path, timestamp(NULL) AS modificationTime, bigint(NULL) AS length"
    )
    for level in range(_REPARTITIONED_LEVELS + 1):
        expand = partial(expand_directories, recursive=level == _REPARTITIONED_LEVELS)
        entries_df = (
            _repartition_by_path(entries_df) if level else entries_df
        ).mapInArrow(expand, from_arrow_schema(_LISTING_SCHEMA))
    return entries_df.where("length IS NOT NULL")


def with_content(files_df: DataFrame, directory: str) -> DataFrame:
    """Add a binary ``content`` column to the output of ``list_files``. The task count scales with total file size."""
    fs, root = _get_file_system(files_df.sparkSession, directory)
    metrics = MetricsCollector()
    files_df = checkpoint(metrics.watch(files_df, size=total("length")))
    num_tasks = compute_task_count(
        files_df.sparkSession, metrics.read()["size"], CONTENT_BYTES_PER_TASK
    )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_stream(root + path, compression=None) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files_df.repartition(num_tasks, "path").mapInArrow(
        read_contents, f"{files_df.schema.toDDL()}, content BINARY"
    )


def find_latest_files(df: DataFrame, column: str) -> tuple[datetime | None, Column]:
    """Return a timestamp column's maximum and a predicate selecting the Parquet files of ``df`` that contain it.

    Only footers are read. Files without statistics also match the predicate, as they may contain a later value.
    """

    def append_max_timestamps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def read_footer_max(uri: str) -> datetime | None:
            fs, path = FileSystem.from_uri(
                quote(unquote(uri), safe="/:@").replace("s3a://", "s3://", 1)
            )
            footer = pq.read_metadata(path, filesystem=fs)
            file_max = datetime.min
            for group_index in range(
                footer.num_row_groups if column in footer.schema.names else 0
            ):
                statistics = (
                    footer.row_group(group_index)
                    .column(footer.schema.names.index(column))
                    .statistics
                )
                if (
                    statistics is None
                    or statistics.num_values
                    and not statistics.has_min_max
                ):
                    return None
                if statistics.has_min_max:
                    file_max = max(file_max, statistics.max.replace(tzinfo=None))
            return file_max

        for batch in batches:
            yield batch.append_column(
                "latest",
                pa.array(
                    map(read_footer_max, batch["uri"].to_pylist()), pa.timestamp("us")
                ),
            )

    file_stats_df = checkpoint(
        input_files(df).mapInArrow(
            append_max_timestamps, "uri STRING, latest TIMESTAMP_NTZ"
        )
    )
    global_max = file_stats_df.select(F.max("latest")).scalar()
    candidates_df = file_stats_df.where(
        F.col("latest").isNull() | (F.col("latest") == global_max)
    )
    max_timestamp, file_names = candidates_df.select(
        F.max("latest"), F.collect_set(F.substring_index("uri", "/", -1))
    ).first()
    return max_timestamp, F.col("_metadata.file_name").isin(
        [*file_names, *map(unquote, file_names)]
    )
