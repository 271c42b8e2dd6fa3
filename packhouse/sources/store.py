"""Output tables for jobs, stored as plain Parquet directories partitioned by batch."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from packhouse.operators.joins import lookup_measured, lookup_small, prefilter_by_keys
from packhouse.schemas import TABLE_SCHEMAS, enforce_schema
from packhouse.session import LINE_CODEC, new_scratch_path, spool
from packhouse.sources.files import children, exists, get_dir_size_bytes, table_path

STORE_TABLES = ("store_customers", "store_orders", "store_deliveries")

# The batch id that a rewrite assigns to rows that predate the first batch.
HISTORY_BATCH = "history"

# The characters that Spark percent-encodes in partition directory names.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# The key of a merge tombstone. It identifies the rows of one order written by one batch or merge.
_ROW_LOCATION_COLUMNS = ("order_key", "batch_id", "merge")

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _batch_partition_path(version_dir: str, batch_id: str) -> str:
    escaped = _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", batch_id)
    return f"{version_dir}/batch_id={escaped}"


@dataclass(frozen=True)
class Table:
    """A versioned, single-writer table stored at ``path/v<version>/batch_id=<id>/``.

    Writing an existing batch id overwrites that batch, which makes every job idempotent. Merges are stored as deltas
    in ``path/v<version>-merges/<number>/`` until the next rewrite compacts them.

    Attributes:
        history: Another table, or a path to plain Parquet data, with the rows that predate the first batch. It is
            read in place and never modified, so a table can start as a zero-copy clone of a dataset of any size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    history: Table | str | None = None

    def read(self, file_filter: Column | None = None) -> DataFrame:
        """Return all rows, or those in files matching ``file_filter``, with their batch_id (null for history rows)."""
        return self._read_with_merge(file_filter).drop("merge")

    def batch_ids(self) -> list[str]:
        """Return the sorted ids of the batches that have a partition directory."""
        names = children(self.spark, self._folder(self._version()))
        return sorted(
            unquote(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )

    def stored_bytes(self, batch_id: str | None = None) -> int:
        """Return the total file size of one batch, or of all batches."""
        version_dir = self._folder(self._version())
        return get_dir_size_bytes(
            self.spark,
            _batch_partition_path(version_dir, batch_id) if batch_id else version_dir,
        )

    def batch(self, batch_id: str) -> DataFrame:
        """Return the rows of one batch."""
        return (
            replace(self, history=None)
            .read()
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def without(self, batch_id: str) -> DataFrame:
        """Return the table excluding one batch, so a retry does not see the output of its previous attempt."""
        return (
            self.read().filter(~F.col("batch_id").eqNullSafe(batch_id)).drop("batch_id")
        )

    def append(self, df: DataFrame, batch_id: str | Column) -> None:
        """Write ``df`` as one batch, or as several if ``batch_id`` is a column. An empty batch writes no files.

        Dynamic partition overwrite only replaces partitions that receive rows. In the rare case that a named batch
        is rerun and is now empty, its partition is explicitly overwritten with an empty one.
        """
        if isinstance(batch_id, str) and batch_id in ("", HISTORY_BATCH):
            raise ValueError(
                f"A batch cannot have the id {batch_id!r}; its rows would pass for history."
            )
        batch_df = enforce_schema(df, self.schema).withColumn(
            "batch_id", F.lit(batch_id)
        )
        writer = (
            batch_df.write.partitionBy("batch_id")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        version_dir = self._folder(self._version())
        previous_files = (
            set(children(self.spark, _batch_partition_path(version_dir, batch_id)))
            if isinstance(batch_id, str)
            else None
        )
        writer.parquet(version_dir, compression=LINE_CODEC)
        if previous_files and previous_files == set(
            children(self.spark, _batch_partition_path(version_dir, batch_id))
        ):
            self._no_rows().drop("batch_id").write.mode("overwrite").parquet(
                _batch_partition_path(version_dir, batch_id)
            )

    def replace_orders(
        self, source_df: DataFrame, update_batch_id: str, insert_batch_id: str
    ) -> None:
        """Upsert whole orders, writing existing ones under ``update_batch_id`` and new ones under ``insert_batch_id``.

        Only the source rows are written, plus a tombstone for each order and batch they replace. Both become visible
        atomically when the write commits, so an interrupted merge has no effect.
        """
        source_df = spool(enforce_schema(source_df, self.schema))
        existing_df = (
            prefilter_by_keys(self._read_with_merge(), source_df, "order_key")
            .select(*_ROW_LOCATION_COLUMNS)
            .distinct()
        )
        matched_df = spool(
            existing_df.join(
                source_df.select("order_key").distinct(), "order_key", "left_semi"
            )
        )
        updated_keys_df = matched_df.select(
            "order_key", F.lit(update_batch_id).alias("batch_id")
        ).distinct()
        upserts_df = lookup_measured(source_df, updated_keys_df, "order_key").fillna(
            insert_batch_id, ["batch_id"]
        )

        merges_dir = self._merge_folder(self._version())
        merge_id = max(map(int, children(self.spark, merges_dir)), default=0) + 1
        changes_df = upserts_df.withColumns(
            {"merge": F.lit(merge_id), "is_mark": F.lit(False)}
        )
        changes_df = changes_df.unionByName(
            matched_df.withColumn("is_mark", F.lit(True)), allowMissingColumns=True
        )
        changes_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{merges_dir}/{merge_id}"
        )

    def rewrite(self, df: DataFrame) -> None:
        """Write ``df``, which must include batch_id, as the table's next version.

        Readers see the old version until the new one commits, so an interrupted rewrite has no effect. Each
        batch is rebalanced into evenly sized files, regardless of its size or input partitioning.
        """
        output_df = enforce_schema(df, self._stored_schema).fillna(
            HISTORY_BATCH, ["batch_id"]
        )
        writer = (
            output_df.hint("rebalance", "batch_id")
            .write.partitionBy("batch_id")
            .option("compression", LINE_CODEC)
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(max(self._begun_versions(), default=0) + 1)
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField("batch_id", StringType())])

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from plans, unlike an empty createDataFrame()."""
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._stored_schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _scan(
        self, schema: StructType, file_filter: Column | None, *paths: str
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if file_filter is None else df.filter(file_filter)

    def _read_with_merge(self, file_filter: Column | None = None) -> DataFrame:
        """Return rows with committed merges applied. ``merge`` is the id of the merge that wrote the row, or 0."""
        version = self._version()
        version_dir = self._folder(version)
        merges_dir = self._merge_folder(version)
        df = (
            self._scan(self._stored_schema, file_filter, version_dir)
            if exists(self.spark, version_dir)
            else self._no_rows()
        )
        if version == 0 and (history_df := self._read_history(file_filter)) is not None:
            df = history_df.unionByName(df, allowMissingColumns=True)
        df = df.withColumn("merge", F.lit(0))

        merge_paths = (
            f"{merges_dir}/{merge_id}" for merge_id in children(self.spark, merges_dir)
        )
        if not (
            committed_paths := [
                path for path in merge_paths if exists(self.spark, f"{path}/_SUCCESS")
            ]
        ):
            return df
        schema = self._stored_schema.add("merge", "integer").add("is_mark", "boolean")
        row_location = F.struct(*_ROW_LOCATION_COLUMNS)
        df = df.unionByName(
            self._scan(schema, file_filter, *committed_paths)
            .filter("NOT is_mark")
            .drop("is_mark")
        )
        tombstones_df = (
            self._scan(schema, None, *committed_paths)
            .filter("is_mark")
            .select(row_location.alias("place"))
        )
        return lookup_small(
            df.withColumn("place", row_location),
            tombstones_df,
            "place",
            how="left_anti",
        ).drop("place")

    def _read_history(self, file_filter: Column | None) -> DataFrame | None:
        if isinstance(self.history, Table):
            return self.history.read(file_filter).drop("batch_id")
        if self.history and exists(self.spark, self.history):
            return self._scan(self.schema, file_filter, self.history)
        return None

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version}"

    def _merge_folder(self, version: int) -> str:
        return f"{self._folder(version)}-merges"

    def _begun_versions(self) -> list[int]:
        return [
            int(name[1:])
            for name in children(self.spark, self.path)
            if re.fullmatch(r"v\d+", name)
        ]

    def _version(self) -> int:
        versions_desc = sorted(self._begun_versions(), reverse=True)
        return next(
            (
                version
                for version in versions_desc
                if exists(self.spark, f"{self._folder(version)}/_SUCCESS")
            ),
            0,
        )


def open_store_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open a store table in ``data_dir``, with ``<name>.parquet`` as history and its batches under ``<name>/``."""
    return Table(
        spark, f"{data_dir}/{name}", TABLE_SCHEMAS[name], table_path(data_dir, name)
    )


@dataclass(frozen=True)
class Store:
    """The customer, order and delivery tables shared by all marketplaces."""

    customers: Table
    orders: Table
    deliveries: Table

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Store:
        """Open the store in ``data_dir``. Writes are visible to all reports that read that directory."""
        return cls(*(open_store_table(spark, data_dir, name) for name in STORE_TABLES))

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> Store:
        """Open a writable shallow clone of the store in ``data_dir`` under ``root``, by default a scratch path."""
        root = root or new_scratch_path(spark, "store")
        source_tables = {
            name: open_store_table(spark, data_dir, name) for name in STORE_TABLES
        }
        return cls(
            *(
                Table(spark, f"{root}/{name}", table.schema, table)
                for name, table in source_tables.items()
            )
        )
