"""Hash partitioning of documents into shards small enough to fit in a task's memory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 4 << 20

# Per-row overhead added to the text size, so that many empty texts cannot produce an oversized shard.
_ROW_BYTES = 64


def id_and_text() -> tuple[Column, Column]:
    """Return doc_id cast to long, and text with nulls replaced by empty strings."""
    return F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(
        "text", F.lit("")
    ).alias("text")


def row_hash(seed: int = 0) -> Column:
    """Return a per-document hash that is stable across task retries.

    Duplicate texts with different ids get different hashes, as do different texts with the same id or a null id.
    """
    return F.xxhash64(F.lit(seed), *id_and_text())


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


@dataclass(frozen=True)
class Shards:
    """Documents partitioned into ``count`` shards of roughly equal size, regardless of source skew or duplicate texts.

    Functions receive each shard as a table of doc_id, text and row_hash, sorted by doc_id (nulls last) and text. The
    table is the same on every pass, so a position in a shard identifies a row even when ids are null or duplicated.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES, seed: int = 0
    ) -> Shards:
        rows = docs.select(*id_and_text(), row_hash(seed).alias("row_hash"))
        total_bytes = (
            rows.select(
                F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
            ).first()[0]
            or 0
        )
        n_shards = total_bytes // shard_bytes + 1
        return cls(
            rows.withColumn("shard", F.pmod("row_hash", F.lit(n_shards))), n_shards
        )

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(shard, documents)`` for each shard."""

        def process_shard(key, documents):
            return func(key[0].as_py(), _sort_documents(documents))

        return self.rows.groupBy("shard").applyInArrow(process_shard, schema)

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on the shard column and call ``func(shard, documents, other_rows)`` per shard."""

        def process_shard(key, documents, other_rows):
            return func(key[0].as_py(), _sort_documents(documents), other_rows)

        return (
            self.rows.groupBy("shard")
            .cogroup(other_df.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )
