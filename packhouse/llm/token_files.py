"""Parquet storage for a tokenized corpus, with selective reads of single documents, token ranges or metadata.

``<path>/tokens`` has one file per shard and one row per document: shard, doc_id, offset (token offset within the
shard), n_tokens and the list column ids. ``<path>/shards`` holds each shard's start offset in the corpus. It is written
last, so its presence marks the corpus as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.llm.arrays import iter_text_slices, to_lists
from packhouse.llm.shards import SHARD_BYTES, id_and_text
from packhouse.llm.staging import frugally
from packhouse.llm.tokenizing import broadcast_encoder
from packhouse.operators.joins import lookup_small

_TOKEN_SCHEMA = "shard int, doc_id long, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long, shard_documents long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files.

    Attributes:
        encoding: 'dictionary' stores each id in as many bits as the row group's vocabulary needs; 'delta' stores
            bit-packed differences, so a page can be read without loading a dictionary first.
        row_group_bytes: Size of a row group, the unit that a task reads and that min/max statistics can skip.
        page_bytes, page_rows: Size limits of a page, the unit that page indexes can skip within a row group.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be 'dictionary' or 'delta', not {self.encoding!r}."
            )

    def options(self) -> dict[str, str | int | bool]:
        # With version 2 pages, integer columns without a dictionary are delta-encoded.
        return {
            "compression": "snappy",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus stored at ``path``, on any file system that Spark supports."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Tokenize each text in full, append ``eos_id``, and write the results in ascending doc_id order.

        Each row is a document, including duplicates. A null or empty text encodes to just ``eos_id``. Null ids sort
        last, and ties are broken by text hash. Empty input produces an empty corpus, and other columns are ignored.
        Each shuffle partition becomes one shard. An existing corpus is never overwritten.
        """
        get_encoder = broadcast_encoder(self.spark, tokenizer_file)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for batch in batches:
                for texts in iter_text_slices(batch["text"], SHARD_BYTES):
                    rows = batch[: len(texts)]
                    batch = batch[len(texts) :]
                    ids, bounds = get_encoder().encode(texts, eos_id)
                    columns = {
                        "offset": offset + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                    }
                    columns["ids"] = to_lists(ids, bounds)
                    yield pa.record_batch(
                        {"shard": rows["shard"], "doc_id": rows["doc_id"], **columns}
                    )
                    offset += len(ids)

        # Texts are smaller than their token ids, so sort first and tokenize while writing.
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        sorted_df = (
            docs.select(*id_and_text())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokens_df = sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
            encode_partition, _TOKEN_SCHEMA
        )
        with frugally(self.spark):
            tokens_df.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        size_aggs = F.sum("n_tokens").alias("shard_tokens"), F.count("*").alias(
            "shard_documents"
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shards_df = (
            self._tokens()
            .groupBy("shard")
            .agg(*size_aggs)
            .withColumn("shard_start", shard_start)
        )
        shards_df.write.parquet(f"{self.path}/shards")

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return doc_id, start (the document's token offset in the corpus), n_tokens and ids.

        Filtering on doc_id prunes files, row groups and pages. No token data is read unless ids is selected.
        """
        joined_df = lookup_small(self._tokens(), self.shards(), "shard", how="inner")
        return joined_df.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
        )

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens in the corpus range ``[start, end)`` as doc_id, start and ids per overlapping document."""
        shards_df = self.shards().filter(
            f"shard_start < {end} AND shard_start + shard_tokens > {start}"
        )
        shard_position = F.struct("shard", "shard_start")
        first, last = shards_df.select(
            F.min(shard_position), F.max(shard_position)
        ).first()
        if first is None or start >= end:
            return self.documents().drop("n_tokens").limit(0)

        # Only column-to-literal comparisons are pushed down to the page indexes, so look up the first offset.
        preceding_df = self._tokens().filter(
            f"shard = {first.shard} AND offset <= {start - first.shard_start}"
        )
        first_offset = preceding_df.select(F.max("offset")).first()[0] or 0
        tokens_df = self._tokens().filter(
            f"(shard > {first.shard} OR shard = {first.shard} AND offset >= {first_offset})"
            f" AND (shard < {last.shard} OR shard = {last.shard} AND offset < {end - last.shard_start})"
        )
        doc_start = F.col("shard_start") + F.col("offset")
        slice_start = F.greatest(doc_start, F.lit(start))
        slice_end = F.least(doc_start + F.col("n_tokens"), F.lit(end))
        ids = F.slice(
            "ids",
            (slice_start - doc_start + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        return lookup_small(tokens_df, shards_df, "shard", how="inner").select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.path}/tokens")
