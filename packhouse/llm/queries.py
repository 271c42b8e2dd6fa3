"""Report queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from packhouse.llm.chat import (
    PAGE_ORDER,
    format_chats,
    extract_trained_text,
    parse_turns,
    with_text_parts,
)
from packhouse.llm.jaccard import JaccardJoin
from packhouse.llm.mixing import Mixer
from packhouse.llm.neighbours import nearest_neighbours
from packhouse.llm.packing import pack_sequences
from packhouse.llm.quality import QualityRules
from packhouse.llm.secrets import BASE_RULES, find_secrets
from packhouse.llm.staging import materialize
from packhouse.llm.suffixes import remove_repeats
from packhouse.llm.token_files import TokenFiles
from packhouse.llm.toxicity import classify_toxicity
from packhouse.session import new_scratch_path
from packhouse.sources.files import table_path

VOCABULARY = "word_bpe_49k.json"

# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 1
SEQUENCE_END_ID = 2

_CHAT_DIGEST_SCHEMA = pa.schema(
    (name, pa.string() if name.endswith("sha256") else pa.int64())
    for name in (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_tokens",
    )
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where("vec_id % 50 = 0")
    ).sortWithinPartitions("query_id", "rank")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.75)."""
    return JaccardJoin.of(read_corpus_table(spark, data_dir)).components()


def _checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files and read back each document's offset, length and checksum."""
    files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    files.write(read_corpus_table(spark, data_dir), vocabulary_file(), FILE_END_ID)
    checksum = F.arrow_udf(_checksums, "long")
    return materialize(
        files.documents().select(
            "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte passages seen in an earlier document, and hash the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output to one row per piece, with a checksum of the piece's packed token ids."""
    checksum = "crc32(substring(ids, CAST(4 * offset + 1 AS int), CAST(4 * length AS int))) AS ids_crc32"
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4096-token training sequences."""
    return list_pieces(
        pack_sequences(
            read_corpus_table(spark, data_dir), vocabulary_file(), SEQUENCE_END_ID
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the outlier filter for its language and source."""
    return QualityRules().judge(read_corpus_table(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _digest_conversation(conv_id: int | None, pages: Iterable[dict]) -> tuple:
    turns_sha = hashlib.sha256()
    loss_sha = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    n_tokens = 0
    for page in pages:
        for role, content in parse_turns(page["text"]):
            turns_sha.update(f"{role}\n{''.join(content[::2])}\n".encode())
            n_turns += 1
        loss_sha.update(
            (
                trained_text := extract_trained_text(page["text"], page["loss_spans"])
            ).encode()
        )
        loss_chars += len(trained_text)
        formatted_chars += len(page["text"])
        n_tokens += page["n_tokens"]
    return (
        conv_id,
        n_turns,
        turns_sha.hexdigest(),
        loss_chars,
        loss_sha.hexdigest(),
        formatted_chars,
        n_tokens,
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    digests = (
        _digest_conversation(*group)
        for group in groupby(pages, key=lambda page: page["conv_id"])
    )
    while chunk := list(islice(digests, 1000)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_CHAT_DIGEST_SCHEMA))
        )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, parse the output back, and hash each conversation's turns and trained text."""
    pages = format_chats(with_text_parts(turns), vocabulary_file()).drop("attachments")
    sorted_pages = pages.repartition("conv_id").sortWithinPartitions(
        *map(F.asc_nulls_last, PAGE_ORDER)
    )
    return sorted_pages.mapInArrow(
        _digest_conversations, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply its language's threshold, holding out 20% of labels from training."""
    is_held_out = F.expr("coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    predicted = (F.col("score") >= 0.5).cast("int")
    return classify_toxicity(read_corpus_table(spark, data_dir), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block and position in a data mixture that downweights large sources."""
    return (
        Mixer()
        .schedule(read_corpus_table(spark, data_dir).select("doc_id", "source", "text"))
        .drop("text")
    )
