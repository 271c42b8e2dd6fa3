"""Pack documents into training sequences with first-fit decreasing bin packing, applied per random shard."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from packhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
    combine_chunks,
)
from packhouse.llm.shards import SHARD_BYTES, Shards
from packhouse.llm.tokenizing import broadcast_encoder

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, n_padding long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the first bin it fits in, and return the bin indices and offsets within bins.

    Bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree, so
    finding the first fit and updating the tree both take logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while (
            node > 1
            and (max_free := max(free_space[node], free_space[node ^ 1]))
            != free_space[node // 2]
        ):
            node //= 2
            free_space[node] = max_free
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _place_pieces(doc_tokens: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Split documents every ``capacity`` tokens, bin-pack the pieces, and return them sorted by bin and offset."""
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = parent_indices(lengths_to_offsets(piece_counts))
    starts = capacity * concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    by_length_desc = np.argsort(-lengths, kind="stable")
    bins, offsets = first_fit(lengths[by_length_desc].tolist(), capacity)
    by_bin = np.argsort(bins, kind="stable")
    order = by_length_desc[by_bin]
    return {
        "bin": bins[by_bin],
        "document": doc_indices[order],
        "start": starts[order],
        "length": lengths[order],
        "doc_tokens": doc_tokens[doc_indices[order]],
        "offset": offsets[by_bin],
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    group_bytes: int = SHARD_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and pack the results into sequences of ``capacity`` tokens.

    Documents are partitioned by a seeded hash into shards of about ``group_bytes`` of text, and each shard is packed
    independently. Only documents longer than a sequence are split. A sequence is padded to ``capacity`` unless its
    length is a power of two. The result does not depend on the input partitioning or the cluster.

    Every row counts as a document, including duplicates and rows with a null id. A null or empty text encodes to just
    ``eos_id``. Equal-length pieces are placed in doc_id order. Empty input gives no sequences; other columns are ignored.

    Returns:
        One row per sequence: sequence_id (unique, with gaps between shards), n_tokens, n_padding, ids (little-endian
        unsigned 32-bit integers, padding included), and pieces, each with doc_id, start (in the document), length,
        doc_tokens and offset (in the sequence).
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_shard(shard_id: int, documents: pa.Table) -> pa.Table:
        token_ids, doc_offsets = get_encoder().encode(documents["text"], eos_id)
        pieces = _place_pieces(np.diff(doc_offsets), capacity)
        bins = pieces.pop("bin")
        doc_indices = pieces.pop("document")
        piece_offsets = run_offsets(bins)
        token_counts = np.add.reduceat(pieces["length"], piece_offsets[:-1])
        padded_lengths = np.where(
            token_counts & (token_counts - 1), capacity, token_counts
        )

        sequence_offsets = lengths_to_offsets(padded_lengths)
        packed_ids = np.full(sequence_offsets[-1], pad_id, "<u4")
        copy_ranges = (
            doc_offsets[doc_indices] + pieces["start"],
            sequence_offsets[bins] + pieces["offset"],
            pieces["length"],
        )
        for source, target, length in np.column_stack(copy_ranges).tolist():
            packed_ids[target : target + length] = token_ids[source : source + length]

        piece_metadata = pa.record_batch(
            {"doc_id": combine_chunks(documents["doc_id"]).take(doc_indices), **pieces}
        )
        return pa.table(
            {
                "sequence_id": (shard_id << 32) + np.arange(len(token_counts)),
                "n_tokens": token_counts,
                "n_padding": padded_lengths - token_counts,
                "ids": to_binary(packed_ids, sequence_offsets),
                "pieces": to_lists(piece_metadata.to_struct_array(), piece_offsets),
            }
        )

    return Shards.of(docs, group_bytes, seed).apply(pack_shard, _SEQUENCE_SCHEMA)
