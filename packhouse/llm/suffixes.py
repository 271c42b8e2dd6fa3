"""Exact substring deduplication across documents, using a distributed sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the position in it whose following
bytes have the lowest hash, so equal windows have their anchors at equal offsets, and about 14 adjacent windows share
one. Only suffixes that start at an anchor are sorted, each with the few preceding bytes that its windows cover.

1. A counting pass finds the anchors whose bytes occur only once. Their windows cannot be duplicates and are skipped.
2. Each shard sorts its remaining suffixes and shuffles them to their buckets as front-coded runs.
3. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP) of adjacent
   suffixes. The LCPs and the preceding bytes identify the windows that occur in an earlier document.
4. Each shard removes those windows.

A substring present in every shard would skew one bucket with a run from each. Such *hot* windows get the odd buckets to
themselves, and these are merged hierarchically: a task takes the runs of a few senders and forwards only the earliest
occurrence of each window, as a single run.

Hashes are only used to select and partition suffixes. Matches are decided by comparing bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from packhouse.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from packhouse.llm.census import Census
from packhouse.llm.shards import SHARD_BYTES, Shards
from packhouse.llm.sorted_runs import (
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
    sort_order,
)
from packhouse.llm.staging import materialize
from packhouse.llm.words import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    find_spans,
    hash_spans,
    mix64,
)
from packhouse.operators.joins import union_all

BUCKET_SUFFIXES = 80_000

# Maximum number of senders whose hot windows are merged by one task.
FAN_IN = 1024

# Maximum number of possible anchor offsets in a window. Each takes one bit of a 32-bit mask.
_MAX_OFFSETS = 27

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = 16
_SUFFIXES_PER_BATCH = 150_000

# "shards" is only set on runs forwarded by a merge. In any other run, every suffix's shard is the sender.
_RUN_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("sender", pa.int64())]
    + [
        (name, pa.binary())
        for name in (
            "shared",
            "tails",
            "before",
            "owned",
            "doc_ids",
            "numbers",
            "shards",
        )
    ]
)
_REPEAT_FLAGS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "numbers": pa.binary(), "repeated": pa.binary()}
)
_MERGED_SCHEMA = pa.unify_schemas([_RUN_SCHEMA, _REPEAT_FLAGS_SCHEMA])
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Anchors(NamedTuple):
    """Byte positions in a shard. Each is the anchor of the windows starting from ``first`` to ``last`` inclusive."""

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    fingerprint: np.ndarray

    def take(self, selection: np.ndarray) -> _Anchors:
        return _Anchors(*(column[selection] for column in self))

    def owned(self) -> np.ndarray:
        """Return a bitmask per anchor, with bit j set if it anchors the window starting j bytes before it."""
        return ((2 << self.place - self.first) - (1 << self.place - self.last)).astype(
            np.uint32
        )


class _SortedSuffixes(NamedTuple):
    """A batch of a shard's anchor indices, sorted by bucket and bytes. ``leads`` marks the first of each equal group."""

    number: np.ndarray
    bucket: np.ndarray
    doc_id: np.ndarray
    suffix: np.ndarray
    before: np.ndarray
    leads: np.ndarray


def _concat_anchors(batches: list[_Anchors]) -> _Anchors:
    empty = _Anchors(*[np.zeros(0, np.int32)] * 3, np.zeros(0, np.uint64))
    return _Anchors(
        *(
            np.concatenate(columns, dtype=columns[0].dtype)
            for columns in zip(empty, *batches)
        )
    )


def _compress_cells(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(values[start:end].tobytes())
        for start, end in pairwise(bounds.tolist())
    ]


def _decompress_cells(cells: pa.ChunkedArray) -> bytes:
    return b"".join(map(zstandard.ZstdDecompressor().decompress, cells.to_pylist()))


def _encode_runs(
    sender: int, bucket: np.ndarray, suffix: np.ndarray, **payload: np.ndarray
) -> pa.Table:
    """Encode one front-coded run per bucket. The suffixes must be sorted by bucket and bytes."""
    run_bounds = run_offsets(bucket)
    prefix_lengths, tails = front_code(suffix, run_bounds)
    columns = {
        "bucket": bucket[run_bounds[:-1]],
        "sender": np.full(len(run_bounds) - 1, sender),
        "shared": to_binary(prefix_lengths.astype(np.uint8), run_bounds),
        "tails": _compress_cells(
            tails, lengths_to_offsets(suffix.shape[1] - prefix_lengths)[run_bounds]
        ),
        "shards": pa.nulls(len(run_bounds) - 1, pa.binary()),
    }
    return pa.table(
        columns
        | {
            name: _compress_cells(values, run_bounds)
            for name, values in payload.items()
        },
        _RUN_SCHEMA,
    )


@dataclass(frozen=True)
class _Windows:
    length: int

    @property
    def offsets(self) -> int:
        return min(_MAX_OFFSETS, self.length - 7)

    def anchors(self, data: np.ndarray, bounds: np.ndarray) -> _Anchors:
        """Return the anchors of all windows that lie within one text. Hash ties go to the leftmost position."""
        uint64_view = sliding_uint64_view(data)
        hashed_bytes = self.length - self.offsets + 1
        crosses_boundary = np.zeros(len(data), bool)
        tail_lengths = np.minimum(np.diff(bounds), self.length - 1)
        crosses_boundary[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = True

        batches = []
        for start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            n_windows = min(_WINDOWS_PER_BATCH, len(data) - self.length + 1 - start)
            n_positions = n_windows + self.offsets - 1
            chunks = uint64_view[start : start + n_windows + self.length - 8].copy()
            hashes = np.zeros(n_positions, np.uint64)
            for offset in (*range(0, hashed_bytes - 8, 8), hashed_bytes - 8):
                hashes ^= hashes >> 29
                hashes += chunks[offset : offset + n_positions]
                hashes *= GOLDEN_RATIO_64

            minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                n_positions, dtype=np.uint64
            )
            span = 1
            while step := min(span, self.offsets - span):
                minima = np.minimum(minima[:-step], minima[step:])
                span = span + step
            min_positions = minima.astype(np.uint16).astype(np.int32)
            min_positions[crosses_boundary[start : start + n_windows]] = -1

            run_bounds = run_offsets(min_positions)
            positions = min_positions[run_bounds[:-1]]
            batch = _Anchors(
                start + positions,
                start + run_bounds[:-1],
                start + run_bounds[1:] - 1,
                mix64(hashes[positions]),
            )
            batches.append(_concat_anchors([batch.take(positions >= 0)]))
        return _concat_anchors(batches)


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps. ``send_runs`` and ``cut`` derive the same suffixes from a shard and its counts."""

    windows: _Windows
    census: Census
    buckets: int
    crowded_from: int

    def send_runs(self, shard: int, documents: pa.Table, counts: pa.Table) -> pa.Table:
        """Build a shard's sorted runs, keeping only the earliest of equal suffixes so duplicates cannot skew a bucket."""
        anchors = self._repeated_anchors(documents, counts)
        window_masks = anchors.owned()
        tables = [_RUN_SCHEMA.empty_table()]
        for batch in self._sorted(documents, anchors):
            indices, bucket, doc_id, suffix, left_context, _ = (
                column[batch.leads] for column in batch
            )
            payload = {
                "before": left_context,
                "owned": window_masks[indices],
                "doc_ids": doc_id,
                "numbers": indices.astype(np.uint32),
            }
            tables.append(_encode_runs(shard, bucket, suffix, **payload))
        return pa.concat_tables(tables)

    def merge(self, runs: pa.Table, pass_on_as: int | None) -> pa.Table:
        """Merge runs from one bucket and flag, per shard, the windows that occur in an earlier document.

        If ``pass_on_as`` is set, suffixes with no flagged window are forwarded as one run with that sender id.
        """
        (prefix_lengths, bounds), tails = from_binary(
            runs["shared"]
        ), _decompress_cells(runs["tails"])
        order, suffix_lcp = merge_runs(
            prefix_lengths, tails, bounds, self.windows.length
        )
        doc_id = np.frombuffer(_decompress_cells(runs["doc_ids"]), np.int64)[order]
        window_masks = np.frombuffer(_decompress_cells(runs["owned"]), np.uint32)[order]
        left_context = np.frombuffer(
            _decompress_cells(runs["before"]), np.uint8
        ).reshape(len(order), -1)[order]
        left_order = sort_order(left_context)
        left_lcp = common_prefix_lengths(left_context[left_order])
        left_rank = np.argsort(left_order)

        # Two windows are equal if their bytes match both before the anchor and from the anchor onward.
        repeat_flags = np.zeros(len(order), np.uint32)
        for offset in range(self.windows.offsets):
            candidates = np.flatnonzero(window_masks >> offset & 1)
            suffix_group = np.cumsum(suffix_lcp < self.windows.length - offset)[
                candidates
            ]
            left_group = np.cumsum(left_lcp < offset)[left_rank[candidates]]
            unique_keys, window_ids = np.unique(
                suffix_group << 32 | left_group, return_inverse=True
            )
            min_doc_id = np.full(len(unique_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_id, window_ids, doc_id[candidates])
            repeat_flags[candidates[doc_id[candidates] > min_doc_id[window_ids]]] |= (
                1 << offset
            )

        indices = np.frombuffer(_decompress_cells(runs["numbers"]), np.uint32)[order]
        if runs["shards"].null_count:
            shard = runs["sender"].to_numpy()[parent_indices(bounds)[order]]
        else:
            shard = np.frombuffer(_decompress_cells(runs["shards"]), np.int64)[order]
        flagged = np.flatnonzero(repeat_flags)
        flagged = flagged[np.argsort(shard[flagged], kind="stable")]
        shard_bounds = run_offsets(shard[flagged])
        flag_columns = [
            to_binary(values[flagged], shard_bounds)
            for values in (indices, repeat_flags)
        ]
        tables = [
            _MERGED_SCHEMA.empty_table(),
            pa.table(
                [shard[flagged[shard_bounds[:-1]]], *flag_columns],
                schema=_REPEAT_FLAGS_SCHEMA,
            ),
        ]
        if pass_on_as is not None:
            unflagged = np.flatnonzero(repeat_flags == 0)
            bucket = np.full(len(unflagged), runs["bucket"][0].as_py())
            suffix = front_decode(prefix_lengths, tails, self.windows.length)[
                order[unflagged]
            ]
            payload = {
                "before": left_context,
                "owned": window_masks,
                "doc_ids": doc_id,
                "numbers": indices,
                "shards": shard,
            }
            tables.append(
                _encode_runs(
                    pass_on_as,
                    bucket,
                    suffix,
                    **{name: values[unflagged] for name, values in payload.items()},
                )
            )
        return pa.concat_tables(tables, promote_options="default")

    def cut(
        self, shard: int, documents: pa.Table, counts_and_flags: pa.Table
    ) -> pa.Table:
        """Remove the repeated windows. Flags for a suffix that was not sent are derived from its earliest duplicate."""
        anchors = self._repeated_anchors(
            documents, counts_and_flags.filter(counts_and_flags["bucket"].is_valid())
        )
        window_masks = anchors.owned()
        repeat_flags = np.zeros(len(anchors.place), np.uint32)
        repeat_flags[from_binary(counts_and_flags["numbers"], np.uint32)[0]] = (
            from_binary(counts_and_flags["repeated"], np.uint32)[0]
        )
        for batch in self._sorted(documents, anchors):
            group_start = np.flatnonzero(batch.leads)[np.cumsum(batch.leads) - 1]
            is_later = batch.doc_id > batch.doc_id[group_start]
            repeat_flags[batch.number] = np.where(
                is_later,
                window_masks[batch.number],
                repeat_flags[batch.number[group_start]],
            )

        data, bounds = from_binary(documents["text"])
        is_removed = np.zeros(len(data), bool)
        covered_bytes = 1
        for offset in range(self.windows.offsets):
            is_removed[anchors.place[repeat_flags >> offset & 1 > 0] - offset] = True
        while step := min(covered_bytes, self.windows.length - covered_bytes):
            is_removed[step:] = is_removed[step:] | is_removed[:-step]
            covered_bytes += step

        spans = find_spans(is_removed, bounds)
        starts = spans.starts - bounds[parent_indices(spans.bounds)]
        span_structs = pa.record_batch(
            {"start": starts, "end": starts + spans.lengths}
        ).to_struct_array()
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": to_lists(span_structs, spans.bounds),
                "kept": to_binary(
                    data[~is_removed],
                    bounds - lengths_to_offsets(spans.lengths)[spans.bounds],
                ),
            }
        )

    def _repeated_anchors(self, documents: pa.Table, counts: pa.Table) -> _Anchors:
        """Return the anchors that occur more than once, splitting any that are too frequent for one bucket.

        Each hot window becomes its own suffix, partitioned by all its bytes. Hot fingerprints are odd, all others even.
        """
        data, bounds = from_binary(documents["text"])
        anchors = self.windows.anchors(data, bounds)
        occurrences = self.census.counts(counts, anchors.fingerprint)
        hot_anchors = anchors.take(occurrences >= self.crowded_from)
        hot_starts = concat_ranges(
            hot_anchors.first, hot_anchors.last - hot_anchors.first + 1
        ).astype(np.int32)
        regular_anchors = anchors.take(
            (occurrences > 1) & (occurrences < self.crowded_from)
        )
        batches = [
            regular_anchors._replace(fingerprint=regular_anchors.fingerprint << 1)
        ]
        for start in range(0, len(hot_starts), _SUFFIXES_PER_BATCH):
            positions = hot_starts[start : start + _SUFFIXES_PER_BATCH]
            hashes = hash_spans(
                data, positions, np.full(len(positions), self.windows.length)
            )
            batches.append(_Anchors(positions, positions, positions, hashes | 1))
        return _concat_anchors(batches)

    def _sorted(
        self, documents: pa.Table, anchors: _Anchors
    ) -> Iterator[_SortedSuffixes]:
        """Yield sorted suffix batches. Bytes outside an anchor's windows are zeroed; its left context is reversed."""
        data, bounds = from_binary(documents["text"])
        doc_ids = documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        length = self.windows.length
        left_length = self.windows.offsets - 1
        context_view = sliding_window_view(
            np.pad(data, (left_length, length)), left_length + length
        )

        for start in range(0, len(anchors.place), _SUFFIXES_PER_BATCH):
            indices = np.arange(
                start, min(start + _SUFFIXES_PER_BATCH, len(anchors.place))
            )
            batch = anchors.take(indices)
            context = context_view[batch.place]
            bucket = (batch.fingerprint % (2 * self.buckets)).astype(">u4")
            suffix_lengths = batch.last + length - batch.place
            suffix = context[:, left_length:] * (
                np.arange(length, dtype=np.int32) < suffix_lengths[:, None]
            )
            left_context = context[:, left_length - 1 :: -1] * (
                np.arange(left_length, dtype=np.int32)
                < (batch.place - batch.first)[:, None]
            )
            keys = np.hstack(
                [
                    bucket[:, None].view(np.uint8),
                    suffix,
                    left_context,
                    batch.owned()[:, None].view(np.uint8),
                ]
            )
            order = sort_order(keys)
            doc_id = doc_ids[np.searchsorted(bounds, batch.place, "right") - 1]
            columns = indices, bucket.astype(np.int64), doc_id, suffix, left_context
            yield _SortedSuffixes(
                *(column[order] for column in columns),
                common_prefix_lengths(keys[order]) < keys.shape[1],
            )


def _verdicts(
    search: _RepeatSearch, runs_df: DataFrame, n_senders: int, fan_in: int
) -> list[DataFrame]:
    """Return the repeat flags from each merge level. Even buckets finish at the first level, odd ones at the last."""
    n_groups = -(-n_senders // fan_in)

    def merge_group(key, group_runs):
        bucket, group = (scalar.as_py() for scalar in key)
        return search.merge(
            group_runs, pass_on_as=group if bucket % 2 and n_groups > 1 else None
        )

    grouped = runs_df.withColumn(
        "group", F.expr(f"if(bucket % 2 = 1, sender DIV {fan_in}, 0)")
    ).groupBy("bucket", "group")
    merged_df = materialize(
        grouped.applyInArrow(merge_group, from_arrow_schema(_MERGED_SCHEMA))
    )
    forwarded_df = merged_df.where("shard IS NULL").select(_RUN_SCHEMA.names)
    later_flags = (
        _verdicts(search, forwarded_df, n_groups, fan_in) if n_groups > 1 else []
    )
    return [
        merged_df.where("shard IS NOT NULL").select(_REPEAT_FLAGS_SCHEMA.names),
        *later_flags,
    ]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller doc_id.

    Full texts are compared as UTF-8, before any removal. Repeats within a document are kept. Each input row is a
    document and produces one output row. Rows with equal ids are not deduplicated against each other, so duplicate rows
    get identical results. Null ids sort last and null texts are treated as empty. Empty input returns no rows, and
    other columns are ignored. The last three arguments control task size and do not affect the result.

    Returns:
        doc_id, n_bytes, spans (start and exclusive end of each removed range, in bytes) and kept (the remaining bytes;
        a span boundary may split a multi-byte character).
    """
    if not 9 <= min_bytes <= 255:
        raise ValueError("min_bytes must lie between 9 and 255.")
    if fan_in < 2:
        raise ValueError("The fan-in must be at least 2.")
    windows = _Windows(min_bytes)
    shards = Shards.of(docs, shard_bytes)
    counter = Census(shards.count * min(14, windows.offsets) // windows.offsets + 1)
    counts_df = materialize(
        counter.take(
            shards, lambda rows: windows.anchors(*from_binary(rows["text"])).fingerprint
        )
    )

    n_suffixes = (
        counts_df.select(F.sum(F.octet_length("counts"))).first()[0] or 0
    ) // 4
    search = _RepeatSearch(
        windows,
        counter,
        n_suffixes // bucket_suffixes + 1,
        crowded_from=max(bucket_suffixes, 2),
    )
    runs_df = shards.apply_with(
        counts_df, search.send_runs, from_arrow_schema(_RUN_SCHEMA).toDDL()
    )
    counts_and_flags_df = union_all(
        [counts_df, *_verdicts(search, runs_df, shards.count, fan_in)],
        fill_missing=True,
    )
    return shards.apply_with(counts_and_flags_df, search.cut, _RESULT_SCHEMA)
