"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from packhouse.llm.arrays import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges grouped by text. The spans of text i are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def find_spans(mask: np.ndarray, bounds: np.ndarray) -> Spans:
    """Return the maximal runs of True in ``mask``, split at text boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    inner_bounds = bounds[(bounds > 0) & (bounds < len(mask))]
    is_start[inner_bounds], is_end[inner_bounds - 1] = (
        mask[inner_bounds],
        mask[inner_bounds - 1],
    )
    starts = np.flatnonzero(is_start)
    return Spans(
        starts, np.flatnonzero(is_end) + 1 - starts, np.searchsorted(starts, bounds)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i holds the eight bytes starting at position i, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents."""
    uint64_view = sliding_uint64_view(data)
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[starts[span_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
        )
        chunk_hashes = mix64(
            mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1])
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of the ``width`` hashes starting at each position, zero-padded past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    window_hashes = hashes.copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift + len(hashes)]
    return mix64(window_hashes)
