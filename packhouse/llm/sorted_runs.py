"""Sorted runs of fixed-width byte strings: front coding and merging with a longest common prefix (LCP) loser tree.

See Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

import numpy as np

from packhouse.llm.arrays import lengths_to_offsets


def sort_order(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")[:, 0], kind="stable"
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's LCP with the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_code(
    strings: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's LCP length with the previous row in its run, and the concatenated suffixes of all rows."""
    lcps = common_prefix_lengths(strings)
    lcps[run_offsets[:-1]] = 0
    return lcps, strings[np.arange(strings.shape[1]) >= lcps[:, None]]


def front_decode(lcps: np.ndarray, suffixes: bytes, width: int) -> np.ndarray:
    """Decode ``front_code`` output, copying each prefix byte from the most recent row that stores it explicitly."""
    suffix_mask = np.arange(width) >= lcps[:, None]
    strings = np.zeros(suffix_mask.shape, np.uint8)
    strings[suffix_mask] = np.frombuffer(suffixes, np.uint8)
    source_rows = np.maximum.accumulate(
        suffix_mask * np.arange(len(lcps), dtype=np.int32)[:, None]
    )
    return np.take_along_axis(strings, source_rows, axis=0)


def merge_runs(
    lcps: np.ndarray, suffixes: bytes, run_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more front-coded runs. Return the sort order and each string's LCP length with its predecessor.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Once a winner is emitted,
    the next string in its run replays the path to the root. Every loser on that path has a known LCP with the emitted
    string, and front coding provides the new string's. The string with the longer LCP is smaller, so bytes are only
    compared on a tie, starting after the common prefix.
    """
    n_runs = len(run_offsets) - 1
    suffix_offsets = lengths_to_offsets(width - lcps.astype(np.int64)).tolist()
    lcps = lcps.tolist()
    cursors = run_offsets[:-1].tolist()
    ends = run_offsets[1:].tolist()
    heads = [b""] * n_runs
    # Initialize the tree with sentinels that win every comparison. Inserting all the runs evicts them.
    losers = [0] * n_runs
    loser_lcps = [width + 1] * n_runs
    n_pending, run, exhausted = n_runs, 0, -1
    order, merged_lcps = [], []
    from_bytes = int.from_bytes

    while True:
        if n_pending:
            run = n_pending = n_pending - 1
        entry = cursors[run]
        if entry < ends[run]:
            lcp = lcps[entry]
            heads[run] = (
                heads[run][:lcp]
                + suffixes[suffix_offsets[entry] : suffix_offsets[entry + 1]]
            )
        else:
            lcp = exhausted

        node = (run + n_runs) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = other_lcp, lcp
            elif other_lcp == lcp and exhausted < lcp < width:
                head, other_head = heads[run], heads[losers[node]]
                value, other_value = head[lcp], other_head[lcp]
                if value == other_value:
                    value = from_bytes(head[lcp + 1 :])
                    other_value = from_bytes(other_head[lcp + 1 :])
                    loser_lcps[node] = width - (
                        (value ^ other_value).bit_length() + 7 >> 3
                    )
                if other_value < value:
                    run, losers[node] = losers[node], run
            node >>= 1

        if not n_pending:
            if lcp == exhausted:
                return np.array(order, np.int64), np.array(merged_lcps, np.int64)
            order.append(cursors[run])
            merged_lcps.append(lcp)
            cursors[run] += 1
