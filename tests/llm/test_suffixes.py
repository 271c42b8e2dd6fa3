from __future__ import annotations

import random
import re
from collections import Counter
from functools import partial
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from packhouse.llm.arrays import lengths_to_offsets
from packhouse.llm.census import Census
from packhouse.llm.sorted_runs import front_code, front_decode, merge_runs
from packhouse.llm.suffixes import remove_repeats
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5).map(bytes)


@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1).map(sorted), min_size=1, max_size=11)
)
def test_loser_tree_returns_sorted_order_and_common_prefix_lengths(runs):
    strings = [string for run in runs for string in run]
    offsets = lengths_to_offsets([len(run) for run in runs])
    prefix_lengths, tails = front_code(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 5), offsets
    )
    order, merged_prefix_lengths = merge_runs(
        prefix_lengths, tails.tobytes(), offsets, 5
    )
    assert front_decode(prefix_lengths, tails.tobytes(), 5).tobytes() == b"".join(
        strings
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert merged_prefix_lengths.tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *sorted(strings)])
    ]


def brute_force_deduplicate(rows, min_length):
    seen, results = set(), Counter()
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)),
        key=lambda row: row[0],
    ):
        texts = [(row[1] or "").encode() for row in doc_rows]
        for text in texts:
            duplicate_mask = bytearray(len(text))
            for start in range(len(text) - min_length + 1):
                if text[start : start + min_length] in seen:
                    duplicate_mask[start : start + min_length] = b"\1" * min_length
            spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
            results[
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            ] += 1
        seen.update(
            text[start : start + min_length]
            for text in texts
            for start in range(len(text) - min_length + 1)
        )
    return results


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def generate_overlapping_texts(count):
    """Generate texts from substrings of a shared source, many just under or over the minimum match length."""
    rng = random.Random(1)
    source_text = generate_text("stock", 300) + "ab" * 60 + "\0" * 90

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.choice([10, 30, 45, 48, 49, 50, 51, 60, 200])
        ] + rng.choice(["", "q", "Zz"])

    return [
        (i * 37 % count, "".join(sample_fragment() for _ in range(rng.randint(0, 5))))
        for i in range(count)
    ]


def test_duplicate_requires_50_byte_match_in_earlier_document(spark):
    passage = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    rows = [
        (3, f"<{passage}>"),
        (2, passage[1:]),
        (1, passage * 2),
        (0, passage[:25]),
        (-1, passage[25:]),
    ]
    deduplicated = {
        row.doc_id: row.kept.decode()
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert deduplicated == dict(rows) | {3: "<>"}


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(50, 500), (50, 8), (12, 300), (70, 300)]
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(
    spark, length, bucket_suffixes
):
    rows = generate_overlapping_texts(150)
    result_df = remove_repeats(
        documents(spark, rows),
        length,
        shard_bytes=6000,
        bucket_suffixes=bucket_suffixes,
    )
    assert collect_results(result_df) == brute_force_deduplicate(rows, length)


def test_small_census_fan_out_preserves_results(spark, monkeypatch):
    monkeypatch.setattr("packhouse.llm.suffixes.Census", partial(Census, fan_out=3))
    rows = generate_overlapping_texts(150)
    assert collect_results(
        remove_repeats(documents(spark, rows), shard_bytes=2500)
    ) == brute_force_deduplicate(rows, 50)


def test_multi_level_merge_preserves_results(spark):
    rows = [
        (doc_id // 2 if doc_id % 9 else None, text)
        for doc_id, text in generate_overlapping_texts(150)
    ]
    result_df = remove_repeats(
        documents(spark, rows), shard_bytes=2500, bucket_suffixes=12, fan_in=3
    )
    assert collect_results(result_df) == brute_force_deduplicate(rows, 50)


def test_merge_fan_in_is_bounded_when_all_shards_share_a_substring(spark, monkeypatch):
    def merge_with_run_limit(prefix_lengths, tails, run_offsets, width):
        if len(run_offsets) - 1 > 4:
            raise MemoryError("A merge got too many runs.")
        return merge_runs(prefix_lengths, tails, run_offsets, width)

    monkeypatch.setattr("packhouse.llm.suffixes.merge_runs", merge_with_run_limit)
    rows = [(i, generate_text("everywhere", 30)) for i in range(300)]
    result_df = remove_repeats(
        documents(spark, rows), shard_bytes=2500, bucket_suffixes=200, fan_in=4
    )
    assert collect_results(result_df) == brute_force_deduplicate(rows, 50)


def test_handles_edge_cases_and_many_duplicates(spark):
    rows = [*EDGE_CASE_ROWS, (9100, "x" * 200_000), (9101, LONG_TEXT[5000:400_000])]
    rows += [(i, generate_text("copied", 40)) for i in range(200)]
    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), shard_bytes=400_000
    )
    assert collect_results(result_df) == brute_force_deduplicate(rows, 50)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 50)), (2, "short")]]
)
def test_handles_corpora_without_duplicates(spark, rows):
    assert collect_results(
        remove_repeats(documents(spark, rows))
    ) == brute_force_deduplicate(rows, 50)
