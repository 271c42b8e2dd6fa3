from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from packhouse.llm import mixing
from packhouse.llm.mixing import (
    RESOLUTION,
    Mixer,
    damped_weights,
    earliest_deadline_first,
    to_integer_shares,
)
from packhouse.operators.joins import union_all
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan

SOURCES = ["hot"] * 600 + ["books"] * 200 + ["code"] * 99 + [None] * 40
ROWS = [
    (doc_id, "x" * (doc_id % 20), "en", source) for doc_id, source in enumerate(SOURCES)
]


def max_share_deviation(sources, weights, sizes=None):
    """Return the maximum deviation of any source from its target share across all prefixes."""
    emitted = Counter()
    total_weight = sum(weights.values())
    max_deviation = 0
    for source, size in zip(sources, sizes or [1] * len(sources)):
        emitted[source] += size
        max_deviation = max(
            max_deviation,
            *(
                abs(emitted[name] - emitted.total() * weight / total_weight)
                for name, weight in weights.items()
            ),
        )
    return max_deviation


def make_corpus(spark, sizes):
    """Create a corpus with the given number of empty documents per source."""
    source_dfs = [
        spark.range(size).selectExpr("id doc_id", "'' text", f"'{name}' source")
        for name, size in sizes.items()
    ]
    return union_all(source_dfs)


@given(st.dictionaries(st.text(max_size=2), st.integers(1, 40), min_size=1, max_size=9))
def test_share_deviation_stays_below_one_block(shares):
    slots = sorted(
        (slot, source)
        for source, source_slots in earliest_deadline_first(shares).items()
        for slot in source_slots
    )
    assert [slot for slot, _ in slots] == list(range(sum(shares.values())))
    assert max_share_deviation([source for _, source in slots] * 2, shares) < 1


@given(
    st.lists(st.integers(1, 4) | st.integers(1, 200), min_size=1, max_size=12),
    st.integers(1, 50),
)
def test_chunked_schedule_matches_single_pass(counts, chunk_size):
    shares = {str(i): count for i, count in enumerate(counts)}
    period = sum(counts)
    merged_schedule = {source: [] for source in shares}
    backlog_minima = {}
    for start in range(0, period, chunk_size):
        backlog_minima |= mixing.find_backlog_minima(
            counts, max(start - chunk_size, 0), start
        )
        slot_range = range(start, min(start + chunk_size, period))
        for source, slots in earliest_deadline_first(
            shares,
            slot_range,
            mixing.count_blocks_before(counts, start, backlog_minima),
        ).items():
            merged_schedule[source] += slots
    assert merged_schedule == earliest_deadline_first(shares)


def test_weights_are_not_rounded():
    assert to_integer_shares({"a": 10**20 + 1, "b": 35}) == {"a": 10**20 + 1, "b": 35}
    assert to_integer_shares({"a": 0.4, "b": 0.6}) == {"a": 2, "b": 3}


def test_long_mix_preserves_small_sources_and_keeps_deviation_below_one_block(spark):
    sizes = {f"large {i}": 50_000 + i for i in range(5)} | {
        "small": 140,
        "tiny": 3,
        "single": 1,
    }
    weights = damped_weights(sizes)
    period = sum(weights.values())
    assert period > 1 << 17
    sources = (
        Mixer(block_size=1)
        .mix(make_corpus(spark, sizes))
        .toArrow()["source"]
        .to_numpy()
    )
    assert [np.sum(sources == name) for name in ("small", "tiny", "single")] == [
        140,
        3,
        1,
    ]
    for name, weight in weights.items():
        assert (
            np.abs(
                np.cumsum(sources == name) * period
                - np.arange(1, len(sources) + 1) * weight
            ).max()
            < period
        )


@pytest.mark.parametrize(
    "weights",
    [(97, 41, 2, 1), (10**20 + 1, 3 * 10**19, 10**19, 10**18), (1 / 3, 0.4, 0.2, 0.01)],
)
def test_distributed_schedule_matches_single_pass(
    spark, nothing_is_small, monkeypatch, weights
):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 7)
    sizes = {"a": 300, "b": 90, "c": 20, "d": 4}
    weights = dict(zip("abcd", weights))
    slots = earliest_deadline_first(to_integer_shares(weights), range(2000))
    cutoff_slot = min(slots[name][size] for name, size in sizes.items())
    expected = [
        (name, block, slot, slot < cutoff_slot)
        for name in sizes
        for block, slot in zip(range(sizes[name]), slots[name])
    ]
    scheduled_df = Mixer(weights, block_size=1).schedule(make_corpus(spark, sizes))
    on_time_df = scheduled_df.filter("release <= slot AND slot < deadline")
    assert collect_multiset(
        on_time_df, "source", "block", "slot", "selected"
    ) == Counter(expected)


def test_converts_weights_to_integer_shares():
    assert to_integer_shares({"b": 3, None: 1.0, "a": 0}) == {"b": 3, None: 1}
    assert to_integer_shares({"a": 0.75, "b": 0.25, "c": 1e-30}) == {
        "a": RESOLUTION * 3 // 4,
        "b": RESOLUTION // 4,
        "c": 1,
    }
    with pytest.raises(ValueError, match="negative"):
        to_integer_shares({"a": -1})


def test_blocks_meet_deadlines_until_a_source_is_exhausted(
    spark, many_partitions, nothing_is_small
):
    weights = {"hot": 3, "books": 2, None: 1}
    mixer = Mixer(weights | {"absent": 5})
    rows = mixer.schedule(with_conflicting_columns(documents(spark, ROWS))).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(ROWS)))
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.source != "code"
    )

    mixed_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert Counter(row.source for row in mixed_rows) == {
        "hot": 132,
        "books": 88,
        None: 40,
    }
    assert (
        max_share_deviation([row.source for row in mixed_rows], weights)
        < mixer.block_size
    )


def test_mixes_by_size_expression_instead_of_document_count(spark):
    weights = {"hot": 0.4, "books": 0.6}
    docs = with_conflicting_columns(documents(spark, ROWS))
    mixed_df = Mixer(weights, size="length(text) + 1", block_size=50).mix(docs)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and {row.slot for row in rows} == {"extra"}
    assert sum(row.source == "books" for row in rows) == 200
    assert (
        max_share_deviation(
            [row.source for row in rows], weights, [len(row.text) + 1 for row in rows]
        )
        < 50 + 20
    )


def test_default_mix_downsamples_only_large_sources_and_is_independent_of_partitioning(
    spark, configure
):
    mixed_rows = Mixer().mix(documents(spark, ROWS)).collect()
    counts = Counter(row.source for row in mixed_rows)
    assert counts["hot"] < 400 and counts - Counter(hot=600) == {
        "books": 200,
        "code": 99,
        None: 40,
    }
    configure({"spark.sql.shuffle.partitions": "2"})
    assert Mixer().mix(documents(spark, ROWS, partitions=7)).collect() == mixed_rows


def test_schedule_prunes_unused_text_column_before_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "text", "doc_id", "source"
    )
    plan = get_physical_plan(Mixer().schedule(docs).drop("text"))
    assert "own_1" in plan and "own_0" not in plan


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_assigns_unique_positions_to_edge_case_rows(spark, rows):
    scheduled_df = Mixer().schedule(documents(spark, rows))
    assert collect_multiset(scheduled_df, "doc_id", "text") == Counter(
        row[:2] for row in rows
    )
    assert len(collect_multiset(scheduled_df, "position")) == len(rows)
