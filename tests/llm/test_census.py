from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from packhouse.llm import census
from packhouse.llm.census import Census
from packhouse.llm.jaccard import shingle_sets
from packhouse.llm.shards import Shards
from tests.llm.corpora import collect_multiset, documents, generate_text

ROWS = [
    *((doc_id, f"everywhere {generate_text(doc_id, 30)}") for doc_id in range(150)),
    (None, None),
    (200, ""),
]


@pytest.mark.parametrize("fan_out", [100, 6, 3])
def test_counts_are_exact_and_fan_in_and_fan_out_are_bounded_at_any_relay_depth(
    spark, monkeypatch, fan_out
):
    shards = Shards.of(documents(spark, ROWS), shard_bytes=1500)
    packets_by_stage = []
    original_answered = census._answered
    assert 18 < shards.count <= 27
    counter = Census(shards.count, fan_out)

    def spy_answered(packets, remaining_stages):
        packets_by_stage.append(packets.select("shard", "bucket").collect())
        return original_answered(packets, remaining_stages)

    def hash_words(rows):
        return shingle_sets(rows["text"], 1)[0]

    def get_word_counts(shard, rows, messages):
        return pa.table(
            {
                "word": hash_words(rows).view(np.int64),
                "n": counter.counts(messages, hash_words(rows)).astype(np.int64),
            }
        )

    monkeypatch.setattr(census, "_answered", spy_answered)
    actual = collect_multiset(
        shards.apply_with(
            counter.take(shards, hash_words), get_word_counts, "word long, n long"
        )
    )
    expected = Counter(
        hash_words(pa.table({"text": [text for _, text in ROWS]}))
        .view(np.int64)
        .tolist()
    )
    assert actual == {(word, n): n for word, n in expected.items()}
    assert max(expected.values()) == 150
    assert len(packets_by_stage) == {100: 1, 6: 2, 3: 3}[fan_out]
    assert all(
        max(Counter(endpoints).values()) <= fan_out
        for packets in packets_by_stage
        for endpoints in zip(*packets)
    )


def test_relays_return_no_rows_for_empty_key_sets(spark):
    shards = Shards.of(documents(spark, ROWS), shard_bytes=5000)
    assert (
        Census(shards.count, 3)
        .take(shards, lambda rows: np.zeros(0, np.uint64))
        .collect()
        == []
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="at least 2"):
        Census(4, fan_out=1)
