from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import pytest

from packhouse.llm.census import Census
from packhouse.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def min_doc_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def brute_force_components(rows, width=5, threshold=Fraction(3, 4)):
    """Return each row's shingle set and the row indices in its connected component."""
    shingle_sets = [shingles(row[1], width) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    return shingle_sets, groups


def components(rows, **settings):
    row_components = zip(rows, *brute_force_components(rows, **settings))
    return Counter(
        (row[0], len(shingle_set), min_doc_id(rows[member][0] for member in group))
        for row, shingle_set, group in row_components
    )


def generate_near_duplicates(seed, count, num_words):
    """Generate texts by editing, truncating or extending earlier ones, so many pairs lie near the Jaccard threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).split()]
    for _ in range(count - 1):
        words, position = rng.choice(texts), rng.randrange(num_words)
        edited = [*words[:position], f"w{rng.randrange(9)}", *words[position + 1 :]]
        truncated = words[: -rng.randint(1, 9)]
        extended = words + "all rights are reserved".split()
        texts.append(rng.choice([edited, edited, truncated, extended]))
    return [" ".join(words) for words in texts]


NEAR_DUPLICATE_TEXTS = [
    text
    for seed, num_words in enumerate([12, 30, 36, 40, 44, 70])
    for text in generate_near_duplicates(seed, 45, num_words)
]
SHORT_TEXTS = [
    "one two",
    "ONE\ttwo ",
    "one two three",
    "École",
    "école",
    "a b c d e f g",
    "a b c d e f g h",
]
SHUFFLED_ROWS = [
    (i * 101 % 277, text) for i, text in enumerate(NEAR_DUPLICATE_TEXTS + SHORT_TEXTS)
]
ROWS = [*SHUFFLED_ROWS, *EDGE_CASE_ROWS, (9100, LONG_TEXT[9000:])]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, ROWS))


@pytest.fixture(scope="module")
def join(docs):
    return JaccardJoin.of(docs, shard_bytes=300_000)


def test_components_match_brute_force(join):
    assert join.segments.select("fragment").distinct().count() == 8
    assert collect_multiset(join.components()) == components(ROWS)


def test_finds_all_links_between_distinct_shingle_sets(join):
    shingle_sets, _ = brute_force_components(ROWS)
    canonical_ids = {
        shingle_set: min_doc_id(
            row[0] for row, other in zip(ROWS, shingle_sets) if other == shingle_set
        )
        for shingle_set in shingle_sets
        if shingle_set
    }
    scored_pairs = (
        (a, b, len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if a & b
    )
    expected_links = Counter(
        (*sorted([canonical_ids[a], canonical_ids[b]]), similarity)
        for a, b, similarity in scored_pairs
        if similarity >= 0.75
    )
    assert collect_multiset(join.links()) == expected_links
    assert collect_multiset(join.classes()) == Counter(
        (row[0], canonical_ids.get(shingle_set, row[0]))
        for row, shingle_set in zip(ROWS, shingle_sets)
    )


def test_keeps_one_row_per_component_and_preserves_columns(join, docs):
    deduplicated_df = join.keep_firsts(docs)
    groups = set(map(frozenset, brute_force_components(ROWS)[1]))
    assert deduplicated_df.columns == docs.columns
    expected_ids = [min_doc_id(ROWS[member][0] for member in group) for group in groups]
    assert collect_multiset(deduplicated_df, "doc_id", "key") == Counter(
        (doc_id, "extra") for doc_id in expected_ids
    )


def test_custom_settings_match_brute_force_without_broadcast_joins(
    spark, nothing_is_small
):
    rows = list(enumerate(NEAR_DUPLICATE_TEXTS[:120]))
    components_df = JaccardJoin.of(
        documents(spark, rows), width=2, threshold=0.9, fragments=3, shard_bytes=5000
    ).components()
    assert collect_multiset(components_df) == components(
        rows, width=2, threshold=Fraction(9, 10)
    )


def test_postings_are_independent_of_census_fan_out(docs, join, monkeypatch):
    monkeypatch.setattr("packhouse.llm.jaccard.Census", partial(Census, fan_out=3))
    multistage_join = JaccardJoin.of(docs, shard_bytes=300_000)
    assert collect_multiset(multistage_join.postings) == collect_multiset(
        join.postings
    ) and collect_multiset(multistage_join.rows) == collect_multiset(join.rows)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text("base", 150).split()
    pair_counts = []
    original_linked = JaccardJoin._linked
    variants = (
        [*words[: i % 150], f"w{i}", *words[i % 150 + 1 :]] for i in range(1500)
    )
    rows = list(enumerate(map(" ".join, variants)))

    def spy_linked(join, pairs):
        pair_counts.append(pairs.count())
        return original_linked(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_linked", spy_linked)
    assert collect_multiset(
        JaccardJoin.of(documents(spark, rows)).components(), "component_id"
    ) == {(0,): 1500}
    assert sum(pair_counts) <= 2 * len(rows)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(documents(spark, [])).components().count() == 0
