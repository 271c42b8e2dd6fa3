"""Test generic operators against brute-force results, using a hot key with at least a third of the rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from packhouse.operators import graphs, joins, ordering
from packhouse.operators.itemsets import frequent_itemsets
from packhouse.operators.similarity import (
    character_trigrams,
    find_hot_bucket_pairs,
    similar_pairs,
)
from packhouse.operators.tally import MetricsCollector
from packhouse.session import spool
from tests.support.tables import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS = ["hot"] * 20 + [f"key{number}" for number in range(10)] + ["a", "b", ""]


def test_positions_have_no_gaps_across_partitions(spark):
    words = random.Random(1).sample(
        [f"{number}{suffix}" for number in range(300) for suffix in ("Ａ", "🍊")], 600
    )
    df = spark.createDataFrame([(word,) for word in words], "word string")
    numbered_df = ordering.with_position(df, [F.desc("word")], start=7)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert list(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted(words, reverse=True), 7)
    )


@pytest.mark.parametrize("change_chance", [0.003, 0.5])
def test_consecutive_runs_are_merged_across_partitions(spark, change_chance):
    rng, rows, value = random.Random(2), [], "x"
    for i in range(900):
        value = rng.choice("xyz") if rng.random() < change_chance else value
        rows.append((rng.choice(KEYS), i // 40, i, value))
    expected_rows = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[3])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected_rows += [
            (key, n, run[0][3], run[0][1], end, len(run))
            for n, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    df = spark.createDataFrame(rows, "key string, time int, tie int, value string")
    assert_same_rows(
        ordering.collapse_runs(df, "key", ["time", "tie"], "value").collect(),
        expected_rows,
    )


def test_session_continues_when_gap_equals_timeout(spark):
    rng = random.Random(3)
    timeout = timedelta(hours=1)
    timestamps = [
        datetime(2024, 3, 9) + timedelta(minutes=30 * step, seconds=step % 3 == 0)
        for step in range(300)
    ]
    rows = [(rng.choice(KEYS), rng.choice(timestamps)) for _ in range(500)]
    expected_rows = []
    for key, timestamp in sorted(rows):
        is_same_session = (
            expected_rows
            and expected_rows[-1][0] == key
            and timestamp - expected_rows[-1][1] <= timeout
        )
        expected_rows.append(
            (key, timestamp, expected_rows[-1][2] if is_same_session else timestamp)
        )
    actual_df = ordering.with_session_start(
        spark.createDataFrame(rows, "key string, at timestamp_ntz"),
        "key",
        "at",
        timeout,
    )
    assert_same_rows(
        actual_df.select("key", "at", "session_start").collect(), expected_rows
    )


def test_find_roots_handles_chain_and_star_graphs(spark):
    edges = [(node, node - 1) for node in range(1, 150)] + [
        (node, 1) for node in range(200, 300)
    ]
    actual_df = graphs.find_roots(spark.createDataFrame(edges, "node int, parent int"))
    assert_same_rows(
        actual_df.collect(), [(node, 0, node if node < 200 else 2) for node, _ in edges]
    )


def test_connected_components_handles_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (999, 999),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.parametrize(
    ("edges", "wanted"),
    [([], []), ([(4, 4)], []), ([(1, 2), (3, 2)], [(2, 1), (3, 1)])],
)
def test_connected_components_handles_trivial_graphs(spark, edges, wanted):
    actual_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert actual_df.dtypes == [("node", "int"), ("root", "int")]
    assert_same_rows(actual_df.collect(), wanted)


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(5)
    baskets = Counter(
        tuple(sorted(rng.sample("abcdefghij", rng.randint(1, 5)))) for _ in range(200)
    )
    baskets[tuple("ABCDEFGHIJKLMNOPQRSTUVWXYZabcd")] = 100
    support_counts = Counter()
    for items, frequency in baskets.items():
        support_counts.update(
            {
                subset: frequency
                for size in (1, 2, 3)
                for subset in combinations(items, size)
            }
        )
    df = spark.createDataFrame(
        [(list(items), n) for items, n in baskets.items()],
        "items array<string>, count long",
    )
    actual = {
        tuple(itemset): count
        for itemset, count in frequent_itemsets(df, 6, 3).collect()
    }
    assert actual == {
        subset: count for subset, count in support_counts.items() if count >= 6
    }


@pytest.mark.parametrize("block_size", [3, 500])
def test_similar_pairs_have_high_recall_and_no_false_positives(spark, block_size):
    rng = random.Random(6)
    streets = [
        "".join(rng.choices("가나다라마바사🍊\n", k=length))
        for length in (12, 20, 20, 30, 400)
    ]
    texts = {street + str(rng.randrange(150)) for street in streets for _ in range(30)}
    texts |= {"ab" * repeats for repeats in range(1, 60)} | {""}
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) > 2
    }
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(trigrams), 2)
    }
    expected_scores = {pair: score for pair, score in scores.items() if score >= 0.8}

    names_df = spark.createDataFrame([(text,) for text in texts], "name string")
    trigrams_df = names_df.withColumn("members", character_trigrams("name"))
    rows = similar_pairs(trigrams_df, Fraction(4, 5), block_size).collect()
    actual_scores = {(min(a, b), max(a, b)): score for a, b, score in rows}
    missed_scores = [
        expected_scores[pair] for pair in expected_scores.keys() - actual_scores.keys()
    ]
    assert len(actual_scores) == len(rows)
    assert actual_scores.items() <= expected_scores.items()
    assert 1 not in missed_scores
    assert len(missed_scores) <= 0.02 * sum(
        score < 1 for score in expected_scores.values()
    )


def test_hot_bucket_prunes_candidates_without_missing_similar_pairs(spark):
    rng = random.Random(7)
    # These sets share 20 members. Three or more random extras each put almost every pair below the Jaccard threshold.
    sets = [
        set(range(20)) | set(rng.sample(range(20, 2000), rng.randint(3, 6)))
        for _ in range(600)
    ]
    sets += [
        set(rng.sample(sorted(members), len(members) - rng.randint(0, 6)))
        for members in sets[:100]
    ]
    sets += [set(range(20)), set(range(16)), {1}, {1}]
    all_pairs = list(combinations(range(len(sets)), 2))
    expected_pairs = {
        (a, b)
        for a, b in all_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }

    rows = [(0, set_id, list(members)) for set_id, members in enumerate(sets)]
    hot_bucket_df = spark.createDataFrame(
        rows, "bucket long, id long, members array<long>"
    )
    candidate_pairs = set(
        map(
            tuple,
            find_hot_bucket_pairs(
                hot_bucket_df, Fraction(4, 5), block_size=3
            ).collect(),
        )
    )
    assert expected_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(all_pairs) / 50


@pytest.mark.parametrize("join", [joins.lookup_small, joins.lookup_measured])
def test_lookup_table_is_broadcast_only_within_size_threshold(
    request, spark, configure, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(10)
    lookup_df = spool(spark.range(5).withColumn("found", F.lit(True)))
    broadcast_join_df = join(df, lookup_df, "id")
    request.getfixturevalue("nothing_is_small")
    shuffle_join_df = join(df, lookup_df, "id")
    assert "Broadcast" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df.collect(), shuffle_join_df.collect())


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_and_preserves_join_results(spark, how):
    # A third of the rows share a key with two lookup matches; another third have a null key with no match.
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    lines_df = spark.range(36_000).selectExpr(
        key_expr, "'file' AS src_file", "id AS src_row"
    )
    lookup_df = spark.range(-1, 18_000).selectExpr(
        "greatest(id, 0) AS key", "id AS value"
    )
    partitions = (
        joins.skew_join(lines_df, lookup_df, "key", how=how).rdd.glom().collect()
    )
    rows = [row for partition in partitions for row in partition]
    assert_same_rows(rows, lines_df.join(lookup_df, "key", how).collect())
    hot_row_counts = [
        sum(row.key in (0, None) for row in partition) for partition in partitions
    ]
    assert max(hot_row_counts) < 0.3 * sum(hot_row_counts)


@pytest.mark.usefixtures("nothing_is_small")
def test_aqe_splits_skewed_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    df = spark.range(0, 90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = (
        joins.skew_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_prefilter_applies_only_within_key_count_limit(spark, monkeypatch):
    lookup_df = spark.range(100)
    keys_df = spark.range(90, 120)
    assert joins.prefilter_by_keys(lookup_df, keys_df, "id").count() == 10
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 29)
    assert joins.prefilter_by_keys(lookup_df, keys_df, "id").count() == 100


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.skew_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id"
        )


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr("packhouse.operators.tally._WAIT_SECONDS", 0)
    metrics = MetricsCollector()
    metrics.watch(spark.range(50), seen=F.count("*"))
    assert metrics.read() == {"seen": 50}


def test_metrics_are_collected_when_output_is_empty(spark):
    metrics = MetricsCollector()
    observed_df = metrics.watch(spark.range(50), seen=F.count("*"))
    spool(
        observed_df.filter("id < 0")
        .groupBy(F.col("id") % 5)
        .count()
        .select("count")
        .distinct()
    )
    assert metrics.read() == {"seen": 50}
