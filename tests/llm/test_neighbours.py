from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from packhouse.llm.kmeans_tree import KMeansTree
from packhouse.llm.neighbours import TreeIndex, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(3)
    ).selectExpr("*", "'extra' AS leaf")


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.normal(size=(60, 16))[rng.integers(60, size=count)] + 0.6 * rng.normal(
        size=(count, 16)
    )


def collect_neighbour_lists(neighbours_df):
    neighbours_by_query = {}
    for row in sorted(neighbours_df.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def brute_force_neighbours(vectors, query_id):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
    nearest_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable")[:6]
        if vec_id != query_id
    ]
    return [
        (vec_id, pytest.approx(scores[vec_id], abs=1e-14)) for vec_id in nearest_ids[:5]
    ]


def test_traversal_visits_each_leaf_once_starting_with_query_leaf():
    points = generate_clustered_vectors(1000)
    tree = KMeansTree.fit(points, branching=4, leaf_points=10)
    leaves = tree.leaves_of(points)
    visit_order = list(tree.best_bins(points[0]))
    assert np.bincount(leaves).max() <= 10
    assert (
        visit_order[0] == leaves[0]
        and len(visit_order) == len(set(visit_order))
        and set(visit_order) >= set(leaves)
    )


def test_calibration_generalises_to_held_out_queries_and_prunes_most_leaves(spark):
    vectors = generate_clustered_vectors(4000)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = TreeIndex.build(
        embeddings_df, branching=8, leaf_points=16, sample_components=16 * 1500
    )
    visits, recall = index.calibrate(
        embeddings_df.filter("vec_id % 10 = 1"), k=5, recall=0.95
    )
    assert index.rows.count() == 4000
    assert recall >= 0.95 and visits < index.rows.select("leaf").distinct().count() / 4

    actual = collect_neighbour_lists(
        index.search(embeddings_df.filter("vec_id % 10 = 0"), 5, visits, cell_rows=300)
    )
    assert sorted(actual) == list(range(0, 4000, 10))
    assert (
        np.mean(
            [
                neighbour in actual[query_id]
                for query_id in actual
                for neighbour in brute_force_neighbours(vectors, query_id)
            ]
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark, many_partitions):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = TreeIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 50 = 0"), 5, visits=10**6, cell_rows=40
    )
    assert collect_neighbour_lists(neighbours_df) == {
        query_id: brute_force_neighbours(vectors, query_id)
        for query_id in range(0, 900, 50)
    }


def test_pruning_duplicate_vectors_to_lowest_ids_preserves_results(
    spark, many_partitions
):
    vectors = generate_clustered_vectors(900)
    vectors[::3], vectors[1::9] = vectors[0], vectors[1]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = TreeIndex.build(embeddings_df)
    assert {row.vec_id for row in index.contenders(5).collect()} == set(
        range(900)
    ) - set(range(18, 900, 3))
    neighbours_df = index.search(
        embeddings_df.filter("vec_id < 40"), 5, visits=10**6, cell_rows=40
    )
    assert collect_neighbour_lists(neighbours_df) == {
        query_id: brute_force_neighbours(vectors, query_id) for query_id in range(40)
    }


def test_skips_invalid_rows_and_handles_duplicates_and_extreme_magnitudes(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert collect_neighbour_lists(
        nearest_neighbours(embeddings_df, embeddings_df)
    ) == {
        0: [(1, pytest.approx(0.6)), (2, -1.0)],
        1: [(0, pytest.approx(0.6)), (0, pytest.approx(0.6)), (2, pytest.approx(-0.6))],
        2: [(1, pytest.approx(-0.6)), (0, -1.0), (0, -1.0)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
        ).collect()
        == []
    )
