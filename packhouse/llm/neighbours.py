"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with distributed leaves.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Adjacent leaves are grouped into
*cells* of bounded size, and an oversized leaf is salted across several. Each query traverses the tree locally and is
shuffled only to the cells of the leaves it probes. The number of leaves to probe is calibrated against brute force.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
    to_matrix,
    combine_chunks,
)
from packhouse.llm.kmeans_tree import KMeansTree
from packhouse.llm.staging import materialize
from packhouse.operators.joins import lookup_small

log = logging.getLogger(__name__)

# The tree is fitted in one process, on a random sample of vectors with at most this many components in total.
SAMPLE_COMPONENTS = 2_000_000
CALIBRATION_QUERIES = 400
CELL_ROWS = 4096

_SEARCH_GROWTH_FACTOR = 1.15
_QUERIES_PER_BATCH = 256

# For vectors that occur at least this many times, ties are broken once up front instead of per query.
_COMMON_FROM_ROWS = 256

# Matrix products may round equal cosines differently, so candidates within this tolerance of the top k are rescored.
_ROUNDING_TOLERANCE = 1e-9

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"


class Calibration(NamedTuple):
    visits: int
    recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.selectExpr("CAST(vec_id AS long)", "embedding")
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors_df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_scaled_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return float64 embeddings scaled by powers of two, which preserves cosines and keeps squares in range."""
    vectors = to_matrix(rows["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


class _Cell:
    """Indexed rows that are searched together."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("leaf")
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors = _to_scaled_vectors(rows)
        self.units, self.lengths = _l2_normalize(self.vectors), _l2_norms(self.vectors)

    def search_all(self, queries: pa.Table, k: int) -> pa.RecordBatch:
        return self._best(
            queries, _l2_normalize(_to_scaled_vectors(queries)) @ self.units.T, k
        )

    def search_leaves(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Score each query against the rows of the leaves it probes, using one matrix product per leaf."""
        unit_queries = _l2_normalize(_to_scaled_vectors(queries))
        leaf_lists = combine_chunks(queries["leaves"])
        query_indices = parent_indices(leaf_lists.offsets.to_numpy())
        probed_leaves = leaf_lists.flatten().to_numpy()
        approx_scores = np.full((len(queries), len(self.ids)), -np.inf)
        for start, end in pairwise(run_offsets(self.leaves).tolist()):
            leaf_queries = query_indices[probed_leaves == self.leaves[start]]
            approx_scores[leaf_queries, start:end] = (
                unit_queries[leaf_queries] @ self.units[start:end].T
            )
        return self._best(queries, approx_scores, k)

    def _best(
        self, queries: pa.Table | pa.RecordBatch, approx_scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        top_indices = []
        scores = []
        approx_scores[query_ids[:, None] == self.ids] = -np.inf
        kth = max(len(self.ids) - k, 0)
        thresholds = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], -1)
            - _ROUNDING_TOLERANCE
        )
        for query, query_scores, threshold in zip(
            _to_scaled_vectors(queries), approx_scores, thresholds
        ):
            candidates = np.flatnonzero(query_scores >= threshold)
            exact_scores = (self.vectors[candidates] * query).sum(axis=1) / (
                self.lengths[candidates] * _l2_norms(query)
            )
            top_k = np.lexsort((self.ids[candidates], -exact_scores))[:k]
            top_indices.append(candidates[top_k])
            scores.append(exact_scores[top_k])
        match_query_ids = np.repeat(
            query_ids, [len(indices) for indices in top_indices]
        )
        match_indices = np.concatenate(top_indices)
        columns = {
            "vec_id": self.ids[match_indices],
            "leaf": self.leaves[match_indices],
            "score": np.concatenate(scores),
        }
        return pa.record_batch({"query_id": match_query_ids, **columns})


def _top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class TreeIndex:
    """An index of (vec_id, embedding) rows, each assigned to a leaf of a k-means tree.

    A row is excluded, as candidate or query, if its id is null, if its vector is null, zero or has a null or non-finite
    component, or if its dimension is not the most common one (the smallest on a tie). Duplicate rows are separate
    candidates. Queries are deduplicated by id, keeping the minimum vector, and never match their own id. Score ties go
    to the smaller id. Empty input gives no neighbours, and other columns are ignored.
    """

    tree: KMeansTree
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 32,
        leaf_points: int = 48,
        sample_components: int = SAMPLE_COMPONENTS,
    ) -> TreeIndex:
        """Fit a tree with up to ``leaf_points`` sampled points per leaf, and index every row."""
        valid_df = _filter_valid_vectors(embeddings)
        most_common = (
            valid_df.groupBy(F.size("embedding").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        dimensions = most_common["size"] if most_common else 1
        valid_df = valid_df.filter(F.size("embedding") == dimensions)

        # Downsample before the limit so that each task does not send a full sample's worth of rows.
        sample_size = max(sample_components // dimensions, 1)
        sample_hash = F.xxhash64("vec_id", "embedding")
        fraction = (
            min(1.0, (1.1 * sample_size + 100) / most_common["count"])
            if most_common
            else 1.0
        )
        sample = (
            valid_df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
            .orderBy(sample_hash)
            .limit(sample_size)
            .toArrow()
        )
        points = (
            _l2_normalize(_to_scaled_vectors(sample))
            if len(sample)
            else np.ones((1, dimensions))
        )
        tree = KMeansTree.fit(points, branching, leaf_points)

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(
                    _l2_normalize(
                        _to_scaled_vectors(pa.record_batch({"embedding": vectors}))
                    )
                )
            )

        return cls(
            tree,
            materialize(
                valid_df.withColumn(
                    "leaf", F.arrow_udf(assign_leaves, "int")("embedding")
                )
            ),
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Increase the number of probed leaves until a random sample of queries reaches the target recall@k."""
        sampled_queries = (
            self._askers(queries)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _Cell(pa.table(batch)).search_all(sampled_queries, k)
                for batch in _split_batches(batches, CELL_ROWS)
            )

        if not len(sampled_queries):
            return Calibration(1, 1.0)
        ground_truth_df = (
            _top_k(self.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), k)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        true_leaves = dict(ground_truth_df.collect())
        required_visits = []
        for query_id, query in zip(
            sampled_queries["vec_id"].to_pylist(),
            _l2_normalize(_to_scaled_vectors(sampled_queries)),
        ):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bins(query), start=1)
            }
            required_visits += [
                leaf_ranks[leaf] for leaf in true_leaves.get(query_id, [])
            ]

        visits = 1
        while (
            achieved_recall := float(
                np.mean(np.array(required_visits or [1]) <= visits)
            )
        ) < min(recall, 1):
            visits = math.ceil(visits * _SEARCH_GROWTH_FACTOR)
        return Calibration(visits, achieved_recall)

    def search(
        self, queries: DataFrame, k: int, visits: int, cell_rows: int = CELL_ROWS
    ) -> DataFrame:
        """Return query_id, rank, vec_id and score (exact cosine) for the ``k`` nearest neighbours in ``visits`` leaves.

        A query probes additional leaves for as long as it has too few candidates other than itself.
        """
        tree = self.tree
        candidates_df = self.contenders(k)
        row_counts, id_counts = self._leaf_sizes(candidates_df)
        # Small adjacent leaves share a cell, while an oversized leaf gets dedicated cells.
        cells_per_leaf = np.maximum(-(-row_counts // cell_rows), 1)
        dedicated_cells = np.where(cells_per_leaf > 1, cells_per_leaf, 0)
        first_cell = np.where(
            cells_per_leaf > 1,
            -np.cumsum(dedicated_cells),
            np.cumsum(row_counts * (cells_per_leaf == 1)) // cell_rows,
        )

        def assign_cells(leaves: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(
                first_cell[leaves] + salts.to_numpy() % cells_per_leaf[leaves]
            )

        def route_query(query: np.ndarray) -> tuple[np.ndarray, pa.Array]:
            ranked_leaves = tree.best_bins(query)
            leaves = list(islice(ranked_leaves, visits))
            while (
                id_counts[leaves].sum() <= k
                and (next_leaf := next(ranked_leaves, None)) is not None
            ):
                leaves.append(next_leaf)
            leaves = [leaf for leaf in leaves if row_counts[leaf]]
            cells = concat_ranges(first_cell[leaves], cells_per_leaf[leaves])
            order = np.argsort(cells)
            offsets = run_offsets(cells[order])
            leaves_by_cell = np.repeat(leaves, cells_per_leaf[leaves])[order].astype(
                np.int32
            )
            return cells[order[offsets[:-1]]], to_lists(leaves_by_cell, offsets)

        def fan_out_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query in _split_batches(batches, 1):
                cells, leaves = route_query(_l2_normalize(_to_scaled_vectors(query))[0])
                copies = query.take(np.zeros(len(cells), np.int64))
                yield copies.append_column("cell", pa.array(cells)).append_column(
                    "leaves", leaves
                )

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_cell_id = None
            for (cell_id, is_probe), parts in groupby(
                _split_batches_by_cell(batches), key=lambda keyed_batch: keyed_batch[0]
            ):
                if not is_probe:
                    loaded_cell_id, loaded_cell = cell_id, _Cell(
                        pa.Table.from_batches([part for _, part in parts])
                    )
                elif cell_id == loaded_cell_id:
                    query_batches = _split_batches(
                        (part for _, part in parts), _QUERIES_PER_BATCH
                    )
                    yield from (
                        loaded_cell.search_leaves(batch, k) for batch in query_batches
                    )

        valid_queries_df = self._askers(queries).repartition("vec_id")
        indexed_df = candidates_df.withColumn(
            "cell",
            F.arrow_udf(assign_cells, "long")(
                "leaf", F.xxhash64("vec_id", "embedding")
            ),
        )
        probes_df = valid_queries_df.mapInArrow(
            fan_out_queries,
            f"{valid_queries_df.schema.toDDL()}, cell long, leaves array<int>",
        )
        # A cell's indexed rows sort first and are held in memory, so any number of queries can be streamed against them.
        combined_df = indexed_df.unionByName(
            probes_df, allowMissingColumns=True
        ).withColumn("is_visit", F.isnull("leaf"))
        matches_df = (
            combined_df.repartition("cell")
            .sortWithinPartitions("cell", "is_visit")
            .mapInArrow(search_cells, _MATCH_SCHEMA)
        )
        return _top_k(matches_df, k).select("query_id", "rank", "vec_id", "score")

    def contenders(self, k: int) -> DataFrame:
        """Prune heavily duplicated vectors without changing any query's ``k`` nearest neighbours.

        Duplicates tie for every query, which takes the smallest ids other than its own. Keeping the ``k + 1`` smallest
        ids is therefore enough, and avoids an all-pairs comparison when the duplicates are also queries.
        """
        hashed_df = self.rows.withColumn("digest", F.xxhash64("embedding"))
        hot_keys_df = materialize(
            hashed_df.groupBy("digest")
            .count()
            .filter(F.col("count") >= _COMMON_FROM_ROWS)
        )
        if hot_keys_df.isEmpty():
            return self.rows
        duplicates_df, remaining_df = (
            lookup_small(hashed_df, hot_keys_df, "digest", how=how)
            for how in ("left_semi", "left_anti")
        )
        # Spark applies the rank limit in each task before the shuffle, so the duplicates do not skew one partition.
        rank = F.dense_rank().over(
            Window.partitionBy("leaf", "embedding").orderBy("vec_id")
        )
        pruned_df = materialize(
            duplicates_df.withColumn("turn", rank).filter(F.col("turn") <= k + 1)
        )
        return remaining_df.unionByName(pruned_df.drop("turn")).drop("digest")

    def _askers(self, queries: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.tree.centres.shape[1]
        )
        return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def _leaf_sizes(self, df: DataFrame) -> np.ndarray:
        """Count rows and distinct ids per node. The sample size bounds the number of nodes, so collecting is safe."""
        sizes = np.zeros((2, len(self.tree.centres)), np.int64)
        for leaf, *counts in (
            df.groupBy("leaf").agg(F.count("*"), F.count_distinct("vec_id")).collect()
        ):
            sizes[:, leaf] = counts
        return sizes


def _split_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches wherever the (cell, is_visit) key changes, and yield each slice with its key."""
    for batch in batches:
        keys = 2 * batch["cell"].to_numpy() + batch["is_visit"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(run_offsets(keys).tolist()):
            yield divmod(int(keys[start]), 2), batch[start:end]


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Index all rows, calibrate, and search. Adds leaf_visits and calibrated_recall columns to the search results."""
    index = TreeIndex.build(embeddings)
    visits, achieved_recall = index.calibrate(queries, k, recall)
    log.info(
        "Visiting %d leaves finds %.3f of the true neighbours.", visits, achieved_recall
    )
    calibration_columns = {
        "leaf_visits": F.lit(visits),
        "calibrated_recall": F.lit(achieved_recall),
    }
    return index.search(queries, k, visits).withColumns(calibration_columns)
