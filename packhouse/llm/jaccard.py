"""An exact Jaccard similarity join on word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first, and range-partitioned into equally sized fragments. The partition
boundaries split each document's set into segments. A pair's overlap is counted per fragment, in whichever task
receives those two segments, and the partial counts are summed per pair. See Rong et al., "Fast and Scalable Distributed
Set Similarity Joins for Big Data Analytics" (2017).

The ordering is also used to prune candidate pairs. None of these filters causes false negatives:

- A set with too many unique shingles cannot match, and identical sets are deduplicated into one equivalence class.
- Prefix filtering: matching sets must share a shingle early enough in the order to still reach the required overlap.
- Sets that are already connected need not be compared to find components, so a large cluster of near-duplicates costs
  about one comparison per member.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.llm.arrays import (
    lengths_to_offsets,
    count_per_item,
    distinct_per_item,
    from_binary,
    concat_ranges,
    iter_text_slices,
    to_lists,
)
from packhouse.llm.census import Census
from packhouse.llm.shards import SHARD_BYTES, Shards, id_and_text, row_hash
from packhouse.llm.staging import materialize
from packhouse.llm.words import find_spans, hash_spans, hash_windows, is_space
from packhouse.operators.graphs import connected_components
from packhouse.operators.joins import skew_join, lookup_small

# A shingle's rank in the global order is the logarithm of its frequency, followed by this many bits of its hash.
_HASH_BITS = 57

# Ratio between consecutive set size buckets, used to choose the representatives that each set is compared with first.
_SIZE_STEP = 1.05

_SET_SCHEMA = (
    "node long, doc_id long, row_hash long, size long, digest binary, ranks array<long>"
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, with offsets. A text under ``width`` words forms one shingle."""
    hash_batches, size_batches = [], []
    for batch in iter_text_slices(texts):
        data, offsets = from_binary(pc.ascii_lower(batch))
        words = find_spans(~is_space(data), offsets)
        word_counts = np.diff(words.bounds)
        # Zero-pad between texts so that a short text's shingle does not extend into the next text.
        text_starts = words.bounds[:-1] + width * np.arange(len(batch))
        padded_hashes = np.zeros(words.bounds[-1] + width * len(batch), np.uint64)
        padded_hashes[concat_ranges(text_starts, word_counts)] = hash_spans(
            data, words.starts, words.lengths
        )
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes, set_offsets = distinct_per_item(
            hash_windows(padded_hashes, width)[
                concat_ranges(text_starts, shingle_counts)
            ],
            lengths_to_offsets(shingle_counts),
        )
        hash_batches.append(hashes)
        size_batches.append(np.diff(set_offsets))
    return np.concatenate(hash_batches), lengths_to_offsets(
        np.concatenate(size_batches)
    )


def _build_ranked_sets(shards: Shards, width: int, threshold: Fraction) -> DataFrame:
    """Build one node per row, with the sorted ranks of its shared shingles if there are enough to meet the threshold.

    A digest is computed only for sets whose shingles are all shared, since no other set can have an exact duplicate.
    """
    counter = Census(shards.count)

    def rank_shingles(shard: int, documents: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(documents["text"], width)
        frequencies = counter.counts(responses, hashes)
        set_sizes = np.diff(offsets)
        shared_counts = count_per_item(frequencies > 1, offsets)
        is_candidate = (
            shared_counts * threshold.denominator >= set_sizes * threshold.numerator
        )
        candidate_indices = np.flatnonzero(
            (frequencies > 1) & np.repeat(is_candidate, set_sizes)
        )
        ranks = (
            np.frexp(frequencies[candidate_indices])[1].astype(np.uint64) << _HASH_BITS
            | hashes[candidate_indices] >> 64 - _HASH_BITS
        )
        digests = [
            (
                xxhash.xxh3_128_digest(hashes[start:end].tobytes())
                if 0 < count == end - start
                else None
            )
            for (start, end), count in zip(
                pairwise(offsets.tolist()), shared_counts.tolist()
            )
        ]
        return pa.table(
            {
                "node": (shard << 32) + np.arange(len(documents)),
                "doc_id": documents["doc_id"],
                "row_hash": documents["row_hash"],
                "size": set_sizes,
                "digest": pa.array(digests, pa.binary()),
                "ranks": to_lists(
                    *distinct_per_item(
                        ranks.astype(np.int64),
                        lengths_to_offsets(shared_counts * is_candidate),
                    )
                ),
            }
        )

    return shards.apply_with(
        counter.take(
            shards, lambda documents: shingle_sets(documents["text"], width)[0]
        ),
        rank_shingles,
        _SET_SCHEMA,
    )


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots from a (node, root) table. Unmatched nodes are unchanged."""
    joined_df = lookup_small(
        df, roots_df.selectExpr(f"node AS {column}", "root AS _root"), column
    )
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _split_into_segments(sets_df: DataFrame, fragments: int) -> DataFrame:
    """Split each set into segments, using approximate quantiles of the global ranks as pivots."""
    # The low bits of a rank are random, so use them to sample for pivots. The pivots do not affect the overlaps.
    sample_df = sets_df.selectExpr(
        "explode(filter(ranks, rank -> rank % 32 = 0)) AS rank"
    )
    quantiles = [i / fragments for i in range(1, fragments + 1)]
    pivots = (
        sample_df.select(F.percentile_approx("rank", quantiles, 1000)).first()[0] or []
    )[:-1]
    boundaries = sorted({0, *pivots, np.iinfo(np.int64).max})
    segments_sql = ", ".join(
        f"filter(ranks, rank -> rank > {low}L AND rank <= {high}L)"
        for low, high in pairwise(boundaries)
    )
    return sets_df.selectExpr(
        "node", "size", f"posexplode(array({segments_sql})) AS (fragment, ranks)"
    ).filter("size(ranks) > 0")


def _build_prefix_postings(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with a row for each set and each shingle that could be the first shared with a match.

    ``reach`` is the maximum size of a matching set in that case. A shingle with the same predecessor in all its sets
    can never be a pair's first shared shingle, so it is pruned.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length_sql = f"CAST(size(ranks) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1 AS int)"
    previous_sql = f"array_prepend(slice(ranks, 1, {prefix_length_sql} - 1), -1 - node)"
    prefixes_df = sets_df.selectExpr(
        "node",
        "size",
        "size(ranks) AS rest",
        f"slice(ranks, 1, {prefix_length_sql}) AS rank",
        f"{previous_sql} AS previous",
    )
    postings_df = prefixes_df.selectExpr(
        "node", "size", "rest", "posexplode(arrays_zip(rank, previous))"
    ).selectExpr(
        "col.*",
        "node",
        "size",
        f"(rest - pos) * {numerator + denominator}L DIV {numerator} - size AS reach",
    )
    can_match = F.expr("min(previous) != max(previous) AND max(reach >= size)").alias(
        "useful"
    )
    return skew_join(
        postings_df,
        postings_df.groupBy("rank").agg(can_match).filter("useful"),
        "rank",
        how="left_semi",
    )


def _join_postings(
    larger_sets_df: DataFrame, smaller_sets_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Join postings on ``join_keys`` and return the distinct candidate pairs (a, b) that could meet the threshold."""
    other_df = smaller_sets_df.filter("reach >= size").select(
        *join_keys, F.struct("node", "size", "reach", "previous").alias("other")
    )
    candidates_df = skew_join(larger_sets_df, other_df, *join_keys, how="inner").filter(
        "(other.size < size OR other.size = size AND other.node < node)"
        " AND other.size <= reach AND size <= other.reach AND other.previous != previous"
    )
    return candidates_df.selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    ).distinct()


def _pair_with_representatives(postings_df: DataFrame) -> DataFrame:
    """Pair each set with a representative candidate from its own size bucket and one from the most common bucket."""
    bucketed_df = postings_df.withColumn("step", F.floor(F.log(_SIZE_STEP, "size")))
    representative = F.struct(
        F.count("*").alias("sets"),
        F.expr("max(struct(reach / size, size, node)).node").alias("node"),
    )
    representatives_df = (
        bucketed_df.filter("reach >= size")
        .groupBy("rank", "step")
        .agg(representative.alias("own"))
    )
    representatives_df = representatives_df.withColumn(
        "commonest", F.max("own").over(Window.partitionBy("rank"))
    )
    by_node = skew_join(
        bucketed_df, representatives_df, "rank", "step", how="inner"
    ).groupBy("node")
    pairs_df = by_node.agg(
        F.explode(F.array(F.max("own").node, F.max("commonest").node)).alias("leader")
    )
    return (
        pairs_df.filter("node != leader")
        .selectExpr("least(node, leader) a", "greatest(node, leader) b")
        .distinct()
    )


def _find_cross_component_pairs(
    postings_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return all candidate pairs that span two components. Sets are joined to components first, then to members."""
    labeled_df = _replace_with_roots(
        postings_df.withColumn("tree", F.col("node")), "tree", roots_df
    )
    by_component = labeled_df.filter("reach >= size").groupBy(
        "rank", F.col("tree").alias("other_tree")
    )
    bounds_df = by_component.agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    probes_df = skew_join(labeled_df, bounds_df, "rank", how="inner").filter(
        "tree != other_tree AND least_size <= least(size, reach) AND size <= most_reach"
    )
    return _join_postings(
        probes_df,
        labeled_df.withColumnRenamed("tree", "other_tree"),
        "rank",
        "other_tree",
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for a Jaccard similarity self-join and materialized in shared storage.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Text is split into
    words on ASCII whitespace, with A-Z lowercased, and shingles are identified by 57-bit hashes.

    Each row, including duplicates, is a document and gets a result. Matching uses only the text, regardless of ID.
    A null or blank text has no shingles and matches nothing. Null IDs sort last. Empty input returns no rows, and
    other columns are ignored.
    """

    threshold: Fraction
    rows: DataFrame
    segments: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        fragments: int = 8,
        shard_bytes: int = SHARD_BYTES,
    ) -> JaccardJoin:
        """Rank and partition ``width``-word shingle sets. ``fragments`` and ``shard_bytes`` do not affect results."""
        if not 0 < threshold <= 1 or width < 1 or fragments < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and width and fragments must be positive."
            )
        threshold_ratio = Fraction(threshold).limit_denominator(10_000)
        sets_df = materialize(
            _build_ranked_sets(Shards.of(docs_df, shard_bytes), width, threshold_ratio)
        )

        digests_df = sets_df.filter("digest IS NOT NULL").select("node", "digest")
        classes_df = digests_df.groupBy("digest").agg(F.min("node").alias("root"))
        duplicates_df = materialize(
            skew_join(digests_df, classes_df, "digest", how="inner")
            .filter("node != root")
            .drop("digest")
        )
        distinct_df = lookup_small(
            sets_df.filter("size(ranks) > 0"), duplicates_df, "node", how="left_anti"
        )

        nodes_df = _replace_with_roots(
            sets_df.selectExpr("node", "doc_id", "row_hash", "size", "node AS class"),
            "class",
            duplicates_df,
        )
        return cls(
            threshold_ratio,
            nodes_df,
            materialize(_split_into_segments(distinct_df, fragments)),
            materialize(_build_prefix_postings(distinct_df, threshold_ratio)),
        )

    def components(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (the minimum doc_id in its connected component)."""
        return self._with_first(self._in_trees(), "tree").selectExpr(
            "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
        )

    def classes(self) -> DataFrame:
        """Return each row's doc_id and class_id (the minimum doc_id with an identical shingle set)."""
        return self._with_first(self.rows, "class").selectExpr(
            "doc_id", "first.doc_id AS class_id"
        )

    def links(self) -> DataFrame:
        """Return each matching pair of equivalence classes once, as class_id, other_class_id and similarity.

        Unlike ``components``, the output grows quadratically with the size of a near-duplicate cluster.
        """
        class_ids_df = self.rows.groupBy("class").agg(F.min("doc_id").alias("name"))
        edges_df = self._linked(_join_postings(self.postings, self.postings, "rank"))
        for side in ("a", "b"):
            edges_df = skew_join(
                edges_df, class_ids_df.toDF(side, f"{side}_name"), side, how="inner"
            )
        return edges_df.selectExpr(
            "array_sort(array(a_name, b_name)) AS names", "similarity"
        ).selectExpr("names[0] AS class_id", "names[1] AS other_class_id", "similarity")

    def keep_firsts(self, docs_df: DataFrame) -> DataFrame:
        """Deduplicate the indexed documents, keeping one row per component (lowest doc_id) with all its columns."""
        is_canonical = F.col("node") == F.col("first.node")
        by_key = self._with_first(self._in_trees(), "tree").groupBy(
            F.struct("doc_id", "row_hash").alias("key")
        )
        duplicate_keys_df = materialize(
            by_key.agg(
                F.max(is_canonical).alias("one_stays"), F.min(is_canonical).alias("all")
            ).filter("NOT all")
        )

        join_key = F.struct(id_and_text()[0], row_hash().alias("row_hash"))
        flagged_df = lookup_small(
            docs_df.select(F.struct("*").alias("row"), join_key.alias("key")),
            duplicate_keys_df,
            "key",
        )
        deduplicated_df = flagged_df.filter("one_stays IS NULL")
        if not duplicate_keys_df.filter("one_stays").isEmpty():
            deduplicated_df = deduplicated_df.unionByName(
                flagged_df.filter("one_stays").dropDuplicates(["key"])
            )
        return deduplicated_df.select("row.*")

    def _linked(self, pairs_df: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and return pairs that meet the threshold, with their similarity."""
        left_df, right_df = (
            self.segments.toDF(side, f"{side}_size", "fragment", f"{side}_ranks")
            for side in ("a", "b")
        )
        segment_pairs_df = skew_join(
            skew_join(pairs_df, left_df, "a", how="inner"),
            right_df,
            "b",
            "fragment",
            how="inner",
        )
        overlap = F.sum(F.size(F.array_intersect("a_ranks", "b_ranks"))).alias(
            "overlap"
        )
        overlaps_df = segment_pairs_df.groupBy(
            "a", "b", F.expr("a_size + b_size AS sizes")
        ).agg(overlap)
        numerator, denominator = self.threshold.as_integer_ratio()
        matches_df = overlaps_df.filter(
            f"overlap * {denominator} >= (sizes - overlap) * {numerator}"
        )
        return matches_df.selectExpr(
            "a", "b", "overlap / (sizes - overlap) AS similarity"
        )

    def _in_trees(self) -> DataFrame:
        """Label each row with its component as ``tree``. Verify likely pairs first, then cross-component candidates."""
        initial_roots_df = connected_components(
            self._linked(_pair_with_representatives(self.postings))
        )
        cross_edges_df = self._linked(
            _find_cross_component_pairs(self.postings, initial_roots_df)
        )
        merged_roots_df = connected_components(
            _replace_with_roots(
                _replace_with_roots(cross_edges_df, "a", initial_roots_df),
                "b",
                initial_roots_df,
            )
        )
        return _replace_with_roots(
            _replace_with_roots(
                self.rows.withColumnRenamed("class", "tree"), "tree", initial_roots_df
            ),
            "tree",
            merged_roots_df,
        )

    @staticmethod
    def _with_first(df: DataFrame, group_col: str) -> DataFrame:
        canonical_df = df.groupBy(group_col).agg(
            F.expr("min(struct(doc_id IS NULL, doc_id, node)) AS first")
        )
        return skew_join(df, canonical_df, group_col, how="inner")
