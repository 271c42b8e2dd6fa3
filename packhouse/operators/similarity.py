"""Set similarity join that uses MinHash LSH banding to avoid an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.operators.joins import skew_join, lookup_measured
from packhouse.session import checkpoint, spool

# Two sets become a candidate pair if all hashes in any one band match. This finds a pair with similarity 0.8 with a
# probability of 99.7%, while only one in 500 pairs with similarity 0.3 has to be verified.
BANDS = 32
HASHES_PER_BAND = 8

# A bucket with more sets than this is hot. Each join key matches at most about this many rows from each side.
BLOCK_SIZE = 500


def character_trigrams(text: Column | str) -> Column:
    """Return all substrings of three consecutive code points. Shorter strings yield an empty array."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), 1)


def _band_keys(hashed_sets: Column | str) -> Column:
    """Return one bucket key per band of a non-empty set's MinHash signature."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(BANDS, HASHES_PER_BAND), dtype=np.uint64
        )
        * 2
        + 1
    )

    @F.arrow_udf("array<bigint>")
    def band_keys(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        keys = np.zeros((len(multipliers), len(sets)), dtype=np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key += np.minimum.reduceat(hashes * multiplier, offsets)
        return pa.FixedSizeListArray.from_arrays(
            keys.T.ravel().view(np.int64), len(multipliers)
        ).cast(pa.list_(pa.int64()))

    return band_keys(hashed_sets)


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Add the bucket's ``count`` to distinct (bucket, id) rows and drop single-row buckets, the vast majority."""
    multi_row_buckets = entries.groupBy("bucket").count().filter("count > 1")
    return checkpoint(
        lookup_measured(entries, multi_row_buckets, "bucket", how="inner")
    )


def _find_bucket_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """For (bucket, id, count) rows, return all (id_a, id_b) pairs within each bucket, with id_a < id_b.

    Large buckets are split into blocks, and each pair of blocks gets its own join key to limit skew.
    """
    num_blocks = F.ceil(F.col("count") / block_size)
    blocked = entries.withColumns(
        {"blocks": num_blocks, "block": F.pmod(F.xxhash64("id"), num_blocks)}
    )
    left = blocked.selectExpr(
        "bucket", "id", "block AS low", "explode(sequence(block, blocks - 1)) AS high"
    )
    right = blocked.selectExpr(
        "bucket", "id AS mate", "explode(sequence(0, block)) AS low", "block AS high"
    )
    pairs = left.join(right.hint("merge"), ["bucket", "low", "high"]).filter(
        "low < high OR id < mate"
    )
    return pairs.selectExpr("least(id, mate) AS id_a", "greatest(id, mate) AS id_b")


def find_hot_bucket_pairs(
    hot_entries: DataFrame, threshold: Fraction, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For (bucket, id, members) rows, return the (id_a, id_b) pairs within each bucket that may reach ``threshold``.

    A bucket becomes hot because of members that all its sets share, such as the street of a housing estate, so
    sets are joined only on their rarest members. This prefix filter has no false negatives: the overlap of two sets
    is at most the ``reach`` of their rarest shared member, the number of a set's members that are at least as frequent.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    join_keys = ("bucket", "member")
    size = F.col("size")
    reach = F.col("reach")
    exploded = spool(hot_entries).selectExpr(
        "bucket", "id", "size(members) AS size", "explode(members) AS member"
    )
    frequency_window = Window.partitionBy("bucket", "id").orderBy(
        F.desc("count"), "member"
    )
    prefixes = spool(
        skew_join(
            exploded,
            exploded.groupBy(*join_keys).count().filter("count > 1"),
            *join_keys,
            how="inner",
        )
        .withColumn("reach", F.row_number().over(frequency_window))
        .filter(reach * denominator >= size * numerator)
        # The smaller set of a similar pair can have fewer unmatched members, so its prefix is shorter.
        .withColumn(
            "as_smaller", reach * (denominator + numerator) >= 2 * size * numerator
        )
    )
    side_counts = {"small": F.count_if("as_smaller"), "large": F.count("*")}
    block_counts = prefixes.groupBy(*join_keys).agg(
        *(
            F.ceil(n / block_size).alias(f"{side}_blocks")
            for side, n in side_counts.items()
        )
    )
    blocked = skew_join(
        prefixes, block_counts.filter("small_blocks > 0"), *join_keys, how="inner"
    )

    def replicate_across_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            *join_keys,
            f"struct(size, id, reach) AS {side}",
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    return (
        replicate_across_blocks(blocked.filter("as_smaller"), "small", "large")
        .join(
            replicate_across_blocks(blocked, "large", "small").hint("merge"),
            [*join_keys, "small_block", "large_block"],
        )
        .filter("small < large")
        .filter(
            f"least(small.reach, large.reach) * {denominator + numerator} >= (small.size + large.size) * {numerator}"
        )
        .selectExpr(
            "least(small.id, large.id) AS id_a", "greatest(small.id, large.id) AS id_b"
        )
    )


def _find_candidate_pairs(
    sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """For distinct (id, members) rows, return the distinct (id_a, id_b) candidate pairs to verify."""
    signatures = checkpoint(sets.select("id", _band_keys("members").alias("keys")))
    entries = _drop_singleton_buckets(
        signatures.select(F.explode("keys").alias("bucket"), "id")
    )
    is_hot = F.col("count") > block_size
    pairs = _find_bucket_pairs(entries.filter(~is_hot), block_size)
    if not (hot_entries := entries.filter(is_hot).drop("count")).isEmpty():
        pairs = pairs.unionByName(
            find_hot_bucket_pairs(
                skew_join(hot_entries, sets, "id", how="inner"), threshold, block_size
            )
        )
    return pairs.distinct()


def _with_both_sets(
    pairs: DataFrame, named_sets: DataFrame, join_key: str
) -> DataFrame:
    for side in "ab":
        suffixed = named_sets.selectExpr(
            *(f"{column} AS {column}_{side}" for column in named_sets.columns)
        )
        pairs = skew_join(pairs, suffixed, f"{join_key}_{side}", how="inner")
    return pairs


def similar_pairs(
    sets: DataFrame, threshold: Fraction, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For rows with a unique ``name`` and an array of ``members``, return (name_a, name_b, similarity).

    similarity is the exact Jaccard index of the hashed members and is at least ``threshold``. Identical sets share
    one signature and are always paired; other pairs are found with a probability determined by ``BANDS``.
    """
    hashed_members = F.sort_array(
        F.array_distinct(F.transform("members", lambda member: F.xxhash64(member)))
    )
    named_sets = spool(
        sets.select("name", hashed_members.alias("members")).withColumn(
            "id", F.xxhash64("members")
        )
    )
    named_sets = named_sets.filter(F.size("members") > 0)

    lsh_pairs = _find_candidate_pairs(
        named_sets.select("id", "members").distinct(), threshold, block_size
    )
    duplicates = _drop_singleton_buckets(
        named_sets.selectExpr("id AS bucket", "name AS id")
    )
    duplicate_pairs = _find_bucket_pairs(duplicates, block_size).toDF(
        "name_a", "name_b"
    )
    candidates = _with_both_sets(lsh_pairs, named_sets, "id").unionByName(
        _with_both_sets(duplicate_pairs, named_sets, "name")
    )

    overlap = F.size(F.array_intersect("members_a", "members_b"))
    total_size = F.size("members_a") + F.size("members_b")
    matches = candidates.filter(
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    return matches.select(
        "name_a", "name_b", (overlap / (total_size - overlap)).alias("similarity")
    )
