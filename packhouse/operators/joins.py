"""Joins that handle data skew.

``rows`` is the large side, which may have hot keys. ``table`` has one row per join key, or a few.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.numbers import total
from packhouse.operators.tally import MetricsCollector
from packhouse.session import checkpoint
from packhouse.sources.files import is_input_size_within

# Broadcast thresholds: compressed Parquet size, uncompressed size, and number of key hashes.
BROADCAST_FILE_BYTES = 8 * 1024 * 1024
BROADCAST_ROW_BYTES = 64 * 1024 * 1024
BROADCAST_HASHES = 2_000_000

# Salt up to HOT_KEYS of the most frequent keys, if they have at least HOT_FROM_ROWS rows each.
HOT_KEYS = 50
HOT_FROM_ROWS = 10_000

# An order's lines go to the same partition if their row numbers differ only in this many low bits.
_NEIGHBOUR_BITS = 4


def _with_key_hash(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if any(dict(rows.dtypes)[key] != dict(table.dtypes)[key] for key in keys):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides, or their hashes differ."
        )
    key_hash = F.xxhash64(*keys)
    return rows.withColumn("_key_hash", key_hash), table.withColumn(
        "_key_hash", key_hash
    )


def count_and_find_hot_keys(rows: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Return the row count and the hot key hashes (see ``find_hot_keys``) in a single pass."""
    hashes = rows.select(key_hash.alias("key_hash"))
    row_count, top_hashes = hashes.selectExpr(
        "count(*)", f"approx_top_k(key_hash, {HOT_KEYS}, {20 * HOT_KEYS})"
    ).first()
    return row_count, [value for value, count in top_hashes if count >= HOT_FROM_ROWS]


def find_hot_keys(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the most frequent key hashes that reach ``HOT_FROM_ROWS``, in one pass without shuffling the rows."""
    return count_and_find_hot_keys(rows, key_hash)[1]


def _salt_hot_keys(lines: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt each hot ``_key_hash`` in ``lines``, and replicate the matching ``table`` rows for every salt value."""
    if not (hot_keys := find_hot_keys(lines, F.col("_key_hash"))):
        return lines, table
    key_hash = F.col("_key_hash")
    num_salts = F.when(
        key_hash.isin(hot_keys),
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    ).otherwise(1)
    # Derive the salt deterministically from the source position, so a retry sends the line to the same partition.
    salt = F.pmod(F.xxhash64("src_file", "src_row"), num_salts)
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        lines.withColumn("_key_hash", key_hash.bitwiseXOR(salt)),
        replicated_table.withColumn(
            "_key_hash", key_hash.bitwiseXOR(F.col("_salt"))
        ).drop("_salt"),
    )


def skew_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` with a shuffle join that splits hot keys across tasks.

    If ``rows`` are order lines, their hot keys are detected in one narrow pass and salted. Any other skew is left
    to adaptive query execution (AQE). AQE only splits a join whose sides come directly from a shuffle and whose
    partitioning is not reused, so grouping by the join keys just before or after would disable it. Adding a hash to
    the join keys gives the join its own shuffles, and lets its sorts compare integers instead of long strings.
    """
    left, right = _with_key_hash(rows, table, keys)
    lines_can_share_key = "src_row" in rows.columns and "src_row" not in keys
    if lines_can_share_key and how not in ("right", "full") and not rows.isStreaming:
        left, right = _salt_hot_keys(left, right)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def lookup_small(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a potentially small lookup table, which must be no larger than its input files.

    The table is broadcast if those files fit within ``BROADCAST_FILE_BYTES``; otherwise ``skew_join`` is used.
    """
    if is_input_size_within(table, BROADCAST_FILE_BYTES):
        return rows.join(F.broadcast(table), list(keys), how)
    return skew_join(rows, table, *keys, how=how)


def lookup_measured(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table that is derived from large inputs, but is often small enough to broadcast.

    AQE would only detect that after shuffling ``rows``, so the table is materialised and measured first. It is
    broadcast if it fits within ``BROADCAST_ROW_BYTES``; otherwise ``skew_join`` is used.
    """
    metrics = MetricsCollector()
    table = checkpoint(
        metrics.watch(
            table, size=total(F.octet_length(F.to_json(F.struct(*table.columns))))
        )
    )
    if metrics.read()["size"] <= BROADCAST_ROW_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    return skew_join(rows, table, *keys, how=how)


def join_lines(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    checked: Sequence[str] = (),
) -> DataFrame:
    """Equi-join two tables of order lines on ``keys``, which identify a line and include src_row, and on ``checked``.

    An order's lines share most column values, so they compress well in shuffles and files as long as they stay
    adjacent. They are therefore partitioned by short ranges of src_row, which still distributes a very large order.
    src_row itself and ``checked`` use range predicates, since Spark would partition by any equality predicate.
    """

    def build_partition_keys(prefix: str) -> list[Column]:
        key_cols = [F.col(prefix + key) for key in keys if key != "src_row"]
        return [
            F.xxhash64(*key_cols),
            *key_cols,
            F.shiftright(prefix + "src_row", _NEIGHBOUR_BITS),
        ]

    aliases = {name: f"_right_{name}" for name in (*keys, *checked)}
    equi_conditions = [
        lhs == rhs
        for lhs, rhs in zip(build_partition_keys(""), build_partition_keys("_right_"))
    ]
    range_conditions = [
        F.col(name).between(F.col(aliases[name]), F.col(aliases[name]))
        for name in ("src_row", *checked)
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), equi_conditions + range_conditions, how
    )
    preserves_right = how in ("right", "full")
    join_cols = (
        F.coalesce(name, alias).alias(name) if preserves_right else name
        for name, alias in aliases.items()
    )
    return joined.select(
        *join_cols,
        *(name for name in joined.columns if name not in (*aliases, *aliases.values())),
    )


def prefilter_by_keys(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Filter a large ``table`` to a superset of the records whose keys occur in ``rows``, without shuffling it.

    A batch matches little of the stored data, so this avoids grouping and joining the rest. If the batch
    has more than ``BROADCAST_HASHES`` keys, or the table is already small, the whole table is returned.
    """
    if is_input_size_within(table, BROADCAST_FILE_BYTES):
        return table
    hashed_rows, hashed_table = _with_key_hash(rows, table, keys)
    key_hashes = checkpoint(hashed_rows.select("_key_hash").distinct())
    if key_hashes.count() > BROADCAST_HASHES:
        return table
    return hashed_table.join(F.broadcast(key_hashes), "_key_hash", "left_semi").drop(
        "_key_hash"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
