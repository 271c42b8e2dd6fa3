"""Interleave sources so that every prefix of the mix has the target proportions.

Each source is shuffled and split into blocks. Under Pfair scheduling (Baruah et al., 1996), block i of a source with
weight w is released at slot floor(i / w), and is due before slot ceil((i + 1) / w). Assigning each slot to the released
block with the earliest deadline meets all deadlines, so no source is ever a whole block ahead or behind.

With integer weights the schedule is periodic, and the period is their sum. It can be as long as the corpus, so it is
split into chunks of slots that are scheduled in parallel. The *backlog*, the number of released blocks still pending at
a slot, depends only on the weights, and its earlier minima determine which blocks are pending at the start of a chunk.
The chunks therefore reproduce the sequential schedule exactly, and blocks are joined to them to look up their slots.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.llm.shards import row_hash
from packhouse.llm.staging import materialize
from packhouse.operators.joins import lookup_small

MAX_SOURCES = 1 << 17

# If any weight is fractional, positive weights are clamped to at least sum / RESOLUTION so that slots fit in a long.
RESOLUTION = 1 << 17

# Slots per scheduling chunk, raised to the number of sources if that is larger. Does not affect the resulting schedule.
STRETCH_SLOTS = 1 << 13

SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

Source = str | None


def _min_weight(weights: Mapping[Source, float]) -> float:
    """Return the lower bound applied to positive weights, or 0 if all weights are integers."""
    return (
        0
        if all(weight == int(weight) for weight in weights.values())
        else sum(weights.values()) / RESOLUTION
    )


def to_integer_shares(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Return each source's slots per period, sorted by name: the smallest integers proportional to the weights."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    names = sorted(
        (source for source in weights if weights[source]),
        key=lambda source: (source is None, source),
    )
    min_weight = _min_weight(weights)
    ratios = [Fraction(str(max(weights[source], min_weight))) for source in names]
    unit = Fraction(
        math.gcd(*(ratio.numerator for ratio in ratios)),
        math.lcm(*(ratio.denominator for ratio in ratios)),
    )
    return {source: ratio // unit for source, ratio in zip(names, ratios)}


def _release_slot(block: int, share: int, period: int) -> int:
    return block * period // share


def _deadline_slot(block: int, share: int, period: int) -> int:
    return -(-(block + 1) * period // share)


def find_backlog_minima(counts: Sequence[int], start: int, stop: int) -> dict[int, int]:
    """Map each strict suffix minimum of the backlog, from ``start`` to ``stop`` inclusive, to its slot."""
    period = sum(counts)
    block_ranges = [
        range(-(-start * count // period), -(-stop * count // period))
        for count in counts
    ]
    arrival_offsets = [
        _release_slot(block, count, period) + 1 - start
        for count, blocks in zip(counts, block_ranges)
        for block in blocks
    ]
    cumulative_arrivals = np.bincount(
        np.array(arrival_offsets, np.int64), minlength=stop - start + 1
    ).cumsum()
    slots = np.arange(start, stop + 1)
    backlogs = (
        sum(blocks.start for blocks in block_ranges) + cumulative_arrivals - slots
    )
    minima, indices = np.unique(
        np.minimum.accumulate(backlogs[::-1]), return_index=True
    )
    return dict(zip(minima.tolist(), slots[::-1][indices].tolist()))


def count_blocks_before(
    counts: Sequence[int], slot: int, minima: Mapping[int, int]
) -> list[int]:
    """Count each source's blocks scheduled before ``slot``, given ``find_backlog_minima`` for all slots up to it.

    Blocks whose deadline has passed are already scheduled. Each source has at most one other released block. Of these,
    the ones with the latest deadlines are still pending, provided the backlog has had room for them since their release.
    """
    period = sum(counts)
    scheduled_counts = [-(-slot * count // period) for count in counts]
    available_since = np.maximum.accumulate(
        [minima.get(backlog, 0) for backlog in range(sum(scheduled_counts) - slot)]
    ).tolist()
    last_deadlines = [
        (_deadline_slot(scheduled_counts[source] - 1, count, period), source)
        for source, count in enumerate(counts)
    ]
    for deadline, source in sorted(last_deadlines, reverse=True):
        n_available = bisect_right(
            available_since,
            _release_slot(scheduled_counts[source] - 1, counts[source], period),
        )
        if deadline > slot and n_available:
            del available_since[n_available - 1]
            scheduled_counts[source] -= 1
    return scheduled_counts


def earliest_deadline_first(
    shares: Mapping[Source, int],
    slot_range: range | None = None,
    scheduled_counts: Sequence[int] | None = None,
) -> dict[Source, list[int]]:
    """Return the slots assigned to each source in one period, or in ``slot_range`` if given.

    ``scheduled_counts`` is each source's block count before that range. Deadline ties go to the source listed first.
    """
    counts = list(shares.values())
    period = sum(shares.values())
    next_blocks = list(scheduled_counts or [0] * len(counts))
    slots: list[list[int]] = [[] for _ in counts]
    unreleased = sorted(
        (_release_slot(next_blocks[source], count, period), source)
        for source, count in enumerate(counts)
    )
    released: list[tuple[int, int]] = []
    for slot in range(period) if slot_range is None else slot_range:
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            heapq.heappush(
                released,
                (_deadline_slot(next_blocks[source], counts[source], period), source),
            )
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        next_blocks[source] += 1
        heapq.heappush(
            unreleased,
            (_release_slot(next_blocks[source], counts[source], period), source),
        )
    return dict(zip(shares, slots))


def _build_schedule(
    spark: SparkSession, shares: Mapping[Source, int], turns: Sequence[int], span: int
) -> DataFrame:
    """Compute release, deadline and slot for the first ``turns`` blocks per source index, all within ``span`` slots."""
    counts = list(shares.values())
    period = sum(shares.values())
    chunk_size = max(STRETCH_SLOTS, len(shares))
    n_chunks = -(-span // chunk_size)
    n_partitions = max(
        min(n_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    columns = ("number", "turn", "release", "deadline", "slot")

    def find_preceding_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_id in (
            chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
        ):
            minima = find_backlog_minima(
                counts, max(chunk_id - 1, 0) * chunk_size, chunk_id * chunk_size
            )
            yield pa.record_batch(
                {
                    "first": [chunk_id] * len(minima),
                    "backlog": list(minima),
                    "slot": list(minima.values()),
                }
            )

    def schedule_chunk(minima: pa.Table) -> pa.Table:
        start = minima["stretch"][0].as_py() * chunk_size
        scheduled_counts = count_blocks_before(
            counts,
            start,
            dict(zip(minima["backlog"].to_pylist(), minima["slot"].to_pylist())),
        )
        slots = earliest_deadline_first(
            shares, range(start, min(start + chunk_size, span)), scheduled_counts
        )
        rows = [
            (
                source,
                block,
                _release_slot(block, counts[source], period),
                _deadline_slot(block, counts[source], period),
                slot,
            )
            for source, source_slots in enumerate(slots.values())
            for block, slot in zip(
                range(scheduled_counts[source], turns[source]), source_slots
            )
        ]
        return pa.table(
            dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
        )

    # Forward-fill each minimum to later chunks until the same backlog value is a minimum again.
    minima_df = spark.range(n_chunks, numPartitions=n_partitions).mapInArrow(
        find_preceding_minima, "first long, backlog long, slot long"
    )
    next_occurrence = F.coalesce(
        F.lead("first").over(Window.partitionBy("backlog").orderBy("first")),
        F.lit(n_chunks),
    )
    filled_df = minima_df.withColumn("last", next_occurrence - 1).withColumn(
        "stretch", F.explode(F.sequence("first", "last"))
    )
    # These rows are few but expensive to process, so repartition explicitly to stop AQE coalescing them into one task.
    partitioned_df = filled_df.select("stretch", "backlog", "slot").repartition(
        n_partitions, "stretch"
    )
    return materialize(
        partitioned_df.groupBy("stretch").applyInArrow(
            schedule_chunk, ", ".join(f"{name} long" for name in columns)
        )
    )


def _join_schedule(blocks: DataFrame, schedule_df: DataFrame, span: int) -> DataFrame:
    """Add release, deadline and slot to rows that have ``block`` and their source's ``number`` and ``turns``."""
    blocks = lookup_small(
        blocks.withColumn("turn", F.expr("block % turns")),
        schedule_df,
        "number",
        "turn",
    )
    period_offset = F.expr("block DIV turns") * span
    return blocks.withColumns(
        {name: period_offset + F.col(name) for name in ("release", "deadline", "slot")}
    )


def damped_weights(blocks: Mapping[Source, int]) -> dict[Source, int]:
    """Weight sources by block count, with square-root damping for those above the mean size."""
    mean = sum(blocks.values()) / max(len(blocks), 1)
    return {
        source: min(count, math.ceil(math.sqrt(count * mean)))
        for source, count in blocks.items()
    }


@dataclass(frozen=True)
class Mixer:
    """Interleaves documents by source, without replacement. The mix ends when the first source is exhausted.

    A null source is a regular source with the key None. Every row counts as a document, including duplicates and rows
    with a null id or text; rows with equal id and text are adjacent within their source. Empty input gives no rows.

    Attributes:
        weights: Target proportions; defaults to ``damped_weights``. Sources with no weight are excluded, and weights
            with no documents are ignored. Integer weights of any size are exact. So are fractional weights, but any
            below sum / ``RESOLUTION`` is clamped to that, and its source may be exhausted without ending the mix.
        size: SQL expression for a document's size, such as its token count; null or less than 1 counts as 1. A document
            belongs to the block in which it starts, so a long one can add its own size to the deviation.
        block_size: Size of a block, in the units of ``size``.
        seed: Seed for the random order within each source.
    """

    weights: Mapping[Source, float] | None = None
    size: str = "1"
    block_size: int = 4
    seed: int = 0

    def schedule(self, docs: DataFrame) -> DataFrame:
        """Return every row with the schedule columns added, replacing any input columns of the same names.

        These are weight (the source's share), block (within the source), release, deadline (exclusive), slot, position
        (unique and increasing through the mix) and selected (whether the row precedes the end of the mix). Excluded
        sources have nulls for all but block and selected.
        """
        scheduled_df, input_columns = self._placed(docs)
        return scheduled_df.select(
            *(
                column
                for name, column in input_columns.items()
                if name.lower() not in SCHEDULE_COLUMNS
            ),
            *SCHEDULE_COLUMNS,
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows with their input columns, in mix order."""
        scheduled_df, input_columns = self._placed(docs)
        return (
            scheduled_df.filter("selected")
            .orderBy("position")
            .select(*input_columns.values())
        )

    def _placed(self, docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return the rows with ``SCHEDULE_COLUMNS`` added, and expressions that restore the input column names.

        Input columns are temporarily aliased by position to avoid name collisions.
        """
        aliases = {name: f"own_{index}" for index, name in enumerate(docs.columns)}
        slice_bits = (
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
            + 1
        )
        df = docs.select(
            "*",
            F.struct(F.col("source").cast("string").alias("name")),
            F.greatest(F.expr(self.size).cast("long"), F.lit(1)),
            row_hash(self.seed),
        ).toDF(*aliases.values(), "source", "size", "order")
        df = df.withColumn("slice", F.shiftright("order", 64 - slice_bits))

        # Compute running totals per hash-range slice so that no window partition holds an entire source.
        slices_df = materialize(
            df.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
        )
        slice_offset = F.sum("slice_size").over(
            Window.partitionBy("source").orderBy("slice")
        ) - F.col("slice_size")
        slice_window = (
            Window.partitionBy("source", "slice")
            .orderBy("order")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        df = lookup_small(
            df,
            slices_df.withColumn("before", slice_offset),
            "source",
            "slice",
            how="inner",
        )
        df = df.withColumn(
            "start", F.col("before") + F.sum("size").over(slice_window) - F.col("size")
        )

        sources_df, schedule_df, span = self._plan(slices_df)
        first_missing_df = sources_df.filter("ends_mix").withColumnRenamed(
            "blocks", "block"
        )
        end_slot = (
            _join_schedule(first_missing_df, schedule_df, span)
            .select(F.min("slot"))
            .first()[0]
            or 0
        )

        df = df.withColumn("block", F.expr(f"start DIV {self.block_size}"))
        df = _join_schedule(
            df.join(F.broadcast(sources_df), "source", "left"), schedule_df, span
        )
        column_exprs = {
            "position": f"slot * {self.block_size} + start % {self.block_size}",
            "selected": f"coalesce(slot < {end_slot}, false)",
        }
        scheduled_df = df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )
        return scheduled_df, {
            name: F.col(alias).alias(name) for name, alias in aliases.items()
        }

    def _plan(self, slices_df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return one row per weighted source, the schedule, and the number of slots it spans.

        The schedule spans one period, or less if it covers every source's first missing block before then.
        """
        source_sizes = (
            slices_df.groupBy("source.name").sum("slice_size").take(MAX_SOURCES + 1)
        )
        if len(source_sizes) > MAX_SOURCES:
            raise ValueError(
                f"At most {MAX_SOURCES} sources can be given weights; group the small ones first."
            )
        block_counts = {
            source: -(-size // self.block_size) for source, size in source_sizes
        }
        target_weights = (
            damped_weights(block_counts) if self.weights is None else self.weights
        )
        weights = {source: target_weights.get(source, 0) for source in block_counts}
        shares = to_integer_shares(weights)
        period = sum(shares.values())
        min_weight = _min_weight(weights)
        turns = [
            min(share, block_counts[source] + 1) for source, share in shares.items()
        ]
        span = max(
            (
                _deadline_slot(n_turns - 1, share, period)
                for n_turns, share in zip(turns, shares.values())
            ),
            default=0,
        )

        table = pa.table(
            {
                "name": pa.array(list(shares), pa.string()),
                "number": pa.array(range(len(shares)), pa.int64()),
                "weight": pa.array(
                    [share / period for share in shares.values()], pa.float64()
                ),
                "turns": pa.array(turns, pa.int64()),
                "blocks": pa.array(
                    [block_counts[source] for source in shares], pa.int64()
                ),
                "ends_mix": pa.array(
                    [weights[source] >= min_weight for source in shares], pa.bool_()
                ),
            }
        )
        sources_df = (
            slices_df.sparkSession.createDataFrame(table)
            .withColumn("source", F.struct("name"))
            .drop("name")
        )
        return (
            sources_df,
            _build_schedule(slices_df.sparkSession, shares, turns, span),
            span,
        )
