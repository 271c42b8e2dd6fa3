"""Compute corpus-wide fingerprint counts and return them to each shard.

Each shard pre-aggregates its own fingerprints. These are shuffled to buckets as 4-byte residues, packed into one row
(a packet) per sender and bucket, and only duplicates are returned. Fingerprints with the same bucket and residue
collide, so a count may be an overestimate but never an underestimate, and it is consistent across shards.

With a million shards each writing to a million buckets, every fingerprint would need its own row, and a hot key would
reach its bucket a million times. Above ``FAN_OUT`` buckets, packets are therefore routed through *relays*. Each relay
partially aggregates a group of senders for a range of buckets, then propagates the totals back. Results are identical.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from packhouse.llm.arrays import from_binary, run_offsets, to_binary
from packhouse.llm.shards import Shards

# Maximum number of packets sent by one shard or relay.
FAN_OUT = 1 << 15

# The first two columns are the sender and receiver, either of which may be a relay. Responses keep both unchanged.
_PACKET_SCHEMA = "shard long, bucket long, residues binary, counts binary"
_LOW_32_MASK = (1 << 32) - 1


def _build_packets(
    shards: np.ndarray,
    buckets: np.ndarray,
    residues: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
):
    return pa.table(
        {
            "shard": shards.astype(np.int64),
            "bucket": buckets.astype(np.int64),
            "residues": to_binary(residues, offsets),
            "counts": to_binary(
                np.minimum(counts, _LOW_32_MASK).astype(np.uint32), offsets
            ),
        }
    ).filter(np.diff(offsets) > 0)


def _build_responses(
    packets: pa.Table, residues: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Return each packet's duplicate fingerprints with their total counts."""
    duplicate_indices = np.flatnonzero(totals > 1)
    endpoints = packets["shard"].to_numpy(), packets["bucket"].to_numpy()
    return _build_packets(
        *endpoints,
        residues[duplicate_indices],
        totals[duplicate_indices],
        np.searchsorted(duplicate_indices, offsets),
    )


def _sum_packet_counts(packets: pa.Table) -> pa.Table:
    residues, offsets = from_binary(packets["residues"], np.uint32)
    counts, _ = from_binary(packets["counts"], np.uint32)
    indexed_residues = np.sort(
        residues.astype(np.uint64) << 32 | np.arange(len(residues), dtype=np.uint64)
    )
    order = indexed_residues.astype(np.uint32)
    group_offsets = run_offsets(indexed_residues >> 32)
    totals = np.empty(len(residues), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], group_offsets[:-1], dtype=np.int64),
        np.diff(group_offsets),
    )
    return _build_responses(packets, residues, totals, offsets)


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle in the aggregation tree. ``senders`` and ``buckets`` give how many of each a receiver handles.

    A key packs the bucket into the high 32 bits and four fingerprint bytes into the low 32 bits. A receiver ID packs
    its sender group into the high 32 bits and its bucket range into the low 32 bits.
    """

    senders: int
    buckets: int

    def send(
        self, sender: int, group: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack distinct, sorted keys by receiver. Relays need the full key; for buckets the high bits are implied."""
        receivers = (group // self.senders << 32) + (keys >> 32) // self.buckets
        offsets = run_offsets(receivers)
        residues = keys.astype(np.uint32) if self.buckets == 1 else keys
        return _build_packets(
            np.full(len(offsets) - 1, sender),
            receivers[offsets[:-1]],
            residues,
            counts,
            offsets,
        )

    def forward(self, packets: pa.Table) -> pa.Table:
        """Sum a relay's incoming counts by key and forward them."""
        relay_id = packets["bucket"][0].as_py()
        keys, inverse = np.unique(
            from_binary(packets["residues"], np.uint64)[0], return_inverse=True
        )
        return self.send(
            relay_id,
            relay_id >> 32,
            keys,
            np.bincount(inverse, from_binary(packets["counts"], np.uint32)[0]),
        )

    def hand_back(self, packets: pa.Table, responses: pa.Table) -> pa.Table:
        """Build the responses to a relay's incoming packets from its downstream responses."""
        keys, offsets = from_binary(packets["residues"], np.uint64)
        return _build_responses(
            packets,
            keys,
            _lookup_totals(responses, keys, is_relayed=self.buckets > 1),
            offsets,
        )


def _lookup_totals(
    responses: pa.Table, keys: np.ndarray, is_relayed: bool
) -> np.ndarray:
    """Look up each key's total count in one sender's responses. Missing keys have a count of 1."""
    if not len(responses):
        return np.ones(len(keys), np.uint32)
    responses = responses.sort_by("bucket")
    response_keys, offsets = from_binary(
        responses["residues"], np.uint64 if is_relayed else np.uint32
    )
    if not is_relayed:
        response_keys = (
            np.repeat(
                responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
            )
            << 32
            | response_keys
        )
    indices = np.minimum(np.searchsorted(response_keys, keys), len(response_keys) - 1)
    return np.where(
        response_keys[indices] == keys,
        from_binary(responses["counts"], np.uint32)[0][indices],
        1,
    )


def _answered(packets: DataFrame, further: Sequence[_ShuffleStage]) -> DataFrame:
    """Route packets through the remaining shuffle stages in ``further`` and return the responses."""
    by_receiver = packets.groupBy("bucket")
    if not further:
        return by_receiver.applyInArrow(_sum_packet_counts, _PACKET_SCHEMA)
    stage, *remaining_stages = further
    responses_df = _answered(
        by_receiver.applyInArrow(
            lambda incoming: stage.forward(incoming), _PACKET_SCHEMA
        ),
        remaining_stages,
    )
    return by_receiver.cogroup(responses_df.groupBy("shard")).applyInArrow(
        lambda incoming, responses: stage.hand_back(incoming, responses), _PACKET_SCHEMA
    )


@dataclass(frozen=True)
class Census:
    """Counts 64-bit fingerprints across ``buckets`` hash buckets, each of which must fit in one task's memory."""

    buckets: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")

    def take(
        self, shards: Shards, fingerprint_fn: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count the output of ``fingerprint_fn`` across all shards and return the responses that ``counts`` reads."""
        first_stage, *remaining_stages = self._hops(shards.count)

        def emit_local_counts(shard: int, documents: pa.Table) -> pa.Table:
            return first_stage.send(
                shard,
                shard,
                *np.unique(self._keys(fingerprint_fn(documents)), return_counts=True),
            )

        return _answered(
            shards.apply(emit_local_counts, _PACKET_SCHEMA), remaining_stages
        )

    def counts(self, responses: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each of a shard's fingerprints, given that shard's responses."""
        return _lookup_totals(
            responses, self._keys(fingerprints), is_relayed=self.buckets > self.fan_out
        )

    def _hops(self, shards: int) -> list[_ShuffleStage]:
        """Plan the fewest shuffle stages that the fan-out limit allows, all with the same width."""
        num_stages = next(
            depth for depth in count(1) if self.fan_out**depth >= self.buckets
        )
        num_senders, num_receivers = (
            next(
                width
                for width in count(math.floor(total ** (1 / num_stages)))
                if width**num_stages >= total
            )
            for total in (shards, self.buckets)
        )
        return [
            _ShuffleStage(num_senders, num_receivers**stages_left)
            for stages_left in reversed(range(num_stages))
        ]

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints >> 32
        ) * self.buckets >> 32 << 32 | fingerprints & _LOW_32_MASK
