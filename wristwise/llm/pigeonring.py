"""Connect 64-bit fingerprints within a small Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Arrange a fingerprint's m segments in a ring. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments has at most l * d / m differing bits. This is used for:

- Bucketing: the thresholds force some of a chain's leading segments to match, and those form the bucket key. At
  distance 3 the key has 32 bits, compared with 16 under the pigeonhole principle.
- Pruning: within a bucket, a candidate pair is dropped at the first chain that exceeds its threshold. The full
  Hamming distance is computed only for the remaining pairs.

Buckets too large for one task are split by applying the same principle to the bits outside their key.
Each task returns a spanning forest of its edges, which avoids emitting every pair in a dense cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, inline, lit, size, struct

from wristwise.llm.batches import Columns, map_slices, slice_batch
from wristwise.operators.components import spanning_stars
from wristwise.operators.joins import make_lookup_joiner
from wristwise.session import Limits, materialize, partition_count, stage

FINGERPRINT_BITS = 64
FULL_MASK = 2**FINGERPRINT_BITS - 1
MAX_DISTANCE = 6
SLICE_ROWS = 2**16
MAX_PENDING_EDGES = 2**19

# The chain's starting segment, the mask of bits that must match, and the values of those bits.
BUCKET_KEYS = ("start", "mask", "key")


def build_ring_segments(free_bits: int, max_distance: int) -> list[int]:
    """Split the set bits of ``free_bits`` into up to ``2 * max_distance + 2`` consecutive segment masks."""
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if free_bits >> bit & 1]
    n = min(2 * max_distance + 2, len(bits))
    return [sum(bits[i * len(bits) // n : (i + 1) * len(bits) // n]) for i in range(n)]


def build_chain_keys(segments: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Return ``(start, mask)`` pairs such that any chain within its thresholds matches on a mask for its start."""
    n, length = len(segments), len(segments) // 2 + 1
    thresholds = np.arange(1, length + 1) * max_distance // n
    viable = [
        differs
        for differs in product((0, 1), repeat=length)
        if (np.cumsum(differs) <= thresholds).all()
    ]
    return [
        (
            start,
            sum(
                segments[(start + step) % n]
                for step in range(length)
                if not differs[step]
            ),
        )
        for start in range(n)
        for differs in viable
        if sum(differs) == max(map(sum, viable))
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 2**max_distance:
        raise ValueError(
            f"The distance must be 0 to {MAX_DISTANCE}, and a bucket must hold 2 ** distance values."
        )
    segments = build_ring_segments(FULL_MASK, max_distance)
    keys = [
        [lit(start), lit(_to_signed_int64(mask)).cast("long")]
        for start, mask in build_chain_keys(segments, max_distance)
    ]
    spark = fingerprints.sparkSession
    exploded_keys = inline(array(*map(struct, keys))).alias("start", "mask")
    # Fingerprints are tiny on disk, so one file split would overload a task once each row is exploded by key.
    n_partitions = partition_count(
        spark, fingerprints.count() * len(keys), Limits.of(spark).series_rows
    )
    members = fingerprints.repartition(n_partitions, "fingerprint").select(
        "fingerprint", exploded_keys
    )
    edge_dfs = []
    while True:
        members = members.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        oversized_buckets = materialize(
            members.groupBy(*BUCKET_KEYS).count().where(col("count") > bucket_size)
        )
        with_counts = make_lookup_joiner(oversized_buckets, BUCKET_KEYS, "left")(
            members
        )
        edge_dfs.append(
            _find_edges_in_buckets(
                with_counts.where(col("count").isNull()), segments, max_distance
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        members = _split(
            stage(with_counts.where(col("count").isNotNull())), max_distance
        )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _split(members: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets by extending each mask with chain keys over the unmasked bits, where members can still differ."""

    def extend_masks(batch: pa.RecordBatch) -> Columns:
        masks, mask_indices = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        extended_masks = [
            sorted(
                {
                    _to_signed_int64(mask | extra_bits)
                    for _, extra_bits in build_chain_keys(
                        build_ring_segments(FULL_MASK ^ mask, max_distance),
                        max_distance,
                    )
                }
            )
            for mask in masks.tolist()
        ]
        extended_masks = pa.array(extended_masks, pa.large_list(pa.int64())).take(
            mask_indices
        )
        rows = batch.take(pc.list_parent_indices(extended_masks))
        return {
            "fingerprint": rows["fingerprint"],
            "start": rows["start"],
            "mask": extended_masks.flatten(),
        }

    return map_slices(
        members,
        extend_masks,
        "fingerprint long, start int, mask long",
        lambda batch: iter([batch]),
    )


def _find_edges_in_buckets(
    members: DataFrame, segments: list[int], max_distance: int
) -> DataFrame:
    n = len(segments)
    chain_masks = np.cumsum(
        [np.roll(np.array(segments, np.uint64), -start) for start in range(n)], axis=1
    )

    def filter_candidates(diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(diff_bits))
        for length in range(1, n):
            chain_distances = np.bitwise_count(
                diff_bits[candidates] & chain_masks[starts[candidates], length - 1]
            )
            candidates = candidates[chain_distances <= length * max_distance // n]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]

    def find_edges(batch: pa.RecordBatch) -> Columns:
        values = batch["members"].flatten().to_numpy()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        starts = np.repeat(batch["start"].to_numpy(), sizes)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        rows = np.arange(len(values))
        edges = []
        n_pending = 0
        for offset in range(1, sizes.max()):
            rows = rows[rows + offset < bucket_ends[rows]]
            matches = rows[
                filter_candidates(
                    (values[rows] ^ values[rows + offset]).view(np.uint64), starts[rows]
                )
            ]
            edges.append(values[np.stack([matches, matches + offset])])
            if (n_pending := n_pending + len(matches)) > MAX_PENDING_EDGES:
                edges, n_pending = [_spanning_forest(edges)], 0
        return dict(zip(("node", "other"), _spanning_forest(edges)))

    def slice_by_member_count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return slice_batch(
            batch, pc.list_value_length(batch["members"]).to_numpy(), SLICE_ROWS
        )

    buckets = members.groupBy(*BUCKET_KEYS).agg(
        collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.where(size("members") > 1).select("start", "members")
    return map_slices(
        candidate_buckets, find_edges, "node long, other long", slice_by_member_count
    )


def _spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    stars = spanning_stars(dict(zip(("node", "other"), np.hstack(edges))))
    return np.stack([stars["node"], stars["other"]])[:, stars["node"] != stars["other"]]
