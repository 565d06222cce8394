"""One round of distributed ranking: sort integer pairs from all blocks and return the ranks to each block.

Each block deduplicates its pairs before sending, so a frequent pair costs one entry per block and causes no skew.
Pairs are hash-partitioned into buckets and shuffled as packed arrays. Each bucket sorts and ranks its pairs, then
returns the ranks in request order, so positions never have to leave their block.

If every block wrote to every bucket, the row count would grow quadratically with the input until each row held a
single pair. Above a fixed fan-out, intermediate buckets therefore merge the requests of several blocks for one hash
range, then act as blocks themselves and forward the requests to buckets with narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wristwise.llm.merging import FIBONACCI_HASH_MULTIPLIER
from wristwise.operators.tasks import Arrays, apply_per_group

BLOCK = "block"
UNIQUE_RANK = -1
REQUEST_SCHEMA = "bucket long, left array<long>, right array<long>, weights array<byte>"
RESPONSE_SCHEMA = "asker long, ranks array<long>"

# Maximum number of buckets that one block sends requests to.
FAN_OUT = 1_024


class RankRequest(NamedTuple):
    """A block's pairs to rank, and a ``finish`` callback that builds its output from the ranks.

    Duplicated pairs share a rank if and only if they are equal. A pair whose ``weights`` sum to less than two
    gets ``UNIQUE_RANK``.
    """

    left: np.ndarray
    right: np.ndarray
    finish: Callable[[np.ndarray], Arrays]
    weights: np.ndarray | int = 1


def rank_pairs(
    df: DataFrame,
    n_blocks: int,
    build_request: Callable[[Arrays], RankRequest],
    schema: str,
    tasks: int,
    numbered: bool = True,
    n_ranges: int = 1,
) -> DataFrame:
    """Rank pairs across all blocks and return the rows produced by each block's ``finish`` callback.

    ``build_request`` runs on each block before and after the sort, so it must be deterministic.
    If ``numbered`` is false, all non-unique pairs get rank 0, which makes responses much smaller. When the blocks are
    intermediate buckets, each covers one of ``n_ranges`` hash ranges, with ``n_blocks`` blocks per range.
    """
    n_levels = max(math.ceil(math.log(n_blocks, FAN_OUT)), 1)
    fan_out = math.ceil(n_blocks ** (1 / n_levels))
    n_subranges = n_ranges * fan_out

    def partition_request(block: Arrays) -> Arrays:
        pairs = _deduplicate_request_pairs(build_request(block))
        ranges, offsets = np.unique(
            (pairs.order >> 32) * n_subranges >> 32, return_index=True
        )
        buckets = (
            ranges.view(np.int64) + block["number"][0] // n_subranges * n_subranges
        )
        packed = (
            _to_list_array(values, offsets)
            for values in (pairs.left, pairs.right, pairs.weights)
        )
        return dict(zip(("bucket", "left", "right", "weights"), (buckets, *packed)))

    def merge_requests(bucket: Arrays) -> RankRequest:
        left, right, weights = (
            np.concatenate(bucket[name]) for name in ("left", "right", "weights")
        )
        starts = np.cumsum([0, *map(len, bucket["left"])])[:-1]
        return RankRequest(
            left,
            right,
            lambda ranks: {
                "asker": bucket["asker"],
                "ranks": _to_list_array(ranks, starts),
            },
            weights,
        )

    def rank_bucket(bucket: Arrays) -> Arrays:
        request = merge_requests(bucket)
        pairs = _deduplicate_pairs(request.left, request.right, request.weights)
        ranks = pairs.places * n_subranges + bucket["number"][0] if numbered else 0
        return request.finish(
            np.where(pairs.weights[pairs.places] > 1, ranks, UNIQUE_RANK)
        )

    def apply_responses(block: Arrays, responses: Arrays) -> Arrays:
        request = build_request(block)
        ranks = np.concatenate(
            [responses["ranks"][row] for row in np.argsort(responses["bucket"])]
        )
        return request.finish(ranks[_deduplicate_request_pairs(request).places[:-1]])

    # Use the same DataFrame for the request and response steps so that Spark reuses the shuffle.
    df = df.withColumn("number", col(BLOCK))
    requests = apply_per_group([df], [BLOCK], partition_request, REQUEST_SCHEMA, tasks)
    requests = requests.toDF("asker", BLOCK, "left", "right", "weights")
    if n_levels == 1:
        responses = apply_per_group(
            [requests.withColumn("number", col(BLOCK))],
            [BLOCK],
            rank_bucket,
            RESPONSE_SCHEMA,
            tasks,
        )
    else:
        responses = rank_pairs(
            requests,
            math.ceil(n_blocks / fan_out),
            merge_requests,
            RESPONSE_SCHEMA,
            tasks,
            numbered,
            n_subranges,
        )
    return apply_per_group(
        [df, responses.toDF("bucket", BLOCK, "ranks")],
        [BLOCK],
        apply_responses,
        schema,
        tasks,
    )


class _DistinctPairs(NamedTuple):
    """Sorted distinct pairs, their total weights capped at two, and each input pair's index among them."""

    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    weights: np.ndarray
    places: np.ndarray


def _deduplicate_request_pairs(request: RankRequest) -> _DistinctPairs:
    """Deduplicate a request's pairs, appending a zero-weight sentinel so that even an empty block gets a response."""
    columns = (
        request.left,
        request.right,
        np.broadcast_to(request.weights, request.left.shape),
    )
    return _deduplicate_pairs(
        *(np.append(values, 0).astype(np.int64, copy=False) for values in columns)
    )


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> _DistinctPairs:
    """Deduplicate pairs, sorting by hash first. Any sort order finds duplicates, and hashes are evenly distributed."""
    hashes = (
        left.view(np.uint64) * FIBONACCI_HASH_MULTIPLIER + right.view(np.uint64)
    ) * FIBONACCI_HASH_MULTIPLIER
    order = np.argsort(hashes)
    if ((np.diff(hashes[order]) == 0) & (np.diff(left[order]) != 0)).any():
        order = np.lexsort((left, hashes))
    is_new = np.append(True, (np.diff(left[order]) | np.diff(right[order])) != 0)
    first_indices = order[is_new]
    inverse = np.empty_like(order)
    inverse[order] = is_new.cumsum() - 1
    totals = np.minimum(np.bincount(inverse, weights), 2).astype(np.int8)
    return _DistinctPairs(
        hashes[first_indices],
        left[first_indices],
        right[first_indices],
        totals,
        inverse,
    )


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
