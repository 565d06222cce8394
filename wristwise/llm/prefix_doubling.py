"""Remove long repeated substrings by computing suffix array ranks with distributed prefix doubling.

Suffixes are initially ranked by their leading phrases (see ``suffix_sampling``). Then, for k = 2, 4, 8 and so on,
each suffix's rank is paired with that of the suffix k phrases later, and the pairs are sorted and reranked
across the cluster (Manber and Myers, 1993). A suffix leaves the loop once its rank is unique or covers its
entire core. The few window bytes on either side of the core are compared last, which makes the result
byte-exact.

With a spacing of 1, every byte is a phrase and this is the textbook algorithm. A wider spacing gives the same
result while sorting about 2 / spacing as many pairs. Texts are hash-partitioned by id into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from wristwise.llm.batches import lengths_to_offsets, without_ranges
from wristwise.llm.documents import ID, TEXT, deduplicate_by_id, valid_utf8_text
from wristwise.llm.pair_ranking import BLOCK, UNIQUE_RANK, RankRequest, rank_pairs
from wristwise.llm.suffix_sampling import (
    sample_suffixes,
    hash_byte_ranges,
    find_redundant_periods,
    max_anchor_spacing,
)
from wristwise.operators.tasks import Arrays
from wristwise.session import partition_count, shuffle_file_cleanup, stage
from wristwise.sources.tables import union_by_name

BLOCK_BYTES = 2**22
TEXT_BLOCKS_PER_TASK = 6
SUFFIX_BLOCKS_PER_TASK = 36
INITIAL_REACH = 2

# Only the first four fields change between rounds, so later rounds store zeros in the others.
SUFFIX_DTYPE = np.dtype(
    [
        ("position", "i4"),  # Index of the suffix's first phrase within its block.
        ("depth", "i4"),  # Number of phrases in the core.
        ("reach", "i4"),  # Maximum number of phrases covered by the rank.
        ("rank", "i8"),
        ("first", "i4"),  # Start offset of the first window the suffix represents.
        ("n_windows", "i4"),
        (
            "variant",
            "i8",
        ),  # Distinguishes suffixes with the same core but different windows.
        (
            "sequel",
            "u1",
        ),  # Short hash of the bytes after the core that all its windows include.
    ]
)
SUFFIXES_SCHEMA = "finished boolean, suffixes binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Sentinel variant for a suffix whose windows are all duplicates and are not needed for further comparisons.
RESOLVED = -2


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    spacing: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text; matches never span text boundaries.
    Returns one row per distinct document: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end
    exclusive) and the ``kept`` bytes, which may start or end mid-character. Nothing is removed from null texts or
    those under ``length`` bytes. ``doc_id`` must be an integer. Short-period runs are cheap regardless of length.
    """
    spacing = spacing or max(min(length // 3, max_anchor_spacing(length)), 1)
    if not 1 <= spacing <= max_anchor_spacing(length):
        raise ValueError(
            f"A spacing of {spacing} does not fit strings of {length} bytes."
        )
    spark = docs.sparkSession
    search = _RepeatSearch(length, spacing)
    texts = deduplicate_by_id(docs.select(ID, TEXT)).select(
        ID, valid_utf8_text().cast("binary").alias(TEXT)
    )
    n_bytes = (
        texts.agg(F.sum(octet_length(TEXT) + SUFFIX_DTYPE.itemsize)).first()[0] or 0
    )
    n_blocks = partition_count(spark, n_bytes, block_bytes)
    texts = texts.withColumn(BLOCK, pmod(xxhash64(ID), lit(n_blocks)))

    def rerank(
        df: DataFrame,
        make_request: Callable[[Arrays], RankRequest],
        schema: str = SUFFIXES_SCHEMA,
    ) -> DataFrame:
        blocks_per_task = (
            TEXT_BLOCKS_PER_TASK if TEXT in df.columns else SUFFIX_BLOCKS_PER_TASK
        )
        n_tasks = max(
            min(n_blocks, spark.sparkContext.defaultParallelism),
            n_blocks // blocks_per_task,
        )
        return rank_pairs(
            df,
            n_blocks,
            make_request,
            schema,
            n_tasks,
            numbered=schema == SUFFIXES_SCHEMA,
        )

    with shuffle_file_cleanup(spark):
        rounds, prefix_length = [
            stage(rerank(texts, search.by_first_phrases))
        ], INITIAL_REACH
        while not (unfinished := rounds[-1].where(~col("finished"))).isEmpty():
            rounds.append(
                stage(rerank(unfinished, partial(search.by_doubling, prefix_length)))
            )
            prefix_length *= 2
        candidates = stage(
            rerank(
                rerank(union_by_name(rounds), search.by_margins),
                search.by_contested_core,
            )
        )
    texts_and_suffixes = union_by_name([texts, candidates.withColumn(ID, lit(0))]).drop(
        "finished"
    )
    return rerank(texts_and_suffixes, search.by_windows, RESULT_SCHEMA).drop(BLOCK)


@dataclass(frozen=True)
class _RepeatSearch:
    """Build a block's rank request for each round.

    Offsets are byte positions in the block's shortened texts, concatenated in id order.
    """

    length: int
    spacing: int

    def by_first_phrases(self, block: Arrays) -> RankRequest:
        data, bounds, _ = self._shortened(*_texts(block)[1:])
        starts, ends, depth, first, n_windows = sample_suffixes(
            data, bounds, self.length, self.spacing
        )
        position = np.arange(len(starts))
        n_phrases = np.minimum(depth, INITIAL_REACH)

        def apply_ranks(ranks: np.ndarray) -> Arrays:
            idx = np.flatnonzero(ranks != UNIQUE_RANK)
            core_ends = ends[idx + depth[idx] - 1]
            last_ends = first[idx] + n_windows[idx] + self.length - 1
            margin_hashes = 3 * hash_byte_ranges(
                data, first[idx], starts[idx]
            ) + hash_byte_ranges(data, core_ends, last_ends)
            tail_hashes = (
                hash_byte_ranges(
                    data, core_ends, starts[idx] + self.length - self.spacing + 1
                )
                % 256
            )
            rank_fields = idx, depth[idx], np.full(len(idx), INITIAL_REACH), ranks[idx]
            return _pack_suffixes(
                np.rec.fromarrays(
                    [
                        *rank_fields,
                        first[idx],
                        n_windows[idx],
                        margin_hashes,
                        tail_hashes,
                    ],
                    SUFFIX_DTYPE,
                )
            )

        return RankRequest(
            hash_byte_ranges(data, starts, ends[position + n_phrases - 1]),
            n_phrases,
            apply_ranks,
        )

    def by_doubling(self, prefix_length: int, block: Arrays) -> RankRequest:
        """Double the ranked prefix. A suffix's last step is shorter, so the halves overlap and end with its core."""
        suffixes = _unpack_suffixes(block)
        active = suffixes[suffixes["depth"] > prefix_length]
        step = np.minimum(prefix_length, active["depth"] - prefix_length)
        successors = suffixes.take(
            np.searchsorted(suffixes["position"], active["position"] + step),
            mode="clip",
        )
        has_successor = successors["position"] == active["position"] + step
        active, successors, step = (
            active[has_successor],
            successors[has_successor],
            step[has_successor],
        )

        def apply_ranks(ranks: np.ndarray) -> Arrays:
            active["rank"], active["reach"] = ranks, 2 * prefix_length
            active["first"] = active["n_windows"] = active["variant"] = active[
                "sequel"
            ] = 0
            return _pack_suffixes(active[ranks != UNIQUE_RANK])

        return RankRequest(
            active["rank"] * self.length + step, successors["rank"], apply_ranks
        )

    def by_margins(self, block: Arrays) -> RankRequest:
        """Rank suffixes by core and margins (the surrounding bytes). If both match, all windows are duplicates."""
        suffixes = _unpack_suffixes(block)
        initial = suffixes[suffixes["reach"] == INITIAL_REACH]
        final = suffixes[suffixes["reach"] >= suffixes["depth"]]
        candidates = initial[np.searchsorted(initial["position"], final["position"])]
        # Ranks from different rounds can collide, so include the depth to disambiguate them.
        candidates["rank"] = final["rank"] * self.length + final["depth"]
        candidates = candidates[candidates["n_windows"] > 0]

        def apply_ranks(ranks: np.ndarray) -> Arrays:
            candidates["variant"] = ranks
            return _pack_suffixes(candidates)

        return RankRequest(candidates["rank"], candidates["variant"], apply_ranks)

    def by_contested_core(self, block: Arrays) -> RankRequest:
        """Limit per-window comparison to (core, ``sequel``) groups that contain a suffix with unique margins."""
        candidates = _unpack_suffixes(block)
        is_unconfirmed = candidates["variant"] == UNIQUE_RANK
        tail_hashes = candidates["sequel"].astype(np.int64)

        def apply_ranks(ranks: np.ndarray) -> Arrays:
            has_match, needs_comparison = (
                ranks.reshape(2, len(candidates)) != UNIQUE_RANK
            )
            # Overwrite fields that are no longer needed with constants so they compress well.
            candidates["position"] = candidates["depth"] = candidates["sequel"] = 0
            candidates["rank"][~needs_comparison] = candidates["variant"][
                ~needs_comparison
            ] = RESOLVED
            return _pack_suffixes(candidates[has_match])

        weights = np.append(np.ones(len(candidates)), 2 * is_unconfirmed)
        return RankRequest(
            np.tile(candidates["rank"], 2),
            np.append(tail_hashes, ~tail_hashes),
            apply_ranks,
            weights,
        )

    def by_windows(self, block: Arrays) -> RankRequest:
        """Compare the windows of unique variants with each other and with one representative of each other variant."""
        (ids, original_data, bounds), candidates = _texts(block), _unpack_suffixes(
            block
        )
        data, _, restore_offsets = self._shortened(original_data, bounds)
        unconfirmed = candidates[candidates["variant"] == UNIQUE_RANK]
        confirmed = candidates[candidates["variant"] != UNIQUE_RANK]
        references = confirmed[confirmed["variant"] != RESOLVED]
        to_compare = np.concatenate(
            [
                unconfirmed,
                references[np.unique(references["variant"], return_index=True)[1]],
            ]
        )
        starts = _window_starts(to_compare)
        n_unconfirmed = unconfirmed["n_windows"].sum()

        def apply_ranks(ranks: np.ndarray) -> Arrays:
            duplicate_starts = starts[:n_unconfirmed][
                ranks[:n_unconfirmed] != UNIQUE_RANK
            ]
            first_starts = np.sort(np.append(duplicate_starts, confirmed["first"]))
            last_starts = np.sort(
                np.append(
                    duplicate_starts, confirmed["first"] + confirmed["n_windows"] - 1
                )
            )
            ranges = restore_offsets(first_starts), restore_offsets(
                last_starts + self.length
            )
            return {ID: ids, "n_bytes": np.diff(bounds)} | _remove_ranges(
                original_data, bounds, *ranges
            )

        hashes = hash_byte_ranges(data, starts, starts + self.length)
        weights = 1 + (np.arange(len(starts)) >= n_unconfirmed)
        return RankRequest(
            hashes,
            np.repeat(to_compare["rank"], to_compare["n_windows"]),
            apply_ranks,
            weights,
        )

    def _shortened(
        self, data: bytes, bounds: np.ndarray
    ) -> tuple[bytes, np.ndarray, Callable]:
        """Drop redundant periods from long runs.

        Returns the shortened texts, their bounds, and a function that maps offsets back to the original texts.
        """
        redundant = np.array(
            list(find_redundant_periods(data, bounds, self.length)), np.int64
        ).reshape(-1, 2)
        starts = redundant[:, 0]
        skipped = lengths_to_offsets(redundant[:, 1] - redundant[:, 0])

        def restore_offsets(offsets: np.ndarray) -> np.ndarray:
            return offsets + skipped[np.searchsorted(starts - skipped[:-1], offsets)]

        return (
            without_ranges(data, redundant),
            bounds - skipped[np.searchsorted(starts, bounds)],
            restore_offsets,
        )


def _remove_ranges(
    data: bytes, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Arrays:
    """Merge sorted ranges that are adjacent or overlap within a text, then remove them."""
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    removed = [[] for _ in bounds[1:]]
    for doc_index, start, end in zip(
        doc_indices[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
    ):
        removed[doc_index].append((start - bounds[doc_index], end - bounds[doc_index]))
    texts = (data[doc_start:doc_end] for doc_start, doc_end in zip(bounds, bounds[1:]))
    return {"removed": removed, "kept": list(map(without_ranges, texts, removed))}


def _texts(block: Arrays) -> tuple[list[int], bytes, np.ndarray]:
    ids, texts = zip(
        *sorted(row for row in zip(block[ID], block[TEXT]) if row[1] is not None)
    )
    return list(ids), b"".join(texts), lengths_to_offsets(list(map(len, texts)))


def _unpack_suffixes(block: Arrays) -> np.ndarray:
    suffixes = np.frombuffer(
        b"".join(map(zstandard.decompress, filter(None, block["suffixes"]))),
        SUFFIX_DTYPE,
    )
    return suffixes[np.argsort(suffixes["position"], kind="stable")]


def _pack_suffixes(suffixes: np.ndarray) -> Arrays:
    """Compress a block's suffixes into one row, marked ``finished`` once every rank covers its core."""
    finished = bool((suffixes["reach"] >= suffixes["depth"]).all())
    return {
        "finished": [finished],
        "suffixes": [zstandard.compress(suffixes.tobytes(), 1)],
    }


def _window_starts(suffixes: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(suffixes["n_windows"])
    return np.repeat(
        suffixes["first"] - offsets[:-1], suffixes["n_windows"]
    ) + np.arange(offsets[-1])
