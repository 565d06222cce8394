"""Vectorised byte-pair encoding (BPE) merges over batches of short sequences.

Sequences are bucketed by length and padded into matrices. Each iteration merges the leftmost lowest-ranked
pair in every row, shrinks the matrix by one column and drops the finished rows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Mapping, Sequence

import numpy as np

from wristwise.llm.batches import lengths_to_offsets

PADDING = -1
NO_RANK = np.iinfo(np.int32).max
BUCKET_WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
MATRIX_CELLS = 2**18

# 2**64 divided by the golden ratio, as used in Fibonacci hashing.
FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: $TOKENIZER_DIR). Executors never open it."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, file_name)


class PairIndex:
    """An open-addressing hash table for vectorised index lookups in a list of distinct pairs."""

    def __init__(self, pairs: Sequence[tuple[int, int]]) -> None:
        self.missing = len(pairs)
        self.bits = (8 * len(pairs) + 1).bit_length()
        self.keys = np.append(
            self._key(*np.array(pairs, np.int64).reshape(-1, 2).T),
            np.iinfo(np.int64).min,
        )
        self.slots = np.full(2**self.bits, self.missing, np.int32)
        pending = np.arange(len(pairs))
        slots = self._slot(self.keys[:-1])
        while len(pending):
            is_free = self.slots[slots] == self.missing
            self.slots[slots[is_free]] = pending[is_free]
            collided = self.slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self.slots)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair, or ``missing`` if it is not in the table."""
        keys = self._key(left, right).ravel()
        slots = self._slot(keys)
        indices = self.slots[slots]
        pending = np.flatnonzero(
            (indices != self.missing) & (self.keys[indices] != keys)
        )
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.slots)
            indices[pending] = probed = self.slots[slots[pending]]
            pending = pending[
                (probed != self.missing) & (self.keys[probed] != keys[pending])
            ]
        return indices.reshape(left.shape)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * FIBONACCI_HASH_MULTIPLIER)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)


class MergeRules:
    """BPE merge rules that map a pair of adjacent symbols to its rank and merged symbol."""

    def __init__(
        self, vocab: Mapping[Sequence, int], ranks: Mapping[Sequence, int]
    ) -> None:
        """``vocab`` maps strings or bytes to ids. Symbols whose concatenation is in ``ranks`` merge at that rank."""
        rules = [
            (vocab[token[:split]], vocab[token[split:]], rank, vocab[token])
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        self.pairs = PairIndex([rule[:2] for rule in rules])
        self.ranks = np.array([*(rule[2] for rule in rules), NO_RANK], np.int32)
        self.merged = np.array([*(rule[3] for rule in rules), PADDING], np.int32)
        self._by_key: dict[int, tuple[int, int]] = {}

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence delimited by ``offsets`` until no rule applies; return the new symbols and offsets."""
        result = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero((buckets == bucket) & (lengths > 1))
            batch_size = MATRIX_CELLS // width
            for start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[start : start + batch_size]
                in_bounds = np.arange(width) < lengths[rows, None]
                positions = (offsets[rows, None] + np.arange(width))[in_bounds]
                matrix = np.full((len(rows), width + 2), PADDING, np.int32)
                matrix[:, 1:-1][in_bounds] = result[positions]
                result[positions] = self._merge_rows(matrix)[:, 1:-1][in_bounds]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            result[offsets[row] : offsets[row + 1]] = self._merge_long(
                result[offsets[row] : offsets[row + 1]]
            )
        is_symbol = result != PADDING
        return result[is_symbol], lengths_to_offsets(is_symbol)[offsets]

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The first and last columns are padding, so every symbol has two neighbours."""
        result = np.full_like(matrix, PADDING)
        rows = np.arange(len(matrix))
        ranks = self.ranks[self.pairs.find(matrix[:, :-1], matrix[:, 1:])]
        while True:
            pos = ranks.argmin(axis=1)
            active = ranks[np.arange(len(rows)), pos] != NO_RANK
            result[rows[~active], : matrix.shape[1]] = matrix[~active]
            if not active.any():
                return result
            rows = rows[active]
            matrix = matrix[active]
            ranks = ranks[active]
            pos = pos[active]
            row_indices = np.arange(len(rows))
            merged = self.merged[
                self.pairs.find(matrix[row_indices, pos], matrix[row_indices, pos + 1])
            ]
            prefix_mask = np.arange(matrix.shape[1] - 1) < pos[:, None]
            matrix = np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[row_indices, pos] = merged
            ranks[row_indices, pos - 1] = self.ranks[
                self.pairs.find(matrix[row_indices, pos - 1], merged)
            ]
            ranks[row_indices, pos] = self.ranks[
                self.pairs.find(merged, matrix[row_indices, pos + 1])
            ]

    def _merge_long(self, sequence: np.ndarray) -> list[int]:
        """Merge a long sequence using a heap, in the same order as ``_merge_rows`` but without its quadratic cost."""
        if not self._by_key:
            self._by_key.update(
                zip(
                    self.pairs.keys.tolist(),
                    zip(self.ranks.tolist(), self.merged.tolist()),
                )
            )
        symbols = [PADDING, *sequence.tolist(), PADDING]
        prev_pos = memoryview(np.arange(len(symbols)) - 1)
        next_pos = memoryview(np.arange(len(symbols)) + 1)
        heap: list[int] = []

        def get_rule(pos: int) -> tuple[int, int]:
            return self._by_key.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], (NO_RANK, PADDING)
            )

        def push_candidate(pos: int) -> None:
            if (rank := get_rule(pos)[0]) != NO_RANK:
                heapq.heappush(heap, rank * len(symbols) + pos)

        for pos in range(1, len(sequence)):
            push_candidate(pos)
        while heap:
            queued_rank, pos = divmod(heapq.heappop(heap), len(symbols))
            rank, merged = get_rule(pos)
            if rank == queued_rank:
                symbols[pos], symbols[next_pos[pos]] = merged, PADDING
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[1:-1]
