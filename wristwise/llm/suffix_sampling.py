"""Content-defined sampling of a small set of suffixes that represent all windows of a text.

A position is an anchor (minimizer) if its four bytes have the lowest hash among ``spacing`` consecutive positions.
The bytes from one anchor to the next form a phrase. A window is represented by the anchor of its first ``spacing``
positions. Equal windows have that anchor at the same offset, followed by the same phrases, called the suffix's core.
A window can therefore repeat only if the core of its suffix does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

GRAM_BYTES = 4
PROBE_BYTES = 4_096

# 2**32 divided by the golden ratio, the multiplier used in Fibonacci hashing.
GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)


def max_anchor_spacing(window_size: int) -> int:
    """Return the largest spacing at which every window of ``window_size`` bytes contains a complete phrase."""
    return (window_size - GRAM_BYTES + 1) // 2


def find_redundant_periods(
    data: bytes, text_offsets: np.ndarray, window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of whole periods that can be skipped in long runs, where nearly every position would be an anchor.

    The run continues for two window lengths after each range. That remainder contains every window of the run,
    and each of them still repeats.
    """
    for start, text_end in zip(text_offsets.tolist(), text_offsets[1:].tolist()):
        while start + PROBE_BYTES + 2 * window_size <= text_end:
            period = (
                data.find(
                    data[start : start + window_size],
                    start + 1,
                    start + 2 * window_size,
                )
                - start
            )
            skip_bytes = PROBE_BYTES // period * period if period > 0 else 0
            end = start + skip_bytes + 2 * window_size
            if skip_bytes and data[start : end - period] == data[start + period : end]:
                yield start, start + skip_bytes
                start += skip_bytes
            else:
                start += PROBE_BYTES


def sample_suffixes(
    data: bytes, text_offsets: np.ndarray, window_size: int, spacing: int
) -> np.ndarray:
    """Return a matrix with one column per sampled suffix of the texts in ``data``, delimited by ``text_offsets``.

    The five rows are the start and end of the suffix's first phrase, the number of phrases in its core, the
    start of the first window it represents, and the number of consecutive windows it represents (possibly zero).
    """
    samples = [np.empty((5, 0), np.int64)]
    for start, end in zip(text_offsets, text_offsets[1:]):
        if end - start >= window_size:
            samples.append(
                _sample_text_suffixes(data[start:end], window_size, spacing)
                + [[start], [start], [0], [start], [0]]
            )
    return np.hstack(samples)


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = (
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _sample_text_suffixes(text: bytes, window_size: int, spacing: int) -> np.ndarray:
    minimizers = _find_minimizer_positions(text, spacing)
    window_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    anchors = minimizers[window_starts]
    n_windows = np.maximum(
        np.minimum(window_starts[1:], len(text) - window_size + 1) - window_starts[:-1],
        0,
    )
    # Every window extends at least window_size - spacing + 1 bytes past its anchor. The core ends at the last
    # anchor determined by those bytes.
    core_ends = (
        np.searchsorted(
            window_starts,
            anchors[:-1] + (window_size - 2 * spacing - GRAM_BYTES + 2),
            "right",
        )
        - 1
    )
    return np.array(
        [
            anchors[:-1],
            anchors[1:],
            core_ends - np.arange(len(core_ends)),
            window_starts[:-1],
            n_windows,
        ]
    )


def _find_minimizer_positions(data: bytes, spacing: int) -> np.ndarray:
    """Return the leftmost position with the minimum hash in each sliding window of ``spacing`` positions."""
    hashes = (
        np.ndarray(len(data) - GRAM_BYTES + 1, "<u4", data, strides=1)
        * GOLDEN_RATIO_MULTIPLIER
    )
    min_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while width < spacing:
        step = min(width, spacing - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    return min_keys & (2**31 - 1)
