"""Find periodic runs in a tile of words, for one power-of-two band of periods.

For period q, position i *matches* if words i and i + q are equal. A run is a maximal range of matches plus the
following q words. *Boundaries* are spaced so that the matching range of every qualifying run contains at least
one. Two Z-functions then give the match length on each side of a boundary for all periods at once (Main and
Lorentz, 1984). Running time is linear in the tile size, even if all of its words are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wristwise.llm.batches import lengths_to_offsets

NUM_PROBES = 6

# (period, start, end), where [start, end) is the range of positions that match for that period.
Fragment = tuple[int, int, int]


@dataclass(frozen=True)
class PeriodBand:
    """The periods in ``[lowest, 2 * lowest)``, whose qualifying runs all have at least ``stride`` matches.

    A tile has a boundary every ``stride`` words in its ``core``, and overlaps adjacent tiles enough to cover
    the search window of each boundary.
    """

    lowest: int
    stride: int
    core: int

    @classmethod
    def of(
        cls, band_index: int, min_length: int, min_exponent: int, tile_words: int
    ) -> PeriodBand:
        min_period = 2**band_index
        stride = max(min_length - (2 * min_period - 1), (min_exponent - 1) * min_period)
        return cls(min_period, stride, stride * max(tile_words // stride, 1))

    def fragments(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        core_starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[int, Fragment]]:
        """Yield ``(tile index, fragment)`` pairs, given each tile's start, core start and end offset in ``words``."""
        counts = np.maximum(
            -(
                (core_starts - np.minimum(core_starts + self.core, ends - self.lowest))
                // self.stride
            ),
            0,
        )
        tiles = np.repeat(np.arange(len(counts)), counts)
        boundaries = (
            core_starts[tiles]
            + (np.arange(len(tiles)) - lengths_to_offsets(counts)[tiles]) * self.stride
        )
        is_candidate = self._promising(words, boundaries)
        open_fragments = {}
        for tile, boundary in zip(
            tiles[is_candidate].tolist(), boundaries[is_candidate].tolist()
        ):
            window_start = max(boundary - self.stride, int(starts[tile]))
            window = words[
                window_start : min(boundary + 2 * self.lowest + self.stride, ends[tile])
            ].tolist()
            for period, n_before, n_after in self._reaches(
                window, boundary - window_start
            ):
                start, end = open_fragments.get(
                    (tile, period), (boundary - n_before, boundary)
                )
                if boundary - n_before > end:
                    yield tile, (period, start, end)
                    start = boundary - n_before
                open_fragments[tile, period] = start, max(end, boundary + n_after)
        for (tile, period), (start, end) in open_fragments.items():
            yield tile, (period, start, end)

    def _promising(self, words: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries that may fall within a run.

        A run has at least half a stride of matches on one side of its boundary, so a few probes eliminate nearly
        all boundaries. A probe outside its tile can only cause a false positive, which the Z-functions then reject.
        """
        half_stride = (self.stride + 1) // 2
        is_candidate = np.zeros(len(boundaries), bool)
        probe_offsets = np.unique(
            np.linspace(0, half_stride - 1, NUM_PROBES).astype(np.int64)
        )
        for first_offset, *other_offsets in (probe_offsets, -1 - probe_offsets):
            probes = boundaries[:, None] + first_offset
            shifted = probes + np.arange(self.lowest, 2 * self.lowest)
            boundary_idx, period_idx = np.nonzero(
                words.take(probes, mode="clip") == words.take(shifted, mode="clip")
            )
            for offset in other_offsets:
                probes = boundaries[boundary_idx] + offset
                is_match = words.take(probes, mode="clip") == words.take(
                    probes + self.lowest + period_idx, mode="clip"
                )
                boundary_idx = boundary_idx[is_match]
                period_idx = period_idx[is_match]
            is_candidate[boundary_idx] = True
        return is_candidate

    def _reaches(
        self, window: list[int], boundary: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each period with its match lengths before and from the boundary, skipping multiples of smaller ones."""
        max_period = min(2 * self.lowest, len(window) - boundary) - 1
        forward_z = z_function(window[boundary:])
        backward_z = z_function(
            [
                *window[:boundary][::-1],
                -1,
                *window[self.lowest : boundary + max_period][::-1],
                -2,
            ]
        )
        smallest_period = 1
        for period in range(self.lowest, max_period + 1):
            n_before = backward_z[boundary + 1 + max_period - period]
            n_after = forward_z[period]
            if n_before + n_after >= self.stride:
                while smallest_period + forward_z[smallest_period] < period:
                    smallest_period += 1
                if smallest_period == period or period % smallest_period:
                    yield period, n_before, n_after


def z_function(items: list[int]) -> list[int]:
    """Return the length of the longest common prefix of ``items`` and each of its suffixes."""
    size = len(items)
    lengths, left, right = [size] * size, 0, 0
    for position in range(1, size):
        if position < right and lengths[position - left] < right - position:
            lengths[position] = lengths[position - left]
            continue
        left, right = position, max(right, position)
        while right < size and items[right] == items[right - left]:
            right += 1
        lengths[position] = right - left
    return lengths
