"""NumPy routines for t-SNE on one block of points. Embedding coordinates are stored as complex numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wristwise.operators.tasks import DISTANCE_BATCH_CELLS, squared_distances

STEPS_PER_PASS = 30
MOMENTUM = 0.8
MIN_GAIN = 0.01
MAX_STEP_SIZE = 5.0

# Bounds and iteration count of the binary search for log2 of the Gaussian precision.
PRECISION_RANGE, HALVINGS = (-40.0, 60.0), 32


def find_nearest_neighbours(
    points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and squared distances of up to ``k`` nearest neighbours of each point."""
    distances = np.vstack(list(squared_distances(points, points)))
    np.fill_diagonal(distances, np.inf)
    neighbours = _argsort_smallest_k(distances, min(k, len(points) - 1))
    # Recompute from coordinate differences so that a pair's distance is identical in every block.
    return neighbours, np.square(points[:, None] - points[neighbours]).sum(axis=2)


def _argsort_smallest_k(values: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices of each row's stable argsort, without sorting the whole row."""
    kth_value = np.partition(values, k - 1, axis=1)[:, [k - 1]]
    below = values < kth_value
    tied = values == kth_value
    selected = below | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - below.sum(axis=1, keepdims=True))
    )
    columns = np.nonzero(selected)[1].reshape(len(values), k)
    return np.take_along_axis(
        columns,
        np.take_along_axis(values, columns, 1).argsort(axis=1, kind="stable"),
        1,
    )


def select_distinct_neighbours(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each row's candidates and return the ``k`` nearest ids and distances, breaking ties by id."""
    order = np.lexsort((ids, distances), axis=1)
    is_duplicate = np.zeros(ids.shape, bool)
    is_duplicate[:, 1:] = np.diff(np.take_along_axis(ids, order, 1), axis=1) == 0
    selected = np.take_along_axis(
        order, is_duplicate.argsort(axis=1, kind="stable")[:, :k], 1
    )
    return np.take_along_axis(ids, selected, 1), np.take_along_axis(
        distances, selected, 1
    )


def compute_affinities(distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Convert each row of squared distances to Gaussian affinities that sum to 1 and have the given perplexity."""
    shifted = distances - distances.min(axis=1, keepdims=True)
    low, high = PRECISION_RANGE
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        exponents = shifted * np.exp2(middle)
        weights = np.exp(-exponents)
        total = weights.sum(axis=1, keepdims=True)
        above_target = np.log(total) + (weights * exponents).sum(
            axis=1, keepdims=True
        ) / total > np.log(perplexity)
        low = np.where(above_target, middle, low)
        high = np.where(above_target, high, middle)
    return weights / total


@dataclass(frozen=True)
class FarField:
    """Grid approximation of the points outside a block.

    Each cell has a centroid (``centres``), a point count (``counts``) and a mean squared distance to the
    centroid (``spreads``).
    """

    centres: np.ndarray
    counts: np.ndarray
    spreads: np.ndarray

    @classmethod
    def nobody(cls) -> FarField:
        return cls(np.empty(0, complex), np.empty(0), np.empty(0))


@dataclass(frozen=True)
class AttractionEdges:
    """Weighted edges from a block's points, which come first in the coordinate array, to neighbours in any block."""

    owners: np.ndarray
    others: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, owners: np.ndarray, neighbours: np.ndarray, weights: np.ndarray
    ) -> AttractionEdges:
        """Merge the duplicate edges of mutual neighbours, and sort so that sums are independent of input order."""
        pairs, inverse = np.unique(owners << 32 | neighbours, return_inverse=True)
        return cls(*np.divmod(pairs, 2**32), np.bincount(inverse, weights))

    def pull(self, coords: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        """Compute the attractive force on each of the block's points, given its ``displacement`` so far in this pass.

        A neighbour in another block is assumed to have an equal and opposite displacement. If it were treated as
        fixed, both points would cover the full distance and swap positions.
        """
        deltas = coords[self.others] - coords[self.owners]
        if len(coords) > len(displacement):
            deltas -= displacement[self.owners] * (self.others >= len(displacement))
        strengths = self.weights / (1 + deltas.real**2 + deltas.imag**2)
        return np.add.reduceat(
            deltas * strengths,
            np.searchsorted(self.owners, np.arange(len(displacement))),
        )


def run_descent_pass(
    coords: np.ndarray,
    edges: AttractionEdges,
    far_field: FarField,
    repulsion_scale: float,
    exaggeration: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one gradient descent pass and return the block's new coordinates and per-point Student-t kernel sums.

    ``repulsion_scale`` is the number of points in the embedding times the block's share of the total kernel sum.
    It stands in for normalizing over the whole embedding. The learning rate is that number of points divided by
    the exaggeration.
    """
    coords = coords.copy()
    local_coords = coords[: edges.owners[-1] + 1]
    start = local_coords.copy()
    velocity = np.zeros_like(local_coords)
    gains = np.ones(len(local_coords))
    for _ in range(STEPS_PER_PASS):
        repulsion, kernel_sums = _compute_repulsion(local_coords, far_field)
        force = edges.pull(
            coords, local_coords - start
        ) + repulsion * repulsion_scale / (kernel_sums.sum() * exaggeration)
        gains = np.maximum(
            np.where((force * velocity.conj()).real > 0, gains + 0.2, gains * 0.8),
            MIN_GAIN,
        )
        velocity = MOMENTUM * velocity + gains * force
        velocity /= np.maximum(np.abs(velocity) / MAX_STEP_SIZE, 1)
        local_coords += velocity
    return local_coords, kernel_sums


def _compute_repulsion(
    coords: np.ndarray, far_field: FarField
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's unnormalized repulsive force and its Student-t kernel sum over all other points.

    The force is the sum of the coordinate differences, weighted by the squared kernel.
    """
    sources = np.concatenate([coords, far_field.centres])
    counts = np.concatenate([np.ones(len(coords)), far_field.counts])
    softening = 1 + np.concatenate([np.zeros(len(coords)), far_field.spreads])
    left = np.column_stack(
        [-2 * coords.real, -2 * coords.imag, np.abs(coords) ** 2, np.ones(len(coords))]
    )
    right = np.vstack(
        [
            sources.real,
            sources.imag,
            np.ones(len(sources)),
            np.abs(sources) ** 2 + softening,
        ]
    )
    moments, sums = counts[:, None] * right[:3].T, []
    for chunk in np.array_split(
        left, max(len(coords) * len(sources) // DISTANCE_BATCH_CELLS, 1)
    ):
        kernel = chunk @ right
        kernel_sums = np.reciprocal(kernel, out=kernel) @ counts - 1
        sums.append(
            np.column_stack([np.square(kernel, out=kernel) @ moments, kernel_sums])
        )
    x, y, total, kernel_sums = np.vstack(sums).T
    return coords * total - (x + 1j * y), kernel_sums
