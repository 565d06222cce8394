"""NumPy routines for weighted k-means on a bounded set of points within one task.

Each iteration depends only on the points and the current centres. It can therefore also run on a summary of a
larger dataset, as long as the summary's bound guarantees that the omitted points do not affect the result.

The starts (initializations) usually share one dataset. To fit many small datasets in a batch, give the points
and weights a leading axis with one dataset per start.
"""

from __future__ import annotations

import numpy as np

from wristwise.operators.tasks import DISTANCE_BATCH_CELLS, draw_uniforms

MAX_ITERATIONS = 10_000
TIE_TOLERANCE = 1e-11

# Points closer than this are treated as identical when choosing initial centres.
SAME_POINT_TOLERANCE = 5e-7


def draw_waiting_times(
    weights: np.ndarray, hashes: np.ndarray, min_sq_dists: np.ndarray, step: int
) -> np.ndarray:
    """Draw an exponential waiting time per start and point. The argmin samples a point with k-means++ probabilities.

    ``min_sq_dists`` holds the squared distances to the nearest centre chosen so far (Arthur and Vassilvitskii, 2007).
    """
    rates = weights * min_sq_dists * (min_sq_dists >= SAME_POINT_TOLERANCE**2)
    n_starts = min_sq_dists.shape[-2]
    exponentials = -np.log(draw_uniforms(hashes, step * n_starts + np.arange(n_starts)))
    return np.divide(
        exponentials, rates, out=np.full_like(exponentials, np.inf), where=rates > 0
    )


def min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance to the nearest centre per start and point, or 1 if there are no centres yet."""
    if not centres.shape[1]:
        return np.ones((len(centres), len(points)))
    return np.minimum.reduce(
        [squares(points, centres[:, [i]])[:, 0] for i in range(centres.shape[1])]
    )


def add_centres(
    points: np.ndarray,
    weights: np.ndarray,
    hashes: np.ndarray,
    centres: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Add k-means++ centres while every start's minimum waiting time is below ``bounds[step, start]``."""
    min_sq_dists = min_squared_distances(points, centres)
    for step in range(centres.shape[1], len(bounds)):
        times = draw_waiting_times(weights, hashes, min_sq_dists, step)
        if not (times.min(axis=1) < bounds[step]).all():
            break
        new_centres = points[times.argmin(axis=1), None]
        min_sq_dists = np.minimum(
            min_sq_dists if step else np.inf, min_squared_distances(points, new_centres)
        )
        centres = np.concatenate([centres, new_centres], axis=1)
    return centres


def init_centres_batch(
    points: np.ndarray,
    weights: np.ndarray,
    hashes: np.ndarray,
    n_starts: int,
    n_centres: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres ``add_centres`` would draw per dataset and start, and each dataset's valid centre count."""
    dataset_indices = np.arange(len(points))[:, None]
    repeated_points = points.repeat(n_starts, axis=0)
    min_sq_dists = np.ones((len(points), n_starts, points.shape[1]))
    centres = []
    is_valid = []
    for step in range(n_centres):
        times = draw_waiting_times(
            weights[:, None], hashes[:, None], min_sq_dists, step
        )
        is_valid.append((times.min(axis=2) < np.inf).all(axis=1))
        centres.append(points[dataset_indices, times.argmin(axis=2)])
        sq_dists = squares(
            repeated_points, centres[-1].reshape(len(repeated_points), 1, -1)
        )
        min_sq_dists = np.minimum(
            min_sq_dists if step else np.inf, sq_dists.reshape(min_sq_dists.shape)
        )
    return np.stack(centres, axis=2), np.cumprod(is_valid, axis=0).sum(axis=0)


def run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    tolerance: float = 0.0,
    margin: float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm from every start and return the centres and a mask of converged starts.

    A start converges when its centres are the means of their points under both tie-breaking orders, so reassigning
    the points elsewhere gives the same clusters. ``margin`` is the smallest gap between the nearest and
    second-nearest centre distances of any point merged in the summary. A start stops early once its centres have
    moved far enough that a merged point could switch clusters.
    """
    points, centres = (
        np.asfortranarray(points) if points.ndim == 2 else points
    ), starts.copy()
    converged = np.zeros(len(centres), bool)
    active = np.arange(len(centres))

    def select_data(start_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            (points, weights)
            if points.ndim == 2
            else (points[start_indices], weights[start_indices])
        )

    for iteration in range(MAX_ITERATIONS):
        current, (active_points, active_weights) = centres[active], select_data(active)
        sq_dists = squares(active_points, current)
        means, weight_sums = cluster_means(
            active_points, active_weights, assign_labels(sq_dists), current
        )
        if (done := _has_converged(current, means, weight_sums, tolerance)).any():
            alt_labels = assign_labels(sq_dists[done], -1)
            means[done], weight_sums[done] = cluster_means(
                *select_data(active[done]), alt_labels, current[done]
            )
            done = _has_converged(current, means, weight_sums, tolerance)
        converged[active] = done
        for start in np.flatnonzero(~weight_sums.all(axis=1)):
            means[start, weight_sums[start].argmin()] = select_data(active[start])[0][
                find_farthest_point(sq_dists[start])
            ]
            done[start] = iteration > 0 and margin < np.inf
        active = active[~done]
        centres[active] = means[~done]
        if margin < np.inf:
            active = active[
                2 * np.linalg.norm(centres - starts, axis=2).max(axis=1)[active] + 1e-9
                < margin
            ]
        if not len(active):
            return centres, converged
    raise RuntimeError(f"K-means was still moving after {MAX_ITERATIONS} iterations")


def assign_labels(sq_dists: np.ndarray, tie_break: int = 1) -> np.ndarray:
    """Return the index of each point's nearest centre.

    Ties, including those within rounding error, go to the first centre, or the last if ``tie_break`` is -1.
    """
    cluster_ids = np.arange(sq_dists.shape[-2], dtype=np.int32)[::-tie_break]
    is_nearest = sq_dists <= sq_dists.min(axis=-2, keepdims=True) * (1 + TIE_TOLERANCE)
    return cluster_ids[(is_nearest * cluster_ids[:, None]).max(axis=-2)]


def find_farthest_point(sq_dists: np.ndarray) -> int:
    """Return the index of the first point farthest from its nearest centre, used to reseed an empty cluster."""
    min_sq_dists = sq_dists.min(axis=0)
    return np.argmax(min_sq_dists >= min_sq_dists.max() * (1 - 1e-9))


def cluster_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and total weight per start and cluster. An empty cluster keeps its centre."""
    member_weights = (
        labels[:, None] == np.arange(centres.shape[1])[:, None]
    ) * weights[..., None, :]
    weight_sums = member_weights.sum(axis=2, keepdims=True)
    return (
        np.divide(
            member_weights @ points,
            weight_sums,
            out=centres.copy(),
            where=weight_sums > 0,
        ),
        weight_sums[:, :, 0],
    )


def squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances indexed by start, centre and point, computed in chunks that fit the CPU cache."""
    n_points = points.shape[-2]
    sq_dists = np.empty((*centres.shape[:2], n_points))
    chunk_size = max(DISTANCE_BATCH_CELLS // centres.size, 256)
    for offset in range(0, n_points, chunk_size):
        diffs = (
            points[..., None, offset : offset + chunk_size, :].mT
            - centres[:, :, :, None]
        )
        np.einsum(
            "scap,scap->scp",
            diffs,
            diffs,
            out=sq_dists[:, :, offset : offset + chunk_size],
        )
    return sq_dists


def _has_converged(
    centres: np.ndarray, means: np.ndarray, weight_sums: np.ndarray, tolerance: float
) -> np.ndarray:
    max_shift = 1e-12 * np.maximum(np.abs(centres).max(axis=(1, 2)), 100)
    if tolerance:
        first, second = np.triu_indices(centres.shape[1], 1)
        max_shift += tolerance * np.linalg.norm(
            centres[:, first] - centres[:, second], axis=2
        ).min(axis=1, initial=1)
    return weight_sums.all(axis=1) & (
        ((means - centres) ** 2).sum(axis=2).max(axis=1) <= max_shift**2
    )
