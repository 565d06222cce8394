"""Compute statistics and quality metrics for several clustering models of one population in a few shared passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from wristwise.operators.cloud import PointCloud
from wristwise.operators.cluster_quality import (
    FIRST_PROBES,
    SILHOUETTE_ERROR,
    STANDARD_ERRORS,
    worst_likeness,
)
from wristwise.operators.population_kmeans import cluster_sums, find_nearest_centres
from wristwise.operators.tasks import draw_uniforms, squared_distances

# Random number stream for silhouette sampling. K-means initialization uses the first few streams.
SAMPLE_RNG_STREAM = 2**20


@dataclass(frozen=True)
class ClusteringStats:
    """Per-cluster size and inertia, and the overall Davies-Bouldin index, under nearest-centre assignment."""

    sizes: np.ndarray
    inertias: np.ndarray
    davies_bouldin: float


def compute_clustering_stats(
    cloud: PointCloud, models: Sequence[np.ndarray]
) -> list[ClusteringStats]:
    """Evaluate all models in two passes: one for sizes, sums and inertias, and one for within-cluster scatter."""
    offsets = np.cumsum([len(centres) for centres in models])[:-1]
    sums = np.split(
        cloud.fold(
            lambda points, _: np.vstack(
                [cluster_sums(points, centres)[0] for centres in models]
            )
        ),
        offsets,
    )
    means = [
        model_sums[:, 2:] / np.maximum(model_sums[:, :1], 1) for model_sums in sums
    ]

    def sum_distances(
        points: np.ndarray, centres: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        labels, _ = find_nearest_centres(points, centres)
        return np.bincount(
            labels, np.linalg.norm(points - centroids[labels], axis=1), len(centres)
        )[:, None]

    totals = np.split(
        cloud.fold(
            lambda points, _: np.vstack(
                [*map(partial(sum_distances, points), models, means)]
            )
        ),
        offsets,
    )
    stats = []
    for model_sums, centroids, total in zip(sums, means, totals):
        clusters = {
            "centre": centroids,
            "scatter": total[:, 0] / np.maximum(model_sums[:, 0], 1),
        }
        stats.append(
            ClusteringStats(
                model_sums[:, 0].astype(int),
                model_sums[:, 1],
                worst_likeness(clusters, clusters)["likeness"].mean(),
            )
        )
    return stats


def estimate_silhouettes(
    cloud: PointCloud, models: Sequence[np.ndarray], n_points: int
) -> np.ndarray:
    """Estimate each model's mean silhouette by scoring sampled points (probes) against all points.

    Uses the stopping rule of ``cluster_quality.compute_silhouettes``. Scores lie between -1 and 1, so at most
    about 33,000 probes are needed, which bounds the number collected to the driver.
    """
    scores = np.empty((0, len(models)))
    start = 0
    end = FIRST_PROBES
    while True:
        probes = cloud.fold(
            partial(_sample_points, start / n_points, end / n_points),
            lambda *parts: np.vstack(parts),
        )
        if len(probes):
            scores = np.vstack(
                [
                    scores,
                    _compute_silhouette_scores(
                        probes,
                        models,
                        cloud.fold(partial(_sum_cluster_distances, probes, models)),
                    ),
                ]
            )
        variance = scores.var(axis=0, ddof=1).max() * (1 / len(scores) - 1 / n_points)
        if STANDARD_ERRORS**2 * variance <= SILHOUETTE_ERROR**2:
            return scores.mean(axis=0)
        start, end = end, 2 * end


def _sample_points(
    low: float, high: float, points: np.ndarray, tickets: np.ndarray
) -> np.ndarray:
    (uniforms,) = draw_uniforms(tickets, np.array([SAMPLE_RNG_STREAM]))
    return points[(uniforms >= low) & (uniforms < high)]


def _membership_masks(
    points: np.ndarray, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        find_nearest_centres(points, centres)[0][:, None] == np.arange(len(centres))
        for centres in models
    ]


def _sum_cluster_distances(
    probes: np.ndarray, models: Sequence[np.ndarray], points: np.ndarray, _: np.ndarray
) -> np.ndarray:
    """Return a column per cluster of every model: its size, then each probe's total distance to its points.

    Points with the same labels in all models are aggregated first, so each distance is computed and summed once.
    """
    masks = np.hstack(_membership_masks(points, models))
    order = np.lexsort(np.packbits(masks, axis=1).T)
    group_starts = np.flatnonzero(
        np.append(True, (masks[order][1:] != masks[order][:-1]).any(axis=1))
    )
    batches = squared_distances(probes, points[order])
    group_sums = np.concatenate(
        [
            np.add.reduceat(np.sqrt(batch, out=batch), group_starts, axis=1)
            for batch in batches
        ]
    )
    return np.vstack([masks.sum(axis=0), group_sums @ masks[order[group_starts]]])


def _compute_silhouette_scores(
    probes: np.ndarray, models: Sequence[np.ndarray], sums: np.ndarray
) -> np.ndarray:
    scores = []
    offsets = np.cumsum([len(centres) for centres in models])[:-1]
    for is_member, model_sums in zip(
        _membership_masks(probes, models), np.split(sums, offsets, axis=1)
    ):
        n_others = model_sums[0] - is_member
        means = np.divide(
            model_sums[1:],
            n_others,
            out=np.full(is_member.shape, np.inf),
            where=n_others > 0,
        )
        intra_cluster = means[is_member]
        nearest_cluster = np.where(is_member, np.inf, means).min(axis=1)
        with np.errstate(invalid="ignore"):
            scores.append(
                np.nan_to_num(
                    (nearest_cluster - intra_cluster)
                    / np.maximum(nearest_cluster, intra_cluster)
                )
            )
    return np.column_stack(scores)
