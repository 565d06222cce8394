"""Fit one k-means model to a whole population, initialized by k-means|| (Bahmani et al., "Scalable K-Means++", 2012).

A fixed number of passes each sample several hundred candidate centres, weighted by squared distance to the earlier
candidates. One more pass weights each candidate by the number of points assigned to it. This small weighted summary
is clustered for every k and initialization, and Lloyd iterations over the full data then update all runs together.
Runs that are unlikely to reach the best inertia are pruned, since each further iteration is a full scan.

``KMeans`` fits a model to each of millions of groups. Here there is only one model, so it stays on the driver and
each pass is a single scan that shuffles no points. Driver memory depends on the parameters, not on the data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from wristwise.operators.cloud import PointCloud
from wristwise.operators.kmeans_passes import INERTIA_TOLERANCE, MAX_PASSES
from wristwise.operators.lloyd import add_centres, run_lloyd
from wristwise.operators.tasks import draw_uniforms, squared_distances

# Coordinates are rounded to multiples of this step. Distances and sums of typical magnitude are then exact in
# double precision, so tie-breaking does not depend on row order or partitioning.
QUANTIZATION_STEP = 2.0**-20

# Prune a run if, at its latest rate of improvement, it needs more than this many passes to reach the best inertia.
PATIENCE = 20


@dataclass(frozen=True)
class CandidateCentres:
    """A weighted summary of the data: the mean and count of the points assigned to each sampled candidate."""

    means: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class PopulationKMeans:
    """K-means on standardized points that keeps the best of ``starts`` runs.

    Initialization samples ``oversampling`` points in each of ``rounds`` rounds. A run has converged when no cluster
    is empty, every centre is within ``tolerance`` of its cluster mean (as in ``KMeans``), and updating the centres
    would reassign at most the fraction ``unsettled`` of the points.
    """

    starts: int = 10
    rounds: int = 3
    oversampling: int = 512
    tolerance: float = np.inf
    unsettled: float = 1.0

    def fit(self, cloud: PointCloud, k_values: Sequence[int]) -> dict[int, np.ndarray]:
        """Return the fitted centres for each k that does not exceed the number of distinct points."""
        return self.refine(cloud, self.candidates(cloud), k_values)

    def candidates(self, cloud: PointCloud) -> CandidateCentres:
        """Sample and weight candidate centres in at most ``rounds + 1`` passes.

        If there are at most ``oversampling`` distinct points, all of them become candidates.
        """
        centres = None
        for round_index in range(self.rounds):
            sample = cloud.fold(
                partial(self._draw, centres, round_index),
                lambda *parts: self._earliest(np.vstack(parts)),
            )
            if sample is None:
                return CandidateCentres(np.empty((0, 0)), np.empty(0))
            centres = (
                sample[:, 1:]
                if centres is None
                else np.vstack([centres, sample[:, 1:]])
            )
            if len(sample) < self.oversampling:
                break
        sums = cloud.fold(
            lambda points, _: cluster_sums(_quantize_points(points), centres)[0]
        )
        sums = sums[sums[:, 0] > 0]
        return CandidateCentres(sums[:, 2:] / sums[:, :1], sums[:, 0])

    def refine(
        self, cloud: PointCloud, candidates: CandidateCentres, k_values: Sequence[int]
    ) -> dict[int, np.ndarray]:
        """Cluster the candidates, then iterate every run for every k on the full data until convergence."""
        if k_values and not 2 <= min(k_values) <= max(k_values) < self.oversampling:
            raise ValueError(
                f"K-means needs at least two clusters, and fewer than {self.oversampling}"
            )
        k_values = [k for k in k_values if k <= len(candidates.weights)]
        runs = (
            [
                _KMeansRun(_quantize_points(centres))
                for centres in self._seeds(candidates, k_values)
            ]
            if k_values
            else []
        )
        for _ in range(MAX_PASSES):
            if not (active_runs := [run for run in runs if not run.settled]):
                return {
                    k: next(run.centres for run in runs if len(run.centres) == k)
                    for k in k_values
                }
            models = [
                (run.centres, run.before if self.unsettled < 1 else None)
                for run in active_runs
            ]
            sums = cloud.fold(partial(_compute_pass_sums, models))
            for run, run_sums in zip(
                active_runs,
                np.split(sums, np.cumsum([len(run.centres) for run in active_runs])),
            ):
                self._advance(run, run_sums, candidates)
            best_inertia = {
                k: min(run.inertia for run in runs if len(run.centres) == k)
                for k in k_values
            }
            runs = [
                run
                for run in runs
                if run.hope <= best_inertia[len(run.centres)] * (1 + INERTIA_TOLERANCE)
            ]
        raise RuntimeError(f"K-means was still moving after {MAX_PASSES} passes")

    def _draw(
        self,
        centres: np.ndarray | None,
        round_index: int,
        points: np.ndarray,
        tickets: np.ndarray,
    ) -> np.ndarray:
        """Take a weighted sample without replacement by keeping the smallest exponentially distributed keys."""
        points = _quantize_points(points)
        weights = (
            np.ones(len(points))
            if centres is None
            else find_nearest_centres(points, centres)[1]
        )
        sort_keys = (
            -np.log(draw_uniforms(tickets[weights > 0], np.array([round_index]))[0])
            / weights[weights > 0]
        )
        return self._earliest(np.column_stack([sort_keys, points[weights > 0]]))

    def _earliest(self, keyed_points: np.ndarray) -> np.ndarray:
        """Deduplicate (sort key, point) rows by point and return up to ``oversampling`` with the smallest keys."""
        keyed_points = keyed_points[np.argsort(keyed_points[:, 0])]
        points = np.ascontiguousarray(keyed_points[:, 1:])
        _, first_indices = np.unique(
            points.view(f"V{points.itemsize * points.shape[1]}"), return_index=True
        )
        return keyed_points[np.sort(first_indices)[: self.oversampling]]

    def _seeds(
        self, candidates: CandidateCentres, k_values: Sequence[int]
    ) -> list[np.ndarray]:
        means = candidates.means
        weights = candidates.weights
        no_centres = np.empty((self.starts, 0, means.shape[1]))
        unbounded = np.full((max(k_values), self.starts), np.inf)
        initial_centres = add_centres(
            means, weights, np.arange(len(means)), no_centres, unbounded
        )
        return [
            centres
            for k in k_values
            for centres in run_lloyd(means, weights, initial_centres[:, :k])[0]
        ]

    def _advance(
        self, run: _KMeansRun, sums: np.ndarray, candidates: CandidateCentres
    ) -> None:
        """Use the aggregates of one pass to mark a run as converged or update its centres."""
        sizes = sums[:, :1]
        inertia = sums[:, 1].sum()
        n_reassigned = sums[:, -1].sum()
        if run.before is not None and n_reassigned <= self.unsettled * sizes.sum():
            run.centres, run.settled = run.before, True
            return
        means = _quantize_points(
            np.divide(sums[:, 2:-1], sizes, out=run.centres.copy(), where=sizes > 0)
        )
        shifts, (i, j) = np.linalg.norm(means - run.centres, axis=1), np.triu_indices(
            len(means), 1
        )
        min_separation = np.linalg.norm(means[i] - means[j], axis=1).min(initial=1)
        is_stable = sizes.all() and shifts.max() <= self.tolerance * max(
            min_separation, QUANTIZATION_STEP
        )
        run.inertia, run.pace, run.settled = (
            inertia,
            sizes[:, 0] @ shifts**2,
            is_stable and self.unsettled >= 1,
        )
        if not sizes.all():
            means[sizes.argmin()] = _quantize_points(
                candidates.means[
                    find_nearest_centres(candidates.means, means)[1].argmax()
                ]
            )
        if not run.settled:
            run.before, run.centres = run.centres if is_stable else None, means


@dataclass
class _KMeansRun:
    """The state of one initialization for one k.

    ``before`` holds the previous centres if they were within tolerance but still need the reassignment check.
    """

    centres: np.ndarray
    before: np.ndarray | None = None
    inertia: float = np.inf
    pace: float = 0.0
    settled: bool = False

    @property
    def hope(self) -> float:
        """An optimistic estimate of the run's final inertia, used for pruning."""
        return self.inertia if self.settled else self.inertia - PATIENCE * self.pace


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre (the lowest on ties) and the squared distance to it."""
    labels, sq_distances = [], []
    for batch in squared_distances(points, centres):
        labels.append(batch.argmin(axis=1))
        sq_distances.append(batch[np.arange(len(batch)), labels[-1]])
    return np.concatenate(labels), np.concatenate(sq_distances)


def _quantize_points(points: np.ndarray) -> np.ndarray:
    """Round to ``QUANTIZATION_STEP``. Adding zero normalizes -0.0 to 0.0, so equal points have equal bytes."""
    return np.round(points / QUANTIZATION_STEP) * QUANTIZATION_STEP + 0.0


def cluster_sums(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of (count, sum of squared distances, coordinate sums) per cluster, and each point's label."""
    labels, sq_distances = find_nearest_centres(points, centres)
    return (
        np.column_stack(
            [
                np.bincount(labels, term, len(centres))
                for term in (None, sq_distances, *points.T)
            ]
        ),
        labels,
    )


def _compute_pass_sums(
    models: list[tuple], points: np.ndarray, _tickets: np.ndarray
) -> np.ndarray:
    """Stack the ``cluster_sums`` of all models, adding each cluster's count of points reassigned by the last update."""
    points = np.asfortranarray(_quantize_points(points))
    results = []
    for centres, previous in models:
        sums, labels = cluster_sums(points, centres)
        reassigned = (
            labels[:0]
            if previous is None
            else labels[labels != find_nearest_centres(points, previous)[0]]
        )
        results.append(
            np.column_stack([sums, np.bincount(reassigned, minlength=len(centres))])
        )
    return np.vstack(results)
