"""Per-group k-means that scales from a few points per group to billions.

Small groups are fitted in batches, and large groups in multiple passes by ``kmeans_passes``. Both sample the same
initial centres from all points, run the same iterations and select the start with the lowest inertia.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    get,
    sqrt,
    transform,
    xxhash64,
)

from wristwise.functions.numbers import null_to_false
from wristwise.functions.vectors import POINT, axes, distance
from wristwise.operators.groups import GROUP_ROWS, AnyGroups, Groups
from wristwise.operators.kmeans_passes import INERTIA_TOLERANCE, MultiPassKMeans
from wristwise.operators.lloyd import (
    assign_labels,
    run_lloyd,
    init_centres_batch,
    squares,
)
from wristwise.operators.tasks import Arrays, apply_per_group_batched
from wristwise.session import materialize

MODEL_SCHEMA = "n_clusters int, centres array<array<double>>"
POINTS_PER_BATCH = 1_024


@dataclass(frozen=True)
class KMeans:
    """K-means estimator for points with ``dimensions`` coordinates, keeping the best of ``starts`` initializations.

    Clusters are numbered by their centre's ``rank_axis`` coordinate if one is given, then by their smallest
    row id. Centres are the means of their members, to within ``tolerance`` times the distance between the two
    closest centres, with that distance capped at 1. A fit that does not converge raises an error.
    """

    dimensions: int
    starts: int = 10
    tolerance: float = 0.0
    rank_axis: int | None = None
    descending: bool = False

    def fit(self, points: Groups, n_clusters: int) -> DataFrame:
        """Return one materialized row of ``centres`` per group with at least ``n_clusters`` distinct points."""
        return self.fit_each(points, [n_clusters]).drop("n_clusters")

    def fit_each(self, points: Groups, k_values: Sequence[int]) -> DataFrame:
        """Like ``fit``, with a row for each ``n_clusters`` in ``k_values``, all fitted in the same passes."""
        if min(k_values) < 2:
            raise ValueError("K-means needs at least two clusters")
        multi_pass = MultiPassKMeans(
            self.dimensions, self.starts, self.tolerance, k_values, self._numbered
        )
        solve = partial(self._solve, k_values)
        centres = points.gather(
            lambda small: apply_per_group_batched(
                _deduplicate_points(small, points), points.keys, solve, MODEL_SCHEMA
            ),
            lambda large: multi_pass.fit(
                points, _deduplicate_points(large, points, GROUP_ROWS)
            ),
        )
        return materialize(centres)

    def assign(
        self, points: AnyGroups, centres: DataFrame, how: str = "inner"
    ) -> AnyGroups:
        """Add the nearest centre's ``cluster_id``, the ``centre`` itself and the ``distance`` to it."""
        nearest = nearest_centre(col("_distances"))
        return (
            points.with_table(centres, how)
            .with_columns(_distances=self.distances())
            .with_columns(
                cluster_id=nearest,
                centre=get("centres", nearest),
                distance=array_min("_distances"),
            )
            .drop("_distances", "centres")
        )

    def cluster(self, points: AnyGroups, n_clusters: int) -> AnyGroups:
        """Fit centres and assign points to them. Groups with too few distinct points are dropped."""
        return self.assign(points, self.fit(points, n_clusters))

    def distances(self, centres: Column | str = "centres") -> Column:
        """Return the Euclidean distance from the point to each centre."""

        def distance_to(centre: Column) -> Column:
            diffs = [x - centre[axis] for axis, x in enumerate(axes(self.dimensions))]
            return sqrt(sum(diff * diff for diff in diffs))

        return transform(centres, distance_to)

    def _solve(self, k_values: Sequence[int], groups: list[Arrays]) -> list[Arrays]:
        models = [{"n_clusters": [], "centres": []} for _ in groups]
        for group_indices, (points, weights, hashes, ids) in _iter_padded_batches(
            groups
        ):
            seeds, n_seeds = init_centres_batch(
                points, weights, hashes, self.starts, max(k_values)
            )
            for k in k_values:
                if (can_fit := n_seeds >= k).any():
                    fits = self._best_centres(
                        points[can_fit],
                        weights[can_fit],
                        ids[can_fit],
                        seeds[can_fit, :, :k],
                    )
                    for group_index, centres in zip(group_indices[can_fit], fits):
                        models[group_index]["n_clusters"].append(k)
                        models[group_index]["centres"].append(centres.tolist())
        return models

    def _best_centres(
        self,
        points: np.ndarray,
        weights: np.ndarray,
        ids: np.ndarray,
        seeds: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Return the centres of the best start for each group in a batch, in cluster id order."""
        points = points.repeat(self.starts, axis=0)
        weights = weights.repeat(self.starts, axis=0)
        centres, _ = run_lloyd(points, weights, np.concatenate(seeds), self.tolerance)
        sq_dists = squares(points, centres)
        inertias = (sq_dists.min(axis=1) * weights).sum(axis=1).reshape(-1, self.starts)
        is_best = inertias <= inertias.min(axis=1, keepdims=True) * (
            1 + INERTIA_TOLERANCE
        )
        best = np.arange(len(ids)) * self.starts + is_best.argmax(axis=1)
        return map(self._numbered, centres[best], assign_labels(sq_dists[best]), ids)

    def _numbered(
        self, centres: np.ndarray, labels: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        min_ids = np.full(len(centres), ids.max())
        np.minimum.at(min_ids, labels, ids)
        rank = (
            np.zeros(len(centres))
            if self.rank_axis is None
            else centres[:, self.rank_axis].round(9)
        )
        return centres[np.lexsort((min_ids, -rank if self.descending else rank))]


def nearest_centre(distances: Column) -> Column:
    return array_position(distances, array_min(distances)).cast("int") - 1


def recompute_centres(clustered: AnyGroups, dimensions: int) -> AnyGroups:
    """Set ``centre`` to the exact mean of the row's cluster and ``distance`` to the distance from it."""
    means = {f"_mean_{axis}": avg(x) for axis, x in enumerate(axes(dimensions))}
    with_means = clustered.with_totals("cluster_id", **means)
    centre = array(*means)
    return with_means.with_columns(
        centre=centre, distance=distance(col(POINT), centre)
    ).drop(*means)


def flag_distance_outliers(clustered: AnyGroups, quantile: float = 0.95) -> AnyGroups:
    """Add ``cluster_anomaly``, which is true where ``distance`` is strictly above the group's given quantile."""
    with_cutoff = clustered.with_quantiles([quantile], _cut_off="distance")
    return with_cutoff.with_columns(
        cluster_anomaly=null_to_false(col("distance") > col("_cut_off")[0])
    ).drop("_cut_off")


def _iter_padded_batches(
    groups: list[Arrays],
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield the indices of similarly sized groups, with their points, weights, hashes and ids stacked in id order.

    Each group is padded with zero-weight copies of its last point, to a width that depends only on its own size.
    """
    sizes = np.array([len(group["weight"]) for group in groups])
    names = POINT, "weight", "ticket", "first_id"
    points, weights, hashes, ids = (
        np.concatenate([group[name] for group in groups]) for name in names
    )
    order = np.lexsort((ids, np.arange(len(groups)).repeat(sizes)))
    offsets = sizes.cumsum() - sizes
    pad_multiple = 2 ** np.maximum(np.log2(sizes).astype(int) - 2, 0)
    widths = -(-sizes // pad_multiple) * pad_multiple
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        positions = np.arange(width)
        batch_size = max(POINTS_PER_BATCH // width, 1)
        for group_indices in np.split(
            bucket, range(batch_size, len(bucket), batch_size)
        ):
            size = sizes[group_indices, None]
            rows = order[offsets[group_indices, None] + np.minimum(positions, size - 1)]
            yield group_indices, (
                points[rows],
                weights[rows] * (positions < size),
                hashes[rows],
                ids[rows],
            )


def _deduplicate_points(df: DataFrame, points: Groups, *extra_cols: str) -> DataFrame:
    """Return distinct points weighted by row count, each with a hash (``ticket``) that seeds its random draws."""
    return df.groupBy(*points.keys, *extra_cols, POINT).agg(
        count("*").cast("double").alias("weight"),
        F.min(points.row_id).alias("first_id"),
        F.min(xxhash64(*points.order)).alias("ticket"),
    )
