"""Distributed k-means for groups too large for one task, with exactly the same iterations as a single-task fit.

All starts share the same passes. In each pass, every block keeps the few points that could affect the next
iterations, merges the rest, and reports a bound within which that summary is valid. One task then iterates on
the summaries until it reaches the bound, which usually allows many iterations per pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    transform,
)

from wristwise.functions.vectors import POINT
from wristwise.operators.blocks import BLOCK
from wristwise.operators.groups import GROUP_ROWS, Groups, block_count
from wristwise.operators.lloyd import (
    add_centres,
    find_farthest_point,
    assign_labels,
    run_lloyd,
    min_squared_distances,
    squares,
    draw_waiting_times,
)
from wristwise.operators.tasks import Arrays, replicate_across_blocks, apply_per_group
from wristwise.session import Limits, cached, materialize

MAX_PASSES = 1_000

# Summary size as a multiple of ``model_points``. It can be larger because its cost is linear rather than quadratic.
SUMMARY_FACTOR = 16

# Starts whose inertias are within this relative tolerance are tied, and the first one is selected.
INERTIA_TOLERANCE = 1e-9

PACKED_POINTS_SCHEMA = "points array<double>, weights array<double>, ids array<long>"


@dataclass(frozen=True)
class MultiPassKMeans:
    """Multi-pass k-means solver for large groups.

    ``number`` sorts converged centres into cluster id order, given the points' labels and smallest row ids.
    """

    dimensions: int
    starts: int
    tolerance: float
    counts: Sequence[int]
    number: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

    def fit(self, groups: Groups, distinct_points: DataFrame) -> DataFrame:
        """Return the best ``centres`` for each large group and ``n_clusters``, given weighted distinct points."""
        spark = distinct_points.sparkSession
        keys = [*groups.keys, GROUP_ROWS]
        n_tasks = groups.large_tasks
        n_blocks = block_count(spark, groups.large_rows)
        quota = ceil(SUMMARY_FACTOR * max(Limits.of(spark).model_points, 1) / n_blocks)
        blocks = distinct_points.withColumns(
            {BLOCK: pmod("ticket", n_blocks), "quota": quota}
        )
        blocks = blocks.repartition(n_tasks, *keys, BLOCK)
        # Trial cost varies widely with the number of clusters, so use smaller tasks to balance the load.
        n_trial_tasks = n_tasks * min(len(self.counts), 3)

        def run_passes(
            state: DataFrame, by: list[str], summary_args: tuple, update_args: tuple
        ) -> DataFrame:
            for _ in range(MAX_PASSES):
                active = state.where(~col("done"))
                summaries = apply_per_group(
                    [blocks, replicate_across_blocks(groups, active)],
                    [*keys, BLOCK],
                    *summary_args,
                )
                updated = apply_per_group(
                    [summaries, active], [*keys, *by], *update_args
                )
                state = materialize(
                    updated.unionByName(
                        state.where("done").coalesce(n_tasks), allowMissingColumns=True
                    )
                )
                if state.where(~col("done")).coalesce(1).isEmpty():
                    return state
            raise RuntimeError(f"K-means was still moving after {MAX_PASSES} passes")

        with cached(blocks):
            initial_state = {"seeds": array().cast("array<double>"), "done": lit(False)}
            seeds = run_passes(
                blocks.select(keys).distinct().withColumns(initial_state),
                [],
                (self._shortlist, f"{PACKED_POINTS_SCHEMA}, bounds array<double>"),
                (
                    self._seed,
                    "seeds array<double>, done boolean",
                    min(n_tasks, groups.n_large),
                ),
            )
            trials = run_passes(
                self._trials(seeds),
                ["n_clusters", "start"],
                (
                    self._summarise,
                    f"n_clusters int, start int, {PACKED_POINTS_SCHEMA}, scatter double, margin double",
                ),
                (
                    self._iterate,
                    "centres array<double>, inertia double, done boolean",
                    n_trial_tasks,
                ),
            )
        min_inertia = F.min("inertia").over(
            Window.partitionBy(*groups.keys, "n_clusters")
        )
        best = trials.withColumn("least", min_inertia).where(
            col("inertia") <= col("least") * (1 + INERTIA_TOLERANCE)
        )
        best = best.groupBy(*groups.keys, "n_clusters").agg(
            min_by("centres", "start").alias("flat")
        )
        offsets = sequence(lit(1), F.size("flat"), lit(self.dimensions))
        return best.withColumn(
            "centres", transform(offsets, lambda i: F.slice("flat", i, self.dimensions))
        ).drop("flat")

    def _trials(self, seeds: DataFrame) -> DataFrame:
        """Return one row per cluster count and start. The seeds for a smaller k are a prefix of those for a larger."""
        per_start = (F.size("seeds") / self.starts).cast("int")
        size = col("n_clusters") * self.dimensions
        return (
            seeds.withColumn(
                "n_clusters", explode(lit(list(self.counts)).cast("array<int>"))
            )
            .where(size <= per_start)
            .withColumn("start", explode(lit(list(range(self.starts)))))
            .withColumns(
                {
                    "centres": F.slice("seeds", col("start") * per_start + 1, size),
                    "done": lit(False),
                }
            )
            .drop("seeds")
        )

    def _seeds_in(self, state: Arrays) -> np.ndarray:
        seeds = state["seeds"][0]
        return seeds.reshape(
            self.starts, len(seeds) // (self.starts * self.dimensions), self.dimensions
        )

    def _shortlist(self, block: Arrays, state: Arrays) -> Arrays:
        """Select the block's most likely candidates for the next centres.

        Adding centres never reduces a waiting time, so the smallest excluded time is a lower bound for the rest.
        """
        points = block[POINT]
        weights = block["weight"]
        hashes = block["ticket"]
        seeds = self._seeds_in(state)
        selected = np.arange(len(points))
        bounds = np.full((max(self.counts), self.starts), np.inf)
        if len(points) > block["quota"][0]:
            steps = range(seeds.shape[1], len(bounds) if seeds.size else 1)
            n_candidates = max(block["quota"][0] // (len(steps) * self.starts), 1)
            min_sq_dists = min_squared_distances(points, seeds)
            bounds[:], candidates = 0, []
            for step in steps:
                times = draw_waiting_times(weights, hashes, min_sq_dists, step)
                order = times.argpartition(n_candidates, axis=1)
                bounds[step] = times[np.arange(self.starts), order[:, n_candidates]]
                candidates.append(order[:, :n_candidates])
            selected = np.unique(candidates)
        result = {
            "points": points[selected],
            "weights": weights[selected],
            "ids": hashes[selected],
            "bounds": bounds,
        }
        return {name: [values.ravel()] for name, values in result.items()}

    def _seed(self, candidates: Arrays, state: Arrays) -> Arrays:
        previous_seeds = self._seeds_in(state)
        bounds = candidates["bounds"].min(axis=0).reshape(-1, self.starts)
        seeds = add_centres(*self._listed(candidates), previous_seeds, bounds)
        return {
            "seeds": [seeds.ravel()],
            "done": [seeds.shape[1] in (previous_seeds.shape[1], len(bounds))],
        }

    def _summarise(self, block: Arrays, trials: Arrays) -> Arrays:
        order = np.argsort(block["first_id"])
        arrays = (
            np.asfortranarray(block[POINT][order]),
            block["weight"][order],
            block["first_id"][order],
        )
        summaries = [
            _summarise_points(
                *arrays, flat.reshape(-1, self.dimensions), block["quota"][0]
            )
            for flat in trials["centres"]
        ]
        return {
            name: [summary[name] for summary in summaries] for name in summaries[0]
        } | trials

    def _iterate(self, summaries: Arrays, state: Arrays) -> Arrays:
        points, weights, ids = self._listed(summaries)
        initial_centres = state["centres"].reshape(1, -1, self.dimensions)
        centres, converged = run_lloyd(
            points, weights, initial_centres, self.tolerance, summaries["margin"].min()
        )
        (sq_dists,) = squares(points, centres)
        centres = (
            self.number(centres[0], assign_labels(sq_dists), ids)
            if converged[0]
            else centres
        )
        inertia = sq_dists.min(axis=0) @ weights + summaries["scatter"].sum()
        return {"centres": [centres.ravel()], "inertia": [inertia], "done": converged}

    def _listed(self, summaries: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points, weights, ids = (
            np.concatenate(summaries[name]) for name in ("points", "weights", "ids")
        )
        order = np.argsort(ids)
        return points.reshape(-1, self.dimensions)[order], weights[order], ids[order]


def _summarise_points(
    points: np.ndarray,
    weights: np.ndarray,
    ids: np.ndarray,
    centres: np.ndarray,
    quota: int,
) -> dict:
    """Keep the ``quota`` points nearest a cluster boundary and the farthest point, and merge the rest by cluster.

    The returned ``scatter`` is the inertia lost by merging.
    """
    if len(points) <= quota + 1:
        return {
            "points": points.ravel(),
            "weights": weights,
            "ids": ids,
            "scatter": 0.0,
            "margin": np.inf,
        }
    (sq_dists,) = squares(points, centres[None])
    margins = np.diff(np.sqrt(np.partition(sq_dists, 1, axis=0)[:2]), axis=0)[0]
    is_merged = np.ones(len(points), bool)
    is_merged[[*margins.argpartition(quota)[:quota], find_farthest_point(sq_dists)]] = (
        False
    )
    # Merge points tied between two centres separately, so that they can still switch clusters.
    merge_keys = np.where(
        is_merged,
        -1 - assign_labels(sq_dists) * len(centres) - assign_labels(sq_dists, -1),
        np.arange(len(points)),
    )
    _, first_indices, inverse = np.unique(
        merge_keys, return_index=True, return_inverse=True
    )
    weight_sums = np.bincount(inverse, weights)
    means = (
        np.column_stack([np.bincount(inverse, weights * coords) for coords in points.T])
        / weight_sums[:, None]
    )
    stats = {
        "scatter": weights @ ((points - means[inverse]) ** 2).sum(axis=1),
        "margin": margins[is_merged].min(),
    }
    return {
        "points": means.ravel(),
        "weights": weight_sums,
        "ids": ids[first_indices],
    } | stats
