"""Isolation forests (Liu, Ting and Zhou, 2008): points isolated by few random splits are anomalies.

By definition each tree is fitted on a small sample, so fitting is cheap and scoring is the distributed part.
Each tree samples the group's rows with the lowest random draws for that tree, regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from wristwise.functions.vectors import POINT
from wristwise.operators.blocks import BLOCK
from wristwise.operators.groups import GROUP_ROWS, Groups
from wristwise.operators.tasks import (
    SEED,
    Arrays,
    draw_uniforms,
    replicate_across_blocks,
    label_rows,
    apply_per_group,
    to_numpy,
)
from wristwise.session import stage

N_TREES = 100
TREE_SAMPLE_SIZE = 256
CONTAMINATION = 0.15
SCORING_BATCH_SIZE = 128
TREE_SCHEMA = "tree int, axes array<int>, cuts array<double>, depths array<double>"


def average_path_length(n_points: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``n_points``."""
    n = np.maximum(n_points, 2)
    return np.where(
        n > 2, 2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n), n_points == 2
    )


def build_trees(points: np.ndarray, ids: np.ndarray) -> Arrays:
    """Build all trees together, level by level, as complete binary trees in heap layout with one row per tree.

    A node that cannot be split routes all points left without adding to their path length. ``depths`` holds each
    leaf's path length, normalised by the average for the sample size.
    """
    rng = np.random.default_rng(SEED)
    sample_size = min(TREE_SAMPLE_SIZE, len(points))
    sample_idx = draw_uniforms(ids, np.arange(N_TREES)).argpartition(
        sample_size - 1, axis=1
    )[:, :sample_size]
    sample = points.T.take(sample_idx.ravel(), axis=1)
    initial_bounds = sample.max(), sample.min()
    nodes = np.arange(N_TREES).repeat(sample_size)
    depths, axes, thresholds = np.zeros(N_TREES), [], []
    for _ in range(max(math.ceil(math.log2(sample_size)), 1)):
        low, high = (
            np.full((len(sample), len(depths)), bound) for bound in initial_bounds
        )
        for axis, values in enumerate(sample):
            np.minimum.at(low[axis], nodes, values)
            np.maximum.at(high[axis], nodes, values)
        axis = ((1 + rng.random(low.shape)) * (high > low)).argmax(axis=0)
        low = _select_axis_values(low, axis)
        high = _select_axis_values(high, axis)
        can_split = high > low
        threshold = np.where(
            can_split, low + (high - low) * rng.random(len(axis)), np.inf
        )
        nodes = 2 * nodes + (
            _select_axis_values(sample, axis.take(nodes)) > threshold.take(nodes)
        )
        depths = (depths + can_split).repeat(2)
        axes.append(axis.reshape(N_TREES, -1))
        thresholds.append(threshold.reshape(N_TREES, -1))
    depths += average_path_length(np.arange(sample_size + 1)).take(
        np.bincount(nodes, minlength=len(depths))
    )
    normalised_depths = (
        depths / average_path_length(sample_size)
        if sample_size > 1
        else np.ones_like(depths)
    )
    return {
        "axes": np.hstack(axes),
        "cuts": np.hstack(thresholds),
        "depths": normalised_depths.reshape(N_TREES, -1),
    }


def _select_axis_values(values: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return ``values[axes[i], i]`` for each column ``i``."""
    return values.take(axes * len(axes) + np.arange(len(axes)))


def score(forest: Arrays, points: np.ndarray) -> np.ndarray:
    """Compute anomaly scores in (0, 1], rounded so that equal path lengths tie exactly."""
    axes = forest["axes"]
    thresholds = forest["cuts"]
    depths = forest["depths"]
    tree_ids = np.arange(len(axes))
    scores = np.empty(len(points))
    for start in range(0, len(points), SCORING_BATCH_SIZE):
        batch = points[start : start + SCORING_BATCH_SIZE]
        row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
        nodes = np.zeros((len(batch), len(tree_ids)), dtype=np.intp)
        for _ in range(thresholds.shape[1].bit_length()):
            flat_idx = nodes + tree_ids * thresholds.shape[1]
            nodes = (
                2 * nodes
                + 1
                + (
                    batch.take(row_offsets + axes.take(flat_idx))
                    > thresholds.take(flat_idx)
                )
            )
        scores[start : start + len(batch)] = 2 ** -depths[
            tree_ids, nodes - thresholds.shape[1]
        ].mean(axis=1)
    return scores.round(12)


def _fit_forests_distributed(
    points: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Fit a forest per group and return one row per tree. Requires the group size in the ``GROUP_ROWS`` column.

    Only rows expected to rank among a tree's lowest ``2 * TREE_SAMPLE_SIZE`` draws are shuffled. The probability
    that a tree's sample needs any other row is below 1e-35.
    """

    @arrow_udf("double")
    def lowest_draw(ids: pa.Array) -> pa.Array:
        return pa.array(draw_uniforms(to_numpy(ids), np.arange(N_TREES)).min(axis=0))

    def fit_group(sample: Arrays) -> Arrays:
        return {"tree": np.arange(N_TREES)} | build_trees(sample[POINT], sample[row_id])

    candidates = points.where(
        lowest_draw(row_id) * col(GROUP_ROWS) < 2 * TREE_SAMPLE_SIZE
    )
    return apply_per_group(
        [candidates.select(*keys, GROUP_ROWS, row_id, POINT)],
        [*keys, GROUP_ROWS],
        fit_group,
        TREE_SCHEMA,
    )


def validate_contamination(contamination: float) -> None:
    if not 0 < contamination <= 0.5:
        raise ValueError("The share of points to flag must be above 0 and at most 0.5")


def flag_anomalies_per_group(
    points: Groups, contamination: float = CONTAMINATION
) -> Groups:
    """Add ``anomaly_score`` from a per-group forest, and flag the top ``contamination`` fraction as ``ml_anomaly``."""
    validate_contamination(contamination)
    keys = list(points.keys)
    row_id = points.row_id
    schema = "anomaly_score double"

    def score_points(
        vectors: np.ndarray, ids: np.ndarray, trees: Arrays | None = None
    ) -> Arrays:
        forest = (
            build_trees(vectors, ids)
            if trees is None
            else {name: trees[name][trees["tree"].argsort()] for name in trees}
        )
        return {"anomaly_score": score(forest, vectors)}

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        return label_rows([small_df], keys, row_id, score_points, schema)

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        trees = replicate_across_blocks(
            points, _fit_forests_distributed(large_df, keys, row_id)
        )
        return stage(
            label_rows(
                [large_df, trees],
                [*keys, BLOCK],
                row_id,
                score_points,
                schema,
                points.large_tasks,
            )
        )

    return (
        points.map(process_small_groups, process_large_groups)
        .with_quantiles([1 - contamination], _cut_off="anomaly_score")
        .with_columns(ml_anomaly=col("anomaly_score") > col("_cut_off")[0])
        .drop("_cut_off")
    )


def fit_forest(points: DataFrame, row_id: str) -> DataFrame:
    """Fit a single forest on all rows and return one row per tree."""
    return _fit_forests_distributed(
        points.withColumn(GROUP_ROWS, lit(points.count())), [], row_id
    ).drop(GROUP_ROWS)


def forest_score(trees: DataFrame, point: Column) -> Column:
    """Build a stateless expression that scores ``point`` with a stored forest; 0.5 if there are no trees.

    A forest has at most ``N_TREES`` rows of ``TREE_SAMPLE_SIZE`` leaves, so it is small enough for the UDF closure.
    """
    rows = sorted(trees.collect(), key=lambda row: row.tree)
    if not rows:
        return lit(0.5)
    forest = {
        name: np.array([row[name] for row in rows])
        for name in ("axes", "cuts", "depths")
    }

    @arrow_udf("double")
    def score_batch(points: pa.Array) -> pa.Array:
        return pa.array(score(forest, to_numpy(points)))

    return score_batch(point)
