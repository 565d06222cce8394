"""Cluster quality metrics and rare-cluster anomaly detection. Distances are Euclidean."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lit,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from wristwise.functions.numbers import TOLERANCE, alias_columns, or_zero, percent
from wristwise.functions.vectors import POINT, axes
from wristwise.operators.blocks import BLOCK
from wristwise.operators.dbscan import NOISE
from wristwise.operators.groups import GROUP_ROWS, AnyGroups, Groups
from wristwise.operators.kmeans import recompute_centres
from wristwise.operators.tasks import (
    DISTANCE_BATCH_CELLS,
    Arrays,
    replicate_across_blocks,
    hash_to_uniform,
    apply_per_group_batched,
    apply_per_group,
    squared_distances,
)
from wristwise.session import Limits, materialize

RARE_CLUSTER_SHARE = 0.05
FIRST_PROBES, ALL_PROBES = 2_048, 2**60

# A silhouette estimate converges once STANDARD_ERRORS times its standard error is at most SILHOUETTE_ERROR.
STANDARD_ERRORS, SILHOUETTE_ERROR = 3.5, 0.02


def get_initial_sample_size(exact: bool) -> int:
    """Return ``first_probes`` for an exact silhouette (quadratic cost) or an estimate within ``SILHOUETTE_ERROR``."""
    return ALL_PROBES if exact else FIRST_PROBES


def compute_silhouettes(
    labelled: Groups, first_probes: int = FIRST_PROBES
) -> DataFrame:
    """Estimate the mean silhouette per group and ``labelling``, an index into the ``labels`` array.

    Points are sampled in id-hash order, and each sampled point (probe) is scored exactly against all points.
    A group's sample starts at about ``first_probes`` points and doubles until the estimated error is small enough
    or every point is sampled. The cost is thus linear, with the same stopping rule at every group size.
    The silhouette is null for a single cluster. ``n_probes`` is the final sample size.
    """
    keys = list(labelled.keys)
    n = F.sum("n_probes")
    total = F.sum("total")
    variance = try_divide(F.sum("squares") - total * total / n, n - 1) * (
        1 / n - 1 / F.max("n_points")
    )
    aggs = {
        "silhouette": total / n,
        "n_probes": n,
        "unsure": STANDARD_ERRORS**2 * variance > SILHOUETTE_ERROR**2,
    }
    sums = materialize(_aggregate_sample_silhouettes(labelled, 0, first_probes))
    sample_size = first_probes
    while True:
        estimates = sums.groupBy(*keys, "labelling").agg(*alias_columns(aggs))
        unconverged = estimates.where("unsure").select(keys).distinct()
        if unconverged.isEmpty():
            return estimates.drop("unsure")
        new_sums = _aggregate_sample_silhouettes(
            labelled.with_table(materialize(unconverged)), sample_size, 2 * sample_size
        )
        sums = sums.unionByName(materialize(new_sums))
        sample_size = 2 * sample_size


def _aggregate_sample_silhouettes(labelled: Groups, start: int, end: int) -> DataFrame:
    """Return the count, sum and sum of squares of silhouettes for points with an expected rank in ``[start, end)``."""
    keys = list(labelled.keys)
    columns = [
        *keys,
        "labels",
        POINT,
        *alias_columns(
            {
                "probe": xxhash64(*labelled.order),
                "lot": hash_to_uniform(*labelled.order),
            }
        ),
    ]
    schema = "labelling int, probe long, is_own boolean, cluster_id int, total double, size long"

    def sum_sample_distances(rows: Arrays) -> Arrays | None:
        ranks = rows["lot"] * len(rows["lot"])
        in_sample = (ranks >= start) & (ranks < end)
        return (
            _sum_cluster_distances(
                rows, {name: values[in_sample] for name, values in rows.items()}
            )
            if in_sample.any()
            else None
        )

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        return apply_per_group_batched(
            small_df.select(columns), keys, partial(map, sum_sample_distances), schema
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        points = large_df.select(*columns, BLOCK, GROUP_ROWS)
        rank = col("lot") * col(GROUP_ROWS)
        probes = replicate_across_blocks(
            labelled, points.where((rank >= start) & (rank < end))
        )
        partial_sums = apply_per_group(
            [points, probes],
            [*keys, BLOCK],
            _sum_cluster_distances,
            schema,
            labelled.large_tasks,
        )
        sums = (F.sum(name).alias(name) for name in ("total", "size"))
        return partial_sums.groupBy(
            *keys, "labelling", "probe", "is_own", "cluster_id"
        ).agg(*sums)

    intra_dist = F.max(when(col("is_own"), try_divide(col("total"), col("size") - 1)))
    inter_dist = F.min(when(~col("is_own"), col("total") / col("size")))
    score = when(
        inter_dist.isNotNull(),
        or_zero(try_divide(inter_dist - intra_dist, greatest(inter_dist, intra_dist))),
    )
    sums = {
        "n_probes": count("*"),
        "total": F.sum("score"),
        "squares": F.sum(col("score") ** 2),
    }
    return (
        labelled.gather(process_small_groups, process_large_groups)
        .groupBy(*keys, "labelling", "probe")
        .agg(score.alias("score"), F.sum("size").alias("n_points"))
        .groupBy(*keys, "labelling", "n_points")
        .agg(*alias_columns(sums))
    )


def _sum_cluster_distances(members: Arrays, probes: Arrays) -> Arrays:
    """Sum the distances from each sampled point to each cluster's members, reusing distances across labellings."""
    order = np.lexsort(members["labels"].T)
    labels = members["labels"][order]
    run_starts = np.flatnonzero(
        np.append(True, (labels[1:] != labels[:-1]).any(axis=1))
    )
    batches = squared_distances(probes[POINT], members[POINT][order])
    totals = np.concatenate(
        [
            np.add.reduceat(np.sqrt(batch, out=batch), run_starts, axis=1)
            for batch in batches
        ]
    )
    results = []
    sizes = np.diff(run_starts, append=len(labels))
    for labelling, (probe_labels, run_labels) in enumerate(
        zip(probes["labels"].T, labels[run_starts].T)
    ):
        cluster_order = np.argsort(run_labels, kind="stable")
        clusters, cluster_starts = np.unique(
            run_labels[cluster_order], return_index=True
        )
        sums = (
            np.add.reduceat(values[..., cluster_order], cluster_starts, axis=-1)
            for values in (totals, sizes)
        )
        is_own_cluster = probe_labels[:, None] == clusters
        results.append(
            np.broadcast_arrays(
                labelling, probes["probe"][:, None], is_own_cluster, clusters, *sums
            )
        )
    names = "labelling", "probe", "is_own", "cluster_id", "total", "size"
    return {
        name: np.concatenate([part.ravel() for part in parts])
        for name, parts in zip(names, zip(*results))
    }


def compute_squared_silhouettes(clustered: AnyGroups, dimensions: int) -> AnyGroups:
    """Compute each point's exact squared-Euclidean silhouette in linear time. Intended for groups with few clusters.

    A point's mean squared distance to a cluster is its squared distance to the centroid plus the cluster's variance,
    so per-cluster aggregates replace pairwise distances. Adds ``own_distance`` to the rest of its cluster (null for a
    singleton), ``other_distance`` to the nearest other cluster (null if there is none), and ``silhouette``, which is
    0 if either distance is null or both are below ``TOLERANCE``.
    """
    coordinates = axes(dimensions)
    moments = {
        "centre": array(*map(avg, coordinates)),
        "variance": sum(map(var_pop, coordinates)),
    }
    clusters = clustered.aggregate("cluster_id", size=count("*"), **moments)
    cluster_list = collect_list(struct("cluster_id", "size", *moments)).alias(
        "_clusters"
    )

    def mean_squared_distance(cluster: Column) -> Column:
        deltas = [x - cluster["centre"][axis] for axis, x in enumerate(coordinates)]
        return sum(delta * delta for delta in deltas) + cluster["variance"]

    def intra_cluster_distance(cluster: Column) -> Column:
        mean_excluding_self = try_divide(
            mean_squared_distance(cluster) * cluster["size"], cluster["size"] - 1
        )
        return when(cluster["cluster_id"] == col("cluster_id"), mean_excluding_self)

    def inter_cluster_distance(cluster: Column) -> Column:
        return when(
            cluster["cluster_id"] != col("cluster_id"), mean_squared_distance(cluster)
        )

    intra_dist = col("own_distance")
    inter_dist = col("other_distance")
    score = or_zero(
        when(
            greatest(intra_dist, inter_dist) >= TOLERANCE,
            (inter_dist - intra_dist) / greatest(intra_dist, inter_dist),
        )
    )
    return (
        clustered.with_table(
            materialize(clusters.groupBy(*clustered.keys).agg(cluster_list))
        )
        .with_columns(
            own_distance=array_max(transform("_clusters", intra_cluster_distance))
        )
        .with_columns(
            other_distance=array_min(transform("_clusters", inter_cluster_distance))
        )
        .with_columns(silhouette=score)
        .drop("_clusters")
    )


def davies_bouldin(clustered: Groups, dimensions: int) -> DataFrame:
    """Compute each group's ``n_points``, ``n_labels`` and exact Davies-Bouldin index.

    Groups with many clusters are compared block by block, and tasks emit only each cluster's maximum similarity.
    """
    keys = list(clustered.keys)
    schema = "cluster_id int, size long, likeness double"
    cluster_aggs = {"size": count("*"), "scatter": avg("distance")}
    clusters = materialize(
        recompute_centres(clustered, dimensions).aggregate(
            "cluster_id", "centre", **cluster_aggs
        )
    )
    clusters = Groups.of(
        clusters,
        keys,
        ["cluster_id"],
        limit=Limits.of(clusters.sparkSession).model_points,
    )

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        return apply_per_group_batched(
            small_df, keys, lambda groups: map(worst_likeness, groups, groups), schema
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        others = replicate_across_blocks(
            clusters, large_df.withColumnRenamed(BLOCK, "other")
        )
        inputs = replicate_across_blocks(clusters, large_df, "other"), others
        block_maxima = apply_per_group(
            inputs,
            [*keys, BLOCK, "other"],
            worst_likeness,
            schema,
            clusters.large_tasks,
        )
        return block_maxima.groupBy(*keys, "cluster_id", "size").agg(
            F.max("likeness").alias("likeness")
        )

    group_aggs = {
        "n_points": F.sum("size"),
        "n_labels": count("*").cast("int"),
        "davies_bouldin": avg("likeness"),
    }
    return (
        clusters.gather(process_small_groups, process_large_groups)
        .groupBy(keys)
        .agg(*alias_columns(group_aggs))
    )


def worst_likeness(own: Arrays, others: Arrays) -> Arrays:
    """Add each cluster's maximum Davies-Bouldin similarity to ``others``: summed ``scatter`` over centroid distance."""
    max_similarities = []
    batch_size = max(DISTANCE_BATCH_CELLS // len(others["centre"]), 1)
    for start in range(0, len(own["centre"]), batch_size):
        distances = np.linalg.norm(
            own["centre"][start : start + batch_size, None] - others["centre"], axis=2
        )
        scatter = own["scatter"][start : start + batch_size, None] + others["scatter"]
        max_similarities.append(
            np.divide(
                scatter,
                distances,
                out=np.zeros_like(distances),
                where=distances >= TOLERANCE,
            ).max(axis=1)
        )
    return own | {"likeness": np.concatenate(max_similarities)}


def compute_quality_scores(
    clustered: Groups, dimensions: int, first_probes: int = FIRST_PROBES
) -> DataFrame:
    """Compute the mean silhouette and Davies-Bouldin index for each group with at least two labels."""
    silhouettes = compute_silhouettes(
        clustered.with_columns(labels=array("cluster_id")), first_probes
    ).drop("labelling")
    return (
        davies_bouldin(clustered, dimensions)
        .join(silhouettes, list(clustered.keys))
        .where(col("n_labels") > 1)
    )


def _rare_cluster_columns(min_share: float) -> dict[str, Column]:
    cluster_id = col("cluster_id")
    reason = (
        when(cluster_id == NOISE, "Noise point (DBSCAN)")
        .when(
            col("cluster_share") < min_share,
            concat(lit("Belongs to small cluster #"), cluster_id),
        )
        .otherwise("")
    )
    severity = when(reason != "", "High").otherwise("Normal")
    return {
        "cluster_anomaly": reason != "",
        "anomaly_reason": reason,
        "severity": severity,
    }


def flag_rare_clusters(
    clustered: AnyGroups, min_share: float = RARE_CLUSTER_SHARE
) -> AnyGroups:
    """Add ``cluster_share`` to each point, and flag noise and members of clusters below ``min_share``."""
    return (
        clustered.with_totals(_all=count("*"))
        .with_totals("cluster_id", _members=count("*"))
        .with_columns(cluster_share=col("_members") / col("_all"))
        .with_columns(**_rare_cluster_columns(min_share))
        .drop("_all", "_members")
    )


def compute_cluster_shares(
    labelled: DataFrame, keys: Sequence[str], min_share: float = RARE_CLUSTER_SHARE
) -> DataFrame:
    """Return one row per cluster with its ``size``, share, anomaly columns and its group's ``anomaly_pct``."""
    size = col("size")
    cluster_sizes = materialize(
        labelled.groupBy(*keys, "cluster_id").agg(count("*").alias("size"))
    )
    return (
        Groups.of(cluster_sizes, keys, ["cluster_id"])
        .with_totals(_all=F.sum(size))
        .with_columns(cluster_share=size / col("_all"))
        .with_columns(**_rare_cluster_columns(min_share))
        .with_totals(_anomalous=F.sum(when(col("cluster_anomaly"), size).otherwise(0)))
        .with_columns(anomaly_pct=percent(col("_anomalous"), col("_all")))
        .rows.drop("_all", "_anomalous")
    )
