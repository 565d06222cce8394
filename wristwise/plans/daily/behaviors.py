"""Behaviour clustering of daily metrics, per wearer or across the population."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, transform, when

from wristwise.functions.health import (
    BEHAVIOR_LABELS,
    DAILY_METRICS,
    behavior_label,
    daily_averages,
)
from wristwise.functions.numbers import alias_columns
from wristwise.functions.vectors import coordinate_columns
from wristwise.operators.cloud import PointCloud
from wristwise.operators.cluster_quality import ALL_PROBES, compute_silhouettes
from wristwise.operators.dbscan import DBSCAN
from wristwise.operators.groups import Groups
from wristwise.operators.kmeans import KMeans, flag_distance_outliers, nearest_centre
from wristwise.operators.population_kmeans import PopulationKMeans
from wristwise.operators.population_quality import (
    compute_clustering_stats,
    estimate_silhouettes,
)
from wristwise.operators.scaling import fit_population_scaling, standardize
from wristwise.plans.daily.scores import AVERAGE_COLUMNS
from wristwise.plans.inputs import (
    WEARER_KEY,
    build_model_groups,
    build_population_points,
)
from wristwise.plans.modelling.clusters import cluster_population
from wristwise.session import materialize, run_concurrently, create_small_df
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_table

DIMENSIONS = len(DAILY_METRICS)
STEPS_AXIS = DAILY_METRICS.index("steps")

# Fractions of a wearer's at-risk and healthy days above which the insight is "warn" or "praise", respectively.
WARN_SHARE, PRAISE_SHARE = 0.4, 0.5

# Centroid convergence tolerance, in standard deviations. A loose tolerance is enough to compare cluster counts.
SWEEP_TOLERANCE = 0.02
SWEEP_SCHEMA = (
    "n_clusters int, cluster_id int, total_days long, centre_heart_rate double, centre_steps double, "
    "centre_sleep_hours double, n_days long, inertia double, silhouette double, davies_bouldin double"
)


def _cluster_behaviors_per_wearer(spark: SparkSession, source: str) -> Groups:
    wearer_groups = build_model_groups(
        read_table(spark, source, "daily_metrics"), WEARER_KEY, "record_id"
    )
    kmeans = KMeans(DIMENSIONS, rank_axis=STEPS_AXIS, descending=True)
    clustered = kmeans.cluster(
        standardize(wearer_groups, DAILY_METRICS), len(BEHAVIOR_LABELS)
    )
    return clustered.with_columns(behavior_label=behavior_label(col("cluster_id")))


def behavior_day_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each day one of three behaviour labels using per-wearer k-means.

    Cluster IDs are ordered by descending step count, so labels are consistent across wearers.
    Wearers with fewer than three distinct feature vectors are excluded.
    """
    days = _cluster_behaviors_per_wearer(spark, source).rows
    return days.select(
        "record_id",
        "wearer_id",
        *coordinate_columns(DAILY_METRICS),
        "cluster_id",
        "behavior_label",
    )


def daily_behavior_insights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile each wearer's three behaviour clusters and assign a ``warn``, ``praise`` or ``mixed`` insight.

    Writes the labelled ``days`` and the ``profiles``.
    """
    out = JobOutput(spark, output, "daily_behavior_insights")
    group_keys = ["wearer_id", "cluster_id", "behavior_label"]
    labelled = _cluster_behaviors_per_wearer(spark, source).rows
    days = out.write(
        "days", labelled.select(*group_keys, "record_id", "record_date", *DAILY_METRICS)
    )

    wearer_window = Window.partitionBy("wearer_id")
    total_days = F.sum("n_days").over(wearer_window)
    healthy_share, _, at_risk_share = (
        F.sum(when(col("behavior_label") == label, col("n_days"))).over(wearer_window)
        / total_days
        for label in BEHAVIOR_LABELS
    )
    insight = (
        when(at_risk_share > WARN_SHARE, "warn")
        .when(healthy_share > PRAISE_SHARE, "praise")
        .otherwise("mixed")
    )
    profiles = days.groupBy(group_keys).agg(*alias_columns(daily_averages()))
    profiles = profiles.select(
        *group_keys,
        total_days.alias("total_days"),
        "n_days",
        *AVERAGE_COLUMNS,
        insight.alias("insight"),
    )
    return out.write("profiles", profiles)


def population_behavior_clusters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cluster all wearers' days into three behaviours and flag outliers by distance to their centroid.

    Writes ``scaling`` and ``clusters`` (centroids and sizes).
    """
    out = JobOutput(spark, output, "population_behavior_clusters")
    days = read_table(spark, source, "daily_metrics")
    clustered = cluster_population(
        out, days, ["record_id"], DAILY_METRICS, "steps", descending=True
    )
    label = behavior_label(col("cluster_id")).alias("behavior_label")
    return flag_distance_outliers(clustered).rows.select(
        "record_id", "wearer_id", "cluster_id", label, "distance", "cluster_anomaly"
    )


def population_dbscan_days(spark: SparkSession, source: str) -> DataFrame:
    """Cluster all wearers' days with DBSCAN. Noise points get ``cluster_id`` -1."""
    days = read_table(spark, source, "daily_metrics")
    points = build_population_points(
        days, fit_population_scaling(days, DAILY_METRICS), ["record_id"]
    )
    clustered = DBSCAN(DIMENSIONS, tile_axes=tuple(range(DIMENSIONS))).cluster(points)
    return clustered.rows.select("record_id", "wearer_id", "is_core", "cluster_id")


def cluster_count_sweep(
    spark: SparkSession,
    source: str,
    max_clusters: int = 10,
    exact_silhouette: bool = False,
) -> DataFrame:
    """Return population k-means centroids, sizes, inertia and quality scores for k from 2 to ``max_clusters``.

    All values of k are initialized, fitted and scored in shared passes over the data. Above 2,048 days, silhouette
    scores are estimated to within 0.02; set ``exact_silhouette`` to compute all pairwise distances instead.
    """
    days = read_table(spark, source, "daily_metrics").select(
        "record_id", *DAILY_METRICS
    )
    points = build_population_points(
        days, fit_population_scaling(days, DAILY_METRICS), ["record_id"]
    ).drop(*DAILY_METRICS)
    point_cloud = PointCloud.of(points.rows, points.order)
    kmeans = PopulationKMeans(tolerance=SWEEP_TOLERANCE)
    candidates = kmeans.candidates(point_cloud)
    centroids_by_k = kmeans.refine(
        point_cloud,
        candidates,
        range(2, min(max_clusters + 1, len(candidates.weights))),
    )
    models = [
        centroids[np.lexsort((*centroids.T, -centroids[:, STEPS_AXIS]))]
        for centroids in centroids_by_k.values()
    ]

    def compute_mean_silhouettes() -> Sequence[float]:
        if not exact_silhouette:
            return estimate_silhouettes(point_cloud, models, points.large_rows)
        model_centroids = from_json(
            lit(json.dumps([model.tolist() for model in models])),
            "array<array<array<double>>>",
        )
        labels = transform(
            model_centroids,
            lambda centroids: nearest_centre(KMeans(DIMENSIONS).distances(centroids)),
        )
        mean_silhouettes = compute_silhouettes(
            points.with_columns(labels=labels).map(materialize), ALL_PROBES
        )
        return [
            row.silhouette for row in mean_silhouettes.orderBy("labelling").collect()
        ]

    scores = (
        run_concurrently(
            spark,
            lambda: compute_clustering_stats(point_cloud, models),
            compute_mean_silhouettes,
        )
        if models
        else ()
    )
    rows = [
        (
            len(centroids),
            cluster_id,
            points.large_rows,
            *centroid,
            size,
            inertia,
            silhouette,
            stats.davies_bouldin,
        )
        for centroids, stats, silhouette in zip(models, *scores)
        for cluster_id, (centroid, size, inertia) in enumerate(
            zip(centroids, stats.sizes, stats.inertias)
        )
    ]
    return create_small_df(spark, rows, SWEEP_SCHEMA)
