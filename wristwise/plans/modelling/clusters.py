"""Clustering and dimensionality reduction queries for window features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    from_json,
    lit,
    row_number,
    struct,
    transform,
)

from wristwise.functions.numbers import alias_columns
from wristwise.functions.vectors import POINT, axes
from wristwise.operators.cloud import PointCloud
from wristwise.operators.cluster_quality import (
    get_initial_sample_size,
    compute_quality_scores,
    compute_squared_silhouettes,
)
from wristwise.operators.dbscan import DBSCAN
from wristwise.operators.features import BASIC_FEATURES, BASIC_WINDOW, window_features
from wristwise.operators.groups import Groups
from wristwise.operators.joins import lookup
from wristwise.operators.kmeans import KMeans, nearest_centre, recompute_centres
from wristwise.operators.pca import project_onto_components
from wristwise.operators.population_kmeans import PopulationKMeans
from wristwise.operators.scaling import (
    fit_population_scaling,
    apply_scaling,
    standardize,
)
from wristwise.plans.inputs import (
    POPULATION,
    SERIES_KEY,
    WEARER_KEY,
    read_heart_rate_series,
    build_model_groups,
    build_population_points,
)
from wristwise.plans.modelling.features import window_features_basic
from wristwise.session import materialize, run_concurrently
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import DATA_TYPES

CLUSTER_METHODS = ("kmeans", "dbscan")
WINDOW_KEY = ("wearer_id", "window_id")

# Convergence tolerance for population k-means: distance from a centroid to its cluster mean, in standard deviations.
POPULATION_TOLERANCE = 2e-3

# K-means has converged once at most this fraction of windows is closer to another cluster's mean than to its own.
UNCONVERGED_FRACTION = 0.005
MAX_PATTERNS = 10


def check_cluster_method(method: str) -> None:
    if method not in CLUSTER_METHODS:
        raise ValueError(
            f"Unsupported clustering method {method!r}; choose from {', '.join(CLUSTER_METHODS)}"
        )


def standardize_windows(
    windows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> Groups:
    """Convert materialized windows to feature vectors, standardized per series."""
    return standardize(build_model_groups(windows, keys, "window_id"), features).drop(
        "means"
    )


def cluster_windows(
    points: Groups, features: Sequence[str], method: str, n_clusters: int = 3
) -> Groups:
    """Cluster each series independently and assign a ``cluster_id`` to each window."""
    check_cluster_method(method)
    if method == "kmeans":
        return (
            KMeans(len(features)).cluster(points, n_clusters).drop("centre", "distance")
        )
    tile_axes = tuple(
        features.index(name) for name in ("mean_value", "std_value", "min_value")
    )
    return DBSCAN(len(features), tile_axes).cluster(points)


def cluster_population(
    out: JobOutput,
    df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[str],
    rank_by: str,
    descending: bool = False,
) -> Groups:
    """Fit three k-means clusters to all rows, numbered by ``rank_by``. Writes ``scaling`` and ``clusters``."""
    points = build_population_points(
        df, out.write("scaling", fit_population_scaling(df, features)), id_columns
    )
    dimensions = len(features)
    kmeans = KMeans(
        dimensions,
        tolerance=POPULATION_TOLERANCE,
        rank_axis=features.index(rank_by),
        descending=descending,
    )
    clustered = recompute_centres(kmeans.cluster(points, 3), dimensions)
    out.write(
        "clusters",
        clustered.aggregate("cluster_id", "centre", size=count("*")).drop(POPULATION),
    )
    return clustered


def _build_heart_rate_windows(spark: SparkSession, source: str) -> DataFrame:
    series = read_heart_rate_series(spark, source, values_only=True)
    return materialize(
        window_features(series, "heart_rate", BASIC_WINDOW, BASIC_FEATURES)
    )


def _cluster_with_dbscan(spark: SparkSession, source: str) -> Groups:
    points = standardize_windows(
        _build_heart_rate_windows(spark, source), WEARER_KEY, BASIC_FEATURES
    ).drop(*BASIC_FEATURES)
    return cluster_windows(points, BASIC_FEATURES, "dbscan")


def kmeans_window_clusters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign all wearers' heart rate windows to three shared clusters, numbered by ascending mean heart rate.

    Writes ``scaling`` and ``clusters`` (centroids and sizes).
    """
    out = JobOutput(spark, output, "kmeans_window_clusters")
    clustered = cluster_population(
        out,
        _build_heart_rate_windows(spark, source),
        WINDOW_KEY,
        BASIC_FEATURES,
        "mean_value",
    )
    return clustered.rows.select(*WINDOW_KEY, "mean_value", "cluster_id", "distance")


def population_window_silhouettes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_clusters: int = MAX_PATTERNS,
) -> DataFrame:
    """Cluster all wearers' windows per data type and compute each window's exact silhouette score.

    Scores use the mean squared distances to the window's own cluster and to the nearest other cluster. Clusters are
    numbered by their first window. Data types with fewer distinct windows than clusters are excluded. Writes
    ``scaling``, ``clusters`` (centroids and sizes), the scored ``windows`` and ``scores`` (mean silhouette per type).
    """
    if not 2 <= n_clusters <= MAX_PATTERNS:
        raise ValueError(
            f"Unsupported number of clusters {n_clusters}; choose from 2 to {MAX_PATTERNS}"
        )
    out = JobOutput(spark, output, "population_window_silhouettes")
    dimensions = len(BASIC_FEATURES)
    windows = materialize(window_features_basic(spark, source))
    group_keys = ["data_type"]
    scaling = out.write(
        "scaling", fit_population_scaling(windows, BASIC_FEATURES, group_keys)
    )
    points = apply_scaling(
        windows, scaling, BASIC_FEATURES, group_keys, len(DATA_TYPES)
    )
    points = materialize(points.select(*SERIES_KEY, "window_id", "mean_value", POINT))
    centroids = run_concurrently(
        spark,
        *(
            partial(_fit_centroids, points, data_type, n_clusters)
            for data_type in DATA_TYPES
        ),
    )
    centroid_map = from_json(
        lit(json.dumps(dict(zip(DATA_TYPES, centroids)))),
        "map<string, array<array<double>>>",
    )
    nearest_cluster = nearest_centre(
        KMeans(dimensions).distances(centroid_map[col("data_type")])
    )
    labelled = materialize(
        points.where(centroid_map[col("data_type")].isNotNull()).withColumn(
            "found", nearest_cluster
        )
    )

    aggregates = {"centre": array(*map(avg, axes(dimensions))), "size": count("*")}
    clusters = labelled.groupBy("data_type", "found").agg(
        F.min(struct(*WINDOW_KEY)).alias("first"), *alias_columns(aggregates)
    )
    cluster_id = row_number().over(Window.partitionBy(group_keys).orderBy("first")) - 1
    clusters = materialize(clusters.withColumn("cluster_id", cluster_id))
    id_mapping = clusters.select("data_type", "found", "cluster_id")
    relabelled = lookup(
        labelled,
        id_mapping,
        ["data_type", "found"],
        table_rows=len(DATA_TYPES) * n_clusters,
    )
    scored = compute_squared_silhouettes(
        Groups(("data_type",), WINDOW_KEY, None, relabelled, len(DATA_TYPES)),
        dimensions,
    ).rows
    score_columns = [
        "mean_value",
        "cluster_id",
        "own_distance",
        "other_distance",
        "silhouette",
    ]
    scored = out.write(
        "windows", scored.select(*SERIES_KEY, "window_id", *score_columns)
    )
    mean_scores = scored.groupBy(group_keys).agg(
        avg("silhouette").alias("silhouette"), count("*").alias("n_scored")
    )
    out.write_all(
        {
            "clusters": clusters.select("data_type", "cluster_id", *aggregates),
            "scores": mean_scores,
        }
    )
    return scored


def _fit_centroids(
    points: DataFrame, data_type: str, n_clusters: int
) -> list[list[float]] | None:
    """Fit centroids for one data type, or return None if it has too few distinct points at six decimal places."""
    type_points = points.where(col("data_type") == data_type)
    if (
        type_points.select(transform(POINT, lambda x: F.round(x, 6)))
        .distinct()
        .limit(n_clusters)
        .count()
        < n_clusters
    ):
        return None
    centroids_by_k = PopulationKMeans(unsettled=UNCONVERGED_FRACTION).fit(
        PointCloud.of(type_points, WINDOW_KEY), [n_clusters]
    )
    return centroids_by_k[n_clusters].tolist() if centroids_by_k else None


def dbscan_window_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster each wearer's heart rate windows with DBSCAN, labelling noise as -1."""
    return _cluster_with_dbscan(spark, source).rows.select(
        *WINDOW_KEY, "is_core", "cluster_id"
    )


def cluster_quality_scores(
    spark: SparkSession, source: str, exact_silhouette: bool = False
) -> DataFrame:
    """Compute silhouette and Davies-Bouldin scores for each wearer's DBSCAN clusters, treating noise as one cluster.

    Above 2,048 windows the silhouette is estimated to within 0.02; set ``exact_silhouette`` to use all pairs.
    """
    labelled = materialize(
        _cluster_with_dbscan(spark, source).rows.select(
            *WINDOW_KEY, POINT, "cluster_id"
        )
    )
    groups = build_model_groups(labelled, WEARER_KEY, "window_id")
    scores = compute_quality_scores(
        groups, len(BASIC_FEATURES), get_initial_sample_size(exact_silhouette)
    ).drop("n_probes")
    return scores.withColumnsRenamed(
        {"n_points": "n_windows", "n_labels": "n_clusters"}
    )


def pca_window_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project all wearers' heart rate windows onto the first two principal components."""
    windows = _build_heart_rate_windows(spark, source)
    points = build_population_points(
        windows, fit_population_scaling(windows, BASIC_FEATURES), WINDOW_KEY
    )
    magnitudes = F.abs("pc1").alias("abs_pc1"), F.abs("pc2").alias("abs_pc2")
    projected = project_onto_components(points, len(BASIC_FEATURES)).rows
    return projected.select(
        *WINDOW_KEY, *magnitudes, "explained_1", "explained_2", "pc1", "pc2"
    )
