"""Cluster-based anomaly detection queries that flag windows of readings in rare clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from wristwise.functions.numbers import percent
from wristwise.functions.vectors import POINT
from wristwise.operators.cluster_quality import (
    RARE_CLUSTER_SHARE,
    compute_cluster_shares,
    flag_rare_clusters,
)
from wristwise.operators.features import SHAPE_FEATURES, SHAPE_WINDOW, window_features
from wristwise.operators.series import Series
from wristwise.plans.inputs import (
    SERIES_KEY,
    WEARER_KEY,
    read_feed_series,
    wearer_series,
)
from wristwise.plans.modelling.clusters import (
    check_cluster_method,
    cluster_windows,
    dbscan_window_clusters,
    standardize_windows,
)
from wristwise.session import materialize
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import VALUE_COLUMNS

ACTIVITY_TYPES = ("steps", "sleep")
CLUSTER_COLUMNS = ("cluster_id", "cluster_share", "cluster_anomaly")


def cluster_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    method: str = "kmeans",
    n_clusters: int = 3,
    rare_share: float = RARE_CLUSTER_SHARE,
    data_type: str = "heart_rate",
    window_size: int = SHAPE_WINDOW,
) -> DataFrame:
    """Cluster each wearer's ``data_type`` windows by shape features and flag those in clusters below ``rare_share``.

    Writes ``windows`` (features, cluster and anomaly reason) and two per-wearer summaries: ``clusters``
    (sizes and anomaly flags) and ``report`` (totals).
    """
    check_cluster_method(method)
    out = JobOutput(spark, output, "cluster_detection")
    series = wearer_series(spark, source, data_type, values_only=True)
    windows = detect_rare_windows(
        out,
        series,
        VALUE_COLUMNS[data_type],
        window_size,
        method,
        n_clusters,
        rare_share,
    )
    return windows.select(
        "wearer_id", "window_id", "start_ts", *CLUSTER_COLUMNS, "severity"
    )


def step_cluster_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    data_types: Sequence[str] = ACTIVITY_TYPES,
    window_size: int = SHAPE_WINDOW,
    method: str = "kmeans",
    n_clusters: int = 3,
    rare_share: float = RARE_CLUSTER_SHARE,
) -> DataFrame:
    """Flag step and sleep windows that belong to rare clusters within their series.

    Writes the same tables as ``cluster_detection``, keyed by wearer and data type.
    """
    check_cluster_method(method)
    out = JobOutput(spark, output, "step_cluster_detection")
    series = read_feed_series(spark, source, data_types, values_only=True)
    windows = detect_rare_windows(
        out, series, "value", window_size, method, n_clusters, rare_share
    )
    return windows.select(
        *SERIES_KEY,
        "window_id",
        "start_ts",
        "end_ts",
        *CLUSTER_COLUMNS,
        "anomaly_reason",
        "severity",
    )


def detect_rare_windows(
    out: JobOutput,
    series: Series,
    column: str,
    window_size: int = SHAPE_WINDOW,
    method: str = "kmeans",
    n_clusters: int = 3,
    rare_share: float = RARE_CLUSTER_SHARE,
) -> DataFrame:
    """Flag windows in rare clusters, write ``windows``, ``clusters`` and ``report``, and return ``windows``."""
    keys = list(series.keys)
    features = window_features(
        series,
        column,
        window_size,
        SHAPE_FEATURES,
        start_ts=F.min("ts"),
        end_ts=F.max("ts"),
    )
    points = standardize_windows(
        materialize(features).fillna(0.0, list(SHAPE_FEATURES)), keys, SHAPE_FEATURES
    )
    labelled = cluster_windows(points, SHAPE_FEATURES, method, n_clusters).drop(POINT)
    windows = out.write("windows", flag_rare_clusters(labelled, rare_share).rows)

    cluster_size = col("size")
    is_anomaly = col("cluster_anomaly")
    clusters = windows.groupBy(*keys, *CLUSTER_COLUMNS, "anomaly_reason").agg(
        count("*").alias("size")
    )
    n_anomalies = F.sum(when(is_anomaly, cluster_size).otherwise(0))
    report = clusters.groupBy(keys).agg(
        count("*").alias("n_clusters"),
        count_if(is_anomaly).alias("n_anomalous_clusters"),
        n_anomalies.alias("n_anomalies"),
        percent(n_anomalies, F.sum(cluster_size)).alias("anomaly_pct"),
    )
    out.write_all({"clusters": clusters, "report": report})
    return windows


def cluster_outlier_report(
    spark: SparkSession, source: str, rare_share: float = RARE_CLUSTER_SHARE
) -> DataFrame:
    """Report each wearer's DBSCAN cluster sizes, marking noise and rare clusters as anomalous."""
    return compute_cluster_shares(
        dbscan_window_clusters(spark, source), WEARER_KEY, rare_share
    ).select(
        "wearer_id",
        "cluster_id",
        col("size").alias("n_windows"),
        "cluster_share",
        "anomaly_reason",
        "severity",
        "anomaly_pct",
    )
