"""Tests for clustering and PCA of heart rate windows, checked against independently computed features."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    write_heart_rate_only_feeds,
    run_reference_sql,
    read_output_table,
    to_pandas,
)
from wristwise.operators.features import BASIC_FEATURES, SHAPE_FEATURES
from wristwise.plans.detection.clusters import cluster_detection, cluster_outlier_report
from wristwise.plans.modelling import clusters
from wristwise.plans.modelling.features import window_features_basic

WINDOW_KEYS = ["wearer_id", "window_id"]
SERIES_KEYS = ["wearer_id", "data_type"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Wearer 1 rests, walks, sprints briefly and has a stuck sensor; the other series are short or constant."""
    rng = np.random.default_rng(4)
    segments = [
        (60, 2, 2400),
        (100, 6, 2400),
        (190, 25, 120),
        (60, 2, 1500),
        (75, 0, 240),
    ]
    series = {
        1: np.concatenate([rng.normal(*segment) for segment in segments]),
        2: rng.normal(70, 5, 200),
        3: np.full(200, 70.0),
        4: rng.normal(70, 5, 40),
    }
    rounded = {wearer_id: values.round(1) for wearer_id, values in series.items()}
    return write_heart_rate_only_feeds(tmp_path_factory.mktemp("windows"), rounded)


def load_reference_windows(source, statement="window_features_basic"):
    return (
        run_reference_sql(statement, source)
        .to_pandas()
        .sort_values(WINDOW_KEYS, ignore_index=True)
    )


def expected_dbscan_clusters(source):
    for wearer_id, windows in load_reference_windows(source).groupby("wearer_id"):
        points = brute_force.standardize(windows[list(BASIC_FEATURES)])
        yield wearer_id, points, *brute_force.dbscan(points)


def test_dbscan_clusters_match_reference(spark, source, any_layout):
    result = to_pandas(clusters.dbscan_window_clusters(spark, source), *WINDOW_KEYS)
    for wearer_id, _, is_core, labels in expected_dbscan_clusters(source):
        np.testing.assert_array_equal(
            result[result.wearer_id == wearer_id].is_core, is_core
        )
        np.testing.assert_array_equal(
            result[result.wearer_id == wearer_id].cluster_id, labels
        )


def test_outlier_report_flags_noise_and_small_clusters(spark, source):
    report = to_pandas(cluster_outlier_report(spark, source), "wearer_id", "cluster_id")
    for wearer_id, _, _, labels in expected_dbscan_clusters(source):
        cluster_ids, sizes = np.unique(labels, return_counts=True)
        actual = report[report.wearer_id == wearer_id]
        is_anomaly = (cluster_ids == -1) | (sizes / sizes.sum() < 0.05)
        assert (actual.cluster_id.tolist(), actual.n_windows.tolist()) == (
            cluster_ids.tolist(),
            sizes.tolist(),
        )
        assert (
            actual.severity.tolist() == np.where(is_anomaly, "High", "Normal").tolist()
        )
        np.testing.assert_allclose(
            actual.anomaly_pct, 100 * sizes[is_anomaly].sum() / sizes.sum()
        )
    assert set(report.anomaly_reason) == {
        "",
        "Noise point (DBSCAN)",
        "Belongs to small cluster #2",
    }


def test_dbscan_quality_scores_match_reference(spark, source):
    expected = [
        (
            wearer_id,
            len(labels),
            len(set(labels)),
            brute_force.davies_bouldin(points, labels),
            brute_force.silhouette(points, labels),
        )
        for wearer_id, points, _, labels in expected_dbscan_clusters(source)
        if len(set(labels)) > 1
    ]
    np.testing.assert_allclose(
        to_pandas(clusters.cluster_quality_scores(spark, source), "wearer_id"),
        expected,
        atol=1e-6,
    )


def test_global_kmeans_clusters_are_ordered_by_mean_heart_rate(spark, source, tmp_path):
    result = to_pandas(
        clusters.kmeans_window_clusters(spark, source, str(tmp_path)), *WINDOW_KEYS
    )
    points = brute_force.standardize(
        load_reference_windows(source)[list(BASIC_FEATURES)]
    )
    labels = result.cluster_id.to_numpy()
    centroids = brute_force.compute_centroids(points, labels)
    brute_force.assert_kmeans_converged(points, labels, 3)
    assert result.groupby("cluster_id").mean_value.mean().is_monotonic_increasing
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(points - centroids[labels], axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        np.stack(read_output_table(spark, tmp_path, "clusters", "cluster_id").centre),
        centroids,
        atol=1e-9,
    )
    assert read_output_table(
        spark, tmp_path, "scaling", "axis"
    ).feature.tolist() == list(BASIC_FEATURES)


def test_global_pca_projection_matches_svd(spark, source):
    result = to_pandas(clusters.pca_window_projection(spark, source), *WINDOW_KEYS)
    left_vectors, singular_values, _ = np.linalg.svd(
        brute_force.standardize(load_reference_windows(source)[list(BASIC_FEATURES)]),
        full_matrices=False,
    )
    np.testing.assert_allclose(
        result[["abs_pc1", "abs_pc2"]],
        abs(left_vectors * singular_values)[:, :2],
        atol=1e-8,
    )
    assert (result.pc1 * result.pc2).mean() == pytest.approx(0, abs=1e-9)


def test_cluster_detection_flags_sprint(spark, source, tmp_path, any_layout):
    result = to_pandas(cluster_detection(spark, source, str(tmp_path)), *WINDOW_KEYS)
    windows = load_reference_windows(source, "window_features_shape").fillna(0)
    assert set(result.wearer_id) == {1, 2}
    for wearer_id, group in result.groupby("wearer_id"):
        points = brute_force.standardize(
            windows[windows.wearer_id == wearer_id][list(SHAPE_FEATURES)]
        )
        brute_force.assert_kmeans_converged(points, group.cluster_id, 3)
        assert group.cluster_id.unique().tolist() == [0, 1, 2]
        np.testing.assert_allclose(
            group.cluster_share,
            group.groupby("cluster_id").window_id.transform("size") / len(group),
        )
    flagged = result[result.cluster_anomaly]
    assert set(range(320, 327)) <= set(flagged.window_id) <= set(range(319, 328))
    assert read_output_table(
        spark, tmp_path, "report", "wearer_id"
    ).n_anomalies.tolist() == [len(flagged), 0]


def test_cluster_detection_with_dbscan_flags_noise(spark, source):
    result = to_pandas(cluster_detection(spark, source, method="dbscan"), *WINDOW_KEYS)
    for wearer_id, windows in (
        load_reference_windows(source, "window_features_shape")
        .fillna(0)
        .groupby("wearer_id")
    ):
        _, labels = brute_force.dbscan(
            brute_force.standardize(windows[list(SHAPE_FEATURES)])
        )
        np.testing.assert_array_equal(
            result[result.wearer_id == wearer_id].cluster_id, labels
        )
    assert result.cluster_anomaly.equals(
        (result.cluster_id == -1) | (result.cluster_share < 0.05)
    )


def test_windows_of_odd_size_overlap_by_more_than_half(spark, tmp_path):
    source = write_heart_rate_only_feeds(tmp_path, {1: np.arange(10.0)})
    windows = to_pandas(
        window_features_basic(spark, source, window_size=5), "window_id"
    )
    assert windows[["min_value", "median_value", "max_value"]].values.tolist() == [
        [0, 2, 4],
        [2, 4, 6],
        [4, 6, 8],
    ]
