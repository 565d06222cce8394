"""Tests for population-level k-means, its initialization, and exact squared-distance silhouette scores."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    frame,
    write_heart_rate_only_feeds,
    get_sample_data_path,
    settings,
    read_output_table,
    to_pandas,
)
from tests.test_clustering import make_blobs, parametrize_task_limit
from wristwise.functions.health import DAILY_METRICS
from wristwise.operators import cloud as clouds
from wristwise.operators.cloud import PointCloud
from wristwise.operators.cluster_quality import compute_squared_silhouettes
from wristwise.operators.features import BASIC_FEATURES
from wristwise.operators.groups import Groups
from wristwise.operators.population_kmeans import PopulationKMeans, find_nearest_centres
from wristwise.plans.daily.behaviors import cluster_count_sweep
from wristwise.plans.modelling.clusters import population_window_silhouettes
from wristwise.plans.modelling.features import window_features_basic
from wristwise.session import materialize

SILHOUETTE_COLUMNS = ["own_distance", "other_distance", "silhouette"]


def create_point_cloud(spark, points, n_partitions=3, seed=0):
    rows = list(enumerate(points.tolist()))
    shuffled = [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))]
    return PointCloud.of(
        materialize(
            frame(spark, shuffled, "id long, point array<double>").coalesce(
                n_partitions
            )
        ),
        ["id"],
    )


def test_initialization_job_count_is_independent_of_cluster_count(spark):
    """Expect three sampling jobs, one weighting job and, since no tolerance is set, a single Lloyd iteration."""
    cloud = create_point_cloud(spark, make_blobs([(0, 0)], 3_000, 1))
    sc = spark.sparkContext

    def count_jobs(n_clusters):
        sc.setLocalProperty("spark.jobGroup.id", f"seeding {n_clusters}")
        assert (
            len(PopulationKMeans(rounds=3).fit(cloud, [n_clusters])[n_clusters])
            == n_clusters
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"seeding {n_clusters}"))

    assert count_jobs(2) == count_jobs(40) == 4 + 1


def test_candidates_represent_all_points_and_find_small_distant_clusters_in_skewed_data(
    spark,
):
    distant_centres = [(30, 0), (0, -30), (-30, 30)]
    points = np.vstack(
        [
            np.zeros((4_000, 2)),
            make_blobs([(0, 0)], 6_000, 0.1),
            make_blobs(distant_centres, 2, 0.1),
        ]
    )
    cloud = create_point_cloud(spark, points)
    kmeans = PopulationKMeans(oversampling=16, tolerance=1e-6)
    candidates = kmeans.candidates(cloud)
    assert len(candidates.weights) == 48 and candidates.weights.sum() == len(points)
    np.testing.assert_allclose(
        candidates.weights @ candidates.means, points.sum(axis=0), atol=1e-3
    )
    labels, _ = find_nearest_centres(points, kmeans.refine(cloud, candidates, [4])[4])
    assert sorted(np.bincount(labels)) == [2, 2, 2, 10_000]


def test_centres_converge_and_are_independent_of_row_order_and_partitioning(
    spark, monkeypatch
):
    """Points are rounded to a lattice so that many are equidistant from two candidates, exercising tie-breaking."""
    points = make_blobs([(0, 0, 0), (2, 0, 1), (0, 2, 1)], 1_500, 1).round(1)
    cluster_counts = [2, 5]
    kmeans = PopulationKMeans(
        starts=4, oversampling=128, tolerance=0.02, unsettled=0.005
    )
    single_partition_centres = kmeans.fit(
        create_point_cloud(spark, points, 1), cluster_counts
    )
    monkeypatch.setattr(clouds, "FAN_IN", 2)
    multi_partition_centres = kmeans.fit(
        create_point_cloud(spark, points, 4, seed=1), cluster_counts
    )
    for k in cluster_counts:
        np.testing.assert_array_equal(
            single_partition_centres[k], multi_partition_centres[k]
        )
        labels, _ = find_nearest_centres(points, single_partition_centres[k])
        centroids = brute_force.compute_centroids(points, labels)
        assert (
            np.linalg.norm(centroids - single_partition_centres[k], axis=1).max()
            <= 0.0201
        )
        assert (find_nearest_centres(points, centroids)[0] != labels).mean() <= 0.005


def test_fit_skips_cluster_counts_above_distinct_point_count(spark):
    kmeans = PopulationKMeans(tolerance=0)
    points = np.repeat([[0.0, 0.0], [-0.0, 0.0], [1.0, 0.0], [5.0, 5.0]], 30, 0)
    centres_by_k = kmeans.fit(create_point_cloud(spark, points), [2, 3, 4])
    assert list(centres_by_k) == [2, 3] and sorted(centres_by_k[3].tolist()) == [
        [0, 0],
        [1, 0],
        [5, 5],
    ]
    assert kmeans.fit(create_point_cloud(spark, points[:0]), [2]) == {}


@parametrize_task_limit
def test_squared_silhouettes_match_brute_force(spark, limit):
    points = make_blobs([(0, 0), (3, 1), (1_000, 5)], 300, 1)
    labels = np.where(
        np.arange(len(points)) == 0, 7, (points[:, 0] > 1.5) * 1 + (points[:, 0] > 500)
    )
    groups = [
        (points, labels),
        (np.ones((4, 2)), np.array([0, 0, 1, 1])),
        (points[:3], np.zeros(3, int)),
    ]
    rows = [
        (key, i, point, label)
        for key, (group_points, group_labels) in enumerate(groups)
        for i, (point, label) in enumerate(
            zip(group_points.tolist(), group_labels.tolist())
        )
    ]
    rows = frame(spark, rows, "key int, id long, point array<double>, cluster_id int")
    actual = to_pandas(
        compute_squared_silhouettes(
            Groups.of(rows, ["key"], ["id"], limit=limit), 2
        ).rows,
        "key",
        "id",
    )
    expected = np.vstack([brute_force.squared_silhouettes(*group) for group in groups])
    np.testing.assert_allclose(
        actual[SILHOUETTE_COLUMNS], expected, rtol=1e-9, atol=1e-9
    )


def test_window_silhouettes_are_exact_for_converged_clusters_and_independent_of_partitioning(
    spark, tmp_path
):
    source = get_sample_data_path("sf0.01")
    sort_cols = ("data_type", "wearer_id", "window_id")
    result_df = population_window_silhouettes(spark, source, str(tmp_path))
    actual = to_pandas(result_df, *sort_cols)
    windows = to_pandas(window_features_basic(spark, source), *sort_cols)
    clusters, scores = (
        read_output_table(spark, tmp_path, name).groupby("data_type")
        for name in ("clusters", "scores")
    )
    for data_type, type_windows in windows.groupby("data_type"):
        features = type_windows[list(BASIC_FEATURES)].to_numpy(float)
        scored = actual[actual.data_type == data_type]
        stddevs = features.std(axis=0)
        points = np.where(
            stddevs < 1e-9,
            0,
            (features - features.mean(axis=0)) / np.fmax(stddevs, 1e-9),
        )
        if len(np.unique(points.round(6), axis=0)) < 10:
            assert scored.empty
            continue
        labels = scored.cluster_id.to_numpy()
        assert list(dict.fromkeys(labels)) == list(range(10))
        centroids = brute_force.compute_centroids(points, labels)
        assert (find_nearest_centres(points, centroids)[0] == labels).mean() >= 0.99
        np.testing.assert_allclose(
            scored[SILHOUETTE_COLUMNS],
            brute_force.squared_silhouettes(points, labels),
            atol=1e-8,
        )
        stored_clusters = clusters.get_group(data_type).sort_values("cluster_id")
        np.testing.assert_allclose(
            np.stack(stored_clusters.centre), centroids, atol=1e-9
        )
        assert stored_clusters["size"].tolist() == np.bincount(labels).tolist()
        (score,) = scores.get_group(data_type).itertuples()
        assert (score.silhouette, score.n_scored) == (
            pytest.approx(scored.silhouette.mean()),
            len(points),
        )
    assert actual.data_type.nunique() >= 2
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.wristwise.series_rows": 2_000}
    ):
        assert_same_rows(population_window_silhouettes(spark, source), result_df)


def test_data_type_requires_at_least_n_clusters_distinct_windows(spark, tmp_path):
    source = write_heart_rate_only_feeds(
        tmp_path, {wearer: np.full(90, 60.0 + wearer % 3) for wearer in range(12)}
    )
    assert population_window_silhouettes(spark, source).collect() == []
    actual = to_pandas(
        population_window_silhouettes(spark, source, n_clusters=3), "wearer_id"
    )
    assert actual.cluster_id.tolist() == [
        wearer % 3 for wearer in range(12) for _ in range(2)
    ]
    np.testing.assert_allclose(actual.silhouette, 1)
    with pytest.raises(ValueError, match="Unsupported"):
        population_window_silhouettes(spark, source, n_clusters=11)


def test_sweep_approximate_silhouettes_are_close_to_exact(spark):
    source = get_sample_data_path("sf0.01")
    sort_cols = ("n_clusters", "cluster_id")
    approximate, exact = (
        to_pandas(cluster_count_sweep(spark, source, 4, use_exact), *sort_cols)
        for use_exact in (False, True)
    )
    points = brute_force.standardize(
        pd.read_parquet(f"{source}/daily_metrics.parquet")[list(DAILY_METRICS)]
    )
    labels, _ = find_nearest_centres(
        points, exact[exact.n_clusters == 4].filter(like="centre").to_numpy()
    )
    assert exact.silhouette.iloc[-1] == pytest.approx(
        brute_force.silhouette(points, labels), abs=1e-6
    )
    assert exact.n_days.tolist()[-4:] == np.bincount(labels).tolist()
    assert 0 < (approximate.silhouette - exact.silhouette).abs().max() < 0.02
