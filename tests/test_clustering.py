"""Tests for the clustering operators against brute-force references, in single-task and distributed modes."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    CODEGEN_CONF,
    assert_same_rows,
    frame,
    override_limits,
    settings,
    to_pandas,
)
from wristwise.operators import lloyd as lloyd_steps
from wristwise.operators.cell_search import CellSearch
from wristwise.operators.cluster_quality import compute_quality_scores
from wristwise.operators.components import find_connected_components
from wristwise.operators.dbscan import DBSCAN
from wristwise.operators.forest import flag_anomalies_per_group
from wristwise.operators.groups import Groups
from wristwise.operators.kmeans import KMeans, flag_distance_outliers
from wristwise.operators.lloyd import assign_labels, run_lloyd, squares
from wristwise.operators.pca import project_onto_components
from wristwise.operators.proximity import TiledSpace

ONE_TASK, MANY_TASKS = 10**6, 0
parametrize_task_limit = pytest.mark.parametrize(
    "limit", [ONE_TASK, MANY_TASKS], ids=["one_task", "many_tasks"]
)


def create_groups(spark, datasets, limit):
    rows = [
        (key, i, point)
        for key, points in enumerate(datasets)
        for i, point in enumerate(points.tolist())
    ]
    return Groups.of(
        frame(spark, rows, "key int, id long, point array<double>"),
        ["key"],
        ["id"],
        limit=limit,
    )


def make_blobs(centres, size, stddev, seed=0):
    rng = np.random.default_rng(seed)
    return rng.permutation(
        np.concatenate([rng.normal(c, stddev, (size, len(c))) for c in centres])
    )


@parametrize_task_limit
def test_kmeans_converges_and_skips_groups_with_too_few_distinct_points(spark, limit):
    nearly_constant = np.vstack([np.zeros((900, 2)), [[1, 0], [0, 2]]])
    datasets = [
        make_blobs([(9, 0), (0, 0), (4, 8)], 100, 0.5),
        make_blobs([(0, 0)], 1500, 1),
        nearly_constant,
        nearly_constant[:-1],
    ]
    with override_limits(spark, model_points=50):
        result = to_pandas(
            KMeans(2, rank_axis=0)
            .cluster(create_groups(spark, datasets, limit), 3)
            .rows,
            "key",
            "id",
        )

    assert set(result.key) == {0, 1, 2}
    for key, group in result.groupby("key"):
        brute_force.assert_kmeans_converged(datasets[key], group.cluster_id, 3)
        centroids = brute_force.compute_centroids(
            datasets[key], group.cluster_id.to_numpy()
        )
        np.testing.assert_allclose(
            np.stack(group.centre), centroids[group.cluster_id], atol=1e-9
        )
        assert (np.diff(centroids[:, 0]) >= 0).all()
    assert result[result.key == 0].cluster_id.value_counts().tolist() == [100, 100, 100]


def test_kmeans_ignores_row_order_and_other_groups(spark):
    all_groups = create_groups(
        spark,
        [make_blobs([(0, 0)], 80, 1), make_blobs([(0, 0)], 50, 1, seed=1)],
        ONE_TASK,
    )
    single_group = Groups.of(
        all_groups.rows.where("key = 0").orderBy("point").repartition(5),
        ["key"],
        ["id"],
    )
    labels = [
        KMeans(2).cluster(groups, 4).rows.where("key = 0").select("id", "cluster_id")
        for groups in (all_groups, single_group)
    ]
    assert_same_rows(*labels)


def test_lloyd_breaks_ties_reseeds_empty_clusters_and_raises_if_not_converged(
    monkeypatch,
):
    points = np.array([[1.0], [3.0], [4.0]])

    def fit_predict(*initial_centres):
        centres, _ = run_lloyd(
            points, np.ones(3), np.reshape(initial_centres, (1, -1, 1))
        )
        return assign_labels(squares(points, centres))[0].tolist()

    assert fit_predict(2.0, 4.0) == [0, 1, 1]
    assert sorted(fit_predict(2.0, 50.0, 60.0)) == [0, 1, 2]
    monkeypatch.setattr(lloyd_steps, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="still moving"):
        fit_predict(2.0, 4.0)


def test_large_group_models_match_in_single_task_and_distributed_modes(spark):
    """The blobs overlap, so each initialisation converges differently, and the summaries hold under half the points."""
    points = make_blobs([(0, 0, 0), (2, 0, 1), (0, 2, 1), (2, 2, 0)], 5_500, 1)

    def run_models(limit):
        with override_limits(spark, model_points=limit):
            groups = create_groups(spark, [points], limit)
            clustered = flag_distance_outliers(KMeans(3).cluster(groups, 4))
            return [
                clustered.rows.select(
                    "id", "cluster_id", "distance", "cluster_anomaly"
                ).toArrow(),
                compute_quality_scores(clustered, 3, first_probes=300).toArrow(),
                flag_anomalies_per_group(groups)
                .rows.select("id", "anomaly_score", "ml_anomaly")
                .toArrow(),
            ]

    with settings(spark, CODEGEN_CONF):
        for single_task_result, distributed_result in zip(
            run_models(ONE_TASK), run_models(600)
        ):
            assert_same_rows(distributed_result, single_task_result)


def make_dbscan_datasets():
    rng = np.random.default_rng(3)
    chain = np.column_stack([np.arange(300) * 0.2, np.zeros(300), np.zeros(300)])
    dense_cube = rng.uniform(0, [0.28, 0.28, 0.28], (150, 3))
    repeated_points = np.repeat(
        [[0.0, 0, 0], [0.5, 0, 0], [1.0, 0, 0], [1.5, 0, 0], [2.0, 0, 0], [9, 9, 9]],
        [4, 1, 1, 1, 4, 4],
        axis=0,
    )
    return [
        np.vstack(
            [
                make_blobs([(0, 0, 0), (2.5, 0, 0)], 350, 0.45),
                rng.uniform(-3, 5, (150, 3)),
            ]
        ),
        rng.permutation(chain),
        np.vstack([dense_cube, dense_cube + [0.76, 0, 0], dense_cube + [1.6, 0, 0]]),
        repeated_points,
        np.array([[-0.1, 0.7, 0.7], [0.1, 0.1, 0.1], [0.1, 1.4, 1.4]]),
    ]


@pytest.mark.parametrize(
    ("limit", "tile_axes"),
    [(ONE_TASK, (0, 1, 2)), (MANY_TASKS, (0, 1, 2)), (MANY_TASKS, (0, 1))],
)
def test_dbscan_matches_brute_force(spark, limit, tile_axes):
    """Covers noise, a long chain, barely connected dense cells, a shared border point, and isolated points."""
    datasets = make_dbscan_datasets()
    with override_limits(spark, model_points=100):
        result = to_pandas(
            DBSCAN(3, tile_axes).cluster(create_groups(spark, datasets, limit)).rows,
            "key",
            "id",
        )
    for key, points in enumerate(datasets):
        is_core, labels = brute_force.dbscan(points)
        np.testing.assert_array_equal(result[result.key == key].is_core, is_core)
        np.testing.assert_array_equal(result[result.key == key].cluster_id, labels)
    assert result.groupby("key").cluster_id.max().tolist()[1:] == [0, 1, 1, -1]


def test_2d_dbscan_counts_every_duplicate_of_a_hot_point(spark):
    """A third of the rows duplicate one point. Only they make its neighbour a core point, which adds a border point."""
    scattered = np.random.default_rng(8).uniform(0, 12, (700, 2)).round(1)
    points = np.vstack(
        [
            [[20.2, 0.1]],
            scattered,
            np.tile([20.4, 0.1], (350, 1)),
            [[20.9, 0.1], [21.4, 0.1]],
        ]
    )
    with override_limits(spark, model_points=100):
        result = to_pandas(
            DBSCAN(2, (0, 1)).cluster(create_groups(spark, [points], MANY_TASKS)).rows,
            "id",
        )
    # Many grid points are exactly one radius apart; the tolerance stops rounding error from excluding them.
    is_core, labels = brute_force.dbscan(points, radius=0.5 + 1e-9)
    assert (result.is_core.tolist(), result.cluster_id.tolist()) == (
        is_core.tolist(),
        labels.tolist(),
    )
    assert (is_core[-2:].tolist(), labels[-2:].tolist()) == ([True, False], [0, 0])


def test_comparisons_between_dense_cells_scale_subquadratically(spark):
    """Two diagonal planes are just over one radius apart, but their bounding boxes are closer. Group 1 adds a bridge point."""
    comparison_counter = spark.sparkContext.accumulator(0)

    class CountingSpace(TiledSpace):
        def near(self, a, b):
            comparison_counter.add(len(a) * len(b))
            return super().near(a, b)

    def count_comparisons(size):
        x, z = np.random.default_rng(size).uniform(0.01, 0.27, (2, 2 * size))
        shift = np.repeat([0, 0.502 / np.sqrt(2)], size)
        planes = np.column_stack([x + shift, 0.28 - x + shift, z])
        bridge = planes[size // 2] + np.array([1, 1, 0]) * 0.49999 / np.sqrt(2)
        groups = create_groups(spark, [planes, np.vstack([planes, bridge])], MANY_TASKS)
        initial_count = comparison_counter.value
        labelled_df = CellSearch(
            CountingSpace(3, (0, 1, 2), 0.5), 5, groups
        ).labelled_rows()
        cluster_sizes = sorted(
            map(tuple, labelled_df.groupBy("key", "cluster_id").count().collect())
        )
        assert cluster_sizes == [(0, 0, size), (0, 1, size), (1, 0, 2 * size + 1)]
        return comparison_counter.value - initial_count

    with override_limits(spark, model_points=1_024), settings(spark, CODEGEN_CONF):
        assert count_comparisons(8_000) < 16**1.6 * count_comparisons(500)


def test_oversized_tile_is_split_along_untiled_axis(spark):
    points = np.random.default_rng(0).uniform(0, [1, 1, 60], (900, 3))
    dbscan = DBSCAN(3, (0, 1))
    groups = create_groups(spark, [points], MANY_TASKS)
    with override_limits(spark, model_points=20):
        assert (
            to_pandas(dbscan.space.shelve(groups.rows, ["key"]))
            .shelf.value_counts()
            .max()
            <= 80
        )
        result = to_pandas(dbscan.cluster(groups).rows, "id")
    np.testing.assert_array_equal(result.cluster_id, brute_force.dbscan(points)[1])


def test_distributed_connected_components_handles_long_chains(spark):
    edges_df = frame(
        spark,
        [(0, i, i + 2) for i in range(200)] + [(1, 7, 3), (1, 5, 5)],
        "key int, node long, other long",
    )
    with override_limits(spark, series_rows=40):
        roots = {
            (row.key, row.node): row.root
            for row in find_connected_components(edges_df, ["key"]).collect()
        }
    assert roots == {(0, i): i % 2 for i in range(202)} | {(1, 7): 3, (1, 3): 3}


@parametrize_task_limit
@pytest.mark.parametrize(("n_probes", "slack"), [(9999, 1e-6), (400, 0.02)])
def test_quality_scores_match_brute_force(spark, limit, n_probes, slack):
    points = make_blobs([(0, 0), (3, 1)], 900, 1)
    labels = np.where(np.arange(len(points)) == 0, -1, points[:, 0] > 1.5)
    rows = [
        (0, i, point, int(label))
        for i, (point, label) in enumerate(zip(points.tolist(), labels))
    ]
    rows += [(1, i, [float(i), 0.0], 0) for i in range(3)]
    groups = Groups.of(
        frame(spark, rows, "key int, id long, point array<double>, cluster_id int"),
        ["key"],
        ["id"],
        limit=limit,
    )
    with override_limits(spark, model_points=limit):
        (scores,) = compute_quality_scores(groups, 2, n_probes).collect()
    assert (scores.key, scores.n_points, scores.n_labels) == (0, 1800, 3)
    assert scores.silhouette == pytest.approx(
        brute_force.silhouette(points, labels), abs=slack
    )
    assert scores.davies_bouldin == pytest.approx(
        brute_force.davies_bouldin(points, labels)
    )


@parametrize_task_limit
def test_pca_projection_matches_svd(spark, limit):
    points = make_blobs([(0, 0, 0, 0)], 200, 1) @ np.random.default_rng(5).normal(
        size=(4, 4)
    )
    points -= points.mean(axis=0)
    result = to_pandas(
        project_onto_components(
            create_groups(spark, [points, np.zeros((2, 4))], limit), 4
        ).rows,
        "key",
        "id",
    )
    u, s, _ = np.linalg.svd(points, full_matrices=False)
    varying_group = result[result.key == 0]
    constant_group = result[result.key == 1]
    np.testing.assert_allclose(
        varying_group[["pc1", "pc2"]].abs(), abs(u * s)[:, :2], atol=1e-9
    )
    np.testing.assert_allclose(
        varying_group[["explained_1", "explained_2"]].iloc[0], (s**2 / (s**2).sum())[:2]
    )
    assert (
        not constant_group[["pc1", "pc2", "explained_1", "explained_2"]]
        .to_numpy()
        .any()
    )
