"""Tests that batching small groups gives the same results as processing each group individually."""

import numpy as np

from tests.support import frame, to_pandas
from wristwise.operators.kmeans import KMeans
from wristwise.operators.lloyd import add_centres, run_lloyd, squares
from wristwise.operators.tasks import apply_per_group_batched


def test_batched_apply_uses_single_call_and_preserves_group_keys(spark):
    df = frame(
        spark,
        [(key, [key, i]) for key in range(5) for i in range(key + 1)],
        "key int, pair array<long>",
    )

    def sum_odd_pairs(groups):
        for group in groups:
            odd_pairs = group["pair"][group["pair"][:, 1] % 2 == 1]
            yield (
                None
                if len(group["pair"]) == 3
                else {
                    "total": odd_pairs.sum(axis=1),
                    "n_groups": [len(groups)] * len(odd_pairs),
                }
            )

    result_df = apply_per_group_batched(
        df.coalesce(1), ["key"], sum_odd_pairs, "total long, n_groups int"
    )
    assert to_pandas(result_df, "key", "total").values.tolist() == [
        [1, 2, 5],
        [3, 4, 5],
        [3, 6, 5],
        [4, 5, 5],
        [4, 7, 5],
    ]


def test_batched_kmeans_selects_lowest_inertia_initialization_per_group():
    rng = np.random.default_rng(3)
    kmeans = KMeans(3)
    groups = []
    for size in [*range(1, 40), 1_500]:
        for points in (
            rng.normal(size=(size, 3)),
            np.unique(rng.integers(0, 2, (size, 3)) * 1.0, axis=0),
        ):
            n = len(points)
            random_columns = {
                "weight": rng.integers(1, 4, n) * 1.0,
                "ticket": rng.integers(2**62, size=n),
            }
            groups.append({"point": points, "first_id": np.arange(n)} | random_columns)
    for group, model in zip(groups, kmeans._solve([2, 4], groups), strict=True):
        points, weights = group["point"], group["weight"]
        assert [model] == kmeans._solve([2, 4], [group])
        assert model["n_clusters"] == [k for k in (2, 4) if k <= len(points)]
        initial_centres = add_centres(
            points,
            weights,
            group["ticket"],
            np.empty((10, 0, 3)),
            np.full((4, 10), np.inf),
        )
        for k, actual_centres in zip(model["n_clusters"], model["centres"]):
            centres, _ = run_lloyd(points, weights, initial_centres[:, :k])
            inertias = squares(points, centres).min(axis=1) @ weights
            best_centres = centres[np.argmax(inertias <= inertias.min() * (1 + 1e-9))]
            assert sorted(np.round(actual_centres, 9).tolist()) == sorted(
                best_centres.round(9).tolist()
            )
