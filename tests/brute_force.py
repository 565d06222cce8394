"""Brute-force reference implementations of the clustering routines, for small inputs."""

import numpy as np


def distances(a, b):
    return np.linalg.norm(a[:, None] - b[None], axis=2)


def standardize(df):
    imputed = df.astype(float).replace([np.inf, -np.inf], np.nan)
    imputed = imputed.fillna(imputed.mean()).fillna(0)
    std = imputed.std(ddof=0)
    return ((imputed - imputed.mean()) / std.where(std >= 1e-9)).fillna(0).to_numpy()


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def assert_kmeans_converged(points, labels, k):
    """Assert that no cluster is empty and every point is assigned to its nearest centroid."""
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    centroid_dists = distances(points, compute_centroids(points, labels))
    assert (
        centroid_dists[np.arange(len(points)), labels]
        <= centroid_dists.min(axis=1) + 1e-6
    ).all()


def dbscan(points, radius=0.5, min_points=5):
    is_neighbour = distances(points, points) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.where(is_core, np.arange(len(points)), np.inf)
    while True:
        new_labels = np.where(is_neighbour & is_core, labels, np.inf).min(axis=1)
        if (new_labels == labels).all():
            return is_core, np.where(
                np.isfinite(labels), np.searchsorted(np.unique(labels), labels), -1
            )
        labels = new_labels


def silhouette(points, labels):
    labels, scores = np.asarray(labels), []
    for dists, label in zip(distances(points, points), labels):
        intra = dists[labels == label].sum() / max((labels == label).sum() - 1, 1)
        inter = min(dists[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (inter - intra) / max(inter, intra) if (labels == label).sum() > 1 else 0
        )
    return np.mean(scores)


def davies_bouldin(points, labels):
    labels = np.asarray(labels)
    centroids = compute_centroids(points, labels)
    scatter = np.array(
        [
            distances(points[labels == c], centroid[None]).mean()
            for c, centroid in zip(np.unique(labels), centroids)
        ]
    )
    separation = distances(centroids, centroids)
    return (
        ((scatter[:, None] + scatter) / np.where(separation < 1e-9, np.inf, separation))
        .max(axis=1)
        .mean()
    )


def pca_project_2d(points):
    centred = points - points.mean(axis=0)
    return centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T


def tsne_joint_probabilities(points, perplexity=30):
    """Return the t-SNE joint probabilities for all pairs of points."""
    sq_dists = distances(points, points) ** 2 + np.diag(np.full(len(points), np.inf))
    sq_dists -= sq_dists.min(axis=1, keepdims=True)
    low, high = 1e-12, 1e18
    for _ in range(30):
        precision = np.sqrt(low * high)
        cond_probs = np.exp(-sq_dists * precision)
        cond_probs /= cond_probs.sum(axis=1, keepdims=True)
        entropy_too_high = -(cond_probs * np.log(cond_probs + 1e-300)).sum(
            axis=1, keepdims=True
        ) > np.log(perplexity)
        low = np.where(entropy_too_high, precision, low)
        high = np.where(entropy_too_high, high, precision)
    return (cond_probs + cond_probs.T) / (2 * len(points))


def tsne_kl_divergence(joint_probs, embedding):
    kernel = 1 / (1 + distances(embedding, embedding) ** 2) - np.eye(len(embedding))
    nonzero = joint_probs > 1e-30
    return (
        joint_probs[nonzero]
        * np.log(joint_probs[nonzero] * kernel.sum() / kernel[nonzero])
    ).sum()


def neighbour_preservation(points, embedding, k=10):
    """Return the mean fraction of each point's k nearest neighbours in the embedding that are also in its input k-NN."""
    input_dists, embedded_dists = (
        distances(x, x) + np.diag(np.full(len(x), np.inf)) for x in (points, embedding)
    )
    kth_dist = np.sort(input_dists, axis=1)[:, k - 1 : k]
    return (
        np.take_along_axis(
            input_dists, np.argsort(embedded_dists, axis=1)[:, :k], axis=1
        )
        <= kth_dist
    ).mean()


def squared_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each point's mean squared intra-cluster distance, mean squared nearest-cluster distance and silhouette."""
    rows = []
    for i, point in enumerate(points):
        sq_dists, in_cluster = ((points - point) ** 2).sum(axis=1), labels == labels[i]
        intra = (
            sq_dists[in_cluster].sum() / (in_cluster.sum() - 1)
            if in_cluster.sum() > 1
            else np.nan
        )
        inter = min(
            (
                sq_dists[labels == label].mean()
                for label in np.unique(labels[~in_cluster])
            ),
            default=np.nan,
        )
        denominator = np.maximum(intra, inter)
        rows.append(
            (intra, inter, (inter - intra) / denominator if denominator >= 1e-9 else 0)
        )
    return np.array(rows)
