"""Brute-force k-means and silhouette reference implementations, for up to a few thousand points."""

import numpy as np


def standardise(points: np.ndarray, by: np.ndarray | None = None) -> np.ndarray:
    by = points if by is None else by
    std_devs = np.where(np.ptp(by, axis=0) > 0, by.std(axis=0), 1)
    return (points - by.mean(axis=0)) / std_devs


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - others).sum(axis=2)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(points, centres).argmin(axis=1)


def inertia(points: np.ndarray, centres: np.ndarray) -> float:
    return squared_distances(points, centres).min(axis=1).sum()


def lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centres and the number of iterations."""
    for iteration in range(1, 301):
        labels, prev_centres = nearest(points, centres), centres
        centres = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else centre
                for i, centre in enumerate(prev_centres)
            ]
        )
        if np.square(centres - prev_centres).sum() <= 1e-4:
            return centres, iteration
    return centres, 300


def best_inertia_of_ten_runs(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(7)

    def init_kmeans_plus_plus() -> np.ndarray:
        centres = rng.choice(points, 1)
        while len(centres) < k:
            costs = squared_distances(points, centres).min(axis=1)
            centres = np.vstack([centres, rng.choice(points, p=costs / costs.sum())])
        return centres

    return min(
        inertia(points, lloyd(points, init_kmeans_plus_plus())[0]) for _ in range(10)
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each point's silhouette score, using its Euclidean distances to all other points."""
    cluster_masks = {label: labels == label for label in np.unique(labels)}

    def score(point: np.ndarray, cluster: int) -> float:
        distances = np.linalg.norm(points - point, axis=1)
        other_member_count = cluster_masks[cluster].sum() - 1
        if not other_member_count:
            return 0.0
        a = distances[cluster_masks[cluster]].sum() / other_member_count
        b = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != cluster
        )
        return (b - a) / max(a, b)

    return np.array(list(map(score, points, labels)))
