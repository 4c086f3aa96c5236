"""K-means with multiple initialisations or warm starts from given centres.

MLlib's estimator supports neither, and would need dozens of passes per initialisation and k. Here
all runs share their passes, and are initialised so close to convergence that they need only a few.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ordermill.ml import kernels
from ordermill.ml.points import SEED, Groups, Points

NUM_INITS = 10
MAX_ITERATIONS = 300

# Lloyd's algorithm has converged once the sum of squared centre shifts is at most this value.
TOLERANCE = 1e-4

# Initial centres are chosen on a weighted summary of about this many cells.
SEEDING_CELLS = 2048


class KMeansResult(NamedTuple):
    """The final centres, per-cluster statistics and iteration count of a k-means run."""

    centres: np.ndarray
    clusters: Groups
    iterations: int

    @property
    def inertia(self) -> float:
        return float(self.clusters.costs.sum())


def run_lloyd(
    points: Points, inits: Sequence[np.ndarray], max_iterations: int = MAX_ITERATIONS
) -> list[KMeansResult]:
    """Run Lloyd's algorithm on all points from each initialisation.

    An empty cluster keeps its previous centre.
    """
    active_centres = dict(enumerate(inits))
    converged: set[int] = set()
    fits: dict[int, KMeansResult] = {}
    iterations = 0
    while active_centres:
        for run_id, clusters in zip(
            list(active_centres),
            points.clusters(list(active_centres.values())),
            strict=True,
        ):
            if run_id in converged or iterations == max_iterations:
                fits[run_id] = KMeansResult(
                    active_centres.pop(run_id), clusters, iterations
                )
                continue
            if np.square(clusters.means - active_centres[run_id]).sum() <= TOLERANCE:
                converged.add(run_id)
            active_centres[run_id] = clusters.means
        iterations += 1
    return [fits[run_id] for run_id in range(len(inits))]


def fit_kmeans(
    points: Points, k_values: Sequence[int], seed: int = SEED
) -> dict[int, KMeansResult]:
    """Return the lowest-inertia fit for each k out of `NUM_INITS` initialisations.

    As in k-means||, initial centres are chosen on a weighted summary of bounded size. Each
    initialisation is then run to convergence on all points. Any k that exceeds the number of
    distinct points is omitted.
    """
    cells = points.cells([np.zeros((1, points.dimensions))], SEEDING_CELLS)[0][0]
    if 0 < len(cells.counts) < max(k_values):
        cells = points.clusters([points.some_distinct(max(k_values))])[0]
    k_values = [k for k in k_values if k <= len(cells.counts)]

    inits: dict[bytes, np.ndarray] = {}
    for k in k_values:
        rng = np.random.default_rng([seed, k])
        for _ in range(NUM_INITS):
            init = np.array(
                sorted(
                    _refine_centres(
                        cells, _init_kmeans_plus_plus(cells, k, rng)
                    ).tolist()
                )
            )
            inits[init.tobytes()] = init

    return fit_best_per_k(points, list(inits.values()))


def fit_best_per_k(
    points: Points, inits: Sequence[np.ndarray]
) -> dict[int, KMeansResult]:
    """Fit every initialisation and keep the best per k. Fits with an empty cluster rank last."""
    fits = sorted(
        run_lloyd(points, inits), key=lambda f: (not f.clusters.counts.all(), f.inertia)
    )
    k_values = sorted({len(init) for init in inits})
    return {k: next(fit for fit in fits if len(fit.centres) == k) for k in k_values}


def _init_kmeans_plus_plus(
    cells: Groups, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose centres with greedy k-means++: each is the best of a few cells sampled by cost."""
    centre_indices: list[int] = []
    distances = np.full(len(cells.counts), np.inf)
    weights, num_trials = cells.counts, 1
    for _ in range(k):
        candidates = rng.choice(len(weights), num_trials, p=weights / weights.sum())
        candidate_distances = np.square(
            cells.means[candidates, None] - cells.means
        ).sum(axis=2)
        updated_distances = np.minimum(distances, candidate_distances)
        best = (updated_distances @ cells.counts).argmin()
        centre_indices.append(candidates[best])
        distances = updated_distances[best]
        weights = cells.counts * distances
        num_trials = 2 + int(np.log(k))
    return cells.means[centre_indices]


def _refine_centres(cells: Groups, centres: np.ndarray) -> np.ndarray:
    """Refine the centres on the summary until no single-cell reassignment reduces inertia."""
    points = np.ascontiguousarray(cells.means.T)
    assignments = kernels.nearest_centre(points, centres)
    for _ in range(MAX_ITERATIONS):
        weights = (assignments == np.arange(len(centres))[:, None]) * cells.counts
        sizes = weights.sum(axis=1, keepdims=True)
        centres = np.divide(
            weights @ cells.means, sizes, out=centres.copy(), where=sizes > 0
        )
        previous_assignments = assignments
        assignments = kernels.nearest_centre(points, centres)
        if np.array_equal(assignments, previous_assignments):
            gains = _compute_reassignment_gains(
                cells, centres, sizes.ravel(), assignments
            )
            if gains.max() <= 0:
                break
            cell_idx, cluster_idx = np.unravel_index(gains.argmax(), gains.shape)
            assignments[cell_idx] = cluster_idx
    return centres


def _compute_reassignment_gains(
    cells: Groups, centres: np.ndarray, sizes: np.ndarray, assignments: np.ndarray
) -> np.ndarray:
    """Return the inertia reduction from moving each cell to each cluster (Hartigan and Wong, 1979).

    A reassignment shifts both centres, so it can reduce inertia even if the cell's current centre
    is the nearest. This escapes local optima where Lloyd's algorithm stalls on small datasets.
    """
    cell_indices = np.arange(len(assignments))
    weights = cells.counts
    costs = (
        weights[:, None] * np.square(cells.means[:, None] - centres).sum(axis=2) * sizes
    )
    removal_gains = costs[cell_indices, assignments] / np.where(
        sizes[assignments] > weights, sizes[assignments] - weights, np.inf
    )
    gains = removal_gains[:, None] - costs / (sizes + weights[:, None])
    gains[cell_indices, assignments] = 0
    return gains
