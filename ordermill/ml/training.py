"""Train segmentation models on stored feature rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ordermill.functions.bands import VALUE_LABELS
from ordermill.ml.features import FEATURES, Scaling
from ordermill.ml.kmeans import KMeansResult, fit_kmeans, run_lloyd
from ordermill.ml.model import SegmentModel
from ordermill.ml.points import SEED, Points
from ordermill.ml.silhouette import euclidean_silhouettes
from ordermill.sources.frames import create_small_dataframe

NUM_SEGMENTS = len(VALUE_LABELS)

# Cluster counts to evaluate when checking whether three segments suit the data.
SWEEP_K_VALUES = (2, 3, 4, 5, 6)

# Number of feature rows stored with a model as its input example.
EXAMPLE_ROWS = 5


class TrainingResult(NamedTuple):
    """The best fit for each k on standardised features, with silhouette scores if requested."""

    rows: DataFrame
    scaling: Scaling
    fits: dict[int, KMeansResult]
    silhouettes: dict[int, float | None]

    def model(self) -> SegmentModel:
        """Build a model from the three-cluster fit, labelling clusters by mean spend."""
        centroids = tuple(map(tuple, self.fits[NUM_SEGMENTS].centres.tolist()))
        features = self.rows.select(*FEATURES)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in features.dtypes)
        example = tuple(tuple(map(float, row)) for row in features.take(EXAMPLE_ROWS))
        model = SegmentModel(
            self.scaling, centroids, input_schema=schema, input_example=example
        )
        return model.labelled_by(self.rows)

    def sweep_metrics(self) -> dict[str, float | None]:
        """Return the silhouette scores keyed by run metric name."""
        return {f"silhouette_k{k}": score for k, score in self.silhouettes.items()}

    def report(self) -> DataFrame:
        """Report centroids, inertia and silhouette for each k. Choosing k is left to the user."""
        rows = [
            (
                k,
                int(f.clusters.counts.sum()),
                f.centres.tolist(),
                f.inertia,
                self.silhouettes[k],
            )
            for k, f in self.fits.items()
        ]
        schema = (
            "k int, customer_count bigint, centres array<array<double>>,"
            " inertia double, silhouette double"
        )
        return create_small_dataframe(self.rows.sparkSession, rows, schema)


def train(
    rows: DataFrame, sweep: Sequence[int] = (), seed: int = SEED, evaluate: bool = True
) -> TrainingResult:
    """Standardise the features and fit k-means on all rows for k=3 and each k in `sweep`."""
    scaling = Scaling.standardising(rows)
    with Points(rows, scaling, seed) as points:
        fits = fit_kmeans(points, sorted({NUM_SEGMENTS, *sweep}), seed)
        if NUM_SEGMENTS not in fits:
            raise ValueError(
                f"Segmentation needs at least {NUM_SEGMENTS} distinct feature rows"
            )
        silhouettes = {}
        if evaluate:
            scores = euclidean_silhouettes(
                points, [fit.centres for fit in fits.values()]
            )
            silhouettes = {
                k: score.mean() for k, score in zip(fits, scores, strict=True)
            }
    return TrainingResult(rows, scaling, fits, silhouettes)


def sweep_cluster_counts(rows: DataFrame, seed: int = SEED) -> TrainingResult:
    """Train for every k in `SWEEP_K_VALUES`. Requires more distinct rows than the largest k."""
    min_rows = max(SWEEP_K_VALUES) + 1
    result = train(rows, SWEEP_K_VALUES, seed)
    max_k_fit = result.fits.get(max(SWEEP_K_VALUES))
    fits_perfectly = max_k_fit is None or np.isclose(max_k_fit.inertia, 0)
    if (
        fits_perfectly
        and len(rows.select(*FEATURES).distinct().take(min_rows)) < min_rows
    ):
        raise ValueError(
            f"Comparing cluster counts needs at least {min_rows} distinct feature rows"
        )
    return result


def refit_centroids(rows: DataFrame, model: SegmentModel) -> DataFrame:
    """Warm-start k-means from the model's centroids so that cluster identities stay stable.

    Reuses the model's scaling. Returns one row per centroid, in the original feature units.
    """
    with Points(rows, model.scaling) as points:
        (fit,) = run_lloyd(points, [np.array(model.centres)])
    centroids = (fit.centres * model.scaling.scales + model.scaling.means).tolist()
    stats = enumerate(
        zip(centroids, fit.clusters.counts, fit.clusters.costs, strict=True)
    )
    centroid_schema = ", ".join(f"centre_{feature} double" for feature in FEATURES)
    return create_small_dataframe(
        rows.sparkSession,
        [
            (i, fit.iterations, *centroid, int(size), cost)
            for i, (centroid, size, cost) in stats
        ],
        f"cluster_no int, rounds int, {centroid_schema}, customer_count bigint, inertia double",
    )
