"""Silhouette scores computed in time linear in the number of customers.

A row's score is (b - a) / max(a, b), where a is its mean distance to the other rows of its
cluster and b its smallest mean distance to another cluster. A naive implementation would compute
all pairwise distances.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.ml import kernels
from ordermill.ml.model import SegmentModel
from ordermill.ml.points import Points
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.schemas import CUSTOMER_KEY

CELLS_PER_CLUSTER = 192

# The mean distance to a cell's rows lies between sqrt(d^2) and sqrt(d^2 + variance), where d is the
# distance to the cell's mean. Only variance orthogonal to that direction contributes, which in four
# dimensions is three quarters of the total.
_ORTHOGONAL_FRACTION = 0.75


class Silhouette(NamedTuple):
    """Row count and sum of silhouette scores for each cluster."""

    counts: np.ndarray
    sums: np.ndarray

    def mean(self, cluster: int | slice = slice(None)) -> float | None:
        """Return the cluster or overall mean score; None with fewer than two non-empty clusters."""
        if np.count_nonzero(self.counts) < 2:
            return None
        return float(self.sums[cluster].sum() / self.counts[cluster].sum())


def euclidean_silhouettes(
    points: Points, clusterings: Sequence[np.ndarray]
) -> list[Silhouette]:
    """Approximate silhouettes by scoring each row against cell summaries that cover all rows.

    The mean scores are typically within 0.002 of the exact pairwise result.
    """
    cells = [
        [(c.counts, c.means, _ORTHOGONAL_FRACTION * c.variances) for c in clusters]
        for clusters in points.cells(clusterings, CELLS_PER_CLUSTER)
    ]
    sums = points.total(
        partial(kernels.silhouette_sums, clusterings, cells), clusterings
    )
    return [
        Silhouette(np.array([counts.sum() for counts, _, _ in clusters]), total.ravel())
        for clusters, total in zip(cells, sums, strict=True)
    ]


def silhouette_report(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Report the Euclidean silhouette per non-empty cluster and overall (null `cluster_no`)."""
    with Points(df, model.scaling) as points:
        (scores,) = euclidean_silhouettes(points, [np.array(model.centres)])
    report = [
        (i, int(size), scores.mean(i)) for i, size in enumerate(scores.counts) if size
    ]
    report.append((None, int(scores.counts.sum()), scores.mean()))
    schema = "cluster_no int, customer_count bigint, silhouette double"
    return create_small_dataframe(df.sparkSession, report, schema)


def squared_silhouettes(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each feature row's exact squared Euclidean silhouette and nearest other cluster.

    The mean squared distance to a cluster is the squared distance to its mean plus its variance.
    """
    scored = df.withColumn("cluster_no", model.nearest())
    features = model.scaling.sql()
    cluster_stats = scored.groupBy("cluster_no").agg(
        F.count("*"),
        F.array(*(F.expr(f"avg({feature})") for feature in features)),
        F.expr(" + ".join(f"var_pop({feature})" for feature in features)),
    )
    cluster_distances = F.array(
        *(
            F.struct(
                model.squared_distance(mean) + variance, F.lit(cluster_no), F.lit(size)
            )
            for cluster_no, size, mean, variance in cluster_stats.collect()
        )
    ).cast("array<struct<distance: double, no: int, size: bigint>>")

    return (
        scored.withColumn("reaches", cluster_distances)
        .withColumn("own", F.expr("get(filter(reaches, r -> r.no = cluster_no), 0)"))
        .withColumn(
            "other", F.expr("array_min(filter(reaches, r -> r.no <> cluster_no))")
        )
        .withColumn(
            "inside", F.expr("try_divide(own.distance * own.size, own.size - 1)")
        )
        .selectExpr(
            *CUSTOMER_KEY,
            "cluster_no",
            "other.no AS neighbour_cluster_no",
            """CASE WHEN other IS NOT NULL THEN
                 coalesce(try_divide(other.distance - inside, greatest(other.distance, inside)), 0)
               END AS silhouette""",
        )
    )
