"""Scaled feature rows cached on the executors for iterative algorithms.

Each pass is one Spark job whose result size is independent of the row count. A pass can evaluate
any number of clusterings at once, which is what makes fifty k-means fits affordable.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from ordermill.ml import kernels
from ordermill.ml.features import FEATURES, Scaling
from ordermill.sources.schemas import CUSTOMER_KEY

# Serialise the kernels with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

SEED = 42

# Maximum number of partial sums collected to the driver; above this, executors merge them first.
FAN_IN = 256

_BLOCK_SCHEMA = "height bigint, values binary"


class Groups(NamedTuple):
    """Summary statistics for groups of points, each assigned to an anchor such as a centre."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    costs: np.ndarray

    @classmethod
    def around(cls, anchors: np.ndarray, moments: np.ndarray) -> "Groups":
        """Build group statistics from moments about the anchors.

        Costs are sums of squared distances to the anchor. The mean of an empty group is its anchor.
        """
        counts, costs = moments[:, 0], moments[:, 1]
        shift = moments[:, 2:] / np.maximum(counts, 1)[:, None]
        variances = np.maximum(
            costs / np.maximum(counts, 1) - np.square(shift).sum(axis=1), 0
        )
        return cls(counts, anchors + shift, variances, costs)

    def occupied(self) -> "Groups":
        return Groups(*(values[self.counts > 0] for values in self))


class Points:
    """Context manager that caches stored feature rows as blocks. Lost blocks are recomputed."""

    def __init__(self, rows: DataFrame, scaling: Scaling, seed: int = SEED):
        # Derive each row's random draw from its key, so that results do not depend on partitioning.
        draw_expr = f"shiftrightunsigned(xxhash64({seed}, {', '.join(CUSTOMER_KEY)}), 11) / pow(2, 53)"
        points_df = rows.selectExpr(*scaling.sql(), draw_expr).toDF(*FEATURES, "draw")
        self._scaled = points_df.drop("draw")
        self._partitions = points_df.rdd.getNumPartitions()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        if self._partitions < parallelism / 2:
            points_df = points_df.repartition(parallelism, "draw")
            self._partitions = parallelism
        self._blocks = points_df.mapInArrow(kernels.pack, _BLOCK_SCHEMA)
        self.dimensions = len(scaling.means)

    def __enter__(self) -> "Points":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def total(
        self, kernel: kernels.Kernel, sections: Sequence[Sequence]
    ) -> list[np.ndarray]:
        """Sum a kernel's results over all blocks and split the sum by the lengths of `sections`."""
        partial_sums = self._blocks.mapInArrow(
            partial(kernels.add_up, kernel), _BLOCK_SCHEMA
        )
        if self._partitions > FAN_IN:
            merge = partial(kernels.add_up, np.asarray)
            partial_sums = partial_sums.repartition(FAN_IN).mapInArrow(
                merge, _BLOCK_SCHEMA
            )
        zero_value = kernel(np.empty((self.dimensions + 1, 0)))
        total = sum(
            (kernels.to_array(*row) for row in partial_sums.collect()), zero_value
        )
        return np.split(total, np.cumsum([len(section) for section in sections])[:-1])

    def clusters(self, clusterings: Sequence[np.ndarray]) -> list[Groups]:
        """Compute per-cluster statistics for every clustering in a single pass."""
        moments = self.total(partial(kernels.cluster_moments, clusterings), clusterings)
        return list(map(Groups.around, clusterings, moments))

    def cells(
        self, clusterings: Sequence[np.ndarray], cells_per_cluster: int
    ) -> list[list[Groups]]:
        """Split every cluster of every clustering into about `cells_per_cluster` compact cells.

        Each point is assigned to exactly one cell of its cluster: that of the nearest landmark.
        Half the landmarks are sampled uniformly and half by squared distance from the cluster mean,
        so that outliers get their own cells (Bachem et al., "Scalable k-Means Clustering via
        Lightweight Coresets", 2018). Takes three passes over the data.
        """
        clusters = Groups(
            *map(np.concatenate, zip(*self.clusters(clusterings), strict=True))
        )
        base_rate = cells_per_cluster / 2 / np.maximum(clusters.counts, 1)
        slope = base_rate / np.where(clusters.variances > 0, clusters.variances, np.inf)
        sampling_params = list(zip(clusters.means, base_rate, slope, strict=True))
        sampler = partial(
            kernels.pick, partial(kernels.draw_landmarks, clusterings, sampling_params)
        )

        means = np.insert(clusters.means, 0, np.arange(len(sampling_params)), axis=1)
        samples = (
            kernels.to_array(*row)
            for row in self._blocks.mapInArrow(sampler, _BLOCK_SCHEMA).collect()
        )
        landmark_rows = np.unique(np.vstack([means, *samples]), axis=0)
        landmarks = [
            landmark_rows[landmark_rows[:, 0] == i, 1:]
            for i in range(len(sampling_params))
        ]

        moments = self.total(
            partial(kernels.cell_moments, clusterings, landmarks), landmarks
        )
        cells = (groups.occupied() for groups in map(Groups.around, landmarks, moments))
        return [[next(cells) for _ in centres] for centres in clusterings]

    def some_distinct(self, count: int) -> np.ndarray:
        """Return up to `count` distinct points."""
        distinct_rows = self._scaled.distinct().take(count)
        return np.array(sorted(distinct_rows), dtype=float).reshape(-1, self.dimensions)
