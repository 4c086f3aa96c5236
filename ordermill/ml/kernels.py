"""The arithmetic that tasks run on blocks of points.

A block is an array with one row per feature, a last row of random draws between 0 and 1, and one
column per point. A clustering is an array with one row per centre.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

Kernel = Callable[[np.ndarray], np.ndarray]

# Distance matrices are built in pieces of about this many entries, which fit a processor's cache.
_CHUNK_SIZE = 1 << 16

# Matrix products round in proportion to the squared lengths involved. Below these shares of them,
# they are not trusted to tell two distances apart, or to give a cluster's cost.
_TIE_TOLERANCE = 1e-12
_TIGHT_CLUSTER_THRESHOLD = 1e-4


def to_batch(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"height": [len(array)], "values": [array.astype(float).tobytes()]}
    )


def to_array(height: int, values: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(values).reshape(height, -1)


def _iter_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for height, values in zip(batch["height"], batch["values"], strict=True):
            yield to_array(height.as_py(), values.as_buffer())


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each batch of rows into one block."""
    for batch in batches:
        if batch.num_rows:
            yield to_batch(np.stack([column.to_numpy() for column in batch.columns]))


def add_up(
    kernel: Kernel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The sum of a kernel's results over a partition."""
    total = sum(map(kernel, _iter_arrays(batches)))
    if isinstance(total, np.ndarray):
        yield to_batch(total)


def pick(kernel: Kernel, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that a kernel picks from a partition."""
    return (
        to_batch(picked) for picked in map(kernel, _iter_arrays(batches)) if len(picked)
    )


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each point's nearest of a few centres; the lowest on a tie."""
    best = np.zeros(points.shape[1], dtype=np.intp)
    least = np.full(points.shape[1], np.inf)
    for index, centre in enumerate(centres):
        distance = np.square(points - centre[:, None]).sum(axis=0)
        best += (distance < least) * (index - best)
        np.minimum(least, distance, out=least)
    return best


def compute_moments(
    points: np.ndarray, anchors: np.ndarray, anchor_of: np.ndarray
) -> np.ndarray:
    """Per anchor: its number of points, their squared distances to it, their offsets from it."""
    offsets = points - anchors.T.take(anchor_of, axis=1)
    terms = [None, np.square(offsets).sum(axis=0), *offsets]
    return np.column_stack(
        [np.bincount(anchor_of, term, len(anchors)) for term in terms]
    )


def cluster_moments(clusterings: Sequence[np.ndarray], block: np.ndarray) -> np.ndarray:
    """The `moments` of all clusters of all clusterings."""
    points = block[:-1]
    terms = np.vstack(
        [np.ones(points.shape[1]), np.einsum("ij,ij->j", points, points), points]
    )
    found = []
    for _, alike in groupby(clusterings, len):
        stacked = np.stack(list(alike))
        for centres, sums, sure in zip(
            stacked, *_compute_moments_matmul(terms, stacked), strict=True
        ):
            if not sure:
                sums = compute_moments(points, centres, nearest_centre(points, centres))
            found.append(sums)
    return np.vstack(found)


def _compute_moments_matmul(
    terms: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The `moments` of stacked clusterings of one size, and for each whether they can be trusted.

    `terms` has a column per point: 1, its squared length, and its features. A point that is about
    as near to two centres counts for both, so the counts give away any close call.
    """
    clusterings, k, _ = centres.shape
    lengths = np.square(centres).sum(axis=2, keepdims=True)
    weights = np.dstack([lengths, np.ones_like(lengths), -2 * centres]).reshape(
        -1, len(terms)
    )
    sums = np.zeros(weights.shape)
    step = max(_CHUNK_SIZE // (len(weights) + len(terms)), 1)
    longest = lengths.max()
    for start in range(0, terms.shape[1], step):
        piece = terms[:, start : start + step]
        distances = (weights @ piece).reshape(clusterings, k, -1)
        reach = distances.min(axis=1, keepdims=True)
        reach += _TIE_TOLERANCE * (piece[1] + longest)
        sums += (
            np.less_equal(distances, reach, out=distances).reshape(len(sums), -1)
            @ piece.T
        )

    counts, squares, totals = np.split(sums.reshape(clusterings, k, -1), [1, 2], axis=2)
    offsets = totals - counts * centres
    costs = squares - (centres * (totals + offsets)).sum(axis=2, keepdims=True)
    counted_once = counts.sum(axis=(1, 2)) == terms.shape[1]
    precise = (costs >= _TIGHT_CLUSTER_THRESHOLD * squares).all(axis=(1, 2))
    return np.dstack([counts, costs, offsets]), counted_once & precise


def _iter_cluster_points(
    clusterings: Sequence[np.ndarray], block: np.ndarray
) -> Iterator[np.ndarray]:
    """The part of the block in each cluster of each clustering."""
    for centres in clusterings:
        cluster_of = nearest_centre(block[:-1], centres)
        yield from (
            block.compress(cluster_of == no, axis=1) for no in range(len(centres))
        )


def draw_landmarks(
    clusterings: Sequence[np.ndarray], chances: Sequence[tuple], block: np.ndarray
) -> np.ndarray:
    """Rows of (cluster, point). A point's chance grows with its squared distance from the mean."""
    picked = []
    for no, part in enumerate(_iter_cluster_points(clusterings, block)):
        mean, base, slope = chances[no]
        chance = base + slope * np.square(part[:-1] - mean[:, None]).sum(axis=0)
        picked.append(np.insert(part[:-1, part[-1] < chance].T, 0, no, axis=1))
    return np.vstack(picked)


def _squared_distances(
    points: np.ndarray,
    targets: np.ndarray,
    origin: np.ndarray,
    plus: np.ndarray | float = 0.0,
) -> Iterator[np.ndarray]:
    """The squared distances of points to many targets, as matrix products over pieces of points.

    Measured from an origin amid the targets, single precision is enough, and much faster.
    """
    points = points - origin[:, None]
    targets = targets - origin
    terms = [points, np.einsum("ij,ij->j", points, points), np.ones(points.shape[1])]
    right = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), np.square(targets).sum(1) + plus]
    )
    left, right = np.vstack(terms, dtype=np.float32).T, right.astype(
        np.float32, order="C"
    )
    step = max(_CHUNK_SIZE // len(targets), 1)
    return (
        left[start : start + step] @ right
        for start in range(0, max(len(left), 1), step)
    )


def cell_moments(
    clusterings: Sequence[np.ndarray],
    landmarks: Sequence[np.ndarray],
    block: np.ndarray,
) -> np.ndarray:
    """The `moments` of cells: each point goes to the nearest landmark of its own cluster."""
    cells = []
    for part, anchors in zip(
        _iter_cluster_points(clusterings, block), landmarks, strict=True
    ):
        pieces = _squared_distances(part[:-1], anchors, np.median(anchors, axis=0))
        cell_of = np.concatenate([piece.argmin(axis=1) for piece in pieces])
        cells.append(compute_moments(part[:-1], anchors, cell_of))
    return np.vstack(cells)


def silhouette_sums(
    clusterings: Sequence[np.ndarray],
    cells: Sequence[Sequence[tuple]],
    block: np.ndarray,
) -> np.ndarray:
    """Per cluster, the sum of its points' scores. Cells are (counts, means, allowance) arrays."""
    points = block[:-1]
    each = np.arange(points.shape[1])
    sums = []
    for centres, clusters in zip(clusterings, cells, strict=True):
        own = nearest_centre(points, centres)
        sizes = np.array([counts.sum() for counts, _, _ in clusters])
        mean_distance = np.full((len(centres), len(each)), np.inf)
        for no in np.flatnonzero(sizes):
            counts, means, allowance = clusters[no]
            pieces = _squared_distances(
                points, means, counts @ means / sizes[no], allowance
            )
            weights = counts.astype(np.float32)
            totals = [
                np.sqrt(np.abs(piece, out=piece), out=piece) @ weights
                for piece in pieces
            ]
            mean_distance[no] = np.concatenate(totals) / sizes[no]

        inside = mean_distance[own, each] * sizes[own] / np.maximum(sizes[own] - 1, 1)
        mean_distance[own, each] = np.inf
        outside = mean_distance.min(axis=0)
        larger = np.maximum(inside, outside)
        scorable = (sizes[own] > 1) & (larger > 0) & np.isfinite(larger)
        scores = np.divide(
            outside - inside, larger, out=np.zeros(len(each)), where=scorable
        )
        sums.append(np.bincount(own, scores, len(centres)))
    return np.concatenate(sums)[:, None]
