"""Distance computations within a single tile. Coordinates are arrays of shape (2, n).

Queries are recursively split at the median into small blocks. At each split, candidate points are
pruned against the queries' bounding box. Pairwise distances are computed only for unresolved candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DISTANCES_PER_BLOCK = 40_000


def coordinates(table: pa.Table) -> np.ndarray:
    return np.stack([table["x_m"].to_numpy(), table["y_m"].to_numpy()])


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    dx = queries[0][:, None] - points[0]
    dy = queries[1][:, None] - points[1]
    return np.add(np.square(dx, out=dx), np.square(dy, out=dy), out=dx)


def _squared_distance_bounds(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's minimum and maximum squared distance to the queries' bounding box."""
    below_min = queries.min(axis=1, keepdims=True) - points
    above_max = points - queries.max(axis=1, keepdims=True)
    min_sq = np.maximum(np.maximum(below_min, above_max), 0) ** 2
    max_sq = np.minimum(below_min, above_max) ** 2
    return min_sq[0] + min_sq[1], max_sq[0] + max_sq[1]


def _split_at_median(queries: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    axis_values = queries[np.ptp(queries, axis=1).argmax()]
    return np.split(
        indices[axis_values.argpartition(len(indices) // 2)], [len(indices) // 2]
    )


def within_radius(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, point indices, within-radius mask), covering each pair within the radius once.

    If the points are within the radius of every query in the block, the mask is a single broadcastable row.
    """
    radius_sq = radius * radius
    stack = [(np.arange(queries.shape[1]), np.arange(points.shape[1]))]
    while stack:
        query_idx, point_idx = stack.pop()
        query_block = queries.take(query_idx, axis=1)
        min_sq, max_sq = _squared_distance_bounds(
            query_block, points.take(point_idx, axis=1)
        )
        within_idx, point_idx = (
            point_idx[max_sq <= radius_sq],
            point_idx[(min_sq <= radius_sq) & (max_sq > radius_sq)],
        )
        if len(within_idx):
            yield query_idx, within_idx, np.ones((1, len(within_idx)), dtype=bool)
        if len(query_idx) * len(point_idx) > DISTANCES_PER_BLOCK:
            stack += [
                (half, point_idx) for half in _split_at_median(query_block, query_idx)
            ]
        elif len(point_idx):
            yield query_idx, point_idx, _squared_distances(
                query_block, points.take(point_idx, axis=1)
            ) <= radius_sq


def nearest_candidates(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, point indices, squared distances) containing each query's ``k`` nearest neighbours.

    A point is repeated once per unit of weight, up to ``k`` times. Points beyond a query's radius may be omitted.
    """
    repeats = np.minimum(weights, k)
    stack = (
        [(np.arange(queries.shape[1]), np.arange(points.shape[1]))]
        if queries.size
        else []
    )
    while stack:
        query_idx, point_idx = stack.pop()
        query_block = queries.take(query_idx, axis=1)
        min_sq, max_sq = _squared_distance_bounds(
            query_block, points.take(point_idx, axis=1)
        )
        nearest_idx = (
            max_sq.argpartition(k)[:k]
            if len(point_idx) > k
            else np.arange(len(point_idx))
        )
        kth_upper_bound = np.sort(
            max_sq[nearest_idx].repeat(repeats[point_idx[nearest_idx]])
        )[k - 1 : k]
        point_idx = point_idx[
            min_sq <= kth_upper_bound.min(initial=radii[query_idx].max() ** 2)
        ]
        if (
            len(query_idx) > 1
            and len(query_idx) * repeats[point_idx].sum()
            > DISTANCES_PER_BLOCK + 256 * k
        ):
            stack += [
                (half, point_idx) for half in _split_at_median(query_block, query_idx)
            ]
        elif len(point_idx):
            point_idx = point_idx.repeat(repeats[point_idx])
            yield query_idx, point_idx, _squared_distances(
                query_block, points.take(point_idx, axis=1)
            )
