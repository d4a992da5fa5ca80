"""Nearest-neighbour search over the bounded set of points in a single task."""

from collections.abc import Iterator

import numpy as np

NEAREST_TYPE = "array<struct<distance: double, neighbour_id: bigint>>"
# Approximate cap on the coordinates sampled to choose partition boundaries (64 MB), regardless of the input.
MAX_SAMPLED_VALUES = 2**23
ROUNDING_TOLERANCE = 1e-12
# Distances are computed in tiles of this many pairs, which fit in the CPU cache.
_TILE_PAIRS = 2**18


def iter_distance_tiles(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield row slices of ``queries`` with their squared distances to all ``points`` and a rounding error bound."""
    centroid = points.mean(axis=0)
    queries = queries - centroid
    points = points - centroid
    query_norms = (queries**2).sum(axis=1)
    point_norms = (points**2).sum(axis=1)
    left = np.column_stack([queries, query_norms, np.ones(len(queries))])
    right = np.vstack([-2 * points.T, np.ones(len(points)), point_norms])
    error = ROUNDING_TOLERANCE * (query_norms + point_norms.max())
    rows_per_tile = max(16, _TILE_PAIRS // len(points))
    for start in range(0, len(queries), rows_per_tile):
        rows = slice(start, start + rows_per_tile)
        yield rows, left[rows] @ right, error[rows]


def nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    point_ids: np.ndarray,
    points: np.ndarray,
    k: int,
    radii: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's k nearest neighbours, excluding itself, as (query index, neighbour id, distance) arrays.

    If ``radii`` is given, each search is limited to that query's radius. The fast matrix product only selects
    candidates; the final distances and ranking are computed from coordinate differences.
    """
    results = []
    for rows, sq_distances, error in iter_distance_tiles(queries, points):
        if radii is None:
            kth = min(k, len(points) - 1)
            threshold = np.partition(sq_distances, kth, axis=1)[:, kth]
        else:
            threshold = radii[rows] ** 2
        query_idx, point_idx = np.divmod(
            np.flatnonzero(sq_distances <= (threshold + 2 * error)[:, None]),
            len(points),
        )
        is_not_self = query_ids[rows][query_idx] != point_ids[point_idx]
        query_idx = query_idx[is_not_self] + rows.start
        point_idx = point_idx[is_not_self]
        distances = np.sqrt(((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1))
        order = np.lexsort((point_ids[point_idx], distances, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (query_idx[top_k], point_ids[point_idx[top_k]], distances[top_k])
        )
    return tuple(np.concatenate(column) for column in zip(*results))
