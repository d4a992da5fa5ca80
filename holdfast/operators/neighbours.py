"""k-nearest-neighbour search for all points, either exact or approximate with a target recall.

Duplicates of a point beyond the first k + 1 are excluded from the search, since their neighbours are already known. The
exact search is a partitioned self-join (based on Lu et al., VLDB 2012):

1. Partition the points into Voronoi cells of bounded size and search within each cell. This gives each point a search
   radius that contains all its true neighbours.
2. Query another cell only if the point's search radius crosses the boundary between the two cells.

The exact search's cost per point grows with the data. The approximate search in ``projection_forest`` bounds that cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from holdfast.functions.arrays import arrow_to_matrix
from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.operators.distances import (
    MAX_SAMPLED_VALUES,
    NEAREST_TYPE,
    ROUNDING_TOLERANCE,
    nearest,
    iter_distance_tiles,
)
from holdfast.operators.joins import lookup_join
from holdfast.operators.projection_forest import search_forest
from holdfast.runtime.scratch import checkpoint
from holdfast.runtime.session import shuffle_partitions

DEFAULT_NEIGHBOURS = 5
ROWS_PER_CELL = 1024

_SAMPLES_PER_CELL = 16
# Each cell must fit in a single task's memory.
_MAX_CELL_VALUES = 2**23
_REFINEMENT_ITERATIONS = 3


def _nearest_indices(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            sq_distances.argmin(axis=1)
            for _, sq_distances, _ in iter_distance_tiles(queries, points)
        ]
    )


def _to_id_and_point_arrays(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return batch["id"].to_numpy(), arrow_to_matrix(batch["point"])


@dataclass(frozen=True)
class _Cells:
    """Voronoi cell centres. Oversized cells are split, and ``shares`` holds the number of cells for each centre."""

    centres: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_sample(
        cls, sample: np.ndarray, num_centres: int, num_rows: int
    ) -> "_Cells":
        centres = sample[:num_centres]
        for _ in range(_REFINEMENT_ITERATIONS):
            _, assignments, sizes = np.unique(
                _nearest_indices(sample, centres),
                return_inverse=True,
                return_counts=True,
            )
            centres = (
                np.column_stack(
                    [np.bincount(assignments, values) for values in sample.T]
                )
                / sizes[:, None]
            )
        sizes = np.bincount(_nearest_indices(sample, centres), minlength=len(centres))
        max_cell_rows = min(
            4 * num_rows / num_centres, _MAX_CELL_VALUES / sample.shape[1]
        )
        cell_counts = np.ceil(sizes / len(sample) * num_rows / max_cell_rows).astype(
            np.int64
        )
        return cls(centres[cell_counts > 0], cell_counts[cell_counts > 0])

    def __len__(self) -> int:
        return int(self.shares.sum())

    def home(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that each point is assigned to."""
        centre_idx = _nearest_indices(points, self.centres)
        return np.cumsum(self.shares)[centre_idx] - 1 - ids % self.shares[centre_idx]

    def reached(
        self, assigned_cells: np.ndarray, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of point indices and cell ids, pairing each point with the other cells within its radius."""
        end_offsets = np.cumsum(self.shares)
        assigned_centres = np.searchsorted(end_offsets, assigned_cells, side="right")
        for tile, sq_distances, error in iter_distance_tiles(points, self.centres):
            tile_centres = assigned_centres[tile]
            unique_centres, inverse_idx = np.unique(tile_centres, return_inverse=True)
            centre_distances = np.array(
                [
                    np.linalg.norm(self.centres - centre, axis=1)
                    for centre in self.centres[unique_centres]
                ]
            )[inverse_idx]
            # The distance to the hyperplane bisecting two centres is sq_distance_diff / (2 * centre_distances).
            sq_distance_diff = (
                sq_distances
                - (
                    sq_distances[np.arange(len(tile_centres)), tile_centres] + 4 * error
                )[:, None]
            )
            boundary_distances = np.divide(
                sq_distance_diff,
                2 * centre_distances,
                out=np.zeros_like(sq_distance_diff),
                where=centre_distances > 0,
            )
            point_idx, centre_idx = np.nonzero(
                boundary_distances <= radii[tile, None] * (1 + ROUNDING_TOLERANCE)
            )
            cell_counts = self.shares[centre_idx]
            point_idx = np.repeat(point_idx, cell_counts)
            centre_idx = np.repeat(centre_idx, cell_counts)
            cell_ids = end_offsets[centre_idx] - (
                np.repeat(np.cumsum(cell_counts), cell_counts)
                - np.arange(len(point_idx))
            )
            is_other_cell = cell_ids != assigned_cells[tile][point_idx]
            yield point_idx[is_other_cell] + tile.start, cell_ids[is_other_cell]


def _fit_cells(
    points: DataFrame, num_rows: int, num_dims: int, cell_rows: int
) -> _Cells:
    num_centres = min(
        num_rows // cell_rows,
        2 * math.isqrt(num_rows),
        MAX_SAMPLED_VALUES // (num_dims * _SAMPLES_PER_CELL),
    )
    if num_centres < 2:
        return _Cells(np.zeros((1, num_dims)), np.array([1]))
    sample_size = num_centres * _SAMPLES_PER_CELL
    sampled_points = points.withColumn(
        "draw", uniform(DEFAULT_SEED, "cells", col("id"))
    ).filter(col("draw") < sample_size / num_rows)
    sample = arrow_to_matrix(
        sampled_points.limit(2 * sample_size).toArrow().sort_by("draw")["point"]
    )
    return _Cells.from_sample(sample, num_centres, num_rows)


def _search_own_cell(
    points: DataFrame, cells: _Cells, k: int, num_partitions: int
) -> DataFrame:
    """Add each point's ``cell``, its ``nearest`` neighbours within that cell, and the resulting search ``radius``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assigned_cells = cells.home(
                batch["spread"].to_numpy(), arrow_to_matrix(batch["point"])
            )
            yield batch.drop_columns("spread").append_column(
                "cell", pa.array(assigned_cells)
            )

    def search_cell(cell_points: pa.Table) -> pa.Table:
        _, neighbour_ids, distances = nearest(
            *_to_id_and_point_arrays(cell_points),
            *_to_id_and_point_arrays(cell_points),
            k,
        )
        num_neighbours = min(k, len(cell_points) - 1)
        pairs = pa.StructArray.from_arrays(
            [distances, neighbour_ids], ["distance", "neighbour_id"]
        )
        neighbour_lists = pa.ListArray.from_arrays(
            np.arange(len(cell_points) + 1) * num_neighbours, pairs
        )
        radii = (
            distances[k - 1 :: k]
            if num_neighbours == k
            else np.full(len(cell_points), np.inf)
        )
        return cell_points.append_column("nearest", neighbour_lists).append_column(
            "radius", pa.array(radii)
        )

    assigned_schema = "id bigint, point array<double>, cell bigint"
    assigned = points.withColumn("spread", xxhash64("id")).mapInArrow(
        assign_cells, assigned_schema
    )
    return (
        assigned.repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(
            search_cell, f"{assigned_schema}, nearest {NEAREST_TYPE}, radius double"
        )
    )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``cell`` or ``is_visitor`` changes."""
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_visitor"].to_numpy(
            zero_copy_only=False
        )
        offsets = [0, *(np.flatnonzero(np.diff(group_keys)) + 1), len(group_keys)]
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )


def _query_cell(
    queries: pa.RecordBatch, cell_points: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    query_idx, neighbour_ids, distances = nearest(
        *_to_id_and_point_arrays(queries),
        *_to_id_and_point_arrays(cell_points),
        k,
        queries["radius"].to_numpy(),
    )
    matches = queries.select(["id"]).take(query_idx)
    return matches.append_column("neighbour_id", pa.array(neighbour_ids)).append_column(
        "distance", pa.array(distances)
    )


def _search_other_cells(
    local_neighbours: DataFrame, cells: _Cells, k: int, num_partitions: int
) -> DataFrame:
    """Find candidate neighbours in the other cells within each point's search radius."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assigned_cells = batch["cell"].to_numpy()
            radii = batch["radius"].to_numpy()
            for point_idx, cell_ids in cells.reached(
                assigned_cells, arrow_to_matrix(batch["point"]), radii
            ):
                yield batch.drop_columns("cell").take(point_idx).append_column(
                    "cell", pa.array(cell_ids)
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A cell's own points sort first and are buffered in memory. Query points are streamed, so any number will fit.
        for _, cell_batches in groupby(
            _split_batches_by_group(batches), key=lambda batch: batch["cell"][0].as_py()
        ):
            cell_points = None
            for is_query, group_batches in groupby(
                cell_batches, key=lambda batch: batch["is_visitor"][0].as_py()
            ):
                if not is_query:
                    cell_points = pa.concat_batches(list(group_batches))
                elif cell_points is not None:
                    yield from (
                        _query_cell(queries, cell_points, k)
                        for queries in group_batches
                    )

    query_points = local_neighbours.select("id", "point", "radius", "cell").mapInArrow(
        route_queries, "id bigint, point array<double>, radius double, cell bigint"
    )
    reference_points = local_neighbours.select(
        "id", "point", "cell", lit(False).alias("is_visitor")
    )
    combined = reference_points.unionByName(
        query_points.withColumn("is_visitor", lit(True)), allowMissingColumns=True
    )
    return (
        combined.repartition(num_partitions, "cell")
        .sortWithinPartitions("cell", "is_visitor")
        .mapInArrow(search_partition, "id bigint, neighbour_id bigint, distance double")
    )


def _explode_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    pairs = neighbour_lists.select("id", posexplode("nearest").alias("place", "pair"))
    return pairs.select("id", (col("place") + 1).alias("neighbour_rank"), "pair.*")


def _search_cells(
    points: DataFrame, num_rows: int, num_dims: int, k: int, cell_rows: int
) -> DataFrame:
    cells = _fit_cells(points, num_rows, num_dims, cell_rows)
    num_partitions = min(len(cells), 4 * shuffle_partitions(points.sparkSession))
    local_neighbours = _search_own_cell(points, cells, k, num_partitions)
    if len(cells) == 1:
        return _explode_neighbours(local_neighbours)
    local_neighbours = checkpoint(local_neighbours)
    candidates = local_neighbours.select("id", inline("nearest")).unionByName(
        _search_other_cells(local_neighbours, cells, k, num_partitions)
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    return candidates.withColumn("neighbour_rank", rank).filter(
        col("neighbour_rank") <= k
    )


def find_nearest_neighbours(
    points: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    recall: float | None = None,
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return ``id``, ``neighbour_rank``, ``neighbour_id`` and ``distance`` for each point's k nearest other points.

    ``points`` must have a unique bigint ``id`` and a ``point`` array of finite doubles. Distances are Euclidean, and
    ties are broken by the smaller id. If set, ``recall`` is the approximate minimum fraction of pairs that are true
    nearest neighbours; every point still gets k pairs.
    """
    points = points.select("id", "point")
    # Spark also applies this rank limit before the shuffle, so heavily duplicated points cannot overload one task.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("point"), "point").orderBy("id")
    )
    capped_points = checkpoint(
        points.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= k + 1)
    )
    is_at_cap = col("copy_no") == k + 1
    num_rows, num_dims, num_capped_groups = capped_points.agg(
        count("*"), F.max(size("point")), count_if(is_at_cap)
    ).first()

    search_points = capped_points.drop("copy_no")
    # Points that fit in one cell form a single leaf in every tree, so both searches would compare the same pairs.
    use_forest = recall is not None and recall < 1 and num_rows > cell_rows
    neighbour_lists = (
        search_forest(search_points, num_rows, num_dims, k, recall, cell_rows)
        if use_forest
        else None
    )
    pairs = (
        _search_cells(search_points, num_rows, num_dims or 1, k, cell_rows)
        if neighbour_lists is None
        else _explode_neighbours(neighbour_lists)
    )
    pairs = pairs.select("id", "neighbour_rank", "neighbour_id", "distance")
    return (
        pairs.unionByName(
            _duplicate_neighbour_pairs(points, capped_points, k, num_dims)
        )
        if num_capped_groups
        else pairs
    )


def _duplicate_neighbour_pairs(
    points: DataFrame, capped_points: DataFrame, k: int, num_dims: int
) -> DataFrame:
    """Pair each duplicate excluded from the search with the k identical points that have the smallest ids."""
    ids_by_point = capped_points.groupBy("point").agg(
        sort_array(collect_list("id")).alias("first_ids")
    )
    capped_groups = ids_by_point.filter(size("first_ids") == k + 1)
    joined = lookup_join(
        points,
        capped_groups,
        ["point"],
        max_rows=MAX_SAMPLED_VALUES // (4 * (num_dims + k)),
    )
    ranked = joined.filter(col("id") > col("first_ids")[k]).select(
        "id", posexplode(F.slice("first_ids", 1, k)).alias("place", "neighbour_id")
    )
    rank = (col("place") + 1).alias("neighbour_rank")
    return ranked.select("id", rank, "neighbour_id", lit(0.0).alias("distance"))
