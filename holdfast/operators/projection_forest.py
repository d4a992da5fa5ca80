"""Approximate nearest-neighbour search with a forest of random-projection trees (Dasgupta and Sinha, COLT 2013).

Each tree bisects the points along random directions until its leaves reach a fixed size, and a point is compared only
with points in the same leaf. The cost per point is thus the leaf size times the number of trees, regardless of dataset
size. Trees are added until recall, measured against an exact search on a sample of points, reaches the target.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    flatten,
    row_number,
    size,
    sort_array,
    when,
)

from holdfast.functions.arrays import arrow_to_matrix
from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.operators.distances import MAX_SAMPLED_VALUES, NEAREST_TYPE, nearest
from holdfast.runtime.scratch import checkpoint
from holdfast.runtime.session import shuffle_partitions

MAX_TREES = 256
_INITIAL_TREES = 6
_MAX_TREES_PER_ROUND = 32
_RECALL_PROBES = 500
# A tree's top levels are built on a sample and partition the points into branches of about this many values.
# Each branch's subtree is then built within a task.
_BRANCH_VALUES = 2**19
_SAMPLES_PER_BRANCH = 32


class _Tree(NamedTuple):
    """A tree with one projection direction per level and one split threshold per node (children: 2n and 2n + 1)."""

    directions: np.ndarray
    borders: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, num_leaves: float, seed: Sequence[int]
    ) -> "_Tree":
        """Build about ``num_leaves`` leaves by median splits along random directions that follow the data's spread."""
        depth = round(math.log2(max(num_leaves, 1)))
        rng = np.random.default_rng(seed)
        endpoints = points[rng.integers(len(points), size=(2, 4 * depth))]
        directions = rng.normal(size=(depth, 4 * depth)) @ (endpoints[0] - endpoints[1])
        for start in range(0, depth, points.shape[1]):
            block = directions[start : start + points.shape[1]]
            block[:] = np.linalg.qr(block.T).Q.T + block / (
                10 * np.linalg.norm(block, axis=1, keepdims=True) + 1e-300
            )
        node_ids = np.ones(len(points), np.int64)
        thresholds = np.zeros(2**depth)
        for projections in directions @ points.T:
            nodes, sizes = np.unique_counts(node_ids)
            thresholds[nodes] = projections[
                np.lexsort((projections, node_ids))[np.cumsum(sizes) - 1 - sizes // 2]
            ]
            node_ids = 2 * node_ids + (projections > thresholds[node_ids])
        return cls(directions, thresholds)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each point."""
        node_ids = np.ones(len(points), np.int64)
        for projections in self.directions @ points.T:
            node_ids = 2 * node_ids + (projections > self.borders[node_ids])
        return node_ids


def _search_trees(
    points: DataFrame, top_trees: dict[int, _Tree], k: int, leaf_size: int
) -> DataFrame:
    """Return each ``id`` with its ``nearest`` neighbours in the same leaf, one row per point and tree."""

    def assign_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in top_trees.items():
                branch_ids = (
                    tree.leaves(arrow_to_matrix(batch["point"])) * MAX_TREES + tree_id
                )
                yield batch.append_column("branch", pa.array(branch_ids))

    def search_branch(branch: pa.Table) -> pa.Table:
        branch = branch.sort_by("id")
        ids = branch["id"].to_numpy()
        vectors = arrow_to_matrix(branch["point"])
        results = []
        leaves = _Tree.grow(
            vectors, len(ids) / leaf_size, [DEFAULT_SEED, branch["branch"][0].as_py()]
        ).leaves(vectors)
        order = np.argsort(leaves, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
            _, neighbour_ids, distances = nearest(
                ids[indices], vectors[indices], ids[indices], vectors[indices], k
            )
            pairs = pa.StructArray.from_arrays(
                [distances, neighbour_ids], ["distance", "neighbour_id"]
            )
            neighbour_lists = pa.ListArray.from_arrays(
                np.arange(len(indices) + 1) * min(k, len(indices) - 1), pairs
            )
            results.append(pa.table({"id": ids[indices], "nearest": neighbour_lists}))
        return pa.concat_tables(results).combine_chunks()

    num_partitions = min(
        sum(len(tree.borders) for tree in top_trees.values()),
        4 * shuffle_partitions(points.sparkSession),
    )
    partitioned = points.mapInArrow(
        assign_branches, "id bigint, point array<double>, branch bigint"
    ).repartition(num_partitions, "branch")
    return partitioned.groupBy("branch").applyInArrow(
        search_branch, f"id bigint, nearest {NEAREST_TYPE}"
    )


def _exact_knn_radii(points: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """Return ``id`` and ``radius``, the distance to the exact k-th neighbour, for a fixed-size set of probe points."""
    probe_ids = probes["id"].to_numpy()
    probe_vectors = arrow_to_matrix(probes["point"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_indices, _, distances = nearest(
                probe_ids,
                probe_vectors,
                batch["id"].to_numpy(),
                arrow_to_matrix(batch["point"]),
                k,
            )
            yield pa.record_batch({"id": probe_ids[probe_indices], "radius": distances})

    rank = row_number().over(Window.partitionBy("id").orderBy("radius"))
    ranked = points.mapInArrow(search_partition, "id bigint, radius double").withColumn(
        "place", rank
    )
    return broadcast(checkpoint(ranked.filter(col("place") == k)))


def search_forest(
    points: DataFrame,
    num_rows: int,
    num_dims: int,
    k: int,
    target_recall: float,
    leaf_size: int,
) -> DataFrame | None:
    """Return each ``id`` with its approximate k ``nearest`` neighbours, or ``None`` if ``target_recall`` is not met."""
    num_branches = min(
        num_rows * num_dims / _BRANCH_VALUES,
        MAX_SAMPLED_VALUES / (num_dims * _SAMPLES_PER_BRANCH),
        num_rows / leaf_size,
    )
    sample_size = max(_RECALL_PROBES, math.ceil(num_branches * _SAMPLES_PER_BRANCH))
    sampled_points = points.withColumn(
        "draw", uniform(DEFAULT_SEED, "trees", col("id"))
    ).filter(col("draw") < sample_size / num_rows)
    sample = sampled_points.limit(2 * sample_size).toArrow().sort_by("draw")
    radii = _exact_knn_radii(points, sample[:_RECALL_PROBES], k)
    sample_vectors = arrow_to_matrix(sample["point"])

    top_k = F.slice(
        sort_array(array_distinct(flatten(collect_list("nearest")))), 1, k
    ).alias("nearest")
    hits = size(
        F.filter("nearest.distance", lambda distance: distance <= col("radius"))
    )
    neighbours, built_trees, target_trees = None, 0, _INITIAL_TREES
    while built_trees < MAX_TREES:
        top_trees = {
            tree_id: _Tree.grow(sample_vectors, num_branches, [DEFAULT_SEED, tree_id])
            for tree_id in range(built_trees, target_trees)
        }
        candidates = _search_trees(points, top_trees, k, leaf_size)
        neighbours = checkpoint(
            (candidates if neighbours is None else candidates.union(neighbours))
            .groupBy("id")
            .agg(top_k)
        )
        recall_expr = avg(when(col("radius").isNotNull(), hits / k))
        recall, min_neighbours = (
            neighbours.join(radii, "id", "left")
            .agg(recall_expr, F.min(size("nearest")))
            .first()
        )
        if recall >= target_recall and min_neighbours == k:
            return neighbours
        # Each additional tree finds about the same fraction of the remaining true neighbours.
        required_trees = (
            1.1
            * target_trees
            * math.log1p(-target_recall)
            / math.log1p(-min(max(recall, 0.01), target_recall))
        )
        built_trees, target_trees = target_trees, min(
            math.ceil(required_trees), target_trees + _MAX_TREES_PER_ROUND, MAX_TREES
        )
    return None
