"""Exact Jaccard similarity between two bounded-size blocks of sets, computed within a single task."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import Ragged, is_run_start

SETS_TYPE = "array<struct<id: bigint, tokens: array<bigint>>>"
_MAX_CELLS_PER_BATCH = 2**22
_MAX_ID = np.iinfo(np.int64).max


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact fraction, so that 9/10 meets 0.9 despite floating-point error."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must lie above 0 and be at most 1")
    return Fraction(threshold).limit_denominator(10**6)


class SetBlock(NamedTuple):
    """A block of non-empty sets and their ids."""

    ids: np.ndarray
    sets: Ragged


def blocks_of(column: pa.Array) -> Iterator[SetBlock]:
    """Yield a ``SetBlock`` for each row of a ``SETS_TYPE`` column."""
    members = column.flatten()
    ids, (tokens, offsets) = members.field("id").to_numpy(), Ragged.from_lists(
        members.field("tokens")
    )
    bounds = column.offsets.to_numpy() - column.offsets[0].as_py()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield SetBlock(
            ids[start:end],
            Ragged(
                tokens[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            ),
        )


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in a sorted, non-empty array, and their positions in that array."""
    positions = sorted_array.searchsorted(values)
    match_indices = np.flatnonzero(sorted_array.take(positions, mode="clip") == values)
    return match_indices, positions[match_indices]


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrices, in token chunks to bound memory."""
    tokens = np.sort(left.values)
    tokens = tokens[is_run_start(tokens)]
    chunk_size = max(
        1, _MAX_CELLS_PER_BATCH // (len(left.offsets) + len(right.offsets))
    )

    def iter_chunks(sets: Ragged) -> Iterator[np.ndarray]:
        match_indices, columns = find_in_sorted(tokens, sets.values)
        rows = sets.offsets.searchsorted(match_indices, "right") - 1
        for start in range(0, len(tokens), chunk_size):
            chunk = np.zeros(
                (len(sets.offsets) - 1, min(chunk_size, len(tokens) - start)),
                np.float32,
            )
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            chunk[rows[in_chunk], columns[in_chunk] - start] = 1
            yield chunk

    pairs = (
        ((chunk, chunk) for chunk in iter_chunks(left))
        if left is right
        else zip(iter_chunks(left), iter_chunks(right))
    )
    return sum(
        (left_chunk @ right_chunk.T).astype(np.int64)
        for left_chunk, right_chunk in pairs
    )


def _find_edges_between_blocks(
    left: SetBlock, right: SetBlock, threshold: Fraction
) -> np.ndarray:
    intersection_sizes = _intersection_sizes(left.sets, right.sets)
    union_sizes = left.sets.sizes[:, None] + right.sets.sizes - intersection_sizes
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    left_labels = left.ids
    while True:
        right_labels = np.minimum(
            right.ids, np.where(is_similar, left_labels[:, None], _MAX_ID).min(axis=0)
        )
        prev_labels = left_labels
        left_labels = np.minimum(
            left_labels, np.where(is_similar, right_labels, _MAX_ID).min(axis=1)
        )
        if (left_labels == prev_labels).all():
            return (
                np.array([left.ids, left_labels])
                if left is right
                else np.hstack([[left.ids, left_labels], [right.ids, right_labels]])
            )


def find_spanning_edges(
    block_pairs: Iterable[tuple[SetBlock, SetBlock]], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield at most one edge per set, preserving the similarity graph's connected components."""
    for edge_batch in batched(
        (
            _find_edges_between_blocks(left, right, threshold)
            for left, right in block_pairs
        ),
        1000,
    ):
        node, parent = np.hstack(edge_batch)
        yield pa.record_batch(
            {"node": node[node != parent], "parent": parent[node != parent]}
        )


def link_blocks(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``find_spanning_edges`` to each row's two blocks. If a row has only one block, compare it with itself."""
    for batch in batches:
        rows = zip(*map(blocks_of, batch.columns))
        yield from find_spanning_edges(
            ((blocks[0], blocks[-1]) for blocks in rows), threshold
        )
