"""Bin-pack tokenized documents into training sequences using the Karmarkar-Karp largest differencing method."""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, split_batches
from holdfast.llm.frames import stored
from holdfast.llm.tokens import Tokens
from holdfast.operators.ordering import RANGE_COLUMN, with_running_totals
from holdfast.runtime.session import shuffle_partitions

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_POOL = 8192
_POOLS_PER_RANGE = 1024
_PLACEMENT_SCHEMA = "doc_id bigint, pool bigint, first_full bigint, last bigint, last_offset bigint, sequences bigint"
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class _PartialPacking(NamedTuple):
    """A bin assignment for a subset of the items. The packing with the largest load imbalance sorts first."""

    negated_gap: int
    serial: int
    heaviest: int
    windows: list[tuple[int, list[int]]]


def _merge(
    first: _PartialPacking, second: _PartialPacking, num_bins: int
) -> _PartialPacking:
    """Merge the least loaded bins of each packing with the most loaded of the other. The heaps omit empty bins."""
    smaller, larger = sorted((first.windows, second.windows), key=len)
    overlap = range(len(smaller) + len(larger) - num_bins)
    ascending = [heapq.heappop(larger) for _ in overlap]
    descending = [heapq.heappop(smaller) for _ in overlap][::-1]
    merged_bins = [
        (left[0] + right[0], left[1] + right[1])
        for left, right in zip(ascending, descending)
    ]
    for bin_entry in smaller + merged_bins:
        heapq.heappush(larger, bin_entry)
    max_load = max(first.heaviest, second.heaviest, *(load for load, _ in merged_bins))
    min_load = larger[0][0] if len(larger) == num_bins else 0
    return _PartialPacking(min_load - max_load, first.serial, max_load, larger)


def balance_bins(sizes: Sequence[int], num_bins: int) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_bins`` bins of near-equal load. Return each bin's load and item indices."""
    packings = [
        _PartialPacking(-size, index, size, [(size, [index])])
        for index, size in enumerate(sizes)
    ]
    heapq.heapify(packings)
    while len(packings) > 1:
        heapq.heappush(
            packings, _merge(heapq.heappop(packings), heapq.heappop(packings), num_bins)
        )
    return packings[0].windows if packings else []


def pack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced bins, starting at the minimum bin count and adding bins until none exceeds capacity."""
    if max(sizes, default=0) > capacity:
        raise ValueError(f"An item is larger than the capacity {capacity}")
    num_bins = math.ceil(sum(sizes) / capacity)
    while True:
        bins = balance_bins(sizes, num_bins)
        max_load = max((load for load, _ in bins), default=0)
        if max_load <= capacity:
            return [items for _, items in bins]
        # Add only half as many bins as the overflow suggests, since extra bins also improve the balance.
        num_bins += math.ceil(num_bins * (max_load - capacity) / capacity / 2)


def _pack_pool(capacity: int, pool: pa.Table) -> pa.Table:
    """Pack a pool and number its sequences from 0: full single-document sequences first, then bin-packed remainders."""
    pool = pool.sort_by("doc_id")
    full_counts, remainders = np.divmod(pool["n_tokens"].to_numpy(), capacity)
    first_full = sizes_to_offsets(full_counts)
    doc_indices = np.flatnonzero(remainders)
    sizes = remainders[doc_indices].tolist()
    bins = pack_bins(sizes, capacity)
    last_sequence, last_offset = np.zeros((2, len(full_counts)), np.int64)
    for sequence_id, items in enumerate(bins, first_full[-1]):
        offset = 0
        for item in items:
            last_sequence[doc_indices[item]], last_offset[doc_indices[item]] = (
                sequence_id,
                offset,
            )
            offset += sizes[item]
    return pa.table(
        {
            "doc_id": pool["doc_id"],
            "pool": pool["pool"],
            "first_full": first_full[:-1],
            "last": last_sequence,
            "last_offset": last_offset,
            "sequences": np.full(len(full_counts), first_full[-1] + len(bins)),
        }
    )


def _compute_placements(
    lengths: DataFrame, capacity: int, documents_per_pool: int
) -> DataFrame:
    """Compute each document's first full sequence id (``first_full``) and its remainder's sequence id and offset."""
    num_pools = max(1, math.ceil(lengths.count() / documents_per_pool))
    pooled = lengths.withColumn("pool", pmod(xxhash64("doc_id"), lit(num_pools)))
    # Set the partition count explicitly, or AQE would coalesce this small but CPU-heavy shuffle into one task.
    by_pool = pooled.repartition(
        min(num_pools, 4 * shuffle_partitions(lengths.sparkSession)), "pool"
    ).groupBy("pool")
    placements = stored(
        by_pool.applyInArrow(lambda pool: _pack_pool(capacity, pool), _PLACEMENT_SCHEMA)
    )
    pool_sizes = placements.select(
        "pool", "sequences", floor(col("pool") / _POOLS_PER_RANGE).alias(RANGE_COLUMN)
    ).distinct()
    totals = with_running_totals(
        pool_sizes, [], [col("pool")], {"so_far": col("sequences")}
    ).select("pool", "so_far")
    pool_offset = col("so_far") - col("sequences")
    global_ids = [
        (pool_offset + col(name)).alias(name) for name in ("first_full", "last")
    ]
    return placements.join(totals, "pool").select("doc_id", *global_ids, "last_offset")


def _split_into_pieces(
    capacity: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        ids = Ragged.from_binary(batch["ids"], dtype)
        piece_counts = -(-ids.sizes // capacity)
        doc_index, piece_index = np.repeat(
            np.arange(len(piece_counts)), piece_counts
        ), concat_ranges(0, piece_counts)
        placement = {
            name: batch[name].to_numpy()[doc_index]
            for name in ("doc_id", "first_full", "last", "last_offset")
        }
        length = np.minimum(ids.sizes[doc_index] - piece_index * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": placement["doc_id"],
                "start": piece_index * capacity,
                "length": length,
                "doc_tokens": ids.sizes[doc_index],
                "sequence_id": np.where(
                    length == capacity,
                    placement["first_full"] + piece_index,
                    placement["last"],
                ),
                "offset": np.where(length == capacity, 0, placement["last_offset"]),
                "ids": Ragged(
                    ids.values.astype("<u4"), sizes_to_offsets(length)
                ).to_binary(),
            }
        )


def pack(
    tokens: Tokens,
    capacity: int = SEQUENCE_TOKENS,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Assign every token to exactly one sequence of at most ``capacity`` tokens, splitting only longer documents.

    Long documents fill whole sequences first. The remainders are hash-partitioned by ``doc_id`` into pools of bounded
    size, and ``pack_bins`` packs each pool into balanced bins. Sequence ids are contiguous and start at 0.
    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, the ``offset``
    within that sequence, and the token ``ids`` as little-endian uint32 values.

    Ties in length are broken by ``doc_id``, so the result is independent of input order and partitioning. Rows with
    null or empty ids produce no pieces, and empty input gives empty output. See ``tokenize`` for document edge cases.
    """
    docs = stored(
        tokens.rows.select("doc_id", "ids", octet_length("ids").alias("bytes")).filter(
            "bytes > 0"
        )
    )
    lengths = docs.select(
        "doc_id", floor(col("bytes") / tokens.dtype.itemsize).alias("n_tokens")
    )
    assigned_docs = docs.drop("bytes").join(
        _compute_placements(lengths, capacity, documents_per_pool).hint("shuffle_hash"),
        "doc_id",
    )
    return assigned_docs.mapInArrow(
        partial(_split_into_pieces, capacity, tokens.dtype), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's piece offsets and ``ids``, padded to ``capacity`` unless the length is a power of two."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))
