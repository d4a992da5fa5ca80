"""Huffman-coded token files that store the token ids of all documents as one stream in ascending ``doc_id`` order.

A folder contains ``header.json``, with the code lengths and each shard's stream offset, and ``frames``, with one
Parquet file per shard. A frame stores consecutive whole documents: their ids and lengths, their encoded ``bits``, and
the bit offset of every block, so blocks can be decoded independently. Spark commits the frames, so failed or retried
tasks leave no partial or duplicate output. The header is written last and marks the folder as complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, nvl

from holdfast.llm.arrays import Ragged, sizes_to_offsets, split_batches
from holdfast.llm.frames import workspace
from holdfast.llm.huffman import MAX_CODE_BITS, CanonicalCode, limited_code_lengths
from holdfast.llm.tokens import Tokens
from holdfast.runtime.filesystem import create_json, read_json
from holdfast.runtime.limits import create_small_dataframe

FORMAT = "huffman-tokens-1"
_FRAME_SCHEMA = (
    "shard int, start_in_shard bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
    "checkpoints array<bigint>, bits binary"
)


def count_token_ids(tokens: Tokens) -> np.ndarray:
    """Count each token id across all documents. Ids must be below 2 ** 24, which bounds the size of the result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], dtype).values
            if ids.max(initial=0) >= 2**MAX_CODE_BITS:
                raise ValueError(f"The id {ids.max()} is too large for a code table")
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    dtype = tokens.dtype
    partial_counts = tokens.rows.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    ids, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("count").toArrow().columns
    )
    totals = np.zeros(ids.max(initial=0) + 1, np.int64)
    totals[ids] = counts
    return totals


def _encode_frames(
    code: CanonicalCode,
    dtype: np.dtype,
    block_ids: int,
    frame_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = pa.array([TaskContext.get().partitionId()], pa.int32())
    start = 0
    for batch in split_batches(batches, "ids", frame_ids * dtype.itemsize):
        ids = Ragged.from_binary(batch["ids"], dtype)
        bits, checkpoints = code.encode(ids.values, block_ids)
        yield pa.record_batch(
            {
                "shard": shard,
                "start_in_shard": [start],
                "doc_ids": [batch["doc_id"].to_numpy()],
                "n_tokens": [ids.sizes],
                "checkpoints": [checkpoints],
                "bits": [bits],
            }
        )
        start += len(ids.values)


def write_token_files(
    tokens: Tokens,
    folder: str,
    max_bits: int = 20,
    block_ids: int = 128,
    frame_ids: int = 2**18,
) -> None:
    """Write token ids to a new ``folder``, Huffman-coded by global frequency with codes of at most ``max_bits``.

    Rows with a null ``doc_id`` are dropped and null ``ids`` are treated as empty. A document is never split across
    frames. Frequency ties are broken by token id, a single distinct id gets a one-bit code, and empty input produces a
    folder that reads back as empty. See ``tokenize`` for how edge-case documents are handled.
    """
    spark = tokens.rows.sparkSession
    with workspace(spark, "token-ids") as store:
        rows = store(
            tokens.rows.filter("doc_id is not null").select(
                "doc_id", nvl("ids", lit(b"")).alias("ids")
            )
        )
        code = CanonicalCode(
            limited_code_lengths(count_token_ids(Tokens(rows, tokens.dtype)), max_bits)
        )
        sorted_df = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        frames = sorted_df.mapInArrow(
            partial(_encode_frames, code, tokens.dtype, block_ids, frame_ids),
            _FRAME_SCHEMA,
        )
        frames.write.parquet(f"{folder}/frames", compression="none")

    frame_size = aggregate(
        "n_tokens", lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    shard_sizes = dict(
        sorted(
            _read_frames(spark, folder)
            .groupBy("shard")
            .agg(F.sum(frame_size))
            .collect()
        )
    )
    header = {
        "format": FORMAT,
        "block_ids": block_ids,
        "shard_starts": list(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        ),
        "code_lengths": code.lengths.tolist(),
    }
    create_json(spark, f"{folder}/header.json", header)


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``start`` offset in the stream, ``n_tokens``, and ``ids`` as little-endian uint32 values."""
    header = read_json(spark, f"{folder}/header.json")
    if header["format"] != FORMAT:
        raise ValueError(f"{folder} has the unknown format {header['format']}")
    code = CanonicalCode(header["code_lengths"])
    block_ids = header["block_ids"]

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, n_tokens, checkpoints, bits in zip(*batch.columns):
                offsets = sizes_to_offsets(n_tokens.values.to_numpy())
                blocks = code.decode(
                    bits.as_py(), checkpoints.values.to_numpy(), block_ids
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": n_tokens.values,
                        "ids": Ragged(
                            blocks.astype("<u4", order="C").ravel(), offsets
                        ).to_binary(),
                    }
                )

    # Small enough to broadcast: one row per task of the job that wrote the files.
    shard_starts = broadcast(
        create_small_dataframe(
            spark, header["shard_starts"], "shard int, shard_start bigint"
        )
    )
    frames = _read_frames(spark, folder).join(shard_starts, "shard")
    with_offsets = frames.select(
        col("shard_start") + col("start_in_shard"),
        "doc_ids",
        "n_tokens",
        "checkpoints",
        "bits",
    )
    return with_offsets.mapInArrow(
        decode_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
