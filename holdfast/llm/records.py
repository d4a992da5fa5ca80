"""Shuffle and group billions of small fixed-width records, such as one per shingle.

As Spark rows, these records would need several times the corpus size in shuffle space. They are instead shuffled as
compressed blocks, one row per block. The bucket count scales with the data so that each bucket fits in a task.

Partitioning one batch across millions of buckets would leave one record per block. Each pass therefore fans a batch
out to at most ``MAX_FAN_OUT`` buckets, and later passes refine each record's bucket, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.arrays import is_run_start
from holdfast.llm.hashing import mix64
from holdfast.runtime.session import shuffle_partitions

BUCKET_BYTES = 32 * 2**20
# Keeps blocks at about 8 KB or more. One pass handles 128 GB of records, and two passes handle 512 TB.
MAX_FAN_OUT = 4096
BLOCK_SCHEMA = "bucket int, count bigint, block binary"
Producer = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
Partitioner = Callable[[np.ndarray], np.ndarray]
Consumer = Callable[[np.ndarray], pa.Table]


def make_records(layout: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from field values. The first field sets the length, and omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    return (
        parts[0]
        if len(parts) == 1
        else np.concatenate([part.view(np.uint8) for part in parts]).view(
            parts[0].dtype
        )
    )


def _rebatch_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce record arrays into batches of about ``BUCKET_BYTES``."""
    buffer, buffered_bytes = [], 0
    for part in parts:
        if buffered_bytes and buffered_bytes + part.nbytes > BUCKET_BYTES:
            buffer = [_concat_records(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
        buffer.append(part)
        buffered_bytes += part.nbytes
    if buffered_bytes:
        yield _concat_records(buffer)


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of records by ``route`` into ``count`` buckets, distributed evenly across ``tasks``.

    ``layout`` must have a ``doc_id`` field. ``strides`` gives the number of adjacent buckets each pass groups together.
    """

    layout: np.dtype
    route: Partitioner
    tasks: int
    count: int
    strides: tuple[int, ...]

    @classmethod
    def sized_for(
        cls, spark: SparkSession, layout: np.dtype, route: Partitioner, expected: int
    ) -> "Buckets":
        """Create enough buckets for about ``expected`` records, using the fewest shuffle passes."""
        num_tasks = shuffle_partitions(spark)
        num_buckets, num_passes = (
            num_tasks
            * max(1, math.ceil(expected * layout.itemsize / BUCKET_BYTES / num_tasks)),
            1,
        )
        while MAX_FAN_OUT**num_passes < num_buckets:
            num_passes += 1
        fan_out = math.ceil(num_buckets ** (1 / num_passes))
        return cls(
            layout,
            route,
            num_tasks,
            num_buckets,
            tuple(fan_out**remaining for remaining in reversed(range(num_passes))),
        )

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Serialize records into ``BLOCK_SCHEMA`` rows for ``gather``, one per target bucket of the first pass."""
        return self._pack(records, self.strides[0])

    def _targets(self, records: np.ndarray, stride: int) -> np.ndarray:
        """Return each record's target bucket for this pass.

        A batch uses one salt as its offset within each stride. The salt is derived from the batch's content, so task
        retries are deterministic.
        """
        hashes = self.route(records)
        buckets = (hashes % self.count).astype(np.min_scalar_type(self.count + stride))
        if stride == 1:
            return buckets
        salt = int(mix64(hashes + records["doc_id"].view(np.uint64)).sum()) % stride
        return buckets - buckets % stride + salt

    def _pack(self, records: np.ndarray, stride: int) -> pa.RecordBatch:
        codec = pa.Codec("zstd", 1)
        buckets = self._targets(records, stride)
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(is_run_start(buckets[order]))
        blocks = [
            codec.compress(
                b"".join(
                    np.ascontiguousarray(block[name]) for name in self.layout.names
                ),
                asbytes=True,
            )
            for block in map(records.take, np.split(order, starts)[1:])
        ]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int32),
                "count": np.diff(starts, append=len(order)),
                "block": pa.array(blocks, pa.binary()),
            }
        )

    def _unpack(self, blocks: pa.Table) -> np.ndarray:
        codec = pa.Codec("zstd")
        counts = blocks["count"].to_pylist()
        records = np.empty(sum(counts), self.layout)
        start = 0
        for count, block in zip(counts, blocks["block"]):
            buffer = codec.decompress(block.as_buffer(), count * self.layout.itemsize)
            for name, (dtype, field_offset) in self.layout.fields.items():
                records[name][start : start + count] = np.frombuffer(
                    buffer, dtype, count, count * field_offset
                )
            start += count
        return records

    def _relay(self, stride: int, records: np.ndarray) -> pa.Table:
        return pa.table(self._pack(records, stride))

    def _shuffle(self, blocks: DataFrame, consumer: Consumer, schema: str) -> DataFrame:
        by_bucket = blocks.repartitionById(self.tasks, "bucket").groupBy("bucket")
        return by_bucket.applyInArrow(
            lambda bucket_blocks: consumer(self._unpack(bucket_blocks)), schema
        )

    def gather(self, blocks: DataFrame, consumer: Consumer, schema: str) -> DataFrame:
        """Shuffle records to their final buckets and apply ``consumer`` to each bucket."""
        for stride in self.strides[1:]:
            blocks = self._shuffle(blocks, partial(self._relay, stride), BLOCK_SCHEMA)
        return self._shuffle(blocks, consumer, schema)


def _shuffle_records(
    df: DataFrame,
    producer: Producer,
    route: Partitioner,
    consumer: Consumer,
    layout: np.dtype,
    expected: int,
    schema: str,
) -> DataFrame:
    buckets = Buckets.sized_for(df.sparkSession, layout, route, expected)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(buckets.pack, filter(len, producer(batches)))

    # A record's bucket can depend on earlier records, so sort the input to keep task retries deterministic.
    blocks = df.sortWithinPartitions("doc_id").mapInArrow(build_blocks, BLOCK_SCHEMA)
    return buckets.gather(blocks, consumer, schema)


def group_records(
    df: DataFrame,
    producer: Producer,
    route: Partitioner,
    consumer: Consumer,
    layout: np.dtype,
    expected: int,
    schema: str,
) -> DataFrame:
    """Produce about ``expected`` records from ``df``, bucket them by ``route`` hash and apply ``consumer`` per bucket."""
    return _shuffle_records(
        df,
        lambda batches: _rebatch_records(producer(batches)),
        route,
        consumer,
        layout,
        expected,
        schema,
    )


def filter_by_key_frequency(
    df: DataFrame,
    producer: Producer,
    select_duplicates: bool,
    consumer: Consumer,
    layout: np.dtype,
    expected: int,
    schema: str,
) -> DataFrame:
    """Apply ``consumer`` to records with a duplicate ``key`` if ``select_duplicates``, else to those with a unique one.

    Records reach the consumer in arbitrary groups. ``layout`` must have ``key``, ``doc_id`` and a one-byte ``copy``
    field initialized to 0. Hot keys do not skew the buckets: records that share a key within a batch are already known
    duplicates, so only the first is sent to the key's bucket.
    """
    first_copy, later_copy = 1, 2

    def flag_batch_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for records in _rebatch_records(producer(batches)):
            dup_indices = np.flatnonzero(
                pd.Index(records["key"]).duplicated(keep=False)
            )
            records["copy"][dup_indices] = np.where(
                pd.Index(records["key"][dup_indices]).duplicated(),
                later_copy,
                first_copy,
            )
            yield (
                records
                if select_duplicates
                else records.compress(records["copy"] != later_copy)
            )

    def hash_partition_keys(records: np.ndarray) -> np.ndarray:
        return mix64(
            np.where(
                records["copy"] == later_copy, records["doc_id"], records["key"]
            ).view(np.uint64)
        )

    def filter_bucket(records: np.ndarray) -> pa.Table:
        is_duplicate = (records["copy"] > 0) | pd.Index(records["key"]).duplicated(
            keep=False
        )
        return consumer(records.compress(is_duplicate == select_duplicates))

    return _shuffle_records(
        df,
        flag_batch_duplicates,
        hash_partition_keys,
        filter_bucket,
        layout,
        expected,
        schema,
    )
