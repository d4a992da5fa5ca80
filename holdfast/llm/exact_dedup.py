"""Exact deduplication using Karp-Miller-Rosenberg deterministic naming. Equality never depends on a hash."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, split_batches
from holdfast.llm.corpus import select_texts
from holdfast.llm.frames import Materializer, aggregate_by_key, stored, workspace

BLOCK_BYTES = 2048
_WHITESPACE = b" \t\n\v\f\r"
_POSITION_COLUMNS = ("doc_id", "position", "parts")
_IDS_PER_TASK = 2**39
_NO_NEIGHBOUR = -1


def _remove_whitespace(texts: pa.Array) -> list[bytes]:
    return [
        text.translate(None, _WHITESPACE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _compute_text_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts = _remove_whitespace(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "code_points": pc.utf8_length(batch["text"]).cast(pa.int64()),
                "n_bytes": [len(text) for text in texts],
                "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
            }
        )


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts = Ragged.from_binary(
            pa.array(_remove_whitespace(batch["text"]), pa.large_binary())
        )
        block_counts = np.maximum(-(-texts.sizes // block_bytes), 1)
        positions = concat_ranges(0, block_counts)
        block_sizes = np.minimum(
            np.repeat(texts.sizes, block_counts) - positions * block_bytes, block_bytes
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), block_counts),
                "position": positions,
                "parts": np.repeat(block_counts, block_counts),
                "block": Ragged(
                    texts.values, sizes_to_offsets(block_sizes)
                ).to_binary(),
            }
        )


def _assign_run_ids(
    content: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a unique id (``name``) to each run of equal content in a sorted partition, and null out the content.

    Runs in the partition's first and last hash bucket (``shelf``) may continue in other partitions, so each emits an
    extra boundary row that retains its content.
    """
    last_id = TaskContext.get().partitionId() * _IDS_PER_TASK
    previous_batch = None
    boundary_batches = []
    for batch in filter(len, batches):
        is_run_start = np.zeros(len(batch), bool)
        for column in content:
            is_run_start[0] |= (
                previous_batch is None or previous_batch[column][-1] != batch[column][0]
            )
            is_run_start[1:] |= pc.not_equal(
                batch[column][1:], batch[column][:-1]
            ).to_numpy(zero_copy_only=False)
        columns = dict(
            zip(batch.schema.names, batch.columns),
            name=last_id + np.cumsum(is_run_start),
        )
        yield pa.record_batch(
            columns
            | {column: pa.nulls(len(batch), batch[column].type) for column in content}
        )

        runs = pa.concat_batches(
            [*boundary_batches, pa.record_batch(columns).filter(is_run_start)]
        )
        buckets = runs["shelf"].to_numpy()
        last_id = columns["name"][-1]
        previous_batch = batch
        boundary_batches = [runs.filter(np.isin(buckets, buckets[[0, -1]]))]
    yield from boundary_batches


def _assign_content_ids(
    df: DataFrame, content: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Replace the ``content`` columns with one integer id (``name``) per distinct combination of values.

    Rows are sorted by content within hash buckets (``shelf``). The hash only serves to keep the range partitioning keys
    short. The keys also include document and position, so even content shared by a third of the rows spreads over many
    tasks. A run that spans partitions gets a different id in each, and those ids are merged using the boundary rows.
    """
    hashed_df = df.withColumn("shelf", xxhash64(*content))
    sorted_df = hashed_df.repartitionByRange(
        "shelf", "doc_id", "position"
    ).sortWithinPartitions("shelf", *content)
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in [*hashed_df.dtypes, ("name", "bigint")]
    )
    run_ids_df = materialize(
        sorted_df.mapInArrow(partial(_assign_run_ids, content), schema)
    )
    is_boundary = isnotnull(content[0])
    canonical_ids_df = run_ids_df.filter(is_boundary).select(
        "name", F.min("name").over(Window.partitionBy(*content)).alias("first_name")
    )
    # Small enough to broadcast: at most two rows per task, barring hash collisions.
    id_mapping_df = broadcast(
        df.sparkSession.createDataFrame(
            canonical_ids_df.filter("name != first_name").toArrow()
        )
    )
    joined_df = run_ids_df.filter(~is_boundary).join(id_mapping_df, "name", "left")
    return joined_df.select(
        *_POSITION_COLUMNS, coalesce("first_name", "name").alias("name")
    )


def _pair_adjacent_blocks(block_ids_df: DataFrame) -> DataFrame:
    is_left = col("position") % 2 == 0
    pair_keys = [
        shiftright("position", 1).alias("position"),
        shiftright(col("parts") + 1, 1).alias("parts"),
    ]
    return block_ids_df.groupBy("doc_id", *pair_keys).agg(
        F.max(when(is_left, col("name"))).alias("left_name"),
        F.max(when(is_left, _NO_NEIGHBOUR).otherwise(col("name"))).alias("right_name"),
    )


def _compute_document_signatures(
    texts: DataFrame, block_bytes: int, max_text_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return each document's signature: the ``level`` at which it reduces to a single id, and that id (``name``)."""
    schema = "doc_id bigint, position bigint, parts bigint, block binary"
    levels = [
        _assign_content_ids(
            texts.mapInArrow(partial(_split_into_blocks, block_bytes), schema),
            ["block"],
            materialize,
        )
    ]
    while block_bytes << (len(levels) - 1) < max_text_bytes:
        pairs = _pair_adjacent_blocks(levels[-1].filter("parts > 1"))
        levels.append(
            _assign_content_ids(pairs, ["left_name", "right_name"], materialize)
        )
    signature_dfs = [
        df.filter("parts = 1").select("doc_id", lit(level).alias("level"), "name")
        for level, df in enumerate(levels)
    ]
    return materialize(reduce(DataFrame.unionByName, signature_dfs))


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text, ignoring ASCII whitespace, and choose one to keep per group.

    Texts are split into blocks, which are sorted and assigned integer ids. Adjacent ids are then paired and assigned new
    ids in the same way until one remains per document. Returns ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    per document. The hash covers the text without whitespace and is informational only.

    The document with the most code points is kept, with ties broken by the smallest ``doc_id``. Null, empty and blank
    texts form one group, and very long texts only add levels. Null or duplicate document ids, extra columns and empty
    tables follow the corpus rules of ``holdfast.llm``.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "block-names") as materialize:
        schema = "doc_id bigint, code_points bigint, n_bytes bigint, text_sha256 string"
        stats_df = materialize(texts.mapInArrow(_compute_text_stats, schema))
        max_text_bytes = stats_df.agg(F.max("n_bytes")).first()[0] or 0
        signatures_df = stats_df.join(
            _compute_document_signatures(
                texts, block_bytes, max_text_bytes, materialize
            ),
            "doc_id",
        )
        keep_id = F.min(struct((-col("code_points")).alias("brevity"), "doc_id"))[
            "doc_id"
        ]
        groups_df = aggregate_by_key(
            signatures_df, ["level", "name"], keep_id=keep_id, group_size=count("*")
        )
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        joined_df = signatures_df.join(groups_df, ["level", "name"])
        return stored(
            joined_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )
