"""Exact substring deduplication: use suffix sorting to remove long byte strings that occur in an earlier document.

A corpus-wide suffix array would have to be built on one node. Instead, each window of ``min_bytes`` bytes is assigned
an *anchor*, a substring chosen by content alone (its minimizer), and adjacent windows with the same anchor form a short
*segment*. Equal windows have equal anchors, so segments can be partitioned by anchor without losing a match. Each task
deduplicates its segments, sorts their suffixes column by column, and finds matches in the longest common prefix (LCP)
array.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.llm.arrays import Ragged, is_run_start
from holdfast.llm.bwt import StringCollection, transform
from holdfast.llm.corpus import select_texts, total_bytes
from holdfast.llm.frames import stored
from holdfast.llm.hashing import mix64, row_hashes, window_hashes, find_minimizers
from holdfast.llm.records import group_records, make_records
from holdfast.llm.spans import remove_spans, merge_spans
from holdfast.runtime.filesystem import qualify_path
from holdfast.runtime.scratch import scoped_scratch_folder

HOT_ANCHOR_THRESHOLD = 10_000
# An anchor outside the million most frequent has less than a millionth of the segments, so it is not split.
_MAX_HOT_ANCHORS = 1_000_000
_SAMPLES_PER_HOT_ANCHOR = 16
_MAX_CACHED_ROWS = 200_000
_WINDOWS_PER_BATCH = 2**17
# The Burrows-Wheeler transform of this many segments fits in a core's cache while a column is inserted.
_COLLECTION_SIZE = 1024
# Routing codes for records that are not partitioned by anchor.
_BY_WINDOW, _KNOWN_REPEAT = 1, 2
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _SegmentShape:
    """Fixed-width row layout of a segment: symbols (byte value + 1) centred on the anchor and padded with zeros."""

    window: int

    @property
    def reach(self) -> int:
        """Number of bytes in a window outside its anchor, counting both sides."""
        return self.window - max(1, self.window // 3)

    @property
    def width(self) -> int:
        return self.window + self.reach

    @property
    def layout(self) -> np.dtype:
        """Record dtype. ``start`` is the row's text offset; in periodic text it repeats for ``extent`` more bytes."""
        return np.dtype(
            [
                ("doc_id", "i8"),
                ("start", "i4"),
                ("extent", "i4"),
                ("route", "u1"),
                ("symbols", "u1", (self.width,)),
            ]
        )

    def anchor_hashes(self, symbols: np.ndarray) -> np.ndarray:
        return row_hashes(symbols[:, self.reach : self.window])

    def has_window(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the columns, up to ``reach``, at which a complete window starts in each row."""
        return (symbols[:, : self.reach + 1] > 0) & (symbols[:, self.window - 1 :] > 0)

    def trimmed(
        self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the rows zeroed outside the windows that start in columns ``first`` through ``last``."""
        prefix_masks = np.tri(self.width + 1, self.width, -1, np.uint8)
        return symbols * (
            prefix_masks.take(last + self.window, axis=0)
            - prefix_masks.take(first, axis=0)
        )


def _extract_segments(
    shape: _SegmentShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield segment records that cover every window of every text exactly once."""
    for batch in batches:
        (content, offsets), doc_ids = (
            Ragged.from_binary(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        boundaries = np.union1d(offsets, offsets - shape.window + 1)
        for base in range(0, len(content) - shape.window + 1, _WINDOWS_PER_BATCH):
            symbols = content[base : base + _WINDOWS_PER_BATCH + shape.window - 1] + 1
            ngram_hashes = window_hashes(
                symbols.astype(np.uint32), shape.window - shape.reach
            )
            anchors = find_minimizers(ngram_hashes, shape.reach + 1)
            is_start = is_run_start(anchors)
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))
                ]
                - base
            ] = True
            first = np.flatnonzero(is_start)
            last = np.append(first[1:], len(anchors)) - 1
            doc_idx = np.searchsorted(offsets, base + first, "right") - 1
            in_doc = base + last + shape.window <= offsets[doc_idx + 1]
            first, last, doc_idx, anchor_pos = (
                first[in_doc],
                last[in_doc],
                doc_idx[in_doc],
                anchors[first[in_doc]],
            )

            rows = sliding_window_view(np.pad(symbols, shape.reach), shape.width)[
                anchor_pos
            ]
            rows = shape.trimmed(
                rows, first - anchor_pos + shape.reach, last - anchor_pos + shape.reach
            )
            is_new_run = is_run_start(ngram_hashes[anchor_pos]) | is_run_start(doc_idx)
            candidates = np.flatnonzero(~is_new_run)
            is_new_run[candidates] = (rows[candidates] != rows[candidates - 1]).any(
                axis=1
            )
            run_starts = np.flatnonzero(is_new_run)
            yield make_records(
                shape.layout,
                doc_id=doc_ids[doc_idx[run_starts]],
                start=base
                + anchor_pos[run_starts]
                - shape.reach
                - offsets[doc_idx[run_starts]],
                extent=np.maximum.reduceat(anchor_pos, run_starts)
                - anchor_pos[run_starts],
                symbols=rows.take(run_starts, axis=0),
            )


def _find_hot_anchors(
    texts: DataFrame, shape: _SegmentShape, hot_segments: int
) -> np.ndarray:
    """Sample the texts to find anchor hashes too frequent for one task. They affect load balance, never results."""

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _extract_segments(shape, batches):
            yield pa.record_batch(
                {"anchor": shape.anchor_hashes(records["symbols"]).view(np.int64)}
            )

    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / hot_segments)
    sample = texts.where(uniform(DEFAULT_SEED, "hot anchors", col("doc_id")) < fraction)
    counts = sample.mapInArrow(hash_anchors, "anchor bigint").groupBy("anchor").count()
    hot_anchors = stored(counts.where(col("count") >= fraction * hot_segments))
    if hot_anchors.count() > _MAX_HOT_ANCHORS:
        hot_anchors = hot_anchors.orderBy(desc("count")).limit(_MAX_HOT_ANCHORS)
    return hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64)


def _deduplicate_segments(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct symbol rows, the minimum ``doc_id`` of each, and each record's index into those rows."""
    count, width = records["symbols"].shape
    encoded = (
        Ragged(records["symbols"].ravel(), np.arange(count + 1) * width)
        .to_binary()
        .dictionary_encode()
    )
    rows = Ragged.from_binary(encoded.dictionary).values.reshape(-1, width)
    inverse = encoded.indices.to_numpy()
    first_doc_ids = np.full(len(rows), _MAX_ID)
    np.minimum.at(first_doc_ids, inverse, records["doc_id"])
    return rows, first_doc_ids, inverse


def _mark_known_duplicates(
    records: np.ndarray, first_doc_cache: dict[bytes, int]
) -> None:
    """Partial aggregation: mark rows this task saw in an earlier document, so they need not be grouped by content."""
    if len(first_doc_cache) > _MAX_CACHED_ROWS:
        first_doc_cache.clear()
    rows, first_doc_ids, inverse = _deduplicate_segments(records)
    for index, (row, doc_id) in enumerate(
        zip(map(bytes, rows), first_doc_ids.tolist())
    ):
        first_doc_ids[index] = first_doc_cache[row] = min(
            doc_id, first_doc_cache.get(row, doc_id)
        )
    records["route"][records["doc_id"] > first_doc_ids[inverse]] = _KNOWN_REPEAT


def _extract_balanced_segments(
    shape: _SegmentShape, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield segments, splitting those of hot anchors into single windows partitioned by full content to reduce skew."""
    hot_anchors, first_doc_cache = pd.Index(hot), {}
    for records in _extract_segments(shape, batches):
        is_hot = hot_anchors.get_indexer(shape.anchor_hashes(records["symbols"])) >= 0
        yield records.compress(~is_hot)
        if is_hot.any():
            records = records.compress(is_hot)
            _mark_known_duplicates(records, first_doc_cache)
            is_duplicate = records["route"] == _KNOWN_REPEAT
            segment_idx, column = np.nonzero(
                shape.has_window(records["symbols"]) & ~is_duplicate[:, None]
            )
            windows = records.take(segment_idx)
            windows["symbols"], windows["route"] = (
                shape.trimmed(windows["symbols"], column, column),
                _BY_WINDOW,
            )
            _mark_known_duplicates(windows, first_doc_cache)
            yield from (records.compress(is_duplicate), windows)


def _compute_partition_hashes(shape: _SegmentShape, records: np.ndarray) -> np.ndarray:
    hashes = shape.anchor_hashes(records["symbols"])
    by_window = records["route"] == _BY_WINDOW
    is_duplicate = records["route"] == _KNOWN_REPEAT
    hashes[by_window] = row_hashes(records["symbols"][by_window])
    hashes[is_duplicate] = mix64(records["doc_id"][is_duplicate].view(np.uint64))
    return hashes


def _may_match(
    shape: _SegmentShape, rows: np.ndarray, source_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows that could share a window with a row from a different source.

    A window covers its anchor plus at least half of ``reach`` on one side, so matching rows must share that region.
    """
    is_candidate = np.zeros(len(rows), bool)
    half_reach = (shape.reach + 1) // 2
    for start, end in (
        (shape.reach - half_reach, shape.window),
        (shape.reach, shape.window + half_reach),
    ):
        regions = rows[:, start:end]
        complete_idx = np.flatnonzero((regions[:, 0] > 0) & (regions[:, -1] > 0))
        (codes, uniques), sources = (
            pd.factorize(row_hashes(regions[complete_idx])),
            source_ids[complete_idx],
        )
        reference_source = np.empty(len(uniques), np.int64)
        is_shared = np.zeros(len(uniques), bool)
        reference_source[codes] = sources
        is_shared[codes[reference_source[codes] != sources]] = True
        is_candidate[complete_idx[is_shared[codes]]] = True
    return is_candidate


def _find_first_doc_ids(
    shape: _SegmentShape, rows: np.ndarray, first_doc_ids: np.ndarray, folder: str
) -> np.ndarray:
    """Return, for each window of each distinct row, the minimum ``doc_id`` that contains that window."""
    window_doc_ids = np.where(shape.has_window(rows), first_doc_ids[:, None], _MAX_ID)
    # Skip rows that cannot match another row: each of their suffixes would be alone in its LCP interval.
    candidates = np.flatnonzero(_may_match(shape, rows, np.arange(len(rows))))
    if not len(candidates):
        return window_doc_ids
    lengths = np.count_nonzero(rows, axis=1)
    starts = (rows > 0).argmax(axis=1)
    shifted = sliding_window_view(
        np.pad(rows, ((0, 0), (0, shape.reach))), shape.width, axis=1
    )
    collection_ids = mix64(shape.anchor_hashes(rows)) % (
        len(candidates) // _COLLECTION_SIZE + 1
    )
    order = candidates[np.lexsort((-lengths[candidates], collection_ids[candidates]))]
    index_groups = np.split(
        order, np.flatnonzero(is_run_start(collection_ids[order]))[1:]
    )
    collections = [
        StringCollection(shifted[indices, starts[indices]]) for indices in index_groups
    ]

    for (bwt, lcp), collection, indices in zip(
        transform(collections, folder), collections, index_groups
    ):
        suffix_rows = collection.suffix_rows(bwt)[shape.window :]
        extra_length, string_idx = np.nonzero(suffix_rows)
        # Suffixes that start with the same window are adjacent, with no LCP below the window size between them.
        interval = np.cumsum(lcp < shape.window)[suffix_rows[extra_length, string_idx]]
        row = indices[string_idx]
        first_in_interval = np.full(len(lcp) + 1, _MAX_ID)
        np.minimum.at(first_in_interval, interval, first_doc_ids[row])
        window_doc_ids[
            row, starts[row] + lengths[row] - shape.window - extra_length
        ] = first_in_interval[interval]
    return window_doc_ids


def _find_duplicate_spans(
    shape: _SegmentShape, folder: str, records: np.ndarray
) -> pa.Table:
    is_candidate = _may_match(shape, records["symbols"], records["doc_id"])
    records = records.compress((records["route"] == _KNOWN_REPEAT) | is_candidate)
    is_duplicate = shape.has_window(records["symbols"])
    unresolved_idx = np.flatnonzero(records["route"] != _KNOWN_REPEAT)
    if len(unresolved_idx):
        rows, first_doc_ids, inverse = _deduplicate_segments(
            records.take(unresolved_idx)
        )
        doc_ids = records["doc_id"][unresolved_idx]
        for column, window_doc_ids in enumerate(
            _find_first_doc_ids(shape, rows, first_doc_ids, folder).T
        ):
            is_duplicate[unresolved_idx, column] = window_doc_ids[inverse] < doc_ids
    segment_idx, edges = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    doc_id, start, extent = (
        records[name][segment_idx[::2]] for name in ("doc_id", "start", "extent")
    )
    edges = edges.astype(np.int32)
    end = start + extent + edges[1::2] + shape.window - 1
    return pa.table({"doc_id": doc_id, "start": start + edges[::2], "end": end})


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, hot_segments: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    The result is exact. Matches are evaluated on the original input and never cross document boundaries; repeats within
    one document do not count. Returns ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` and the ``kept``
    bytes per document. ``kept`` may contain partial UTF-8 characters. Anchors with more than about ``hot_segments``
    segments are distributed across all tasks.

    Null and empty texts and those shorter than ``min_bytes`` have nothing removed, long texts are processed in full,
    and the first of several identical texts is kept. Null ids, duplicate ids, extra columns and empty tables follow the
    corpus rules of ``holdfast.llm``.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    texts = select_texts(docs)
    shape = _SegmentShape(min_bytes)
    with scoped_scratch_folder(spark, "suffix-sorting") as folder:
        duplicate_spans = group_records(
            texts,
            partial(
                _extract_balanced_segments,
                shape,
                _find_hot_anchors(texts, shape, hot_segments),
            ),
            partial(_compute_partition_hashes, shape),
            partial(_find_duplicate_spans, shape, qualify_path(spark, folder)),
            shape.layout,
            expected=2 * total_bytes(texts) // (shape.reach + 2),
            schema="doc_id bigint, start int, end int",
        )
        spans = stored(merge_spans(duplicate_spans))
    return remove_spans(texts, spans)
