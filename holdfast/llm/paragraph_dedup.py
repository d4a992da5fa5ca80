"""Deduplicate paragraphs and passages across documents using MinHash LSH, keeping the earliest document's copy."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from holdfast.llm.arrays import (
    Ragged,
    is_run_start,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from holdfast.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    filter_outside_majority_component,
    with_component,
)
from holdfast.llm.corpus import select_texts, total_bytes
from holdfast.llm.frames import (
    Materializer,
    compact_partitions,
    hash_join_on_doc_id,
    let,
    aggregate_by_key,
    stored,
    workspace,
)
from holdfast.llm.hashing import (
    Words,
    minhash_bands,
    mix64,
    shingle_sets,
    window_hashes,
    find_minimizers,
    split_into_words,
)
from holdfast.llm.overlap import as_fraction, link_blocks
from holdfast.llm.records import make_records, filter_by_key_frequency
from holdfast.llm.spans import remove_spans, merge_spans

_BYTES_PER_RECORD = 20
_RECORD_LAYOUT = np.dtype(
    [
        ("key", "i8"),
        ("content", "i8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("is_paragraph", "?"),
        ("copy", "u1"),
    ]
)
_COLLISION_SCHEMA = "key bigint, content bigint, doc_id bigint, start int, end int, is_paragraph boolean"


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Settings for paragraph and passage deduplication.

    A paragraph is a line of at least ``min_words`` words. Two paragraphs match if the Jaccard similarity of their
    shingles is at least ``threshold``. A pair exactly at the threshold becomes an LSH candidate with probability
    ``recall``, and more similar pairs with higher probability. An exact duplicate passage of ``passage_words`` words
    is always detected, by fingerprinting excerpts of ``excerpt_words`` words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 80
    min_words: int = 25
    passage_words: int = 50
    excerpt_words: int = 40
    block_size: int = 512

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.excerpt_words <= self.passage_words
        ):
            raise ValueError(
                "A shingle must fit in a paragraph, and an excerpt in a passage"
            )


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose LSH ``(bands, rows)`` to meet ``recall`` within ``max_hashes``, maximizing rows to cut false positives."""
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - math.pow(1 - threshold**rows_per_band, num_bands) >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def _build_band_records(
    text: Ragged,
    words: Words,
    config: ParagraphDedupConfig,
    num_bands: int,
    rows_per_band: int,
) -> np.ndarray:
    """Build one record per paragraph and LSH band. A paragraph's byte range includes its trailing newline."""
    line_offsets = np.union1d(
        text.offsets, np.flatnonzero(text.values == ord("\n")) + 1
    )
    word_offsets = words.starts.searchsorted(line_offsets)
    line_indices = np.flatnonzero(np.diff(word_offsets) >= config.min_words)
    shingle_counts = np.diff(word_offsets)[line_indices] - config.shingle_words + 1
    hashes = window_hashes(words.hashes, config.shingle_words)[
        concat_ranges(word_offsets[line_indices], shingle_counts)
    ]
    shingles = Ragged(hashes, sizes_to_offsets(shingle_counts))
    return make_records(
        _RECORD_LAYOUT,
        key=minhash_bands(shingles, num_bands, rows_per_band).ravel(),
        content=np.add.reduceat(mix64(hashes), shingles.offsets[:-1])
        .view(np.int64)
        .repeat(num_bands),
        start=line_offsets[line_indices].repeat(num_bands),
        end=line_offsets[line_indices + 1].repeat(num_bands),
        is_paragraph=True,
    )


def _build_excerpt_records(words: Words, config: ParagraphDedupConfig) -> np.ndarray:
    """Build a record for the minimizer excerpt of each ``passage_words`` window. Selection depends only on content."""
    hashes = window_hashes(words.hashes, config.excerpt_words)
    passage_starts = concat_ranges(
        words.offsets[:-1],
        np.maximum(np.diff(words.offsets) - config.passage_words + 1, 0),
    )
    minimizers = find_minimizers(
        hashes, config.passage_words - config.excerpt_words + 1
    )[passage_starts]
    first_word = minimizers[is_run_start(minimizers)]
    last_word = first_word + config.excerpt_words - 1
    prefix_sums = np.cumsum(words.hashes)
    secondary_hash = (
        prefix_sums[last_word] - prefix_sums[first_word] + words.hashes[first_word]
    )
    key = hashes[first_word].view(np.int64)
    content = secondary_hash.view(np.int64)
    return make_records(
        _RECORD_LAYOUT,
        key=key,
        content=content,
        start=words.starts[first_word],
        end=words.ends[last_word],
    )


def _find_key_collisions(texts: DataFrame, config: ParagraphDedupConfig) -> DataFrame:
    """Return the band and excerpt records with a duplicate ``key``. Identical text has the same ``content`` hash."""
    lsh_params = tune_bands(config.threshold, config.recall, config.max_hashes)

    def generate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "text"):
            text = Ragged.from_binary(batch["text"])
            words = split_into_words(batch["text"])
            for records in (
                _build_band_records(text, words, config, *lsh_params),
                _build_excerpt_records(words, config),
            ):
                row_indices = text.offsets.searchsorted(records["start"], "right") - 1
                records["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
                records["start"] -= text.offsets[row_indices]
                records["end"] -= text.offsets[row_indices]
                yield records

    def to_table(records: np.ndarray) -> pa.Table:
        return pa.table(
            {
                name: records[name].copy()
                for name in _RECORD_LAYOUT.names
                if name != "copy"
            }
        )

    return filter_by_key_frequency(
        texts,
        generate_records,
        True,
        to_table,
        _RECORD_LAYOUT,
        total_bytes(texts) // _BYTES_PER_RECORD,
        _COLLISION_SCHEMA,
    )


def _get_paragraph_shingles(
    texts: DataFrame, spans: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``id`` and shingle ``tokens`` for each paragraph in ``spans`` (``content``, ``doc_id``, byte range)."""

    def to_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "tokens": shingle_sets(batch["text"], shingle_words).to_lists(),
                }
            )

    def extract_paragraphs(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            paragraph = substring(
                text_bytes, span["start"] + 1, span["end"] - span["start"]
            ).cast("string")
            return struct(span["content"].alias("id"), paragraph.alias("text"))

        return transform("places", extract_span)

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("content", "start", "end")).alias("places")
    )
    paragraphs = hash_join_on_doc_id(texts, spans_by_doc).select(
        inline(let(col("text").cast("binary"), extract_paragraphs))
    )
    return paragraphs.mapInArrow(to_shingle_sets, "id bigint, tokens array<bigint>")


def _salt_postings(postings: DataFrame, block_size: int) -> DataFrame:
    """Add each key's paragraph count (``size``) and a salt (``lane``) that forms blocks of about ``block_size``."""
    with_counts = postings.join(
        aggregate_by_key(postings, ["key"], size=count("*")), "key"
    )
    return with_counts.withColumn(
        "lane", pmod(xxhash64("key", "id"), ceil(col("size") / block_size))
    )


def _collect_blocks(
    postings: DataFrame, shingles: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        postings.join(shingles, "id")
        .groupBy(*group_cols)
        .agg(collect_list(struct("id", "tokens")).alias("block"))
    )


def _find_paragraph_components(
    texts: DataFrame,
    bands: DataFrame,
    config: ParagraphDedupConfig,
    materialize: Materializer,
) -> DataFrame:
    """Find connected components of distinct paragraphs that share an LSH band and meet the Jaccard threshold."""
    verify = partial(link_blocks, as_fraction(config.threshold))
    distinct_postings = bands.select("key", col("content").alias("id")).distinct()
    postings = materialize(
        compact_partitions(
            _salt_postings(distinct_postings, config.block_size).filter("size > 1")
        )
    )
    first_occurrences = bands.groupBy("content").agg(
        F.min(struct("doc_id", "start", "end")).alias("place")
    )
    candidates = first_occurrences.join(
        postings.select(col("id").alias("content")), "content", "left_semi"
    )
    shingles = materialize(
        _get_paragraph_shingles(
            texts, candidates.select("content", "place.*"), config.shingle_words
        )
    )

    # The same paragraphs often collide in many bands, so deduplicate the blocks to verify each only once.
    memberships = (
        postings.groupBy("key", "lane")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .select("ids")
    )
    members = memberships.distinct().select(
        xxhash64("ids").alias("membership"), explode("ids").alias("id")
    )
    components = find_connected_components(
        _collect_blocks(members, shingles, "membership")
        .select("block")
        .mapInArrow(verify, EDGE_SCHEMA),
        materialize,
    )

    # For a hot key that spans several blocks, compare paragraphs outside its majority component with every block.
    hot_postings = postings.filter(col("size") > config.block_size)
    if hot_postings.isEmpty():
        return components
    outliers = _salt_postings(
        materialize(
            filter_outside_majority_component(
                hot_postings.select("key", "id"), "key", "id", components
            )
        ),
        config.block_size,
    )
    outlier_blocks = _collect_blocks(outliers, shingles, "key", "lane").select(
        "key", col("block").alias("strays")
    )
    block_pairs = outlier_blocks.join(
        _collect_blocks(hot_postings, shingles, "key", "lane"), "key"
    ).select("strays", "block")
    return find_connected_components(
        components.union(block_pairs.mapInArrow(verify, EDGE_SCHEMA)), materialize
    )


def remove_repeated_paragraphs(
    docs: DataFrame, config: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove paragraphs and passages that duplicate those of an earlier document.

    Returns one row per document with ``n_bytes``, ``n_removed`` (in bytes), ``n_spans``, the removed ``spans`` and the
    remaining ``text``.

    Paragraphs that share a MinHash band are compared by exact Jaccard similarity, and matches are clustered into
    connected components. Each component is kept in the document with the lowest ``doc_id`` and removed from the rest.
    Paragraph matching misses passages embedded in other text, so identical excerpts are clustered too. They cover
    such a passage except for at most ``passage_words - excerpt_words`` words at either end.

    Duplicates within a single document are kept. Null and empty texts are returned as empty, long texts are searched
    in full, and the first of several identical texts is unchanged. Null ids, duplicate ids, extra columns and empty
    tables follow the corpus rules in ``holdfast.llm``.
    """
    texts = select_texts(docs)
    span_cols = ["doc_id", "start", "end"]
    with workspace(docs.sparkSession, "paragraph-bands") as materialize:
        collisions = materialize(_find_key_collisions(texts, config))
        bands = collisions.filter("is_paragraph")
        excerpts = collisions.filter("not is_paragraph")
        components = _find_paragraph_components(texts, bands, config, materialize)
        paragraphs = with_component(
            bands.select("content", *span_cols).distinct(), "content", components
        )
        occurrences = excerpts.select("key", "content", *span_cols).union(
            paragraphs.select("component", "component", *span_cols)
        )
        clustered = occurrences.join(
            aggregate_by_key(
                occurrences, ["key", "content"], first_doc=F.min("doc_id")
            ),
            ["key", "content"],
        )
        duplicate_spans = stored(
            merge_spans(clustered.filter("doc_id > first_doc").select(*span_cols))
        )
    return (
        remove_spans(texts, duplicate_spans)
        .withColumn("text", col("kept").cast("string"))
        .drop("kept")
    )
