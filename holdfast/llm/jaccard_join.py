"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas).

Similar documents are partitioned into groups of bounded size, and each group stores the union of its tokens. A query's
overlap with that union is an upper bound on its overlap with any member, so groups with too low a bound are pruned.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import Ragged, sizes_to_offsets, split_batches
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
    aggregate_by_key,
    stored,
    workspace,
)
from holdfast.llm.hashing import minhash_bands, mix64, shingle_sets
from holdfast.llm.overlap import (
    SETS_TYPE,
    as_fraction,
    blocks_of,
    find_in_sorted,
    link_blocks,
)
from holdfast.llm.records import (
    BLOCK_SCHEMA,
    Buckets,
    make_records,
    filter_by_key_frequency,
)

DOCUMENTS_PER_GROUP = 256
# A group holds about DOCUMENTS_PER_GROUP sets of up to this size, or fewer if the sets are larger.
_TYPICAL_SET_SIZE = 1000
_BYTES_PER_WORD = 6
_FAMILY_BANDS, _FAMILY_ROWS = 5, 2
_TOKEN_LAYOUT = np.dtype(
    [("key", "i8"), ("doc_id", "i8"), ("size", "i4"), ("copy", "u1")]
)
_COUNT_LAYOUT = np.dtype([("doc_id", "i8"), ("size", "i4"), ("unique", "i4")])
_SET_SCHEMA = "doc_id bigint, size bigint, digest binary, families array<bigint>, tokens array<bigint>"
_PROBE_COLUMNS = ["group", "doc_id", "size", "token", "largest_partner"]


def _find_isolated_documents(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``size`` of the sets that share too few tokens with the rest of the corpus to match."""

    def emit_token_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            doc_ids = batch["doc_id"].to_numpy()
            sizes = sets.sizes
            yield make_records(
                _TOKEN_LAYOUT,
                key=sets.values,
                doc_id=doc_ids.repeat(sizes),
                size=sizes.repeat(sizes),
            )

    def count_unique_tokens(records: np.ndarray) -> pa.Table:
        doc_indices, doc_ids = pd.factorize(records["doc_id"])
        counts = make_records(
            _COUNT_LAYOUT, doc_id=doc_ids, unique=np.bincount(doc_indices)
        )
        counts["size"][doc_indices] = records["size"]
        return pa.table(doc_buckets.pack(counts))

    def hash_doc_ids(counts: np.ndarray) -> np.ndarray:
        return mix64(counts["doc_id"].view(np.uint64))

    def filter_below_threshold(counts: np.ndarray) -> pa.Table:
        doc_indices, doc_ids = pd.factorize(counts["doc_id"])
        sizes = np.zeros(len(doc_ids), np.int64)
        sizes[doc_indices] = counts["size"]
        shared_counts = sizes - np.bincount(doc_indices, counts["unique"]).astype(
            np.int64
        )
        is_isolated = (
            shared_counts * threshold.denominator < sizes * threshold.numerator
        )
        return pa.table({"doc_id": doc_ids[is_isolated], "size": sizes[is_isolated]})

    estimated_tokens = total_bytes(texts) // _BYTES_PER_WORD
    doc_buckets = Buckets.sized_for(
        texts.sparkSession, _COUNT_LAYOUT, hash_doc_ids, estimated_tokens
    )
    partial_counts = filter_by_key_frequency(
        texts,
        emit_token_records,
        False,
        count_unique_tokens,
        _TOKEN_LAYOUT,
        estimated_tokens,
        BLOCK_SCHEMA,
    )
    return doc_buckets.gather(
        partial_counts, filter_below_threshold, "doc_id bigint, size bigint"
    )


def _build_shingle_set_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        bands = minhash_bands(
            Ragged(sets.values, np.unique(sets.offsets)), _FAMILY_BANDS, _FAMILY_ROWS
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sets.sizes,
                "digest": [
                    xxhash.xxh3_128_digest(tokens)
                    for tokens in np.split(sets.values, sets.offsets[1:-1])
                ],
                "families": Ragged(
                    bands.ravel(), sizes_to_offsets((sets.sizes > 0) * _FAMILY_BANDS)
                ).to_lists(),
                "tokens": sets.to_lists(),
            }
        )


def _weight() -> Column:
    """Sum set sizes for block sizing, counting each set as at least ``_TYPICAL_SET_SIZE``."""
    return F.sum(greatest("size", lit(_TYPICAL_SET_SIZE)))


def _lane(weight: str, group_documents: int) -> Column:
    """Return a salt that spreads sets over as many blocks as their total weight requires."""
    return pmod(
        xxhash64("doc_id"), ceil(col(weight) / (group_documents * _TYPICAL_SET_SIZE))
    )


def _collect_block() -> Column:
    return collect_list(struct(col("doc_id").alias("id"), "tokens"))


def _group_similar_sets(sets: DataFrame, group_documents: int) -> DataFrame:
    """Group similar sets into rows of ``group`` and ``members``. Grouping quality affects only performance.

    Each set is assigned to the largest of its MinHash LSH buckets (``families``), so an edit that changes one band key
    does not separate it from similar sets. Oversized buckets are salted into several groups.
    """
    doc_buckets = sets.select("doc_id", "size", explode("families").alias("family"))
    weighted = doc_buckets.join(
        aggregate_by_key(doc_buckets, ["family"], weight=_weight()), "family"
    )
    assignments = weighted.groupBy("doc_id").agg(
        F.max(struct("weight", "family")).alias("best")
    )
    group = xxhash64("best.family", _lane("best.weight", group_documents)).alias(
        "group"
    )
    return (
        hash_join_on_doc_id(sets, assignments.select("doc_id", group))
        .groupBy("group")
        .agg(_collect_block().alias("members"))
    )


def _add_token_unions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [block.sets for block in blocks_of(batch["members"])]
        yield pa.record_batch(
            {
                "group": batch["group"],
                "members": batch["members"],
                "union": pa.array(
                    [np.unique_counts(group_sets.values).values for group_sets in sets],
                    pa.list_(pa.int64()),
                ),
                "smallest": pa.array(
                    [group_sets.sizes.min() for group_sets in sets], pa.int64()
                ),
                "largest": pa.array(
                    [group_sets.sizes.max() for group_sets in sets], pa.int64()
                ),
            }
        )


def _build_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build ``group``, ``doc_id`` and ``token`` probes so that any two similar sets in different groups share a token.

    This is prefix filtering, with tokens ranked by the number of groups that contain them. Two similar sets must share
    one of their rarest tokens, so very common tokens are almost never probed. Tokens unique to one group are skipped.

    The overlap of two sets is at most the number of tokens from their rarest shared token onwards. Each probe therefore
    includes its set's ``size`` and, as ``largest_partner``, the maximum size of a set it can match (the positional
    filter of Xiao et al.).
    """

    def select_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = [np.empty((len(_PROBE_COLUMNS), 0), np.int64)]
            rows = zip(
                batch["group"].to_pylist(),
                blocks_of(batch["members"]),
                batch["columns"],
            )
            for group, members, token_frequencies in rows:
                tokens, frequencies = (
                    field.to_numpy() for field in token_frequencies.values.flatten()
                )
                match_indices, token_indices = find_in_sorted(
                    tokens, members.sets.values
                )
                match_offsets = match_indices.searchsorted(members.sets.offsets)
                min_overlap = -(
                    -members.sets.sizes * threshold.numerator // threshold.denominator
                )
                for member in np.flatnonzero(np.diff(match_offsets) >= min_overlap):
                    shared = token_indices[
                        match_offsets[member] : match_offsets[member + 1]
                    ]
                    prefix = shared[
                        np.argsort(frequencies[shared], kind="stable")[
                            : len(shared) - min_overlap[member] + 1
                        ]
                    ]
                    size = members.sets.sizes[member]
                    remaining = len(shared) - np.arange(len(prefix))
                    max_match_size = (
                        remaining
                        + remaining * threshold.denominator // threshold.numerator
                        - size
                    )
                    fields = (
                        group,
                        members.ids[member],
                        size,
                        tokens[prefix],
                        max_match_size,
                    )
                    probes.append(np.array(np.broadcast_arrays(*fields)))
            yield pa.record_batch(list(np.hstack(probes)), names=_PROBE_COLUMNS)

    matrix = groups.select("group", explode("union").alias("token"))
    frequencies = aggregate_by_key(matrix, ["token"], spread=count("*")).where(
        "spread > 1"
    )
    token_frequencies = sort_array(collect_list(struct("token", "spread"))).alias(
        "columns"
    )
    shared_tokens = (
        matrix.join(frequencies, "token").groupBy("group").agg(token_frequencies)
    )
    can_match = (
        F.size("columns").cast("bigint") * threshold.denominator
        >= col("smallest") * threshold.numerator
    )
    candidate_groups = (
        groups.join(shared_tokens, "group")
        .where(can_match)
        .select("group", "members", "columns")
    )
    return candidate_groups.mapInArrow(
        select_prefix_tokens, ", ".join(f"{name} bigint" for name in _PROBE_COLUMNS)
    )


def _qualifying(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the queries in each row that could reach the threshold with a member of the ``target`` group."""
    for batch in batches:
        masks = []
        for queries, union, min_size, max_size in zip(
            blocks_of(batch["queries"]),
            batch["union"],
            batch["smallest"].to_numpy(),
            batch["largest"].to_numpy(),
        ):
            match_indices, _ = find_in_sorted(
                union.values.to_numpy(), queries.sets.values
            )
            max_overlap = np.minimum(
                np.diff(match_indices.searchsorted(queries.sets.offsets)), max_size
            )
            min_union_size = queries.sets.sizes + np.maximum(min_size - max_overlap, 0)
            masks.append(
                max_overlap * threshold.denominator
                >= min_union_size * threshold.numerator
            )
        if masks:
            counts = np.array([mask.sum() for mask in masks])
            candidates = batch["queries"].flatten().filter(np.concatenate(masks))
            queries = pa.ListArray.from_arrays(
                sizes_to_offsets(counts).astype(np.int32), candidates
            )
            yield pa.record_batch(
                {"target": batch["target"], "queries": queries}
            ).filter(counts > 0)


def _build_inverted_index(probes: DataFrame) -> DataFrame:
    return probes.groupBy("token", col("group").alias("target")).agg(
        F.min("size").alias("smallest")
    )


def _find_candidate_groups(probes: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Pair each set with the other groups (``target``) in which a small enough set shares one of its probe tokens."""
    candidates = probes.join(inverted_index, "token").where(
        "group != target and smallest <= largest_partner"
    )
    return candidates.select("group", "doc_id", "size", "target").distinct()


def _find_cross_group_edges(
    sets: DataFrame,
    visits: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    group_documents: int,
) -> DataFrame:
    """Find similarity edges from each set to its candidate ``target`` groups in ``visits``.

    The queries for each target are shuffled into blocks of bounded size, so that equally sized tasks do similar work.
    """
    targets = groups.withColumnRenamed("group", "target")
    weighted = visits.join(
        aggregate_by_key(visits, ["target"], weight=_weight()), "target"
    )
    salted = weighted.select(
        "doc_id", "target", _lane("weight", group_documents).alias("lane")
    )
    query_blocks = (
        hash_join_on_doc_id(sets, salted)
        .groupBy("target", "lane")
        .agg(_collect_block().alias("queries"))
        .drop("lane")
    )
    with_bounds = query_blocks.join(targets.drop("members"), "target")
    candidates = with_bounds.mapInArrow(
        partial(_qualifying, threshold), f"target bigint, queries {SETS_TYPE}"
    )
    block_pairs = candidates.join(targets, "target").select("queries", "members")
    return block_pairs.mapInArrow(partial(link_blocks, threshold), EDGE_SCHEMA)


def _find_set_components(
    sets: DataFrame, threshold: Fraction, group_documents: int, store: Materializer
) -> DataFrame:
    """Find the connected components of the similarity graph over distinct, non-empty sets."""
    schema = f"group bigint, members {SETS_TYPE}, union array<bigint>, smallest bigint, largest bigint"
    groups = store(
        _group_similar_sets(sets, group_documents).mapInArrow(_add_token_unions, schema)
    )
    all_probes = store(_build_probes(groups, threshold))
    with_min_size = all_probes.join(
        aggregate_by_key(all_probes, ["token"], smallest=F.min("size")), "token"
    )
    probes = store(
        with_min_size.where("smallest <= largest_partner").select(_PROBE_COLUMNS)
    )
    find_edges = partial(
        _find_cross_group_edges,
        sets,
        groups=groups,
        threshold=threshold,
        group_documents=group_documents,
    )

    # Pass 1: compare each set with its own group and the first group per probe token. This finds nearly all connections.
    multi_member_groups = groups.where(F.size("members") > 1).select("members")
    intra_group_edges = multi_member_groups.mapInArrow(
        partial(link_blocks, threshold), EDGE_SCHEMA
    )
    first_groups = aggregate_by_key(
        probes, ["token"], target=F.min("group"), smallest=F.min("size")
    )
    initial_candidates = store(_find_candidate_groups(probes, first_groups))
    components = find_connected_components(
        intra_group_edges.union(find_edges(initial_candidates)), store
    )

    # Pass 2: compare sets outside a probe token's majority component with all groups that share the probe.
    # Sets in the token's first group have already been compared with all of them.
    minority_probes = filter_outside_majority_component(
        probes, "token", "doc_id", components
    ).join(first_groups, "token")
    pending_probes = store(
        minority_probes.where("group != target").select(_PROBE_COLUMNS)
    )
    if pending_probes.isEmpty():
        return components
    majority_candidates = _find_candidate_groups(
        pending_probes,
        _build_inverted_index(
            probes.join(pending_probes, ["doc_id", "token"], "left_anti")
        ),
    )
    # Compare two sets outside the majority component in one direction only, and skip candidates checked in pass 1.
    minority_candidates = _find_candidate_groups(
        pending_probes, _build_inverted_index(pending_probes)
    ).where("target < group")
    return find_connected_components(
        components.union(
            find_edges(
                store(
                    majority_candidates.union(minority_candidates).subtract(
                        initial_candidates
                    )
                )
            )
        ),
        store,
    )


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_documents: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    Each document is represented by the 64-bit hashes of its distinct word shingles, after ASCII lowercasing and
    splitting on ASCII whitespace. Two documents match if the Jaccard similarity of their sets is at least
    ``threshold``. The result is exact: a matching pair is skipped only if it is already connected, and identical sets
    are deduplicated before the join.

    A text with fewer than ``shingle_words`` words has one shingle. Null, empty and blank texts have none and never
    match. Long texts are not truncated. Null ids, duplicate ids, extra columns and empty tables follow the corpus
    rules of ``holdfast.llm``.
    """
    texts = select_texts(docs)
    threshold_fraction = as_fraction(threshold)
    with workspace(docs.sparkSession, "token-groups") as store:
        isolated_docs = store(
            compact_partitions(
                _find_isolated_documents(texts, shingle_words, threshold_fraction)
            )
        )
        candidate_docs = hash_join_on_doc_id(texts, isolated_docs, "left_anti")
        sets = store(
            candidate_docs.mapInArrow(
                partial(_build_shingle_set_batches, shingle_words), _SET_SCHEMA
            )
        )
        canonical_ids = aggregate_by_key(
            sets.where("size > 0"), ["digest"], first_copy=F.min("doc_id")
        )
        canonical_id = coalesce("first_copy", "doc_id").alias("first_copy")
        members = store(
            compact_partitions(
                sets.join(canonical_ids, "digest", "left").select(
                    "doc_id", "size", canonical_id
                )
            )
        )
        distinct_sets = hash_join_on_doc_id(
            sets, members.where("doc_id = first_copy and size > 0"), "left_semi"
        )
        components = _find_set_components(
            distinct_sets, threshold_fraction, group_documents, store
        )
        labelled = with_component(members, "first_copy", components).select(
            "doc_id", "size", "component"
        )
        all_docs = labelled.union(isolated_docs.select("doc_id", "size", "doc_id"))
        return stored(all_docs.toDF("doc_id", "n_shingles", "component_id"))
