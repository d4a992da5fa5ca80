from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import reports
from holdfast.llm.packing import assemble_sequences, balance_bins, pack_bins, pack
from holdfast.llm.tokens import Tokens
from holdfast.runtime.limits import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_table,
    fill_null_texts,
    prose,
    with_edge_case_texts,
)
from tests.llm.test_tokens import compute_checksum, encode_with_reference_tokenizer


def validated_sequence_lengths(
    chunks: list, tokens_by_doc: dict[int, list[int]], capacity: int
) -> list[int]:
    """Return each sequence's token count, asserting chunks cover documents and sequences with no gaps or overlaps."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
        if token_ids
    }
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_token_table(
    spark, tokens_by_doc: dict[int, list[int]], num_partitions: int = 2
) -> Tokens:
    rows = [
        (doc_id, np.array(token_ids, "<u2").tobytes())
        for doc_id, token_ids in tokens_by_doc.items()
    ]
    return Tokens(
        create_small_dataframe(spark, rows, "doc_id bigint, ids binary").repartition(
            num_partitions
        ),
        np.dtype("<u2"),
    )


def test_differencing_matches_textbook_partitions():
    assert sorted(load for load, _ in balance_bins([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_bins([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_adds_bins_until_none_exceeds_capacity():
    assert len(pack_bins([6, 6, 6], 10)) == 3
    assert len(pack_bins([5, 5, 5, 5], 10)) == 2
    with pytest.raises(ValueError, match="capacity"):
        pack_bins([11], 10)


@given(st.lists(st.integers(1, 50), max_size=60))
@settings(deadline=None, database=None)
def test_assigns_each_item_to_one_bin_within_capacity(sizes):
    bins = pack_bins(sizes, 50)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(sum(sizes[item] for item in items) <= 50 for items in bins)


def test_multi_pool_packing_is_dense_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(0).integers(0, 90, 3000).tolist() + [256] * 3 + [5000]
    )
    tokens_by_doc = {
        doc_id: [doc_id % 1000] * length for doc_id, length in enumerate(lengths)
    }
    chunks, repartitioned_chunks = (
        sorted(
            pack(
                make_token_table(spark, tokens_by_doc, num_partitions), 256, 500
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    assert chunks == repartitioned_chunks
    assert np.mean(validated_sequence_lengths(chunks, tokens_by_doc, 256)) > 0.98 * 256
    assert len(chunks) == sum(-(-length // 256) for length in lengths)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks_df = pack(
        make_token_table(spark, {1: list(range(1, 13)), 2: [20] * 7}), capacity=8
    )
    actual = sorted(
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(chunks_df, 8, pad_id=99).collect()
    )
    assert actual == [[1, 2, 3, 4, 5, 6, 7, 8], [9, 10, 11, 12], [20] * 7 + [99]]


def test_packs_edge_case_documents_without_losing_tokens(spark, tokenizer_dir):
    texts = with_edge_case_texts([prose(1, 30_000), *[prose(2, 40)] * 20])
    tokens_by_doc = encode_with_reference_tokenizer(
        f"{tokenizer_dir}/byte_bpe_50k.json", fill_null_texts(texts), end_id=1
    )
    chunks = reports.pack_documents(make_edge_case_table(spark, texts)).collect()
    validated_sequence_lengths(chunks, tokens_by_doc, 2048)
    assert all(
        np.frombuffer(chunk.ids, "<u4").tolist()
        == tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        for chunk in chunks
    )
    assert reports.pack_documents(make_edge_case_table(spark, {})).count() == 0


def test_packs_sample_corpus_with_little_padding(
    spark, tiny_dir, tokenizer_dir, sample_texts
):
    tokens_by_doc = encode_with_reference_tokenizer(
        f"{tokenizer_dir}/byte_bpe_50k.json", sample_texts, end_id=1
    )
    chunks = reports.packed_pieces(spark, tiny_dir).collect()
    assert (
        np.mean(validated_sequence_lengths(chunks, tokens_by_doc, 2048)) > 0.96 * 2048
    )
    assert all(
        chunk.ids_crc32
        == compute_checksum(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
