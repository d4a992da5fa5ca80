import itertools
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import reports
from holdfast.llm.huffman import CanonicalCode, limited_code_lengths
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokens import tokenize
from holdfast.runtime.session import session_settings
from tests.llm.corpora import (
    make_edge_case_table,
    collect_by_id,
    fill_null_texts,
    prose,
    with_edge_case_texts,
)
from tests.llm.test_packing import make_token_table
from tests.llm.test_tokens import compute_checksum, encode_with_reference_tokenizer


def expected_token_spans(
    tokens_by_doc: dict[int, list[int]],
) -> dict[int, tuple[int, int]]:
    starts = itertools.accumulate(
        (len(tokens_by_doc[doc_id]) for doc_id in sorted(tokens_by_doc)), initial=0
    )
    return {
        doc_id: (start, len(tokens_by_doc[doc_id]))
        for doc_id, start in zip(sorted(tokens_by_doc), starts)
    }


def assert_round_trip(spark, folder: str, tokens_by_doc: dict[int, list[int]]) -> None:
    spans = expected_token_spans(tokens_by_doc)
    expected = {
        doc_id: (*spans[doc_id], np.array(token_ids, "<u4").tobytes())
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert collect_by_id(read_token_files(spark, folder)) == expected


@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
@settings(max_examples=40, deadline=None, database=None)
def test_length_limited_code_is_optimal(counts, max_length):
    candidate_lengths = np.array(
        list(itertools.product(range(1, max_length + 1), repeat=len(counts)))
    )
    min_total_bits = (
        candidate_lengths[(0.5**candidate_lengths).sum(axis=1) <= 1] @ counts
    ).min()
    lengths = limited_code_lengths(np.array(counts), max_length)
    assert (lengths.max() <= max_length, (0.5**lengths).sum(), lengths @ counts) == (
        True,
        1,
        min_total_bits,
    )


def test_rejects_too_many_symbols_for_code_length_limit():
    with pytest.raises(ValueError, match="at most 2 bits"):
        limited_code_lengths(np.ones(5, np.int64), 2)


def test_codewords_are_canonical():
    bits, checkpoints = CanonicalCode([2, 1, 3, 3]).encode(
        np.array([1, 0, 2, 3]), block_ids=2
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


def test_blocks_decode_independently_at_max_code_length():
    code = CanonicalCode(limited_code_lengths(2 ** np.arange(40), 24))
    assert code.lengths.max() == 24
    token_ids = np.random.default_rng(0).integers(0, 40, 1000)
    bits, checkpoints = code.encode(token_ids, 10)
    assert (code.decode(bits, checkpoints, 10).ravel() == token_ids).all()
    assert (
        code.decode(bits, checkpoints[[57, 3]], 10)
        == [token_ids[570:580], token_ids[30:40]]
    ).all()


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, tokenizer_dir, out
):
    texts = with_edge_case_texts([prose(0, 30_000), *map(prose, range(60), range(60))])
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            tokenize(make_edge_case_table(spark, texts), tokenizer_path, end_id=2),
            out,
            block_ids=16,
            frame_ids=300,
        )
    assert_round_trip(
        spark,
        out,
        encode_with_reference_tokenizer(
            tokenizer_path, fill_null_texts(texts), end_id=2
        ),
    )
    shards = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted(Path(out, "frames").glob("*.parquet"))
    ]
    assert len(shards) > 4
    assert [
        doc_id for frames in shards for frame in frames for doc_id in frame
    ] == sorted(texts)


@pytest.mark.parametrize("ids", [{}, {1: [], 2: []}, {5: [7, 7, 7], 6: [], 9: [7]}])
def test_round_trip_with_no_rows_no_tokens_or_one_distinct_token(spark, out, ids):
    write_token_files(make_token_table(spark, ids), out)
    assert_round_trip(spark, out, ids)


def test_indexes_and_compresses_sample_corpus(
    spark, tiny_dir, tokenizer_dir, sample_texts, out
):
    tokens_by_doc = encode_with_reference_tokenizer(
        f"{tokenizer_dir}/word_bpe_49k.json", sample_texts, end_id=2
    )
    expected = {
        doc_id: (*span, compute_checksum(tokens_by_doc[doc_id]))
        for doc_id, span in expected_token_spans(tokens_by_doc).items()
    }
    assert collect_by_id(reports.token_file_index(spark, tiny_dir, out)) == expected
    assert sum(
        file.stat().st_size for file in Path(out).rglob("*.parquet")
    ) < 1.4 * sum(map(len, tokens_by_doc.values()))
