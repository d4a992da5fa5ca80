import hashlib
import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm import byte_bpe, reports, tokens
from tests.llm.corpora import (
    make_edge_case_table,
    collect_by_id,
    fill_null_texts,
    prose,
    with_edge_case_texts,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　̸́aZé日'1.=<\x00\x01",
    "'s",
    "'ll",
    "  ",
    "the",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=20,
)


def load_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_reference_tokenizer(
    path: str, texts: dict[int, str], end_id: int
) -> dict[int, list[int]]:
    tokenizer = load_reference_tokenizer(path)
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in texts.items()
    }


def compute_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def build_tiktoken_encoding(ranked_tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_encoder_matches_full_text_tokenization(tokenizer_dir, name, monkeypatch):
    path = f"{tokenizer_dir}/{name}"
    tokenizer = load_reference_tokenizer(path)
    encoder = tokens._encoder(np.dtype("<u2"), tokens.read_vocabulary(path))
    assert isinstance(encoder, tokens.ChunkEncoder)
    monkeypatch.setattr(tokens, "_MAX_CACHE_BYTES", 5000)

    @given(EDGE_CASE_TEXTS_STRATEGY)
    @settings(max_examples=150, deadline=None, database=None)
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder(pa.array(texts)).to_lists().to_pylist() == expected

    assert_matches_reference()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(
    spark, tokenizer_dir, tmp_path
):
    tokenizer_config = json.loads(
        tokens.read_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.json")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    texts = with_edge_case_texts([prose(1, 30)])
    tokenized_df, dtype = tokens.tokenize(
        make_edge_case_table(spark, texts), str(path), end_id=70_000
    )
    actual = {
        doc_id: np.frombuffer(packed_ids, dtype).tolist()
        for doc_id, packed_ids in tokenized_df.collect()
    }
    assert actual == encode_with_reference_tokenizer(
        str(path), fill_null_texts(texts), 70_000
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_sentencepiece_model_matches_tiktoken(tokenizer_dir, name):
    ranked_tokens = byte_bpe.read_ranks(f"{tokenizer_dir}/{name}")
    encoding = build_tiktoken_encoding(ranked_tokens)
    encoder = byte_bpe._build_encoder(byte_bpe.build_sentencepiece_model(ranked_tokens))

    @given(EDGE_CASE_TEXTS_STRATEGY)
    @settings(max_examples=150, deadline=None, database=None)
    def assert_matches_reference(texts):
        assert encoder(pa.array(texts)).to_lists().to_pylist() == [
            encoding.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()


def test_sentencepiece_model_uses_ranks_as_ids_and_requires_all_bytes():
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"xyz"]
    model = byte_bpe.build_sentencepiece_model(ranked_tokens)
    processor = SentencePieceProcessor(model_proto=model)
    assert [processor.get_score(rank) for rank in (0, 257)] == [0, -257]
    assert byte_bpe._build_encoder(model)(
        pa.array(["abc", "xyz"])
    ).to_lists().to_pylist() == [[ord("a"), 256], [258]]
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.build_sentencepiece_model(ranked_tokens[1:])


def test_encode_decode_round_trips_edge_case_documents(spark, tokenizer_dir):
    ranked_tokens = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    model = byte_bpe.build_sentencepiece_model(ranked_tokens)
    encoding = build_tiktoken_encoding(ranked_tokens)
    for texts in (with_edge_case_texts([prose(1, 60_000), prose(2, 10)]), {}):
        decoded_df = byte_bpe.decode(
            byte_bpe.encode(make_edge_case_table(spark, texts), model), model
        )
        expected = {
            doc_id: (encoding.encode_ordinary(text), text.encode())
            for doc_id, text in fill_null_texts(texts).items()
        }
        assert collect_by_id(decoded_df) == expected


def test_sample_corpus_digests_match_tiktoken(
    spark, tiny_dir, tokenizer_dir, sample_texts
):
    encoding = build_tiktoken_encoding(
        byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    )

    def compute_digests(text: str) -> tuple:
        token_ids = encoding.encode_ordinary(text)
        return len(token_ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        )

    expected = {doc_id: compute_digests(text) for doc_id, text in sample_texts.items()}
    assert collect_by_id(reports.byte_bpe_digests(spark, tiny_dir)) == expected
