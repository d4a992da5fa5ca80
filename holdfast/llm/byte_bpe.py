"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank table.

SentencePiece merges characters in descending score order. With one character per byte, the negated rank as each piece's
score and normalization disabled, it reproduces the merges of byte-level BPE exactly. No training is needed.
"""

import base64
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import Ragged, sizes_to_offsets, split_batches
from holdfast.llm.corpus import select_texts
from holdfast.llm.tokens import (
    TEXT_BYTES_PER_BATCH,
    ChunkEncoder,
    flatten_id_lists,
    cache_per_worker,
    read_vocabulary,
)

# Pre-tokenization pattern for byte-level vocabularies: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to code point U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# Field numbers and enum values from SentencePiece's protobuf model schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_BPE_MODEL = 2
_UNKNOWN_PIECE = 2

_ID_TYPE = np.dtype(np.int32)
_ROWS_PER_BATCH = 500
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_message(
    field_numbers: dict[str, int], **fields: int | float | bytes
) -> bytes:
    """Serialize fields in the protobuf wire format."""
    parts = []
    for name, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_numbers[name] << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [
                _encode_varint(field_numbers[name] << 3 | 5),
                struct.pack("<f", value),
            ]
        else:
            parts += [_encode_varint(field_numbers[name] << 3), _encode_varint(value)]
    return b"".join(parts)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def read_ranks(path: str) -> list[bytes]:
    """Read a file with one Base64-encoded token and its rank per line, and return the tokens in rank order."""
    lines = [line.split() for line in read_vocabulary(path).splitlines() if line]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(lines))):
        raise ValueError(f"The ranks in {path} do not count from 0 without gaps")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialized BPE model that uses ranks as token ids. The required ``<unk>`` piece comes last."""
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    pieces = [
        _encode_protobuf_message(
            _PIECE_FIELDS, piece=_token_to_piece(token).encode(), score=-float(rank)
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE)
    )
    trainer_spec = _encode_protobuf_message(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL,
        vocab_size=len(pieces),
        unk_id=len(tokens),
    )
    normalizer_spec = _encode_protobuf_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    serialized_pieces = b"".join(
        _encode_protobuf_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    )
    return serialized_pieces + _encode_protobuf_message(
        _MODEL_FIELDS, trainer_spec=trainer_spec, normalizer_spec=normalizer_spec
    )


def _build_encoder(model: bytes) -> ChunkEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    pattern = regex.compile(SPLIT_PATTERN)
    ranks = {processor.id_to_piece(rank): rank for rank in range(processor.unk_id())}

    def tokenize(chunks: Sequence[str]) -> Ragged:
        pre_tokens = [pattern.findall(chunk) for chunk in chunks]
        pieces = [
            _token_to_piece(pre_token.encode())
            for chunk_tokens in pre_tokens
            for pre_token in chunk_tokens
        ]
        merged_ids = processor.encode(pieces, num_threads=1)
        # A pre-token that is in the vocabulary maps to a single id, even if no sequence of merges produces it.
        ids = flatten_id_lists(
            [
                [ranks[piece]] if piece in ranks else ids
                for piece, ids in zip(pieces, merged_ids)
            ],
            _ID_TYPE,
        )
        return Ragged(
            ids.values,
            ids.offsets[
                sizes_to_offsets([len(chunk_tokens) for chunk_tokens in pre_tokens])
            ],
        )

    return ChunkEncoder(tokenize, _ID_TYPE)


def _make_encode_transform(spark: SparkSession, model: bytes) -> BatchTransform:
    get_encoder = cache_per_worker(spark, _build_encoder, model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": get_encoder()(batch["text"]).to_lists(),
                }
            )

    return encode_batches


def _make_decode_transform(model: bytes) -> BatchTransform:
    processor = SentencePieceProcessor(model_proto=model)
    tokens = pa.array(
        [
            _piece_to_token(processor.id_to_piece(rank))
            for rank in range(processor.unk_id())
        ],
        pa.large_binary(),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(
                _ROWS_PER_BATCH
            ):
                ids = Ragged.from_lists(batch["ids"])
                token_bytes = Ragged.from_binary(tokens.take(ids.values))
                yield batch.append_column(
                    "decoded",
                    Ragged(
                        token_bytes.values, token_bytes.offsets[ids.offsets]
                    ).to_binary(),
                )

    return decode_batches


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each full text, one pre-token at a time, with a model from ``build_sentencepiece_model``.

    Returns ``doc_id`` and ``ids``, with no special tokens. Null or empty text yields no ids, and merge ties go to the
    leftmost pair. Null or duplicate document ids, extra columns and empty tables follow the corpus rules of
    ``holdfast.llm``.
    """
    return select_texts(docs).mapInArrow(
        _make_encode_transform(docs.sparkSession, model), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes per row. Null ids yield no bytes; unknown ids raise."""
    ids_df = encoded_df.selectExpr("cast(doc_id as bigint)", "cast(ids as array<int>)")
    return ids_df.mapInArrow(_make_decode_transform(model), _DECODED_SCHEMA)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and then decode using one Python worker per task. Chaining ``encode`` and ``decode`` would need two."""
    encode_batches = _make_encode_transform(docs.sparkSession, model)
    decode_batches = _make_decode_transform(model)
    return select_texts(docs).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches)), _DECODED_SCHEMA
    )
