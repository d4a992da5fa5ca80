"""Tokenize texts using a cache of word-sized chunks, which is many times faster than re-tokenizing every word."""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from holdfast.llm.arrays import Ragged, sizes_to_offsets, split_batches
from holdfast.llm.corpus import select_texts
from holdfast.runtime.limits import MAX_SMALL_BYTES

Built = TypeVar("Built")

TEXT_BYTES_PER_BATCH = 6 * 2**20
_MAX_CACHE_BYTES = 48 * 2**20
_CHUNKS_PER_BATCH = 512
# Split pattern of word-level vocabularies. Like the byte-level pattern, it never matches across a chunk boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A chunk ends where a control character follows a letter, so no chunk can contain this separator.
_CHUNK_SEPARATOR = "\x00a\x01"


class Tokens(NamedTuple):
    """Tokenized documents: ``rows`` has a unique ``doc_id`` and a binary ``ids`` column of packed ``dtype`` values."""

    rows: DataFrame
    dtype: np.dtype


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_SMALL_BYTES:
        raise ValueError(f"{path} has more than {MAX_SMALL_BYTES} bytes")
    return Path(path).read_bytes()


def cache_per_worker(
    spark: SparkSession, build: Callable[[bytes], Built], vocabulary: bytes
) -> Callable[[], Built]:
    """Return a getter that lazily computes ``build(vocabulary)`` and caches it across tasks in each Python worker."""
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["vocabulary"])
        return broadcast.value["built"]

    return get_or_build


def flatten_id_lists(id_lists: list[list[int]], dtype: np.dtype) -> Ragged:
    """Flatten lists of token ids into one ragged array."""
    return Ragged(
        np.fromiter(chain.from_iterable(id_lists), dtype),
        sizes_to_offsets([len(ids) for ids in id_lists]),
    )


def _chunk_offsets(texts: Ragged) -> np.ndarray:
    """Return the offsets at which common split patterns always start a pre-token, regardless of context.

    These are the ends of ASCII words, and spaces and line feeds followed by a visible character in the same text.
    """
    content = texts.values
    is_letter = ((content | 0x20) - ord("a")) < 26
    # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_visible = (content > ord(" ")) & (content != 0xC2) & ((content - 0xE1) > 2)
    is_visible[texts.offsets[texts.offsets < len(content)]] = False
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[:-2] |= (
        (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
    ) & is_visible[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encoder that splits texts into word-sized chunks and keeps each distinct chunk's token ids in a bounded cache."""

    def __init__(self, tokenize: Callable[[Sequence[str]], Ragged], dtype: np.dtype):
        self._tokenize, self._dtype = tokenize, dtype
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._chunks = self._ids = pa.array([], pa.large_binary())
        input_idx = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[input_idx[hits]] = hits
        misses = distinct_chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._chunks) + np.arange(len(misses))
        chunks = misses.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = [
            self._tokenize(batch).to_binary()
            for batch in batched(chunks, _CHUNKS_PER_BATCH)
        ]
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, misses]
        ), pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_idx)

    def __call__(self, column: pa.Array) -> Ragged:
        texts = Ragged.from_binary(column)
        boundaries = _chunk_offsets(texts)
        chunks = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = Ragged.from_binary(
            self._ids_of(chunks.dictionary).take(chunks.indices), self._dtype
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )


def _supports_chunking(config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids chunk by chunk as for the whole text."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config.get(component)
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    supported = [{"type": "NFC"}, {"type": "Lowercase"}]
    match pre_tokenizers:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pass
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            supported.append(
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            )
        case _:
            return False
    return all(step in supported for step in normalizers) and all(
        token["special"] for token in config["added_tokens"]
    )


def _encoder(dtype: np.dtype, vocabulary: bytes) -> Callable[[pa.Array], Ragged]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: Iterable[str]) -> Ragged:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return flatten_id_lists([encoding.ids for encoding in encodings], dtype)

    if not _supports_chunking(json.loads(vocabulary)):
        return lambda column: encode_texts(column.to_pylist())

    tokenizer.add_tokens([AddedToken(_CHUNK_SEPARATOR, normalized=False)])

    def encode_chunks(chunks: Sequence[str]) -> Ragged:
        ids = encode_texts(
            _CHUNK_SEPARATOR.join([*batch, ""]) for batch in batched(chunks, 64)
        ).values
        ends = np.flatnonzero(ids == tokenizer.token_to_id(_CHUNK_SEPARATOR))
        return Ragged(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    return ChunkEncoder(encode_chunks, dtype)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> Tokens:
    """Tokenize each text with a ``tokenizers`` file and append ``end_id``.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text. A null or empty
    text yields only ``end_id``. Null ids, duplicate ids, extra columns and empty tables follow the corpus rules of
    ``holdfast.llm``.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    dtype = np.dtype(
        "<u2"
        if max(Tokenizer.from_buffer(vocabulary).get_vocab_size(), end_id) < 2**16
        else "<u4"
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_encoder, dtype), vocabulary
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = get_encoder()(batch["text"])
            with_end_id = Ragged(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": with_end_id.to_binary()}
            )

    return Tokens(
        select_texts(docs).mapInArrow(encode_partition, "doc_id bigint, ids binary"),
        dtype,
    )
