"""Vectorised hashing of words, shingles and sliding windows over batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import Ragged, is_run_start, sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def odd_multipliers(count: int, dtype: type = np.uint64) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom odd multipliers."""
    return (mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN) | 1).astype(dtype)


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Compute a fast 64-bit hash of each row of a byte matrix, for partitioning and filtering."""
    padded = np.zeros((len(matrix), -(-matrix.shape[1] // 8) * 8), np.uint8)
    padded[:, : matrix.shape[1]] = matrix
    return mix64(padded.view(np.uint64) @ odd_multipliers(padded.shape[1] // 8))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, keeping the unsigned dtype. The window doubles at each step."""
    half_bits, current_width = 4 * values.itemsize, 1
    for multiplier in odd_multipliers((width - 1).bit_length(), values.dtype):
        step = min(current_width, width - current_width)
        values = values[:-step] * multiplier + values[step:]
        values ^= values >> half_bits
        current_width += step
    return values


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimizer in each sliding window of ``width`` hashes (winnowing).

    Hashes are ranked in a fixed pseudorandom order, with ties going to the leftmost. Identical windows select the same
    relative position wherever they occur, and adjacent windows usually share a minimizer.
    """
    ranked = ((hashes * _GOLDEN) & ~_BYTE_PREFIX_MASKS[4]) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        current_width += step
    return (ranked & _BYTE_PREFIX_MASKS[4]).view(np.int64)


class Words(NamedTuple):
    """Byte ranges and hashes of the words in concatenated texts, with the word offset of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_into_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word, ignoring ASCII case."""
    content, offsets = Ragged.from_binary(pc.ascii_lower(texts))
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Read each word in 8-byte chunks and sum the chunk hashes.
    uint64_at_byte = np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=1
    )
    chunk_counts = (ends - starts + 7) // 8
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * chunk_indices
    chunks = (
        uint64_at_byte[chunk_starts]
        & _BYTE_PREFIX_MASKS[
            np.minimum(np.repeat(ends, chunk_counts) - chunk_starts, 8)
        ]
    )
    sums = np.add.reduceat(
        mix64(chunks + chunk_indices.view(np.uint64) * _GOLDEN),
        sizes_to_offsets(chunk_counts)[:-1],
    )
    return Words(
        starts,
        ends,
        mix64(sums + (ends - starts).view(np.uint64)),
        np.searchsorted(starts, offsets),
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words as sorted, signed hashes.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = split_into_words(texts)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    sizes = np.maximum(word_counts + padding - width + 1, 0)
    shingles = window_hashes(padded, width)[
        concat_ranges(sizes_to_offsets(word_counts + padding)[:-1], sizes)
    ].view(np.int64)
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return Ragged(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def minhash_bands(sets: Ragged, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute ``num_bands`` signed MinHash LSH keys per non-empty set.

    Two sets with Jaccard similarity J share each key with probability ``J ** rows_per_band``.
    """
    elements = mix64(sets.values.view(np.uint64)).astype(np.uint32)
    keys = np.empty((len(sets.sizes), num_bands), np.uint64)
    for band, multipliers in enumerate(
        odd_multipliers(num_bands * rows_per_band, np.uint32).reshape(
            num_bands, rows_per_band
        )
    ):
        key = np.full(len(keys), band << 32, np.uint64)
        for multiplier in multipliers:
            key = mix64(
                key + np.minimum.reduceat(elements * multiplier, sets.offsets[:-1])
            )
        keys[:, band] = key
    return keys.view(np.int64)
