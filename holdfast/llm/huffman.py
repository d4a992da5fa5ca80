"""Canonical, length-limited Huffman codes with lookup-table decoding vectorised across blocks."""

from functools import cached_property

import numpy as np

from holdfast.llm.arrays import is_run_start

# A code plus a bit offset of up to seven must fit in one 32-bit read.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} distinct ids cannot be given codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    packages, leaves_by_level = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaves_by_level.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaves_by_level):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code defined by its code lengths. Codewords are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self._longest = int(self.lengths.max(initial=1))

    def _table_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the used ids in canonical order and the number of decoding table entries for each."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in a 64-bit integer."""
        ids, run_lengths = self._table_runs()
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[ids] = (np.cumsum(run_lengths) - run_lengths).astype(np.uint64) << (
            64 - self._longest
        )
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each maximum-length bit string to the id whose codeword is its prefix."""
        ids, run_lengths = self._table_runs()
        table = np.zeros(1 << self._longest, np.min_scalar_type(len(self.lengths)))
        table[: run_lengths.sum()] = np.repeat(ids, run_lengths)
        return table

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids MSB first. Return the bytes and the bit offset of each block of ``block_ids`` ids."""
        ids = ids.astype(np.intp)
        bit_offsets = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(self.lengths.take(ids), dtype=np.uint64, out=bit_offsets[1:])
        low_bits = bit_offsets[:-1].astype(np.uint8)
        codes = self._words.take(ids)
        codes >>= low_bits & 31
        # Pack the codes that start in the same 32-bit word. Overflow bits carry into the next word.
        packed = np.bitwise_or.reduceat(
            codes, np.flatnonzero(is_run_start(low_bits >> 5))
        )
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)
        num_bytes = (int(bit_offsets[-1]) + 7) // 8
        return words.astype(">u4").tobytes()[:num_bytes], bit_offsets[
            :-1:block_ids
        ].astype(np.int64)

    def decode(
        self, encoded: bytes, block_offsets: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode one row of ``block_ids`` ids from each given bit offset. Values after the last id are padding."""
        padded = encoded + bytes(4)
        uint32_at_byte = np.ndarray(len(encoded) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.intp)
        ids = np.empty((block_ids, len(bit_offsets)), self._table.dtype)
        for step_ids in ids:
            lookahead = uint32_at_byte.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            step_ids[:] = self._table.take(lookahead >> (32 - self._longest))
            bit_offsets += self.lengths.take(step_ids)
        return ids.T
