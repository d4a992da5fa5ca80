"""Column-wise construction of the Burrows-Wheeler transform and LCP array of many strings (Bauer, Cox and Rosone).

Each iteration inserts the next longer suffix of every string. The partial BWT and LCP arrays are not kept in memory
between iterations: each iteration reads them sequentially from one file and writes the updated arrays to the next.
"""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from holdfast.runtime.filesystem import resolve_arrow_path


def _common_prefix_lengths(
    bwt: np.ndarray, lcp: np.ndarray, upper_rows: np.ndarray, lower_rows: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of rows after extending both suffixes by their preceding symbol."""
    is_same_symbol = bwt.take(upper_rows) == bwt.take(lower_rows)
    lengths = lcp.take(lower_rows)
    # ``reduceat`` also reduces the gaps between ranges. Descending order makes those gaps empty.
    non_adjacent = np.flatnonzero(is_same_symbol & (lower_rows - upper_rows > 1))[::-1]
    bounds = (
        np.column_stack([upper_rows[non_adjacent], lower_rows[non_adjacent]]).ravel()
        + 1
    )
    lengths[non_adjacent] = np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds)[::2]
    return (lengths + 1) * is_same_symbol


class StringCollection:
    """Strings over the symbols 1 to 255, given as rows right-padded with zeros and sorted by descending length."""

    def __init__(self, strings: np.ndarray):
        self.lengths = np.count_nonzero(strings, axis=1)
        self._before = np.vstack([np.zeros(len(strings), np.uint8), strings.T])
        self._reaching = np.count_nonzero(self._before, axis=1)
        self._reaching[0] = len(strings)
        self._lcp_type = np.min_scalar_type(strings.shape[1])
        self._newest_rows = np.empty(0, np.int64)
        self._size = 0

    def read(self, source: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
        """Read this collection's BWT and LCP arrays from the current position in ``source``."""
        buffer = source.read_buffer(self._size * (1 + self._lcp_type.itemsize))
        return np.frombuffer(buffer, np.uint8, self._size), np.frombuffer(
            buffer, self._lcp_type, -1, self._size
        )

    def insert_column(
        self, column: int, source: pa.NativeFile, target: pa.NativeFile
    ) -> None:
        """Copy the arrays to ``target``, inserting the suffix at ``column`` of every string that is long enough."""
        if column > self.lengths[0]:
            return
        bwt, lcp = self.read(source)
        num_started = len(self._newest_rows)
        num_active = self._reaching[column]
        row_to_string = np.empty(len(bwt), np.int32)
        row_to_string[self._newest_rows] = np.arange(num_started)
        is_last_inserted = np.zeros(len(bwt), bool)
        is_last_inserted[self._newest_rows] = True

        # A stable sort by preceding symbol gives the order of the extended suffixes (LF mapping). The empty suffixes,
        # one per string, sort before all of them.
        order = np.argsort(bwt, kind="stable")
        ranks = np.flatnonzero(is_last_inserted.take(order, mode="wrap"))
        insert_rows = np.arange(num_active)
        insert_rows[row_to_string[order[ranks]]] = num_active + ranks

        is_existing = np.ones(len(bwt) + num_active, bool)
        is_existing[insert_rows] = False
        new_bwt = np.empty(len(is_existing), np.uint8)
        new_lcp = np.zeros(len(is_existing), lcp.dtype)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        new_bwt[insert_rows] = self._before[column, :num_active]
        changed_ranks = np.concatenate(
            [ranks[ranks > 0], ranks[ranks < len(bwt) - 1] + 1]
        )
        new_lcp[num_active + changed_ranks] = _common_prefix_lengths(
            bwt, lcp, order[changed_ranks - 1], order[changed_ranks]
        )

        target.write(new_bwt)
        target.write(new_lcp)
        self._newest_rows, self._size = insert_rows, len(new_bwt)

    def suffix_rows(self, bwt: np.ndarray) -> np.ndarray:
        """Return the inverse suffix array: ``[n, s]`` is the row of string s's length-n suffix, or 0 if it has none."""
        lf_mapping = np.empty(len(bwt), np.int32)
        lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
        rows = np.zeros(self._before.shape, np.int32)
        rows[0] = np.arange(len(self.lengths))
        for length, count in enumerate(self._reaching[1:], 1):
            rows[length, :count] = lf_mapping[rows[length - 1, :count]]
        return rows


def transform(
    collections: Sequence[StringCollection], folder: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each collection's final BWT and LCP arrays, holding only one collection's arrays in memory at a time.

    Temporary files are written under the URI ``folder`` with names unique to this call, and deleted once read.
    """
    filesystem, root = resolve_arrow_path(folder)
    prefix, path = f"{root}/{uuid.uuid4().hex}", None
    for column in range(
        max(collection.lengths[0] for collection in collections), -1, -1
    ):
        previous_path, path = path, f"{prefix}-{column}"
        with (
            filesystem.open_input_stream(previous_path)
            if previous_path
            else pa.BufferReader(b"")
        ) as source:
            with filesystem.open_output_stream(path) as target:
                for collection in collections:
                    collection.insert_column(column, source, target)
        if previous_path:
            filesystem.delete_file(previous_path)
    with filesystem.open_input_stream(path) as source:
        yield from (collection.read(source) for collection in collections)
    filesystem.delete_file(path)
