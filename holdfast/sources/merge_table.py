"""A Parquet-backed table that supports batch upserts."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from holdfast.runtime.filesystem import CommitLog, get_size_bytes
from holdfast.runtime.limits import create_small_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]
# String IDs may arrive in any order. Integer IDs, e.g. from a stream, must increase, and only the latest is stored.
BatchId = str | int

_LARGE_HISTORY_BYTES = 32 * 2**20
# Keys are broadcast as 8-byte hashes.
_MAX_BROADCAST_KEYS = 2_000_000


class MergeTable:
    """A merge-on-read table of Parquet folders, with a commit log that tracks live folders and applied batches.

    Each batch is written to its own folder and becomes visible once committed. Write cost therefore scales with the
    batch rather than the table, an interrupted write leaves existing data readable, and replayed batches are skipped.

    ``merge`` reduces rows to one per value of ``keys``, and must give the same result regardless of prior merges.
    It is applied across the live folders on read. Above ``max_parts`` folders, the newest are compacted into one.
    Without ``merge`` the table is append-only. Only one writer may run at a time. Nothing is ever deleted, so
    concurrent reads are safe; folders no longer in ``live_folders`` can be removed once those reads finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        merge: MergeFunction | None = None,
        max_parts: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._merge = merge
        self._max_parts = max_parts
        self._journal = CommitLog(spark, f"{path}/_journal")

    def _state(self) -> dict:
        return self._journal.latest() or {"names": [], "last_number": -1, "parts": []}

    def _folders(self, parts: list[dict]) -> list[str]:
        return [f"{self._path}/{part['folder']}" for part in parts]

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether a batch has already been applied."""
        state = self._state()
        return (
            batch_id <= state["last_number"]
            if isinstance(batch_id, int)
            else batch_id in state["names"]
        )

    def live_folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot."""
        return self._folders(self._state()["parts"])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later batches do not affect the returned DataFrame."""
        return self._combined(self._state()["parts"])

    def apply(self, batch_id: BatchId, df: DataFrame) -> bool:
        """Upsert ``df``, which must have at most one row per key. Return ``False`` if the batch was already applied."""
        if self.holds(batch_id):
            return False
        state = self._state()
        parts = [*state["parts"], self._write(df)]
        if len(parts) > self._max_parts:
            parts = self._fold_newest(parts)
        applied = (
            {"last_number": batch_id}
            if isinstance(batch_id, int)
            else {"names": [*state["names"], batch_id]}
        )
        self._journal.append({**state, **applied, "parts": parts})
        return True

    def compact(self) -> None:
        """Compact the table into a single plain Parquet folder that any tool can read directly."""
        state = self._state()
        if len(state["parts"]) > 1:
            self._journal.append(
                {**state, "parts": [self._write(self._combined(state["parts"]))]}
            )

    def _scan(self, parts: list[dict]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._folders(parts))

    def _combined(self, parts: list[dict]) -> DataFrame:
        """Merge ``parts``. If the first is large and later ones have few rows, only the changed keys are shuffled."""
        if not parts:
            return create_small_dataframe(self._spark, [], self._schema)
        if self._merge is None or len(parts) == 1:
            return self._scan(parts)
        if (
            parts[0]["bytes"] < _LARGE_HISTORY_BYTES
            or self._scan(parts[1:]).count() > _MAX_BROADCAST_KEYS
        ):
            return self._merge(self._scan(parts))

        base = self._scan(parts[:1])
        updates = self._scan(parts[1:])
        key_hash = xxhash64(*self._keys)
        changed_keys = broadcast(updates.select(key_hash.alias("_changed")))
        unmatched, matched = (
            base.join(changed_keys, key_hash == col("_changed"), how)
            for how in ("anti", "semi")
        )
        return unmatched.unionByName(self._merge(matched.unionByName(updates)))

    def _write(self, df: DataFrame) -> dict:
        folder = f"part-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{folder}")
        return {
            "folder": folder,
            "bytes": get_size_bytes(self._spark, f"{self._path}/{folder}"),
        }

    def _fold_newest(self, parts: list[dict]) -> list[dict]:
        """Compact the newest parts into one. An older part is rewritten only once newer parts add up to its size."""
        start = len(parts) - 2
        while start > 0 and parts[start - 1]["bytes"] <= sum(
            part["bytes"] for part in parts[start:]
        ):
            start -= 1
        return [*parts[:start], self._write(self._combined(parts[start:]))]
