"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _move(spark: SparkSession, source: str, target: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if hadoop_fs.exists(hadoop_path):
        raise FileExistsError(f"{target} was written by another job")
    if not hadoop_fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves identically on every node."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path for use in tasks, mapping ``s3a`` and ``s3n`` to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder in epoch milliseconds."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    return path


@contextmanager
def published_when_done(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a hidden staging folder whose contents are moved into ``output_dir`` only if the block succeeds.

    Existing entries with the same names are moved under ``<output_dir>/_superseded``.
    """
    attempt_id = uuid.uuid4().hex
    staging_dir = make_folder(spark, f"{output_dir}/_unfinished/{attempt_id}")
    yield staging_dir
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    for status in hadoop_fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if exists(spark, f"{output_dir}/{name}"):
            _move(
                spark,
                f"{output_dir}/{name}",
                f"{make_folder(spark, f'{output_dir}/_superseded/{attempt_id}')}/{name}",
            )
        _move(spark, f"{staging_dir}/{name}", f"{output_dir}/{name}")


def change_extensions(
    spark: SparkSession, folder: str, old_extension: str, new_extension: str
) -> None:
    """Rename the files in ``folder`` that end in ``old_extension`` to end in ``new_extension``."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for name in [
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    ]:
        if name.endswith(old_extension):
            _move(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix(old_extension)}{new_extension}",
            )


def create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = make_folder(spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a new, uniquely named folder under ``parent`` that is deleted when the block exits."""
    path = make_folder(spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
        hadoop_fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. An existing file is never overwritten."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    _move(spark, temp_path, path)


class CommitLog:
    """A folder of numbered JSON entries. A job commits by appending one, and the latest holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = self._last_listed()

    def _last_listed(self) -> int:
        escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", self._folder)
        hadoop_fs, pattern = _resolve_hadoop_path(
            self._spark, f"{escaped_folder}/*.json"
        )
        statuses = hadoop_fs.globStatus(pattern)
        return (
            int(statuses[len(statuses) - 1].getPath().getName().removesuffix(".json"))
            if statuses
            else 0
        )

    def _last_number(self) -> int:
        """Return the latest version, probing forward from the last one seen so that a long log is listed only once."""
        while exists(self._spark, self._entry(self._seen + 1)):
            self._seen += 1
        return self._seen

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def latest(self) -> dict | None:
        """Return the latest entry, or ``None`` if the log is empty."""
        version = self._last_number()
        return read_json(self._spark, self._entry(version)) if version else None

    def append(self, entry: dict) -> None:
        """Commit ``entry`` as the next version."""
        create_json(self._spark, self._entry(self._last_number() + 1), entry)
