"""Readers that load folders of input files as DataFrames of ``file_id``, ``file_name`` and ``file_content``."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from holdfast.runtime.filesystem import (
    exists,
    resolve_arrow_path,
    qualify_path,
    read_text,
)
from holdfast.runtime.limits import MAX_SMALL_ROWS, collect_at_most
from holdfast.runtime.scratch import create_scratch_folder
from holdfast.runtime.session import shuffle_partitions
from holdfast.sources.csv_tables import write_csv
from holdfast.sources.tables import read_table

# A file named "id-17__name" has ID 17. Files without this prefix use a hash of their path as the ID.
_ID_PREFIX_PATTERN = r"^id-(-?[0-9]+)__"
# Hidden lookup table in a restored folder that maps file IDs to original file names.
_NAMES = "_names"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_PREFIXES = ("_", ".")
# Spark's default 4 MB open cost packs only a few small files into each partition, which produces small output files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "4k"}


def _file_columns(path: Column, content: Column) -> list[Column]:
    base_name = substring_index(path, "/", -1)
    explicit_id = nullif(
        regexp_extract(base_name, _ID_PREFIX_PATTERN, 1), lit("")
    ).try_cast("bigint")
    return [
        coalesce(explicit_id, xxhash64(path)).alias("file_id"),
        regexp_replace(base_name, _ID_PREFIX_PATTERN, "").alias("file_name"),
        content.alias("file_content"),
    ]


def _list_subfolders_and_empty_files(
    folders: DataFrame, root: str, recursive: bool
) -> DataFrame:
    """List the non-hidden subfolders and zero-byte files under each ``path`` in ``folders``, on the executors."""

    def is_visible(relative_path: str) -> bool:
        return not any(
            part.startswith(_HIDDEN_PREFIXES) for part in relative_path.split("/")
        )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = resolve_arrow_path(root)
        for batch in batches:
            for base_info in arrow_fs.get_file_info(
                [path or root_path for path in batch["path"].to_pylist()]
            ):
                selector = fs.FileSelector(
                    base_info.path, allow_not_found=True, recursive=recursive
                )
                entries = [
                    {"path": entry.path, "is_file": entry.is_file}
                    for entry in (
                        [base_info]
                        if base_info.is_file
                        else arrow_fs.get_file_info(selector)
                    )
                    if not entry.size
                    and is_visible(entry.path.removeprefix(base_info.path))
                ]
                if entries:
                    yield pa.RecordBatch.from_pylist(entries)

    return folders.mapInArrow(list_entries, "path string, is_file boolean")


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte files under a folder. Spark's file scans skip them, but failed deliveries must be reported."""
    root = qualify_path(spark, folder)
    root_entry = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    first_level = _list_subfolders_and_empty_files(root_entry, root, recursive=False)
    descendants = _list_subfolders_and_empty_files(
        first_level.repartition("path"), root, recursive=True
    )
    return descendants.filter("is_file").select(*_file_columns(col("path"), lit(b"")))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under ``folder`` (or for a single file), including empty files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(*_file_columns(col("path"), col("content"))).unionByName(
        list_empty_files(spark, folder)
    )


def file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting that makes Spark list a batch's files with one task per core instead of one per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader. ``maxFileAge`` is raised because the default skips files over a week behind."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the non-empty files that arrive under ``folder``, each with its ``path``."""
    reader = stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.load(folder, format="binaryFile").select(
        *_file_columns(col("path"), col("content")), "path"
    )


def find_empty_batch_files(
    scanned_files: DataFrame, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return a micro-batch's zero-byte files: those listed in the checkpoint but absent from ``scanned_files``."""
    spark = scanned_files.sparkSession
    (log_offset,) = re.findall(
        r'"logOffset":([0-9]+)',
        read_text(spark, f"{checkpoint_dir}/offsets/{batch_id}"),
    )
    log_path = f"{checkpoint_dir}/sources/0/{log_offset}"
    log = spark.read.json(
        log_path if exists(spark, log_path) else f"{log_path}.compact",
        "path string, batchId bigint",
    )
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    # Normalize the join key: checkpoints record "file:///a", while scans return "file:/a".
    paths = log.filter(f"batchId = {log_offset}").select(
        replace(path, lit(":///"), lit(":/")).alias("path")
    )
    skipped = paths.join(scanned_files, "path", "left_anti")
    return skipped.select(
        *_file_columns(col("path"), lit(b"")), lit(None).cast("string").alias("path")
    )


def reread_files(files: DataFrame) -> DataFrame:
    """Reload the contents of a batch's files by ``path``. Files with a null path are treated as empty."""
    paths = collect_at_most(
        files.select("path").dropna(), MAX_SMALL_ROWS, "files in one batch"
    )
    empty_files = files.filter("path IS NULL").select(
        "file_id", "file_name", lit(b"").alias("file_content")
    )
    if not paths:
        return empty_files
    loaded = files.sparkSession.read.load(
        [re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path, in paths], "binaryFile"
    )
    return loaded.select(*_file_columns(col("path"), col("content"))).union(empty_files)


def restore_file_names(files: DataFrame, folder: str) -> DataFrame:
    """Replace ``file_name`` with the original name if ``folder`` was restored from an archive."""
    if not exists(files.sparkSession, f"{folder}/{_NAMES}"):
        return files
    name_lookup = files.sparkSession.read.schema(
        "file_id bigint, original string"
    ).parquet(f"{folder}/{_NAMES}/table")
    renamed = files.join(name_lookup, "file_id", "left").withColumn(
        "file_name", coalesce("original", "file_name")
    )
    return renamed.select(files.columns)


def report_rejections(rejected: DataFrame, folder: str, output_dir: str) -> None:
    """List the files of ``folder`` that were set aside in ``<output_dir>/rejected_files``, under their own names."""
    write_csv(
        restore_file_names(rejected, folder).hint("rebalance"),
        f"{output_dir}/rejected_files",
    )


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Restore an archive table to files, hashed into subfolders so that they can be listed in parallel.

    Executors write each file to a temporary path and rename it once complete, so task retries are idempotent. Files are
    named by ID only. Original names may have any length or character set, so they are kept in a sidecar lookup table.
    """
    root = qualify_path(archive.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = resolve_arrow_path(root)
        for batch in batches:
            for subfolder in batch["subfolder"].unique():
                arrow_fs.create_dir(f"{root_path}/{subfolder}")
            for subfolder, file_id, content in zip(*batch.columns):
                temp_path = f"{root_path}/{subfolder}/.draft-{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                arrow_fs.move(
                    temp_path, f"{root_path}/{subfolder}/id-{file_id}__restored"
                )
            yield batch.select(["file_id"])

    subfolder = pmod(
        xxhash64("file_id"), lit(shuffle_partitions(archive.sparkSession))
    ).alias("subfolder")
    files = archive.select(subfolder, "file_id", col("file_content").cast("binary"))
    files.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    name_lookup = archive.select(
        col("file_id").cast("bigint"), col("file_name").alias("original")
    )
    name_lookup.write.parquet(f"{folder}/{_NAMES}/table", mode="overwrite")


def restore_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Unpack an archive table into a new scratch folder and return the folder's path."""
    folder = create_scratch_folder(spark, table_name)
    unpack_files(read_table(spark, data_dir, table_name), folder)
    return folder
