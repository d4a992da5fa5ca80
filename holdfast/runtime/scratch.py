"""Scratch storage in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import re
import tempfile
import threading
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime.filesystem import folder_for_block, create_temp_folder
from holdfast.runtime.limits import materialize_if_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
# Scans are partitioned by bytes. Without this cap, many duplicate rows would compress into one skewed partition.
ROWS_PER_FILE = 500_000
_checkpoint_dir_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not shared_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="holdfast-"))
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    return create_temp_folder(spark, checkpoint_root(spark), purpose)


def scoped_scratch_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Return a shared scratch folder scoped to a ``with`` block, for jobs that run indefinitely."""
    return folder_for_block(spark, checkpoint_root(spark), purpose)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or a new scratch folder for callers that only need the job's returned rows."""
    return str(output_dir) if output_dir else create_scratch_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Best for narrow results that downstream steps read in full."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def computed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in memory if it is small, otherwise checkpoint it. Best for typically small aggregates."""
    materialized = materialize_if_small(df)
    return checkpoint(df) if materialized is None else materialized


def materialize(
    df: DataFrame, partition_by: str | None = None, folder: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table. Best for wide results that downstream steps read selectively.

    The table is deleted when the application exits, or together with the scratch ``folder`` if one is given.
    """
    path = f"{folder or create_scratch_folder(df.sparkSession, 'table')}/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
