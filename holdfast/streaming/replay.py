"""Replay historical data as a stream, so a streaming job can backfill or rebuild its own tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime.filesystem import CommitLog
from holdfast.runtime.scratch import ROWS_PER_FILE
from holdfast.sources.folders import stream_reader
from holdfast.sources.tables import COHORT_FEATURES, read_table, table_path

DEFAULT_BATCHES = 3

# Read schema for each feed, limited to the columns that the streaming jobs use.
FEED_SCHEMAS = {
    "transaction_history": (
        "customer_id bigint, transaction_id bigint, transaction_date string, amount_spent double, "
        "received_at timestamp_ntz"
    ),
    "customer_service": (
        "customer_id bigint, interaction_id bigint, interaction_date string, interaction_type string, "
        "resolution_status string, agent_note string, received_at timestamp_ntz"
    ),
    "scoring_requests": (
        "request_id bigint, received_at timestamp_ntz, "
        + ", ".join(f"{name} double" for name in COHORT_FEATURES)
    ),
    "score_log": "model_id bigint, scored_at timestamp_ntz, predicted int, actual int",
}


def read_feed_stream(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a feed's Parquet files as they arrive in ``folder``."""
    return stream_reader(spark, FEED_SCHEMAS[feed], files_per_batch).parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    output_dir: str,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``num_batches`` micro-batches.

    The table is read in place unless it has fewer files than batches, in which case it is copied once into smaller files.
    """
    df = read_table(spark, data_dir, feed)
    folder = table_path(spark, data_dir, feed)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        folder = f"{output_dir}/replay/{feed}"
        commit_log = CommitLog(spark, f"{output_dir}/replay/_journal/{feed}")
        if commit_log.latest() is None:
            rows_per_file = min(math.ceil(df.count() / num_batches), ROWS_PER_FILE)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                folder, mode="overwrite"
            )
            commit_log.append(
                {
                    "files": len(
                        spark.read.schema(df.schema).parquet(folder).inputFiles()
                    )
                }
            )
        num_files = commit_log.latest()["files"]
    return read_feed_stream(
        spark, folder, feed, max(1, math.ceil(num_files / num_batches))
    )
