"""Shared streaming utilities for query startup, exactly-once upserts and deduplication."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.operators.deduplication import greatest_per_key
from holdfast.runtime.session import session_settings
from holdfast.sources.merge_table import MergeTable

# Keep state on disk with changelog checkpointing, so batch cost scales with the keys touched, not total state size.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A group of running streaming queries and a ``read`` callable that returns their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same output directory resumes from its checkpoint."""
        for query in self.queries:
            query.stop()

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the job's output. If one query fails, all are stopped."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self.read()


def stream_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer that triggers every ``interval`` or, if unset, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start_stateful(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stateful query in update mode. ``process_batch`` must fully consume each micro-batch."""
    spark = updates.sparkSession
    missing_settings = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_settings):
        return (
            stream_writer(updates, f"{output_dir}/_checkpoint", interval)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def start_merge_query(
    updates: DataFrame,
    table: MergeTable,
    transform_batch: Callable[[DataFrame, int], DataFrame],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stateful query that merges each ``transform_batch(batch_df, batch_id)`` into ``table`` exactly once."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(batch_id, transform_batch(batch_df, batch_id)):
            # The table committed this batch before a restart. It must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return start_stateful(updates, merge_batch, output_dir, interval)


def start_upsert_job(
    aggregate_df: DataFrame, keys: Sequence[str], output_dir: str, interval: str | None
) -> StreamJob:
    """Start a job that upserts the updated rows of a streaming aggregation into ``<output_dir>/current``."""

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_no", lit(batch_id).cast("bigint"))

    def get_latest_records(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, keys, first=["batch_no"])

    table = MergeTable(
        aggregate_df.sparkSession,
        f"{output_dir}/current",
        add_batch_id(aggregate_df, 0).schema,
        keys,
        get_latest_records,
    )
    query = start_merge_query(aggregate_df, table, add_batch_id, output_dir, interval)
    return StreamJob([query], lambda: table.read().drop("batch_no"))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Rows sharing a key must be identical.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task; partial aggregation reduces them first.
    A key is new if and only if all its rows have the same batch timestamp, which Spark preserves when replaying a batch.
    """
    value_aggs = [
        F.min(name).alias(name) for name in stream.columns if name not in keys
    ]
    aggregate_df = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            *value_aggs,
            F.min("_batch_time").alias("_first_seen"),
            F.max("_batch_time").alias("_last_seen"),
        )
    )
    return aggregate_df.filter(col("_first_seen") == col("_last_seen")).select(
        *stream.columns
    )
