"""Streaming jobs that incrementally update customer features and model accuracy.

Each ``start_*`` function takes live streams; its ``stream_*`` counterpart replays historical data through the same job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, sequence

from holdfast.functions.dates import month_start
from holdfast.functions.numbers import flag_above
from holdfast.operators import activity
from holdfast.operators.classification import accuracy, confusion_totals
from holdfast.runtime.concurrency import map_concurrently
from holdfast.runtime.scratch import resolve_output_folder
from holdfast.sources.merge_table import MergeTable
from holdfast.sources.tables import CUSTOMER_KEY
from holdfast.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    start_upsert_job,
    start_merge_query,
    stream_writer,
)
from holdfast.streaming.replay import replay_table


def start_transaction_features(
    transactions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Start a job that upserts each customer's spend statistics and first and last transaction timestamps."""
    features = activity.aggregate_spend_by_customer(transactions).select(
        CUSTOMER_KEY,
        *activity.spend_features(),
        "first_transaction",
        "last_transaction",
    )
    return start_upsert_job(features, [CUSTOMER_KEY], output_dir, interval)


def stream_transaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the transaction history and return spend statistics per customer."""
    output_dir = resolve_output_folder(spark, output_dir)
    transactions = replay_table(spark, data_dir, "transaction_history", output_dir)
    return start_transaction_features(transactions, output_dir).finish()


def _aggregate_contacts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(CUSTOMER_KEY).agg(
        *(F.sum(name).alias(name) for name in ("total_interactions", "complaints"))
    )


def start_service_features(
    service: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Start a job that updates each customer's complaint features from a stream that may contain duplicates.

    Contacts are deduplicated by customer and interaction ID. A contact is a complaint if any of its records is flagged
    as one. Its first record increments ``total_interactions``, and its first flagged record increments ``complaints``.
    Rows with a null customer or interaction ID are written to ``<output_dir>/quarantine``.
    """
    has_required_ids = col(CUSTOMER_KEY).isNotNull() & col("interaction_id").isNotNull()
    complaint_flags = sequence(lit(0), col("is_complaint").cast("int"))
    events = activity.service_events(service.filter(has_required_ids)).select(
        CUSTOMER_KEY, "interaction_id", explode(complaint_flags).alias("complaints")
    )
    increments = deduplicate_stream(events, events.columns).withColumn(
        "total_interactions", 1 - col("complaints")
    )
    schema = _aggregate_contacts(increments).schema
    table = MergeTable(
        service.sparkSession,
        f"{output_dir}/current",
        schema,
        [CUSTOMER_KEY],
        _aggregate_contacts,
    )

    def read_features() -> DataFrame:
        has_complained = flag_above(col("complaints")).alias("has_complained")
        return table.read().select(
            CUSTOMER_KEY, *activity.complaint_features(), has_complained
        )

    quarantine_writer = stream_writer(
        service.filter(~has_required_ids),
        f"{output_dir}/_quarantine_checkpoint",
        interval,
    )
    merge_query = start_merge_query(
        increments,
        table,
        lambda batch, _: _aggregate_contacts(batch),
        output_dir,
        interval,
    )
    return StreamJob(
        [
            merge_query,
            quarantine_writer.start(f"{output_dir}/quarantine", format="parquet"),
        ],
        read_features,
    )


def stream_service_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the customer service table and return complaint features per customer from deduplicated contacts."""
    output_dir = resolve_output_folder(spark, output_dir)
    return start_service_features(
        replay_table(spark, data_dir, "customer_service", output_dir), output_dir
    ).finish()


def start_monthly_activity(
    transactions: DataFrame,
    service: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Start a job that upserts monthly activity per customer. Late rows count toward their event-time month."""
    keys = [CUSTOMER_KEY, "month_start"]
    events = activity.activity_events(transactions, service, "received_at")
    events_with_month = events.withColumn(
        "month_start", month_start(activity.event_timestamp())
    ).dropna(subset=keys)
    monthly_totals = events_with_month.groupBy(*keys).agg(
        count("transaction_id").alias("total_transactions"),
        coalesce(F.sum("amount"), lit(0.0)).alias("total_amount_spent"),
        count("interaction_id").alias("total_interactions"),
        count_if("is_complaint").alias("complaints"),
        count_if(month_start(col("received_at")) > col("month_start")).alias(
            "late_rows"
        ),
    )
    return start_upsert_job(monthly_totals, keys, output_dir, interval)


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the transaction and customer service tables and return monthly spend and contact counts per customer."""
    output_dir = resolve_output_folder(spark, output_dir)
    tables = ["transaction_history", "customer_service"]
    transactions, service = map_concurrently(
        spark, lambda name: replay_table(spark, data_dir, name, output_dir), tables
    )
    return start_monthly_activity(transactions, service, output_dir).finish()


def start_model_accuracy(
    outcomes: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Start a job that upserts each model's monthly confusion matrix counts and accuracy.

    Rows with a null actual or predicted label are counted as pending.
    """
    is_pending = col("actual").isNull() | col("predicted").isNull()
    monthly_counts = outcomes.groupBy(
        "model_id", month_start(col("scored_at")).alias("month_start")
    ).agg(*confusion_totals(), count_if(is_pending).alias("pending_rows"))
    return start_upsert_job(
        monthly_counts.withColumn("accuracy", accuracy()),
        ["model_id", "month_start"],
        output_dir,
        interval,
    )


def stream_model_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the score log and return monthly confusion matrix counts and accuracy per model."""
    output_dir = resolve_output_folder(spark, output_dir)
    return start_model_accuracy(
        replay_table(spark, data_dir, "score_log", output_dir), output_dir
    ).finish()
