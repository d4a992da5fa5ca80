"""Incremental loads that update stored tables one batch at a time, without rereading earlier batches."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from holdfast.functions.dates import time_literal
from holdfast.operators.activity import activity_totals, merge_activity_totals
from holdfast.operators.deduplication import (
    current_online_activity,
    latest_transactions,
)
from holdfast.operators.features import features_from_totals
from holdfast.runtime.concurrency import run_concurrently
from holdfast.runtime.filesystem import CommitLog
from holdfast.runtime.scratch import resolve_output_folder
from holdfast.sources.merge_table import MergeTable
from holdfast.sources.tables import (
    CUSTOMER_KEY,
    CustomerTables,
    read_table,
    write_table,
)

# Historical data is loaded in three batches: through November 2024, December 2024, and January 2025 onwards.
DELIVERY_CUTOFFS = (datetime(2024, 12, 1), datetime(2025, 1, 1))
ONLINE_BATCHES = 2


def split_deliveries(
    df: DataFrame, cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS
) -> dict[str, DataFrame]:
    """Split rows into batches by ``received_at`` at the ascending ``cutoffs``, naming each for its time range."""
    received_at, batches = col("received_at"), {}
    for cutoff in cutoffs:
        batches[f"before {cutoff}"] = df.filter(received_at < time_literal(cutoff))
        df = df.filter(received_at >= time_literal(cutoff))
    return {**batches, f"since {cutoffs[-1]}": df}


def upsert_delivery(
    output_dir: str,
    name: str,
    batch: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a batch into ``<output_dir>/current``, using ``deduplicate`` to select the row to keep for each key.

    Rows with a null key are written to ``<output_dir>/quarantine``. Returns the table's contents after the upsert.
    """
    spark = batch.sparkSession
    deduplicated = deduplicate(batch)
    current = MergeTable(
        spark, f"{output_dir}/current", deduplicated.schema, [key], deduplicate
    )
    quarantine = MergeTable(spark, f"{output_dir}/quarantine", batch.schema)
    null_key_rows = batch.filter(col(key).isNull())
    run_concurrently(
        spark,
        partial(current.apply, name, deduplicated),
        partial(quarantine.apply, name, null_key_rows),
    )
    return current.read()


def refresh_features(output_dir: str, name: str, tables: CustomerTables) -> DataFrame:
    """Apply one batch to the stored feature table and return the updated table.

    ``tables`` holds the batch's transactions and service interactions, plus the three per-customer tables in full. The
    batch is merged into stored per-customer totals, so earlier batches are never reread. The feature table is then
    fully rewritten, since recency and the spend quantile change for every customer. Each step takes effect only once
    its commit log entry is written, so a retry resumes an interrupted run and replaying a committed batch is a no-op.
    """
    spark = tables.demographics.sparkSession
    commit_log = CommitLog(spark, f"{output_dir}/features/_journal")
    applied_batches = (commit_log.latest() or {"deliveries": []})["deliveries"]
    if name in applied_batches:
        return spark.read.parquet(
            f"{output_dir}/features/version-{len(applied_batches)}"
        )

    batch_totals = activity_totals(tables.transactions, tables.service)
    path = f"{output_dir}/activity_totals"
    totals = MergeTable(
        spark,
        path,
        batch_totals.schema,
        [CUSTOMER_KEY],
        merge_activity_totals,
        max_parts=1,
    )
    totals.apply(name, batch_totals)
    features = features_from_totals(
        totals.read(), tables.demographics, tables.online, tables.labels
    )
    stored = write_table(
        features, f"{output_dir}/features/version-{len(applied_batches) + 1}"
    )
    commit_log.append({"deliveries": [*applied_batches, name]})
    return stored


def customer_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load transactions and service interactions, and return the refreshed feature table."""
    output_dir = resolve_output_folder(spark, output_dir)
    tables = CustomerTables.read(spark, data_dir)
    service_batches = split_deliveries(tables.service)
    for name, transactions in split_deliveries(tables.transactions).items():
        features = refresh_features(
            output_dir,
            name,
            tables._replace(transactions=transactions, service=service_batches[name]),
        )
    return features


def transaction_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert transactions, including duplicates and corrections, and return the latest stored version of each."""
    output_dir = resolve_output_folder(spark, output_dir)
    for name, batch in split_deliveries(
        read_table(spark, data_dir, "transaction_history")
    ).items():
        current = upsert_delivery(
            output_dir, name, batch, "transaction_id", latest_transactions
        )
    return current.select("transaction_id", *current.drop("transaction_id").columns)


def online_activity_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert online activity and return the latest row per customer. Stale rows never overwrite newer ones."""
    output_dir = resolve_output_folder(spark, output_dir)
    online = read_table(spark, data_dir, "online_activity")
    # There is no ingestion timestamp, so hash each row's contents to assign it to exactly one batch.
    hash_bucket = pmod(xxhash64(*online.columns), lit(ONLINE_BATCHES))
    for batch_id in range(ONLINE_BATCHES):
        batch = online.filter(hash_bucket == batch_id)
        current = upsert_delivery(
            output_dir,
            f"batch {batch_id}",
            batch,
            CUSTOMER_KEY,
            current_online_activity,
        )
    return current
