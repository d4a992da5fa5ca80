"""Data quality checks on the raw tables, and a typed transaction load that preserves every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from holdfast.functions.dates import format_year_month, column_as_timestamp
from holdfast.functions.missing import replace_nan_with_null
from holdfast.operators.profiling import (
    audit_keys,
    estimate_category_counts,
    profile_tables,
)
from holdfast.runtime.scratch import resolve_output_folder
from holdfast.sources.tables import (
    CUSTOMER_KEY,
    CustomerTables,
    read_table,
    write_table,
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw table's shape, and each column's kind, missing values and range."""
    return profile_tables(CustomerTables.read(spark, data_dir).by_name())


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphan customer keys that would drop or multiply rows in the feature joins."""
    return audit_keys(CustomerTables.read(spark, data_dir).by_name(), CUSTOMER_KEY)


def category_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, which determines the width of its one-hot encoding."""
    return estimate_category_counts(CustomerTables.read(spark, data_dir).by_name())


def parse_transactions(transactions: DataFrame) -> DataFrame:
    """Parse transaction dates and add ``period``: the year and month, ``missing`` or ``unreadable``.

    No rows are dropped. The raw value of an unparseable date is preserved in ``unreadable_date``.
    """
    transaction_date = col("transaction_date")
    raw_date = col("raw_date")
    parsed = replace_nan_with_null(transactions).withColumn(
        "raw_date", transaction_date.cast("string")
    )
    return (
        parsed.withColumn(
            "transaction_date", column_as_timestamp(transactions, "transaction_date")
        )
        .withColumns(
            {
                "unreadable_date": when(transaction_date.isNull(), raw_date),
                "period": coalesce(
                    format_year_month(transaction_date),
                    when(raw_date.isNull(), "missing").otherwise("unreadable"),
                ),
            }
        )
        .drop("raw_date")
    )


def transactions_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed transactions partitioned by month and return per-period statistics from the stored table."""
    # Rebalance to avoid small files within each period while still splitting periods too large for one task.
    typed = parse_transactions(read_table(spark, data_dir, "transaction_history")).hint(
        "rebalance", "period"
    )
    stored = write_table(
        typed,
        f"{resolve_output_folder(spark, output_dir)}/transactions",
        partition_by="period",
    )
    return stored.groupBy("period").agg(
        count("*").alias("row_count"),
        count("amount_spent").alias("amount_count"),
        coalesce(F.sum("amount_spent"), lit(0.0)).alias("total_amount"),
        F.min("transaction_date").alias("first_time"),
        F.max("transaction_date").alias("last_time"),
    )
