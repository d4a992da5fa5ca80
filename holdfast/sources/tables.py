"""Readers for the input tables, stored as ``<data_dir>/<name>.parquet``, and the Parquet sink."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import column_as_timestamp
from holdfast.functions.names import named
from holdfast.runtime.concurrency import map_concurrently
from holdfast.runtime.filesystem import exists

CUSTOMER_KEY = "customer_id"
LABEL = "churn"

ACCOUNT_FEATURES = (
    "age",
    "account_balance",
    "products_held",
    "login_frequency",
    "has_mortgage",
    "monthly_fee",
    "balance_change",
    "spend_change",
)
ENRICHMENT_FEATURES = ("survey_rating", "app_minutes", "wait_minutes", "offers_opened")
COHORT_FEATURES = ACCOUNT_FEATURES + ENRICHMENT_FEATURES

CUSTOMER_TABLE_NAMES = (
    "customer_demographics",
    "transaction_history",
    "customer_service",
    "online_activity",
    "churn_status",
)

DATE_COLUMNS = ("transaction_date", "interaction_date", "last_login_date")

# Required columns per table. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "customer_demographics": (CUSTOMER_KEY, "age"),
    "transaction_history": (
        CUSTOMER_KEY,
        "transaction_id",
        "transaction_date",
        "amount_spent",
    ),
    "customer_service": (
        CUSTOMER_KEY,
        "interaction_id",
        "interaction_date",
        "interaction_type",
    ),
    "online_activity": (CUSTOMER_KEY, "last_login_date", "login_frequency"),
    "churn_status": (CUSTOMER_KEY, "churn_status"),
    "workbook_files": ("file_id", "file_name", "file_content"),
    "partner_workbooks": ("file_id", "file_name", "file_content"),
    "csv_extracts": ("file_id", "file_name", "file_content"),
    "labelled_cohort": ("row_id", *COHORT_FEATURES, LABEL),
    "scoring_requests": ("request_id", "received_at", *COHORT_FEATURES),
    "score_log": (
        CUSTOMER_KEY,
        "model_id",
        "scored_at",
        "score",
        "predicted",
        "actual",
    ),
    "model_registry": ("model_id", "model_name"),
}

# Maps spreadsheet export headers to the columns that get special handling downstream.
EXPORT_HEADERS = {
    "CustomerID": CUSTOMER_KEY,
    "LastLoginDate": "last_login_date",
    "DaysSinceLastLogin": "days_since_last_login",
    "Churn": LABEL,
}


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` for the first missing column. No data is read."""
    existing_columns = set(df.columns)
    for column in columns:
        if column not in existing_columns:
            raise ValueError(f"Required column {column} is missing from {table_name}")
    return df


def with_dates_parsed(df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Parse the date columns of a raw table or stream to timestamps, if additional ``date_formats`` are given."""
    date_columns = [
        name for name in DATE_COLUMNS if name in df.columns and date_formats
    ]
    return df.withColumns(
        {name: column_as_timestamp(df, name, date_formats) for name in date_columns}
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, or raise ``ValueError`` if it does not exist."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise ValueError(f"Required table {name} is missing from {data_dir}")
    return path


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Lazily read the named tables, validating that they exist and have their required columns."""
    paths = [table_path(spark, data_dir, name) for name in names]
    dfs = map_concurrently(spark, lambda path: spark.read.parquet(path), paths)
    return [
        require_columns(df, REQUIRED_COLUMNS[name], name)
        for name, df in zip(names, dfs)
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table, validating that it exists and has its required columns."""
    return require_columns(
        spark.read.parquet(table_path(spark, data_dir, name)),
        REQUIRED_COLUMNS[name],
        name,
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    dynamic_overwrite: bool = False,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads it back.

    With ``dynamic_overwrite``, only the partitions present in ``df`` are replaced.
    """
    mode = "dynamic" if dynamic_overwrite else "static"
    df.write.option("partitionOverwriteMode", mode).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


class CustomerTables(NamedTuple):
    """The five raw tables from which customer features are built."""

    demographics: DataFrame
    transactions: DataFrame
    service: DataFrame
    online: DataFrame
    labels: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ()
    ) -> "CustomerTables":
        """Read and validate the five tables in ``data_dir``."""
        tables = read_tables(spark, data_dir, *CUSTOMER_TABLE_NAMES)
        return cls(*(with_dates_parsed(table, date_formats) for table in tables))

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "CustomerTables":
        """Select and validate the five tables from a mapping keyed by table name. Other entries are ignored."""
        for name in CUSTOMER_TABLE_NAMES:
            if name not in tables:
                raise ValueError(f"Required table {name} is missing")
        return cls(
            *(
                require_columns(tables[name], REQUIRED_COLUMNS[name], name)
                for name in CUSTOMER_TABLE_NAMES
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the five DataFrames keyed by table name."""
        return dict(zip(CUSTOMER_TABLE_NAMES, self))
