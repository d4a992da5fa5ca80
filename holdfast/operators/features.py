"""Build the wide customer feature table, one row per customer, from the five raw tables."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, lit
from pyspark.sql.types import NumericType

from holdfast.functions.dates import (
    add_days,
    elapsed_days,
    column_as_timestamp,
    time_literal,
)
from holdfast.functions.missing import missing_to_null
from holdfast.functions.names import named
from holdfast.functions.numbers import (
    flag_above,
    monthly_rate,
    coefficient_of_variation,
    right_closed_bins,
)
from holdfast.operators import activity
from holdfast.operators.joins import left_join_all
from holdfast.operators.quantiles import exact_quantile
from holdfast.runtime.concurrency import run_concurrently
from holdfast.runtime.scratch import checkpoint, materialize
from holdfast.sources.tables import CUSTOMER_KEY, LABEL, CustomerTables

# Floating-point sums depend on summation order. Round them so that this noise cannot change the high-spender flag.
SPEND_DECIMALS = 6
_COMPUTED_FEATURES = (
    "avg_transaction",
    "spending_volatility",
    "days_since_last_transaction",
    "customer_tenure",
    "complaint_ratio",
    "days_since_last_login",
    "transactions_per_month",
    "logins_per_month",
    "relative_volatility",
    "has_complained",
    "high_spender",
    "age_group",
)


@dataclass(frozen=True)
class FeatureRules:
    """Business constants used to compute the features."""

    complaint: str = activity.COMPLAINT
    snapshot_lead_days: int = 1
    days_per_month: float = 30.4
    epsilon: float = 1e-6
    high_spender_quantile: float = 0.75
    age_edges: tuple[float, ...] = (17, 30, 50, 70)
    age_labels: tuple[str, ...] = ("Young Adult", "Adult", "Senior")
    # Label for missing or out-of-range ages. Null lets the preparation stage impute the most frequent group.
    missing_age_label: str | None = None
    # Whether to treat a missing label as not churned.
    fill_label: bool = True

    def age_group(self, age: Column) -> Column:
        """Return the label of the right-closed age bin."""
        return right_closed_bins(
            age, self.age_edges, self.age_labels, self.missing_age_label
        )


DEFAULT_RULES = FeatureRules()


def compute_snapshot_times(
    events: DataFrame, online: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the latest transaction, interaction and login times, and the ``snapshot_time``.

    ``snapshot_time`` is ``rules.snapshot_lead_days`` after the latest of the three. ``events`` must have
    ``last_transaction`` and ``last_interaction`` columns, either per raw row or per customer.
    """
    time_cols = ["last_transaction", "last_interaction", "last_login"]
    logins = online.select(
        column_as_timestamp(online, "last_login_date").alias("last_login")
    )
    timestamps = events.select(*time_cols[:2]).unionByName(
        logins, allowMissingColumns=True
    )
    latest = timestamps.agg(*(F.max(name).alias(name) for name in time_cols))
    return latest.withColumn(
        "snapshot_time", add_days(greatest(*time_cols), rules.snapshot_lead_days)
    )


def _rounded_spend() -> Column:
    return F.round("total_amount_spent", SPEND_DECIMALS)


def compute_known_customer_spend(
    demographics: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return ``total_amount_spent`` per distinct customer in ``demographics``, or null if they have no transactions."""
    known_customers = demographics.select(CUSTOMER_KEY, lit(True).alias("is_known"))
    combined = activity.transaction_events(transactions).unionByName(
        known_customers, allowMissingColumns=True
    )
    totals = (
        combined.filter(col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.sum("spend").alias("total_amount_spent"),
            bool_or("is_known").alias("is_known"),
        )
    )
    return totals.filter("is_known").drop("is_known")


def flag_high_spenders(
    spend: DataFrame, quantile: float = DEFAULT_RULES.high_spender_quantile
) -> DataFrame:
    """Add ``spend_cut``, the exact quantile of ``total_amount_spent``, and ``high_spender`` for totals above it."""
    totals = checkpoint(spend.withColumn("total_amount_spent", _rounded_spend()))
    threshold = lit(exact_quantile(totals, "total_amount_spent", quantile)).cast(
        "double"
    )
    return totals.withColumns(
        {
            "spend_cut": threshold,
            "high_spender": flag_above(col("total_amount_spent"), threshold),
        }
    )


def _resolve_column_collisions(
    tables: list[DataFrame], kept: list[set[str]], reserved: list[str]
) -> list[DataFrame]:
    """Suffix reserved or duplicate column names with ``_x``, ``_y`` or ``_z``, except each table's ``kept`` columns."""
    name_counts = Counter(reserved) + Counter(
        name for table in tables for name in table.columns
    )
    suffixes = {
        name: iter(("_x", "_y", "_z"))
        for name, count in name_counts.items()
        if count > 1 and name != CUSTOMER_KEY
    }
    renamed = []
    for table, preserved_cols in zip(tables, kept):
        new_names = {
            name: name + next(suffixes[name])
            for name in table.columns
            if name in suffixes
        }
        renamed.append(
            table.withColumnsRenamed(
                {
                    old: new
                    for old, new in new_names.items()
                    if old not in preserved_cols
                }
            )
        )
    return renamed


def zero_fill(df: DataFrame, skip: set[str]) -> DataFrame:
    """Replace null and NaN with 0 in all numeric columns except those in ``skip``, preserving data types."""
    numeric_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in skip
    ]
    filled = {
        field.name: coalesce(missing_to_null(field), lit(0).cast(field.dataType))
        for field in numeric_fields
    }
    return df.withColumns(filled)


def features_from_totals(
    totals: DataFrame,
    demographics: DataFrame,
    online: DataFrame,
    labels: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the feature table from stored ``activity_totals`` instead of the two raw event tables.

    All demographics rows are preserved. Duplicate keys multiply rows and null keys never match. Extra columns in the
    three per-customer tables pass through. Missing numeric values are filled with 0 only after the rates and the spend
    quantile have been computed.
    """
    online = online.withColumn(
        "last_login_date", column_as_timestamp(online, "last_login_date")
    )
    demographics, online, labels = _resolve_column_collisions(
        [demographics, online, labels.withColumnRenamed("churn_status", LABEL)],
        kept=[{"age"}, {"last_login_date", "login_frequency"}, {LABEL}],
        reserved=[*totals.columns, *_COMPUTED_FEATURES],
    )
    totals = totals.withColumn("_spend", _rounded_spend())
    joined, snapshot_time = run_concurrently(
        totals.sparkSession,
        lambda: materialize(
            left_join_all(
                demographics,
                [CUSTOMER_KEY],
                unique=[totals],
                repeating=[online, labels],
            )
        ),
        lambda: time_literal(
            compute_snapshot_times(totals, online, rules).first()["snapshot_time"]
        ),
    )
    spend_threshold = exact_quantile(joined, "_spend", rules.high_spender_quantile)

    def rate_per_month(count_col: str) -> Column:
        return monthly_rate(
            col(count_col), col("customer_tenure"), rules.days_per_month, rules.epsilon
        )

    features = (
        joined.select(
            *map(named, demographics.columns),
            *activity.spend_features(),
            *activity.recency_features(snapshot_time),
            *activity.complaint_features(),
            *(
                named(name)
                for name in (*online.columns, *labels.columns)
                if name != CUSTOMER_KEY
            ),
            "_spend",
        )
        .withColumns(
            {
                "days_since_last_login": elapsed_days(
                    col("last_login_date"), snapshot_time
                ),
                "transactions_per_month": rate_per_month("total_transactions"),
                "logins_per_month": rate_per_month("login_frequency"),
                "relative_volatility": coefficient_of_variation(
                    col("spending_volatility"), col("avg_transaction"), rules.epsilon
                ),
                "has_complained": flag_above(col("complaints")),
                "high_spender": flag_above(col("_spend"), spend_threshold),
                "age_group": rules.age_group(col("age")),
            }
        )
        .drop("_spend")
    )
    return zero_fill(
        features, skip={CUSTOMER_KEY} if rules.fill_label else {CUSTOMER_KEY, LABEL}
    )


def build_feature_table(
    tables: CustomerTables, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build spend, recency, complaint and login features with the churn label, scanning the event tables once."""
    totals = checkpoint(
        activity.activity_totals(tables.transactions, tables.service, rules.complaint)
    )
    return features_from_totals(
        totals, tables.demographics, tables.online, tables.labels, rules
    )
