"""Per-customer aggregates of transactions and service contacts.

Batch features, incremental refreshes, historical snapshots and streams all use the same aggregates. They are
independent of the snapshot time and mergeable: merging the aggregates of two sets of rows gives those of their union.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from holdfast.functions.dates import elapsed_days, column_as_timestamp, time_literal
from holdfast.functions.missing import nan_to_null
from holdfast.functions.numbers import ratio_or_zero
from holdfast.sources.tables import CUSTOMER_KEY

COMPLAINT = "Complaint"


def transaction_events(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast transactions for aggregation. ``spend`` defaults to 0, so its sum is null only if there are no rows."""
    amount = nan_to_null(col("amount_spent").cast("double"))
    return transactions.select(
        CUSTOMER_KEY,
        "transaction_id",
        column_as_timestamp(transactions, "transaction_date").alias("transaction_time"),
        amount.alias("amount"),
        coalesce(amount, lit(0.0)).alias("spend"),
        *extra_cols,
    )


def service_events(
    service: DataFrame, *extra_cols: str, complaint: str = COMPLAINT
) -> DataFrame:
    """Cast service contacts for aggregation. Only an exact match with ``complaint`` counts as a complaint."""
    return service.select(
        CUSTOMER_KEY,
        "interaction_id",
        column_as_timestamp(service, "interaction_date").alias("interaction_time"),
        col("interaction_type").eqNullSafe(complaint).alias("is_complaint"),
        *extra_cols,
    )


def activity_events(
    transactions: DataFrame,
    service: DataFrame,
    *extra_cols: str,
    complaint: str = COMPLAINT
) -> DataFrame:
    """Union transaction and service events, so both can be aggregated in one shuffle without a join."""
    contacts = service_events(service, *extra_cols, complaint=complaint)
    return transaction_events(transactions, *extra_cols).unionByName(
        contacts, allowMissingColumns=True
    )


def event_timestamp() -> Column:
    """Return the event time of an ``activity_events`` row."""
    return coalesce("transaction_time", "interaction_time")


def spend_aggregates() -> list[Column]:
    """Return the aggregate expressions for transaction events."""
    return [
        count("transaction_id").alias("total_transactions"),
        F.sum("spend").alias("total_amount_spent"),
        count("amount").alias("amount_count"),
        (var_pop("amount") * count("amount")).alias("squared_deviations"),
        F.min("transaction_time").alias("first_transaction"),
        F.max("transaction_time").alias("last_transaction"),
    ]


def contact_aggregates() -> list[Column]:
    """Return the aggregate expressions for service events."""
    return [
        count("interaction_id").alias("total_interactions"),
        count_if("is_complaint").alias("complaints"),
        F.max("interaction_time").alias("last_interaction"),
    ]


def activity_totals(
    transactions: DataFrame, service: DataFrame, complaint: str = COMPLAINT
) -> DataFrame:
    """Aggregate activity per customer id. The null id is kept because its dates count towards the snapshot time."""
    events = activity_events(transactions, service, complaint=complaint)
    return events.groupBy(CUSTOMER_KEY).agg(*spend_aggregates(), *contact_aggregates())


def aggregate_spend_by_customer(transactions: DataFrame) -> DataFrame:
    """Aggregate spend per non-null customer id, from a batch or streaming DataFrame."""
    return (
        transaction_events(transactions)
        .dropna(subset=CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY)
        .agg(*spend_aggregates())
    )


def aggregate_contacts_by_customer(service: DataFrame) -> DataFrame:
    """Aggregate service contacts per non-null customer id."""
    return (
        service_events(service)
        .dropna(subset=CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY)
        .agg(*contact_aggregates())
    )


def _mean_amount() -> Column:
    return try_divide("total_amount_spent", "amount_count")


def spend_features() -> list[Column]:
    """Derive the count, sum, mean and sample standard deviation from spend aggregates."""
    variance = when(
        col("amount_count") > 1, col("squared_deviations") / (col("amount_count") - 1)
    )
    return [
        col("total_transactions"),
        col("total_amount_spent"),
        _mean_amount().alias("avg_transaction"),
        sqrt(variance).alias("spending_volatility"),
    ]


def recency_features(snapshot: Column) -> list[Column]:
    """Derive the whole days from the last and first transactions to ``snapshot``, using spend aggregates."""
    return [
        elapsed_days(col("last_transaction"), snapshot).alias(
            "days_since_last_transaction"
        ),
        elapsed_days(col("first_transaction"), snapshot).alias("customer_tenure"),
    ]


def complaint_features() -> list[Column]:
    """Derive the contact count, complaint count and complaint ratio from contact aggregates."""
    ratio = ratio_or_zero(col("complaints"), col("total_interactions"))
    return [
        col("total_interactions"),
        col("complaints"),
        ratio.alias("complaint_ratio"),
    ]


def _with_mean_shift(parts: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``_shift``, each partial mean minus the customer's first, to avoid catastrophic cancellation when merging."""
    return parts.withColumn(
        "_shift", _mean_amount() - first(_mean_amount(), ignorenulls=True).over(window)
    )


def _merge_partial_aggregates(over: Callable[[Column], Column]) -> list[Column]:
    """Return expressions that merge partial aggregates. ``over`` either applies a window or is the identity."""
    amount_count = over(F.sum("amount_count"))
    shifted_sum = over(F.sum(col("amount_count") * col("_shift")))
    shifted_squares = over(
        F.sum(col("squared_deviations") + col("amount_count") * col("_shift") ** 2)
    )
    squared_deviations = F.abs(
        shifted_squares - try_divide(shifted_sum**2, amount_count)
    )
    return [
        over(F.sum("total_transactions")).alias("total_transactions"),
        over(F.sum("total_amount_spent")).alias("total_amount_spent"),
        amount_count.alias("amount_count"),
        squared_deviations.alias("squared_deviations"),
        over(F.min("first_transaction")).alias("first_transaction"),
        over(F.max("last_transaction")).alias("last_transaction"),
        over(F.sum("total_interactions")).alias("total_interactions"),
        over(F.sum("complaints")).alias("complaints"),
        over(F.max("last_interaction")).alias("last_interaction"),
    ]


def merge_activity_totals(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per customer id. Expects a few rows per customer, one per input batch."""
    shifted = _with_mean_shift(parts, Window.partitionBy(CUSTOMER_KEY))
    return shifted.groupBy(CUSTOMER_KEY).agg(
        *_merge_partial_aggregates(lambda agg: agg)
    )


def activity_as_of(
    transactions: DataFrame, service: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Compute point-in-time spend and complaint features at each of ``cutoffs``, without look-ahead.

    A row is visible when both its event time and ``received_at`` are strictly before the cutoff. Raw rows are read and
    shuffled once: each is aggregated under the first cutoff at which it is visible, then running totals are computed.
    """
    cutoffs = sorted(set(cutoffs))
    known_at = when(
        event_timestamp() < col("received_at"), col("received_at")
    ).otherwise(event_timestamp())
    cutoff_idx = coalesce(
        *(when(col("known_at") < time_literal(ts), i) for i, ts in enumerate(cutoffs))
    )
    events = activity_events(transactions, service, "received_at").filter(
        col(CUSTOMER_KEY).isNotNull() & (col("received_at") < time_literal(cutoffs[-1]))
    )
    # Rows visible at no cutoff get an out-of-range step, which is cheaper than parsing their dates for a filter.
    bucketed = events.withColumn("known_at", known_at).withColumn(
        "step", coalesce(cutoff_idx, lit(len(cutoffs)))
    )
    step_totals = bucketed.groupBy(CUSTOMER_KEY, "step").agg(
        *spend_aggregates(), *contact_aggregates()
    )

    running_window = Window.partitionBy(CUSTOMER_KEY).orderBy("step")
    running_totals = _with_mean_shift(step_totals, running_window).select(
        CUSTOMER_KEY,
        "step",
        (lead("step", 1, len(cutoffs)).over(running_window) - col("step")).alias(
            "lasts"
        ),
        *_merge_partial_aggregates(lambda agg: agg.over(running_window)),
    )
    valid_cutoffs = F.slice(
        array(*map(time_literal, cutoffs)), col("step") + 1, col("lasts")
    )
    snapshots = running_totals.withColumn("as_of", explode(valid_cutoffs)).fillna(
        0.0, ["total_amount_spent"]
    )
    return snapshots.select(
        CUSTOMER_KEY,
        "as_of",
        *spend_features(),
        *recency_features(col("as_of")),
        *complaint_features(),
    )
