"""Exploratory analysis of how features relate to churn."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdfast.functions.missing import token_to_null
from holdfast.functions.names import named
from holdfast.functions.numbers import stddev_pop_or_zero
from holdfast.operators.ranking import roc_auc
from holdfast.runtime.scratch import checkpoint
from holdfast.sources.tables import LABEL

MISSING_SEGMENT = "Missing"
# Round so that values differing only by floating-point summation error count as ties.
_SIGNAL_DECIMALS = 6


def compute_churn_by_segment(
    features: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the row count, churner count, churn rate and mean spend per value of each dimension, in one pass."""
    missing_segment = lit(MISSING_SEGMENT)
    segment_cols = {
        name: coalesce(token_to_null(named(name).cast("string")), missing_segment)
        for name in dimensions
    }
    segments = features.withColumns(segment_cols).unpivot(
        [LABEL, "total_amount_spent"],
        list(map(named, dimensions)),
        "dimension",
        "segment",
    )
    churner_count = count_if(col(LABEL) == 1)
    return segments.groupBy("dimension", "segment").agg(
        count("*").alias("row_count"),
        churner_count.alias("churners"),
        (churner_count / count("*")).alias("churn_rate"),
        avg("total_amount_spent").alias("mean_spend"),
    )


def compute_univariate_stats(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric feature's per-class means, correlation with the label, and exact AUC."""
    rounded = features.select(
        col(LABEL).alias("actual"),
        *(
            F.round(named(name), _SIGNAL_DECIMALS).cast("double").alias(name)
            for name in columns
        )
    )
    unpivoted = checkpoint(rounded).unpivot(
        "actual", list(map(named, columns)), "feature", "score"
    )
    value, actual = col("score"), col("actual")
    stddev_product = stddev_pop_or_zero(value) * stddev_pop_or_zero(actual)
    stats = unpivoted.groupBy("feature").agg(
        avg(when(actual == 0, value)).alias("mean_stayed"),
        avg(when(actual == 1, value)).alias("mean_churned"),
        # For a constant feature ``corr`` would divide by zero.
        try_divide(covar_pop(value, actual), stddev_product).alias("correlation"),
    )
    return stats.join(
        roc_auc(unpivoted, ["feature"]).select("feature", "auc"), "feature", "left"
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every pair of ``columns``, or null if either is constant.

    The columns must have no missing values. They are centred first, so each pair needs a single sum instead of the six
    aggregation buffer values that ``corr`` maintains.
    """
    summary = df.agg(
        *(
            array(avg(column), F.min(column), F.max(column))
            for column in map(named, columns)
        )
    ).first()
    means = [
        lit(min_value if min_value == max_value else mean).cast("double")
        for mean, min_value, max_value in summary
    ]
    centred = df.select(
        *((named(name) - mean).alias(name) for name, mean in zip(columns, means))
    )
    norms = {name: sqrt(F.sum(named(name) * named(name))) for name in columns}
    pairs = [
        struct(
            lit(left).alias("column_a"),
            lit(right).alias("column_b"),
            try_divide(
                F.sum(named(left) * named(right)), norms[left] * norms[right]
            ).alias("correlation"),
        )
        for left, right in combinations(columns, 2)
    ]
    return centred.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
