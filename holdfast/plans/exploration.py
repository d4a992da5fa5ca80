"""Exploratory data analysis before model training."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.features import build_feature_table
from holdfast.operators.insight import (
    compute_churn_by_segment,
    compute_pairwise_correlations,
    compute_univariate_stats,
)
from holdfast.operators.profiling import NUMERIC, columns_of_kind
from holdfast.sources.tables import (
    COHORT_FEATURES,
    CUSTOMER_KEY,
    LABEL,
    CustomerTables,
    read_table,
)

SEGMENT_DIMENSIONS = (
    "gender",
    "marital_status",
    "income_level",
    "occupation",
    "service_usage",
    "age_group",
    "has_complained",
    "high_spender",
)


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and mean spend by demographic, channel, complaint and spending segment."""
    return compute_churn_by_segment(
        build_feature_table(CustomerTables.read(spark, data_dir)), SEGMENT_DIMENSIONS
    )


def feature_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate statistics measuring how well each numeric customer feature predicts churn."""
    features = build_feature_table(CustomerTables.read(spark, data_dir))
    return compute_univariate_stats(
        features, columns_of_kind(features, NUMERIC, excluded=(CUSTOMER_KEY, LABEL))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between training columns to identify redundant features."""
    return compute_pairwise_correlations(
        read_table(spark, data_dir, "labelled_cohort"), [*COHORT_FEATURES, LABEL]
    )
