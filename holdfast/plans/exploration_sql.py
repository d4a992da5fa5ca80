"""DuckDB SQL queries for exploratory data analysis."""

from itertools import combinations

from holdfast.plans.common_sql import auc_by, text, union_all
from holdfast.plans.exploration import SEGMENT_DIMENSIONS
from holdfast.plans.features_sql import CUSTOMER_FEATURES, NUMERIC_FEATURES
from holdfast.sources.tables import COHORT_FEATURES


def _correlation(left: str, right: str) -> str:
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"


_SEGMENTS = union_all(
    [
        f"""SELECT '{name}' AS dimension, coalesce({text(f"CAST({name} AS VARCHAR)")}, 'Missing') AS segment,
        churn, total_amount_spent FROM features"""
        for name in SEGMENT_DIMENSIONS
    ]
)

SEGMENT_CHURN_RATES = f"""
WITH features AS MATERIALIZED ({CUSTOMER_FEATURES})
SELECT dimension, segment, count(*) AS row_count, count(*) FILTER (churn = 1) AS churners, avg(churn) AS churn_rate,
       avg(total_amount_spent) AS mean_spend
FROM ({_SEGMENTS}) GROUP BY ALL"""

_FEATURE_VALUES = union_all(
    [
        f"SELECT '{name}' AS feature, round(CAST({name} AS DOUBLE), 6) AS score, churn AS actual FROM features"
        for name in NUMERIC_FEATURES
    ]
)

SIGNAL_PER_FEATURE = f"""
WITH features AS MATERIALIZED ({CUSTOMER_FEATURES}), feature_values AS ({_FEATURE_VALUES})
SELECT moments.*, auc
FROM (SELECT feature, avg(score) FILTER (actual = 0) AS mean_stayed, avg(score) FILTER (actual = 1) AS mean_churned,
             {_correlation("score", "actual")} AS correlation
      FROM feature_values GROUP BY feature) AS moments
JOIN ({auc_by("feature_values", "feature")}) USING (feature)"""

COLUMN_CORRELATIONS = union_all(
    [
        f"""SELECT '{left}' AS column_a, '{right}' AS column_b, {_correlation(left, right)} AS correlation
        FROM labelled_cohort"""
        for left, right in combinations((*COHORT_FEATURES, "churn"), 2)
    ]
)
