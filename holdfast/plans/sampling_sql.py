"""DuckDB SQL queries for class weights, cross-validation folds and nearest neighbours."""

from holdfast.plans.preparation_sql import STANDARDIZED_COHORT
from holdfast.sources.tables import COHORT_FEATURES

BALANCED_CLASS_WEIGHTS = """
SELECT row_id, churn, class_rows, class_rows / all_rows AS prior,
       all_rows / ((SELECT count(DISTINCT churn) FROM labelled_cohort) * class_rows) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY churn) AS class_rows, count(*) OVER () AS all_rows FROM labelled_cohort)"""

FOLD_ASSIGNMENT = """
WITH lined_up AS (
    SELECT churn, (row_number() OVER (ORDER BY first_id, row_id) - 1) % 5 AS fold
    FROM (SELECT *, min(row_id) OVER (PARTITION BY churn) AS first_id FROM labelled_cohort)),
seats AS (SELECT *, row_number() OVER (PARTITION BY churn ORDER BY fold) AS seat FROM lined_up)
SELECT row_id, churn, CAST(fold AS INTEGER) AS fold
FROM (SELECT *, row_number() OVER (PARTITION BY churn ORDER BY row_id) AS seat FROM labelled_cohort)
JOIN seats USING (churn, seat)"""

# Brute-force search over all pairs; only practical for small tables.
NEAREST_MINORITY_NEIGHBOURS = f"""
WITH minority AS (
    SELECT * FROM ({STANDARDIZED_COHORT})
    WHERE churn = (SELECT CASE WHEN avg(churn) > 0.5 THEN 0 ELSE 1 END FROM labelled_cohort)),
pairs AS (
    SELECT own.row_id, other.row_id AS neighbour_id,
           sqrt({" + ".join(f"(own.{name} - other.{name}) ** 2" for name in COHORT_FEATURES)}) AS distance
    FROM minority AS own JOIN minority AS other ON own.row_id <> other.row_id)
SELECT row_id,
       CAST(row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id) AS INTEGER) AS neighbour_rank,
       neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5"""
