"""DuckDB SQL queries for the retention reports."""

from holdfast.plans.common_sql import age_group
from holdfast.plans.evaluation_sql import MODEL_RANKING
from holdfast.plans.features_sql import SERVICE_FEATURES, SPEND_STATISTICS

_SCORED_CURRENT_CUSTOMERS = f"""
WITH latest AS (
    SELECT model_id, customer_id, score FROM score_log WHERE NOT isnan(score)
    QUALIFY row_number() OVER (PARTITION BY model_id, customer_id ORDER BY scored_at DESC, score DESC) = 1),
staying AS (
    SELECT customer_id, max(age) AS age
    FROM customer_demographics ANTI JOIN (SELECT * FROM churn_status WHERE churn_status = 1) USING (customer_id)
    GROUP BY ALL)
SELECT model_id, customer_id, score, age, coalesce(total_amount_spent, 0) AS spend
FROM latest JOIN staying USING (customer_id) LEFT JOIN ({SPEND_STATISTICS}) USING (customer_id)"""

TOP_RISK_DECILE = f"""
SELECT customer_id, row_number() OVER (ORDER BY score DESC, customer_id) AS risk_rank, model_id, score,
       spend AS total_amount_spent, coalesce(complaints, 0) AS complaints
FROM ({_SCORED_CURRENT_CUSTOMERS}) LEFT JOIN ({SERVICE_FEATURES}) USING (customer_id)
WHERE model_id = (SELECT model_id FROM ({MODEL_RANKING}) WHERE is_best)
QUALIFY risk_rank <= ceil(count(*) OVER () / 10)"""

EXPECTED_LOSSES = f"""
SELECT model_id, {age_group("age", "'Missing'")} AS age_group, count(*) AS customer_count,
       sum(score) AS expected_churners, sum(spend) AS total_spend, sum(score * spend) AS spend_at_risk
FROM ({_SCORED_CURRENT_CUSTOMERS}) GROUP BY ALL"""
