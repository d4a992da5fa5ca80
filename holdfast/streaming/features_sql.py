"""DuckDB reference queries for the output of the streaming jobs once all input has been processed."""

from holdfast.plans.common_sql import number, parse_timestamp

DISTINCT_CONTACT_FEATURES = """
SELECT customer_id, count(*) AS total_interactions, count(*) FILTER (is_complaint) AS complaints,
       complaints / total_interactions AS complaint_ratio, CAST(complaints > 0 AS INTEGER) AS has_complained
FROM (SELECT customer_id, interaction_id, bool_or(interaction_type = 'Complaint') AS is_complaint
      FROM customer_service WHERE customer_id IS NOT NULL AND interaction_id IS NOT NULL GROUP BY ALL)
GROUP BY customer_id"""

MONTHLY_ACTIVITY = f"""
WITH events AS (
    SELECT *, {parse_timestamp("transaction_date")} AS happened_at FROM transaction_history
    UNION ALL BY NAME
    SELECT *, {parse_timestamp("interaction_date")} AS happened_at FROM customer_service)
SELECT customer_id, CAST(date_trunc('month', happened_at) AS DATE) AS month_start,
       count(transaction_id) AS total_transactions, coalesce(sum({number("amount_spent")}), 0) AS total_amount_spent,
       count(interaction_id) AS total_interactions, count(*) FILTER (interaction_type = 'Complaint') AS complaints,
       count(*) FILTER (date_trunc('month', received_at) > happened_at) AS late_rows
FROM events WHERE customer_id IS NOT NULL AND happened_at IS NOT NULL GROUP BY ALL"""

MONTHLY_MODEL_ACCURACY = """
SELECT model_id, CAST(date_trunc('month', scored_at) AS DATE) AS month_start,
       count(*) FILTER (actual = 1 AND predicted = 1) AS true_positives,
       count(*) FILTER (actual = 0 AND predicted = 1) AS false_positives,
       count(*) FILTER (actual = 1 AND predicted = 0) AS false_negatives,
       count(*) FILTER (actual = 0 AND predicted = 0) AS true_negatives,
       count(*) FILTER (actual IS NULL OR predicted IS NULL) AS pending_rows,
       avg(CAST(actual = predicted AS DOUBLE)) AS accuracy
FROM score_log GROUP BY ALL"""
