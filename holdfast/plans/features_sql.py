"""DuckDB SQL queries for customer feature engineering."""

from holdfast.plans.common_sql import age_group, days, number, parse_timestamp

LATEST_TRANSACTIONS = f"""
SELECT * FROM (
    SELECT transaction_id, customer_id, transaction_date, {number("amount_spent")} AS amount_spent,
           product_category, received_at
    FROM transaction_history WHERE transaction_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, customer_id DESC NULLS LAST,
    transaction_date DESC NULLS LAST, amount_spent DESC NULLS LAST, product_category DESC NULLS LAST) = 1"""

_CURRENT_ONLINE_ROWS = f"""
SELECT * FROM online_activity WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {parse_timestamp("last_login_date")} DESC NULLS LAST,
    login_frequency DESC NULLS LAST, service_usage DESC NULLS LAST) = 1"""

CURRENT_ONLINE_ACTIVITY = f"""
SELECT * REPLACE ({parse_timestamp("last_login_date")} AS last_login_date) FROM ({_CURRENT_ONLINE_ROWS})"""

SNAPSHOT_TIMES = f"""
SELECT *, greatest(last_transaction, last_interaction, last_login) + INTERVAL 24 HOUR AS snapshot_time
FROM (SELECT (SELECT max({parse_timestamp("transaction_date")}) FROM transaction_history) AS last_transaction,
             (SELECT max({parse_timestamp("interaction_date")}) FROM customer_service) AS last_interaction,
             (SELECT max({parse_timestamp("last_login_date")}) FROM online_activity) AS last_login)"""
_SNAPSHOT = f"(SELECT snapshot_time FROM ({SNAPSHOT_TIMES}))"

_AMOUNT = number("amount_spent")

# Mean-centre the amounts first to avoid precision loss in the standard deviation of large, similar values.
_SPEND_MEASURES = f"""
    count(transaction_id) AS total_transactions, coalesce(sum({_AMOUNT}), 0) AS total_amount_spent,
    avg({_AMOUNT}) AS avg_transaction,
    list_stddev_samp([paid - avg_transaction FOR paid IN list({_AMOUNT})]) AS spending_volatility"""

_CONTACT_MEASURES = """
    count(interaction_id) AS total_interactions, count(*) FILTER (interaction_type = 'Complaint') AS complaints,
    coalesce(complaints / nullif(total_interactions, 0), 0) AS complaint_ratio"""

SPEND_STATISTICS = f"""
SELECT customer_id, {_SPEND_MEASURES},
       min({parse_timestamp("transaction_date")}) AS first_transaction, max({parse_timestamp("transaction_date")}) AS last_transaction
FROM transaction_history WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TRANSACTION_FEATURES = f"""
SELECT * EXCLUDE (first_transaction, last_transaction),
       {days("last_transaction", _SNAPSHOT)} AS days_since_last_transaction,
       {days("first_transaction", _SNAPSHOT)} AS customer_tenure
FROM ({SPEND_STATISTICS})"""

SERVICE_FEATURES = f"""
SELECT customer_id, {_CONTACT_MEASURES} FROM customer_service WHERE customer_id IS NOT NULL GROUP BY customer_id"""

HIGH_SPENDERS = f"""
WITH totals AS (
    SELECT customer_id, round(total_amount_spent, 6) AS total_amount_spent
    FROM (SELECT DISTINCT customer_id FROM customer_demographics WHERE customer_id IS NOT NULL)
    LEFT JOIN ({SPEND_STATISTICS}) USING (customer_id))
SELECT *, CASE WHEN total_amount_spent > spend_cut THEN 1 ELSE 0 END AS high_spender
FROM (SELECT *, (SELECT quantile_cont(total_amount_spent, 0.75) FROM totals) AS spend_cut FROM totals)"""

NUMERIC_FEATURES = (
    "age",
    "account_balance",
    "total_transactions",
    "total_amount_spent",
    "avg_transaction",
    "spending_volatility",
    "days_since_last_transaction",
    "customer_tenure",
    "total_interactions",
    "complaints",
    "complaint_ratio",
    "login_frequency",
    "days_since_last_login",
    "transactions_per_month",
    "logins_per_month",
    "relative_volatility",
    "has_complained",
    "high_spender",
)

_FEATURES_WITH_NULLABLE_LABEL = f"""
WITH joined AS (
    SELECT * FROM customer_demographics
    LEFT JOIN ({TRANSACTION_FEATURES}) USING (customer_id)
    LEFT JOIN ({SERVICE_FEATURES}) USING (customer_id)
    LEFT JOIN (SELECT * REPLACE ({parse_timestamp("last_login_date")} AS last_login_date) FROM online_activity)
        USING (customer_id)
    LEFT JOIN (SELECT customer_id, churn_status AS churn FROM churn_status) USING (customer_id)),
derived AS (
    SELECT *, {days("last_login_date", _SNAPSHOT)} AS days_since_last_login,
           total_transactions * 30.4e0 / (customer_tenure + 1e-6) AS transactions_per_month,
           login_frequency * 30.4e0 / (customer_tenure + 1e-6) AS logins_per_month,
           spending_volatility / nullif(avg_transaction + 1e-6, 0) AS relative_volatility,
           CASE WHEN complaints > 0 THEN 1 ELSE 0 END AS has_complained,
           CASE WHEN round(total_amount_spent, 6)
                     > (SELECT quantile_cont(round(total_amount_spent, 6), 0.75) FROM joined)
                THEN 1 ELSE 0 END AS high_spender,
           {age_group("age")} AS age_group
    FROM joined)
SELECT * REPLACE ({", ".join(f"coalesce({number(name)}, 0) AS {name}" for name in NUMERIC_FEATURES)}) FROM derived"""

CUSTOMER_FEATURES = f"SELECT * REPLACE (coalesce(churn, 0) AS churn) FROM ({_FEATURES_WITH_NULLABLE_LABEL})"

DEDUPLICATED_CUSTOMER_FEATURES = f"""
WITH one_per_customer AS (
    SELECT * FROM customer_demographics WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY age DESC NULLS LAST, gender DESC NULLS LAST,
        marital_status DESC NULLS LAST, income_level DESC NULLS LAST, occupation DESC NULLS LAST,
        {number("account_balance")} DESC NULLS LAST, paperless DESC NULLS LAST) = 1),
one_per_transaction AS ({LATEST_TRANSACTIONS}),
one_per_contact AS (
    SELECT * FROM customer_service WHERE interaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY received_at DESC, customer_id DESC NULLS LAST,
        interaction_date DESC NULLS LAST, interaction_type DESC NULLS LAST) = 1),
one_online_row AS ({_CURRENT_ONLINE_ROWS}),
one_label AS (SELECT customer_id, max(churn_status) AS churn_status FROM churn_status GROUP BY customer_id)
SELECT * FROM (
    WITH customer_demographics AS (FROM one_per_customer), transaction_history AS (FROM one_per_transaction),
         customer_service AS (FROM one_per_contact), online_activity AS (FROM one_online_row),
         churn_status AS (FROM one_label)
    SELECT * FROM ({_FEATURES_WITH_NULLABLE_LABEL}))"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
WITH events AS (
    SELECT *, {parse_timestamp("transaction_date")} AS paid_at, paid_at AS happened_at FROM transaction_history
    UNION ALL BY NAME
    SELECT *, {parse_timestamp("interaction_date")} AS happened_at FROM customer_service)
SELECT customer_id, as_of, {_SPEND_MEASURES},
       {days("max(paid_at)", "as_of")} AS days_since_last_transaction,
       {days("min(paid_at)", "as_of")} AS customer_tenure, {_CONTACT_MEASURES}
FROM events
JOIN generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS months(as_of)
    ON happened_at < as_of AND received_at < as_of
WHERE customer_id IS NOT NULL GROUP BY customer_id, as_of"""
