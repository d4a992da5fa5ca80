"""DuckDB SQL queries for data quality checks on the raw tables."""

from holdfast.plans.common_sql import (
    RAW_COLUMNS,
    number,
    text,
    parse_timestamp,
    union_all,
)


def _column_profile(table: str, position: int, column: str, kind: str) -> str:
    value_expr = {
        "numeric": number(column),
        "categorical": text(column),
        "other": column,
    }[kind]
    numeric_expr = value_expr if kind == "numeric" else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no, '{kind}' AS column_kind,
           count(*) AS row_count, {len(RAW_COLUMNS[table])} AS column_count, count(*) - count({value_expr}) AS missing_count,
           CAST(min({numeric_expr}) AS DOUBLE) AS min_value, CAST(max({numeric_expr}) AS DOUBLE) AS max_value
    FROM {table}"""


COLUMN_PROFILES = union_all(
    [
        _column_profile(table, position, column, kind)
        for table, columns in RAW_COLUMNS.items()
        for position, (column, kind) in enumerate(columns.items(), 1)
    ]
)


def _key_audit(table: str) -> str:
    all_columns = ", ".join(
        number(name) if kind == "numeric" else name
        for name, kind in RAW_COLUMNS[table].items()
    )
    return f"""
    WITH ids AS (SELECT customer_id, count(*) AS copies FROM {table} WHERE customer_id IS NOT NULL GROUP BY ALL)
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table} WHERE customer_id IS NULL) AS null_key_rows,
           (SELECT count(*) FROM ids) AS distinct_keys,
           (SELECT count(*) FROM ids WHERE copies > 1) AS repeated_keys,
           (SELECT coalesce(max(copies), 0) FROM ids) AS max_rows_per_key,
           (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {all_columns} FROM {table}))
               AS repeated_rows,
           (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT)
            FROM ids ANTI JOIN customer_demographics USING (customer_id)) AS orphan_rows,
           (SELECT count(DISTINCT customer_id) FROM customer_demographics ANTI JOIN ids USING (customer_id))
               AS customers_without_rows"""


KEY_AUDIT = union_all([_key_audit(table) for table in RAW_COLUMNS])

TRANSACTIONS_BY_PERIOD = f"""
SELECT CASE WHEN transaction_date IS NULL THEN 'missing' WHEN paid_at IS NULL THEN 'unreadable'
            ELSE strftime(paid_at, '%Y-%m') END AS period,
       count(*) AS row_count, count(amount) AS amount_count, coalesce(sum(amount), 0) AS total_amount,
       min(paid_at) AS first_time, max(paid_at) AS last_time
FROM (SELECT *, {parse_timestamp("transaction_date")} AS paid_at, {number("amount_spent")} AS amount FROM transaction_history)
GROUP BY ALL"""
