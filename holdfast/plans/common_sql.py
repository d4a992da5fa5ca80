"""SQL fragments shared by the reports' DuckDB queries. The queries read each table through a view of the same name."""

from holdfast.functions.missing import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

# The columns of the five raw tables, classified as numeric, categorical or other.
RAW_COLUMNS = {
    "customer_demographics": {
        "customer_id": "numeric",
        "age": "numeric",
        "gender": "categorical",
        "marital_status": "categorical",
        "income_level": "categorical",
        "occupation": "categorical",
        "account_balance": "numeric",
        "paperless": "other",
    },
    "transaction_history": {
        "customer_id": "numeric",
        "transaction_id": "numeric",
        "transaction_date": "categorical",
        "amount_spent": "numeric",
        "product_category": "categorical",
        "received_at": "other",
    },
    "customer_service": {
        "customer_id": "numeric",
        "interaction_id": "numeric",
        "interaction_date": "categorical",
        "interaction_type": "categorical",
        "resolution_status": "categorical",
        "agent_note": "categorical",
        "received_at": "other",
    },
    "online_activity": {
        "customer_id": "numeric",
        "last_login_date": "categorical",
        "login_frequency": "numeric",
        "service_usage": "categorical",
    },
    "churn_status": {"customer_id": "numeric", "churn_status": "numeric"},
}


def parse_timestamp(column: str) -> str:
    """Return SQL that strictly parses an ISO date or datetime string as a timestamp, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND {column} >= '0001'
        THEN try_strptime({column}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""


def number(column: str) -> str:
    """Return SQL that replaces NaN with null in a numeric column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def text(column: str) -> str:
    """Return SQL that replaces missing-value tokens with null in a string column."""
    return f"CASE WHEN {column} NOT IN ({_MISSING_TOKENS_SQL}) THEN {column} END"


def days(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return (
        f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000) AS BIGINT)"
    )


def age_group(age: str, default: str = "NULL") -> str:
    """Return SQL that buckets ``age`` into right-closed age groups."""
    return f"""CASE WHEN {age} > 17 AND {age} <= 30 THEN 'Young Adult' WHEN {age} > 30 AND {age} <= 50 THEN 'Adult'
        WHEN {age} > 50 AND {age} <= 70 THEN 'Senior' ELSE {default} END"""


def union_all(statements: list[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def auc_by(relation: str, groups: str) -> str:
    """Return SQL for per-group class counts and rank-sum AUC over a relation with ``score`` and ``actual`` columns."""
    return f"""
    SELECT {groups}, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
           (sum(mean_rank) FILTER (actual = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {groups}, score) - 1) / 2 AS mean_rank
          FROM {relation})
    GROUP BY {groups}"""
