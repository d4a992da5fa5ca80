"""Test data for six fictional customers, with hand-calculated expected features."""

from holdfast.runtime.limits import create_small_dataframe
from holdfast.sources.tables import CustomerTables

TABLES = {
    "customer_demographics": (
        "customer_id bigint, age bigint, gender string",
        [
            (1, 30, "a"),
            (2, 31, "b"),
            (3, 17, None),
            (4, 70, "b"),
            (5, 71, "a"),
            (6, None, "c"),
        ],
    ),
    "transaction_history": (
        "customer_id bigint, transaction_id bigint, transaction_date string, amount_spent double",
        [
            (1, 101, "2024-01-01", 10.0),
            (1, 102, "2024-01-09", 30.0),
            (2, 103, "2024-01-06", 100.0),
            (3, 104, "junk", 50.0),
            (4, 105, "2024-01-02", None),
            (99, 106, "2024-01-10", 999.0),
        ],
    ),
    "customer_service": (
        "customer_id bigint, interaction_id bigint, interaction_date string, interaction_type string",
        [
            (1, 201, "2024-01-03", "Complaint"),
            (1, 202, "2024-01-04", "Inquiry"),
            (2, 203, "2024-01-05", "complaint"),
            (3, None, "2024-01-05", "Inquiry"),
        ],
    ),
    "online_activity": (
        "customer_id bigint, last_login_date string, login_frequency bigint",
        [
            (1, "2024-01-08 18:00:00", 10),
            (2, "2024-01-01 00:00:00", 4),
            (3, "junk", 7),
            (5, "2024-01-05", 3),
        ],
    ),
    "churn_status": (
        "customer_id bigint, churn_status int",
        [(1, 0), (2, 1), (3, 0), (4, 1), (5, 0)],
    ),
}

# Values are ordered by customer_id. The snapshot date is 2024-01-11, derived from the transaction of
# customer 99, who has no demographics record. The spend quantile is 62.5.
EXPECTED_FEATURES = {
    "age": [30, 31, 17, 70, 71, 0],
    "total_transactions": [2, 1, 1, 1, 0, 0],
    "total_amount_spent": [40, 100, 50, 0, 0, 0],
    "avg_transaction": [20, 100, 50, 0, 0, 0],
    "spending_volatility": [14.142136, 0, 0, 0, 0, 0],
    "days_since_last_transaction": [2, 5, 0, 9, 0, 0],
    "customer_tenure": [10, 5, 0, 9, 0, 0],
    "total_interactions": [2, 1, 0, 0, 0, 0],
    "complaints": [1, 0, 0, 0, 0, 0],
    "complaint_ratio": [0.5, 0, 0, 0, 0, 0],
    "login_frequency": [10, 4, 7, 0, 3, 0],
    "churn": [0, 1, 0, 1, 0, 0],
    "days_since_last_login": [2, 10, 0, 0, 6, 0],
    "transactions_per_month": [6.079999, 6.079999, 0, 3.377777, 0, 0],
    "logins_per_month": [30.399997, 24.319995, 0, 0, 0, 0],
    "relative_volatility": [0.707107, 0, 0, 0, 0, 0],
    "has_complained": [1, 0, 0, 0, 0, 0],
    "high_spender": [0, 1, 0, 0, 0, 0],
    "age_group": ["Young Adult", "Adult", None, "Senior", None, None],
}


def create_customer_tables(spark) -> CustomerTables:
    return CustomerTables.of(
        {
            name: create_small_dataframe(spark, rows, schema)
            for name, (schema, rows) in TABLES.items()
        }
    )


def collect_sorted_by_customer(df) -> dict[str, list]:
    return df.toArrow().sort_by("customer_id").to_pydict()
