"""DuckDB SQL queries for imputation, encoding and scaling."""

from holdfast.plans.common_sql import days, number, text, union_all
from holdfast.plans.features_sql import CUSTOMER_FEATURES, NUMERIC_FEATURES
from holdfast.sources.tables import COHORT_FEATURES

_DEMOGRAPHIC_CATEGORICALS = ("gender", "marital_status", "income_level", "occupation")
_FEATURE_CATEGORICALS = (*_DEMOGRAPHIC_CATEGORICALS, "service_usage", "age_group")


def _impute_mean(column: str, fit_table: str) -> str:
    return f"coalesce(CAST({number(column)} AS DOUBLE), (SELECT avg({number(column)}) FROM {fit_table})) AS {column}"


def _impute_mode(column: str, fit_table: str) -> str:
    return f"""coalesce({text(column)}, (SELECT {column} FROM {fit_table} WHERE {text(column)} IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, {column} LIMIT 1)) AS {column}"""


def _impute_modes(columns: tuple[str, ...], fit_table: str) -> str:
    return ", ".join(_impute_mode(column, fit_table) for column in columns)


MEAN_IMPUTED_DEMOGRAPHICS = f"""
SELECT customer_id, {_impute_mean("age", "customer_demographics")}, {_impute_mean("account_balance", "customer_demographics")},
       raw.age IS NULL AS age_imputed, {number("raw.account_balance")} IS NULL AS balance_imputed
FROM customer_demographics AS raw"""

MODE_IMPUTED_DEMOGRAPHICS = f"""
SELECT customer_id, {_impute_modes(_DEMOGRAPHIC_CATEGORICALS, "customer_demographics")},
       {" + ".join(f"CAST({text('raw.' + name)} IS NULL AS INTEGER)" for name in _DEMOGRAPHIC_CATEGORICALS)} AS imputed_count
FROM customer_demographics AS raw"""

_CATEGORY_COUNTS = union_all(
    [
        f"""SELECT {position} AS column_no, '{name}' AS column_name, {name} AS category, count(*) AS row_count
        FROM filled GROUP BY ALL"""
        for position, name in enumerate(_DEMOGRAPHIC_CATEGORICALS)
    ]
)

CATEGORY_VOCABULARY = f"""
WITH filled AS ({MODE_IMPUTED_DEMOGRAPHICS})
SELECT column_name, category, column_name || '_' || category AS indicator_name,
       CAST(row_number() OVER (ORDER BY column_no, category) - 1 AS INTEGER) AS indicator_no, row_count
FROM ({_CATEGORY_COUNTS})"""

_SEEN_INDICATORS = ", ".join(
    f"CASE WHEN {name} IN (SELECT {name} FROM labelled) THEN '{name}_' || {name} END"
    for name in _DEMOGRAPHIC_CATEGORICALS
)

ENCODED_NEW_CUSTOMERS = f"""
WITH labels AS (SELECT customer_id FROM churn_status WHERE churn_status IS NOT NULL),
labelled AS (SELECT * FROM customer_demographics SEMI JOIN labels USING (customer_id)),
filled AS (
    SELECT customer_id, {_impute_mean("age", "labelled")}, {_impute_mean("account_balance", "labelled")},
           {_impute_modes(_DEMOGRAPHIC_CATEGORICALS, "labelled")}
    FROM customer_demographics ANTI JOIN labels USING (customer_id)),
named AS (SELECT customer_id, age, account_balance, [{_SEEN_INDICATORS}] AS slots FROM filled)
SELECT customer_id, age, account_balance, [slot FOR slot IN slots IF slot IS NOT NULL] AS indicators,
       CAST(len(slots) - list_count(slots) AS INTEGER) AS unseen_count
FROM named"""

PREPARED_FEATURES = f"""
WITH features AS MATERIALIZED (
    SELECT * REPLACE ({days("last_login_date", "TIMESTAMP '2025-01-15'")} AS days_since_last_login)
    FROM ({CUSTOMER_FEATURES})),
filled AS (
    SELECT customer_id, {", ".join(_impute_mean(name, "features") for name in NUMERIC_FEATURES)},
           {_impute_modes(_FEATURE_CATEGORICALS, "features")}, churn
    FROM features)
SELECT customer_id, {", ".join(NUMERIC_FEATURES)},
       [{", ".join(f"'{name}_' || {name}" for name in _FEATURE_CATEGORICALS)}] AS indicators,
       (SELECT CAST(18 + {" + ".join(f"count(DISTINCT {name})" for name in _FEATURE_CATEGORICALS)} AS INTEGER) FROM filled)
           AS feature_count,
       churn
FROM filled"""

_STANDARDIZED = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""
    for name in COHORT_FEATURES
)

STANDARDIZED_COHORT = f"SELECT row_id, {_STANDARDIZED}, churn FROM labelled_cohort"
