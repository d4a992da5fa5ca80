import numpy as np
import pytest
from pyspark.sql.functions import lit

from holdfast.operators.features import FeatureRules, build_feature_table
from holdfast.plans import quality
from holdfast.plans.common_sql import text
from holdfast.sources.tables import CustomerTables
from tests.helpers import run_sql
from tests.worked_example import (
    EXPECTED_FEATURES,
    collect_sorted_by_customer,
    create_customer_tables,
)


def test_applies_custom_rules_and_preserves_extra_columns(spark):
    tables = create_customer_tables(spark)
    tables = tables._replace(
        online=tables.online.withColumns({"gender": lit("online"), "age": lit(1)}),
        labels=tables.labels.withColumns(
            {"offers.sent": lit(2), "complaints": lit(9), "age_group": lit("own")}
        ),
    )
    rules = FeatureRules(
        complaint="complaint",
        high_spender_quantile=0.25,
        missing_age_label="Missing",
        fill_label=False,
    )
    actual = collect_sorted_by_customer(build_feature_table(tables, rules))
    assert actual["gender_x"][0] == "a" and actual["gender_y"][0] == "online"
    assert actual["age"] == EXPECTED_FEATURES["age"] and actual["age_y"] == [
        1,
        1,
        1,
        0,
        1,
        0,
    ]
    assert actual["offers.sent"] == [2, 2, 2, 2, 2, 0]
    assert actual["complaints_x"][0] == 9 and actual["age_group_x"][0] == "own"
    assert actual["complaints"] == [0, 1, 0, 0, 0, 0]
    assert actual["high_spender"] == [1, 1, 1, 0, 0, 0]
    assert actual["age_group"][2] == "Missing" and actual["churn"][5] is None


def test_retains_customers_when_other_tables_are_empty(spark):
    demographics_df, *other_dfs = create_customer_tables(spark)
    actual = collect_sorted_by_customer(
        build_feature_table(
            CustomerTables(demographics_df, *(df.limit(0) for df in other_dfs))
        )
    )
    assert actual["customer_id"] == [1, 2, 3, 4, 5, 6]
    assert all(
        actual[name] == [0] * 6
        for name in EXPECTED_FEATURES
        if not name.startswith("age")
    )


def test_approximate_category_counts_are_within_tolerance(spark, awkward_dir):
    estimates = quality.category_count_approx(spark, awkward_dir).collect()
    assert len(estimates) == 12
    for table, column, non_null_count, distinct_count in estimates:
        sql = f"SELECT count({text(column)}) AS present, count(DISTINCT {text(column)}) AS different FROM {table}"
        (expected,) = run_sql(sql, awkward_dir).to_pylist()
        assert non_null_count == expected[
            "present"
        ] and distinct_count == pytest.approx(expected["different"], rel=0.03)
