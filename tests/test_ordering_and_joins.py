from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from holdfast.operators.joins import left_join_all, lookup_join
from holdfast.operators.ordering import (
    RANGE_COLUMN,
    compute_range_boundaries,
    assign_ranges_by_value,
    with_running_totals,
    with_row_id,
)
from holdfast.operators.quantiles import exact_quantile, exact_quantiles
from holdfast.runtime.session import session_settings
from tests.helpers import assert_rows_equal

FIXED_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_running_totals_match_cumulative_sum_with_balanced_ranges(spark):
    rng = np.random.default_rng(0)
    input_pdf = pd.DataFrame(
        {
            "g": rng.random(3000) < 0.9,
            "x": 0.5 + 1e-12 * rng.permutation(3000),
            "amount": rng.integers(9, size=3000),
        }
    )
    df = spark.createDataFrame(input_pdf)
    ranged_df = assign_ranges_by_value(
        df, "x", compute_range_boundaries(df, "x"), descending=True
    )
    totals_pdf = with_running_totals(
        ranged_df, ["g"], [col("x").desc()], {"total": col("amount")}
    ).toPandas()
    amounts_by_group = totals_pdf.sort_values("x", ascending=False).groupby("g")[
        "amount"
    ]
    assert (totals_pdf["total"] == amounts_by_group.cumsum().sort_index()).all()
    assert (
        totals_pdf["total_overall"] == amounts_by_group.transform("sum").sort_index()
    ).all()
    assert totals_pdf[RANGE_COLUMN].value_counts().max() < len(input_pdf) / 10


@pytest.mark.parametrize("rows_per_task", [10, 10**6])
def test_exact_quantiles_match_numpy(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr("holdfast.operators.quantiles.ROWS_PER_TASK", rows_per_task)
    rng = np.random.default_rng(1)
    groups = {
        "large": rng.normal(size=30_002),
        "tied": np.r_[np.zeros(21_009), rng.random(8991)],
        "small": rng.normal(size=1001),
        "pair": [1, 9],
        "one": [4],
    }
    df = spark.createDataFrame(
        [(name, float(x)) for name, values in groups.items() for x in values]
        + [("one", None)],
        "g string, x double",
    )
    probabilities = {"lowest": 0.0, "median": 0.5, "odd": 0.7003, "highest": 1.0}
    expected = [
        (
            name,
            len(values),
            *map(float, np.quantile(values, list(probabilities.values()))),
        )
        for name, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(df, "x", probabilities, ["g"]).select("g", "n", *probabilities),
        expected,
    )
    assert exact_quantile(df.where("x IS NULL"), "x", 0.5) is None


def test_row_ids_are_unique_for_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(600).select(least("id", lit(400)).alias("value"))
    rows_with_ids = sorted(with_row_id(df, "no").collect())
    assert sorted(row_id for _, row_id in rows_with_ids) == list(range(1, 601))
    assert rows_with_ids == sorted(with_row_id(df.repartition(5), "no").collect())


def create_keyed_df(spark, value_column, counts_by_key):
    rows = [(key, i % 7) for key, count in counts_by_key.items() for i in range(count)]
    return spark.createDataFrame(rows, f"key bigint, {value_column} int")


def test_salted_join_matches_unsalted_join_with_skew_on_either_side(spark):
    base_df = create_keyed_df(
        spark, "a", {1: 90, 2: 1, 3: 2, 4: 1, 5: 6, 6: 40, None: 50}
    )
    skewed_b_df = create_keyed_df(spark, "b", {1: 2, 2: 80, 5: 6, 7: 60, None: 30})
    skewed_c_df = create_keyed_df(spark, "c", {2: 2, 3: 70, 5: 6})
    unique_key_df = create_keyed_df(spark, "d", dict.fromkeys([1, 2, 4, None], 1))
    expected_df = (
        base_df.join(unique_key_df, "key", "left")
        .join(skewed_b_df, "key", "left")
        .join(skewed_c_df, "key", "left")
    )
    salted_df = left_join_all(
        base_df,
        ["key"],
        unique=[unique_key_df],
        repeating=[skewed_b_df, skewed_c_df],
        rows_per_task=3,
    )
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_distributes_hot_key_across_partitions(spark, hot_key):
    base_df = spark.range(9000).select(
        when(col("id") < 1000, col("id")).otherwise(hot_key).alias("key"), "id"
    )
    with session_settings(spark, FIXED_SHUFFLE_CONF):
        joined_df = left_join_all(
            base_df,
            ["key"],
            unique=[spark.range(1000).selectExpr("id AS key", "id AS b")],
            rows_per_task=100,
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("b"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 3000


@pytest.mark.parametrize("max_rows", [1, 100])
def test_lookup_join_matches_left_join_with_and_without_broadcast(spark, max_rows):
    df = create_keyed_df(spark, "a", {1: 3, 2: 1, None: 1})
    lookup_df = create_keyed_df(spark, "b", {1: 1, 3: 1})
    assert Counter(lookup_join(df, lookup_df, ["key"], max_rows).collect()) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )


def test_join_redistributes_duplicate_rows_from_single_partition(spark):
    base_df = spark.range(8000, numPartitions=1).selectExpr("least(id, 0) AS key")
    with session_settings(spark, FIXED_SHUFFLE_CONF):
        joined_df = left_join_all(
            base_df,
            ["key"],
            repeating=[create_keyed_df(spark, "b", {0: 2})],
            rows_per_task=100,
        )
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 6000
