from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from holdfast.learning.scaling import Standardizer
from holdfast.operators.calibration import fit_sigmoids
from holdfast.operators.insight import compute_univariate_stats
from holdfast.runtime.limits import create_small_dataframe
from tests.helpers import assert_rows_equal


def test_detects_constant_columns_across_uneven_partitions(spark):
    partition_dfs = [
        spark.range(size, numPartitions=1) for size in (1100, 900, 170, 110)
    ]
    columns = "1 AS g", "4.99d AS fee", "0.7d AS margin", "int(id % 2) AS churn"
    df = reduce(DataFrame.union, partition_dfs).selectExpr(*columns)
    assert df.select(
        *Standardizer.fit(df, ["fee", "margin"]).standardized()
    ).distinct().collect() == [(0, 0)]
    assert fit_sigmoids(df.withColumnRenamed("churn", "actual"), ["g"]).isEmpty()
    assert (
        compute_univariate_stats(df, ["fee", "margin"])
        .filter("correlation IS NULL")
        .count()
        == 2
    )


def test_standardizer_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(1e9 + 1, 0.1), (1e9 + 3, 0.1), (None, 0.1)], "x double, same double"
    ).repartition(3)
    scaler = Standardizer.fit(df, ["x", "same"])
    assert_rows_equal(
        df.withColumn("same", lit(7.0)).select(*scaler.standardized()),
        [(-1.0, 0.0), (1.0, 0.0), (0.0, 0.0)],
    )
