from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when
from holdfast.plans import incremental
from holdfast.runtime.limits import create_small_dataframe
from holdfast.sources.merge_table import MergeTable
from tests.helpers import assert_rows_equal
from tests.worked_example import (
    EXPECTED_FEATURES,
    collect_sorted_by_customer,
    create_customer_tables,
)

ONLINE_ACTIVITY_SCHEMA = "customer_id bigint, last_login_date string, login_frequency bigint, service_usage string"


def create_counter_table(spark, path, **options):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergeTable(spark, path, "id bigint, n bigint", ["id"], sum_by_id, **options)


def create_increments_df(spark, keys):
    return spark.range(keys, numPartitions=1).withColumn("n", lit(1).cast("bigint"))


def test_apply_is_idempotent_and_atomic(spark, out):
    table = create_counter_table(spark, out)
    assert table.read().count() == 0
    assert table.apply("first", create_increments_df(spark, 2))
    assert not create_counter_table(spark, out).apply(
        "first", create_increments_df(spark, 2)
    )
    with pytest.raises(Exception, match="stopped"):
        table.apply(
            "second",
            create_increments_df(spark, 3).withColumn(
                "n", when(col("id") < 2, col("n")).otherwise(raise_error("stopped"))
            ),
        )
    assert_rows_equal(table.read(), [(0, 1), (1, 1)])
    assert table.apply("second", create_increments_df(spark, 3))
    assert_rows_equal(table.read(), [(0, 2), (1, 2), (2, 1)])
    assert [table.holds(batch_id) for batch_id in ("first", "second", "third", 0)] == [
        True,
        True,
        False,
        False,
    ]


def test_compacts_small_batches_without_rewriting_large_history(spark, out):
    table = create_counter_table(spark, out, max_parts=2)
    table.apply("history", create_increments_df(spark, 50_000))
    (history_dir,) = table.live_folders()
    assert [
        table.apply(batch_id, create_increments_df(spark, 1))
        for batch_id in (0, 1, 1, 0, 2)
    ] == [True, True, False, False, True]
    assert len(table.live_folders()) == 2 and table.live_folders()[0] == history_dir
    table.compact()
    (compacted_dir,) = table.live_folders()
    assert_rows_equal(
        spark.read.parquet(compacted_dir).agg(count("*"), F.max("n")), [(50_000, 4)]
    )


@pytest.mark.parametrize("max_keys", [1, 100])
def test_large_history_read_matches_with_and_without_key_broadcast(
    spark, out, monkeypatch, max_keys
):
    monkeypatch.setattr("holdfast.sources.merge_table._LARGE_HISTORY_BYTES", 0)
    monkeypatch.setattr("holdfast.sources.merge_table._MAX_BROADCAST_KEYS", max_keys)
    table = create_counter_table(spark, out)
    for batch_id, keys in enumerate([(1, 2, None), (2, 3, None)]):
        table.apply(
            batch_id,
            create_small_dataframe(
                spark, [(key, 1) for key in keys], "id bigint, n bigint"
            ),
        )
    assert_rows_equal(table.read(), [(1, 1), (2, 2), (3, 1), (None, 2)])


def test_retry_after_failed_refresh_applies_batch_exactly_once(spark, out, monkeypatch):
    tables = create_customer_tables(spark)
    first_batch = tables._replace(
        transactions=tables.transactions.filter("transaction_id = 102"),
        service=tables.service.limit(0),
    )
    second_batch = tables._replace(
        transactions=tables.transactions.filter("transaction_id <> 102")
    )
    assert collect_sorted_by_customer(
        incremental.refresh_features(out, "first", first_batch)
    )["total_transactions"] == [1, 0, 0, 0, 0, 0]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "features_from_totals", lambda *_: 1 / 0)
        incremental.refresh_features(out, "second", second_batch)
    for batch_id, batch in [("second", second_batch), ("first", first_batch)]:
        actual = collect_sorted_by_customer(
            incremental.refresh_features(out, batch_id, batch)
        )
        for column, expected in EXPECTED_FEATURES.items():
            assert actual[column] == pytest.approx(expected, abs=1e-6), column
    assert len(list(Path(out).glob("features/version-*"))) == 2
