from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, transform

from holdfast.functions.dates import elapsed_days, parse_time, time_literal
from holdfast.functions.draws import standard_normal, uniform
from holdfast.functions.names import deduplicate_column_names, named
from holdfast.functions.numbers import right_closed_bins
from holdfast.sources.tables import with_dates_parsed
from tests.awkward_tables import DATE_STRINGS


def each(spark, values, column_fn, data_type="string"):
    inputs = array(*(lit(value).cast(data_type) for value in values))
    return (
        spark.range(1)
        .select(transform(inputs, lambda value: column_fn(value)))
        .first()[0]
    )


def test_parse_time_accepts_only_strict_iso_dates_by_default(spark):
    parsed = each(spark, DATE_STRINGS, parse_time)
    assert parsed[:4] == [datetime.fromisoformat(text) for text in DATE_STRINGS[:4]]
    assert parsed[4:] == [None] * (len(DATE_STRINGS) - 4)


def test_parse_time_uses_custom_format(spark):
    date_strings = ["10/03/2024 02:30", "31/02/2024 00:00", "2024-03-10", None]
    parsed = each(
        spark, date_strings, lambda text: parse_time(text, "dd/MM/yyyy HH:mm")
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30), None, None, None]


def test_elapsed_days_rounds_down_and_ignores_dst(spark):
    start_times = [
        "2024-03-09 12:00:00",
        "2024-03-09 12:00:01",
        "2024-03-10 12:00:00",
        "2024-03-10 12:00:01",
        "2024-03-11 12:00:00",
    ]
    end_time = time_literal(datetime(2024, 3, 10, 12))
    assert each(
        spark, start_times, lambda start: elapsed_days(start, end_time), "timestamp_ntz"
    ) == [1, 0, 0, -1, -1]


def test_right_closed_bins_include_upper_bound(spark):
    ages = [17, 18, 30, 31, 50, 51, None]
    binned = each(
        spark,
        ages,
        lambda age: right_closed_bins(age, [17, 30, 50], ["young", "adult"], "other"),
        "int",
    )
    assert binned == ["other", "young", "young", "adult", "adult", "other", "other"]


def test_random_samples_have_expected_moments_and_are_uncorrelated(spark):
    key = col("id")
    samples = np.array(
        spark.range(20_000)
        .select(
            uniform(1, "a", key), uniform(1, "b", key), standard_normal(1, "a", key)
        )
        .collect()
    )
    assert samples.mean(axis=0) == pytest.approx([0.5, 0.5, 0], abs=0.03)
    assert samples.var(axis=0) == pytest.approx([1 / 12, 1 / 12, 1], rel=0.05)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(3), abs=0.03)


def test_deduplicates_and_escapes_column_names(spark):
    assert deduplicate_column_names(["a_F", "a_f", "A_f", "Key"], taken=["key"]) == [
        "a_F",
        "a_f~2",
        "A_f~3",
        "Key~2",
    ]
    assert spark.range(1).toDF("a.b `c`").select(named("a.b `c`")).first()[0] == 0


def test_date_parsing_falls_back_to_extra_formats(spark):
    date_strings = [
        "2024-01-31",
        "01/02/2024",
        "2024-03-10T02:30:00",
        "1/2/2024",
        "31/02/2024",
        "01/02/0000",
        "01/02/2024 ",
    ]
    logins_df = spark.createDataFrame(
        [(text,) for text in date_strings], "last_login_date string"
    )
    parsed_df = with_dates_parsed(logins_df, ["dd/MM/yyyy", "yyyy-MM-dd'T'HH:mm:ss"])
    valid_dates = [
        datetime(2024, 1, 31),
        datetime(2024, 2, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert [timestamp for timestamp, in parsed_df.collect()] == [
        *valid_dates,
        None,
        None,
        None,
        None,
    ]
