"""Ranks and running totals over groups of any size.

A window over a model, a class or a whole table runs in a single task. To avoid that, rows are first split into ranges of
roughly equal size (``RANGE_COLUMN``, which increases with the sort order). The window is then partitioned by group and
range, and offsets for the preceding ranges are joined from a summary with one row per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    xxhash64,
)

from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.functions.names import named
from holdfast.runtime.scratch import checkpoint
from holdfast.runtime.session import shuffle_partitions

RANGE_COLUMN = "_range"
# Using several ranges per task reduces skew from hash partitioning collisions.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 30


def _range_count(df: DataFrame) -> int:
    return _RANGES_PER_TASK * shuffle_partitions(df.sparkSession)


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a non-null numeric column into ranges with roughly equal row counts.

    They come from a sample sized by the number of ranges, not rows, and affect only partition balance, never results.
    """
    sample_size = _SAMPLES_PER_RANGE * _range_count(df)
    sample = df.select(col(column).cast("double")).sample(
        sample_size / max(df.count(), sample_size), seed=DEFAULT_SEED
    )
    return (
        sample.limit(2 * sample_size)
        .toArrow()[0]
        .sort()
        .to_pylist()[::_SAMPLES_PER_RANGE]
    )


def assign_ranges_by_value(
    df: DataFrame, column: str, boundaries: Sequence[float], descending: bool = False
) -> DataFrame:
    """Add ``RANGE_COLUMN`` by bucketing a non-null numeric column.

    Equal values share a range, so aggregate heavily duplicated values first to avoid skew.
    """
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    # Adding 0.0 turns -0.0 into 0.0; the two are equal in SQL but not in Bucketizer's binary search.
    normalised = df.withColumn("_number", col(column).cast("double") + 0.0)
    bucketizer = Bucketizer(
        splits=splits, inputCol="_number", outputCol="_bucket", handleInvalid="keep"
    )
    bucket = col("_bucket").cast("int")
    return (
        bucketizer.transform(normalised)
        .withColumn(RANGE_COLUMN, -bucket if descending else bucket)
        .drop("_number", "_bucket")
    )


def assign_ranges_by_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``RANGE_COLUMN`` for any sort order. Boundaries are sampled, so a checkpoint keeps the ranges stable."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(RANGE_COLUMN, spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total, including the current row, and its group total as ``<name>_overall``.

    ``df`` must have ``RANGE_COLUMN`` and be deterministic, because it is read twice. Group columns must not be null.
    """
    keys = [*groups, RANGE_COLUMN]
    group_window = Window.partitionBy(*groups)
    range_window = group_window.orderBy(RANGE_COLUMN)
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    range_totals = df.groupBy(*keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    summary = range_totals.select(
        *keys,
        *(
            (F.sum(name).over(range_window) - col(name)).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures),
    )
    local_totals = df.withColumns(
        {name: F.sum(measure).over(row_window) for name, measure in measures.items()}
    )
    return local_totals.join(summary, keys).select(
        *map(named, df.columns),
        *((col(name) + col(f"_before_{name}")).alias(name) for name in measures),
        *(f"{name}_overall" for name in measures),
    )


def with_lag_and_lead(
    df: DataFrame, groups: Sequence[str], sort_key: Column, value: Column
) -> DataFrame:
    """Add the lag and lead of ``value`` as ``previous`` and ``next``, in ascending order of a unique ``sort_key``."""
    keys = [*groups, RANGE_COLUMN]
    range_window = Window.partitionBy(*groups).orderBy(RANGE_COLUMN)
    row_window = Window.partitionBy(*keys).orderBy(sort_key)
    endpoints = df.groupBy(*keys).agg(
        min_by(value, sort_key).alias("first"), max_by(value, sort_key).alias("last")
    )
    prev_range_last = lag("last").over(range_window)
    next_range_first = lead("first").over(range_window)
    boundary_values = endpoints.select(
        *keys, prev_range_last.alias("_left"), next_range_first.alias("_right")
    )
    local_values = df.withColumns(
        {"previous": lag(value).over(row_window), "next": lead(value).over(row_window)}
    )
    lag_lead_cols = {
        "previous": coalesce("previous", "_left"),
        "next": coalesce("next", "_right"),
    }
    return (
        local_values.join(boundary_values, keys)
        .withColumns(lag_lead_cols)
        .drop("_left", "_right")
    )


def with_rank(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a global 1-based row number in ``order_by`` order, and the total row count as ``<output_col>_overall``."""
    return with_running_totals(
        assign_ranges_by_sort(df, order_by), [], order_by, {output_col: lit(1)}
    ).drop(RANGE_COLUMN)


def with_shuffled_rank(
    df: DataFrame,
    groups: Sequence[str],
    key: str,
    output_col: str,
    seed: int,
    purpose: str,
) -> DataFrame:
    """Number each group's rows from 1 in a random order determined by ``seed``, ``purpose`` and the unique ``key``."""
    randomised = df.withColumn("_draw", uniform(seed, purpose, col(key)))
    bucketed = randomised.withColumn(
        RANGE_COLUMN, floor(col("_draw") * _range_count(df))
    )
    return with_running_totals(
        bucketed, groups, [col("_draw"), col(key)], {output_col: lit(1)}
    ).drop(RANGE_COLUMN, "_draw")


def with_row_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique surrogate key that depends on row content, not on physical layout."""
    # Duplicate rows are interchangeable; the source partition id is only used to spread them across ranges.
    tagged = df.withColumns(
        {"_content": xxhash64("*"), "_origin": spark_partition_id()}
    )
    return with_rank(tagged, [col("_content"), col("_origin")], output_col).drop(
        "_content", "_origin", f"{output_col}_overall"
    )
