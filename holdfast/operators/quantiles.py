"""Exact quantiles without a full sort or collecting all values into a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
)

from holdfast.functions.numbers import floor_divide
from holdfast.operators.joins import ROWS_PER_TASK, lookup_join
from holdfast.operators.ordering import assign_ranges_by_sort, with_running_totals
from holdfast.runtime.scratch import computed
from holdfast.runtime.session import shuffle_partitions

# The quantile sketch has a relative rank error of at most 1 / ACCURACY.
ACCURACY = 4000
# A bracket extends three times that error on either side of the target rank.
_MARGIN = 3 / ACCURACY
_SUMMARY_STATS = ("n", "least", "greatest", "deviation")


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to fewer partitions to bound the number of partial sketches merged per group."""
    return df.coalesce(4 * shuffle_partitions(df.sparkSession))


def _summarize_groups(
    values: DataFrame, levels: Sequence[float], groups: Sequence[str]
) -> DataFrame:
    """Materialize per-group summary statistics and ``brackets``, the lower and upper bounds of each quantile."""
    bracket_levels = [
        min(max(level + sign * _MARGIN, 0.0), 1.0)
        for level in levels
        for sign in (-1, 1)
    ]
    summary = (
        coalesce_for_sketching(values)
        .groupBy(*groups)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            stddev_samp("value").alias("deviation"),
            # In a small group the margin would be only a row or two, so skip the brackets and sort all its values.
            when(
                count("*") > 2 * ACCURACY,
                percentile_approx("value", bracket_levels, ACCURACY),
            ).alias("brackets"),
        )
    )
    return computed(summary)


def exact_quantiles(
    df: DataFrame,
    column: str,
    levels: Mapping[str, float | Fraction],
    groups: Sequence[str] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Compute the named quantiles, ``n``, ``least``, ``greatest`` and ``deviation`` per group, ignoring nulls.

    Quantile q is the value at position ``q * (n - 1)`` in ascending order, interpolated linearly. The first pass uses a
    sketch to bracket each position. The second pass only counts the rows below a bracket, and sorts the distinct values
    inside it: in a single task if they are guaranteed to be few, otherwise with range partitioning.

    If ``interpolate`` is false, each level must be a ``Fraction`` and quantile q is the ``ceil(q * n)``-th value.
    """
    value = col("value")
    n = col("n")
    level_index = col("level_no")
    values = df.select(*groups, col(column).cast("double").alias("value")).filter(
        value.isNotNull()
    )
    summary = _summarize_groups(values, list(map(float, levels.values())), groups)

    lower_bound = coalesce(col("brackets")[2 * level_index], "least")
    upper_bound = coalesce(col("brackets")[2 * level_index + 1], "greatest")
    per_level = lookup_join(values, summary, groups).withColumn(
        "level_no", explode(lit(list(range(len(levels)))))
    )
    # Null out values below the bracket so they aggregate into a single row that sorts first.
    bracketed = per_level.filter(value <= upper_bound).withColumn(
        "value", when(value >= lower_bound, value)
    )
    bracket_keys = [*groups, "level_no"]
    counts = bracketed.groupBy(*bracket_keys, *_SUMMARY_STATS, "value").agg(
        count("*").alias("rows")
    )
    if summary.filter(n * 3 * _MARGIN > ROWS_PER_TASK).isEmpty():
        running_counts = counts.withColumn(
            "reached",
            F.sum("rows").over(Window.partitionBy(*bracket_keys).orderBy(value)),
        )
    else:
        partitioned = assign_ranges_by_sort(counts, [*map(col, bracket_keys), value])
        running_counts = with_running_totals(
            partitioned, bracket_keys, [value], {"reached": col("rows")}
        )

    def value_at(index: int, position: Column) -> Column:
        return F.min(when((level_index == index) & (col("reached") > position), value))

    def build_quantile_expr(index: int, level: float | Fraction) -> Column:
        if not interpolate:
            return value_at(
                index, floor_divide(n * level.numerator - 1, lit(level.denominator))
            )
        position = (n - 1) * float(level)
        lower = value_at(index, floor(position))
        upper = value_at(index, ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    quantiles = (
        build_quantile_expr(index, level).alias(name)
        for index, (name, level) in enumerate(levels.items())
    )
    return running_counts.groupBy(*groups, *_SUMMARY_STATS).agg(*quantiles)


def exact_quantile(df: DataFrame, column: str, level: float) -> float | None:
    """Return one exact quantile of a column over all rows, or ``None`` if it has no non-null values."""
    rows = exact_quantiles(df, column, {"quantile": level}).collect()
    return rows[0]["quantile"] if rows else None


def approximate_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], accuracy: int = ACCURACY
) -> DataFrame:
    """Return the exact ``count`` and an ``estimate`` per ``percent_level`` (rank error at most ``1 / accuracy``)."""
    summary = coalesce_for_sketching(df).agg(
        count(column).alias("count"),
        percentile_approx(
            column, [percent / 100 for percent in percents], accuracy
        ).alias("estimates"),
    )
    levels = summary.select(
        "*", posexplode(lit(list(percents))).alias("index", "percent_level")
    )
    return levels.select(
        "percent_level", "count", get("estimates", "index").alias("estimate")
    )
