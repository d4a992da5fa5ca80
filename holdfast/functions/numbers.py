"""Column expressions for ratios, flags, binning and numeric literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    lit,
    split,
    stddev_pop,
    try_divide,
    when,
)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def monthly_rate(
    count: Column, days: Column, days_per_month: float, epsilon: float
) -> Column:
    """Convert a count over ``days`` to a monthly rate. ``epsilon`` avoids division by zero when ``days`` is 0."""
    return try_divide(count * days_per_month, days + epsilon)


def coefficient_of_variation(stddev: Column, mean: Column, epsilon: float) -> Column:
    """Compute the coefficient of variation. ``epsilon`` avoids division by zero when the mean is 0."""
    return try_divide(stddev, mean + epsilon)


def stddev_pop_or_zero(value: Column) -> Column:
    """Compute the population stddev. Constant groups get exactly 0, avoiding rounding error from partial aggregates."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def flag_above(value: Column, threshold: Column | float | None = 0) -> Column:
    """Return 1 if the value is strictly above the threshold and 0 otherwise, including when either is null."""
    return when(value > threshold, 1).otherwise(0)


def right_closed_bins(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    default: str | None = None,
) -> Column:
    """Return ``labels[i]`` for values in ``(edges[i], edges[i + 1]]``, or ``default`` if out of range or null."""
    bin_exprs = [
        when((value > lower) & (value <= upper), label)
        for lower, upper, label in zip(edges[:-1], edges[1:], labels, strict=True)
    ]
    return coalesce(*bin_exprs, lit(default))


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative counts using exact integer division."""
    return call_function("div", numerator, denominator)


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-value))


def array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` from a single literal, avoiding the per-element JVM calls that ``lit`` would make."""
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")
