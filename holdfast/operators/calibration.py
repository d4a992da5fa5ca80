"""Calibrate classifier margins into probabilities (Platt scaling) and evaluate score calibration.

The sigmoid is fitted by Newton's method with step halving (Lin, Lin and Weng, 2007). Each iteration runs a single
aggregation over all groups, and the per-group optimizer state is kept in a DataFrame.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from holdfast.functions.numbers import stddev_pop_or_zero, sigmoid
from holdfast.operators.joins import lookup_join
from holdfast.operators.ranking import class_count_aggregates, filter_evaluable_rows
from holdfast.runtime.scratch import computed

RELIABILITY_BANDS = 10

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error after a step this small is far smaller still.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12
_RIDGE = 1e-15


def _init_newton_state(margins: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Initialize each group's state: standardization statistics, sigmoid parameters, ``loss`` and the next step."""
    stats = margins.groupBy(*groups).agg(
        *class_count_aggregates(),
        avg("margin").alias("centre"),
        stddev_pop_or_zero(col("margin")).alias("scale"),
    )
    return stats.filter("positives > 0 AND negatives > 0 AND scale > 0").withColumns(
        {
            "slope": lit(0.0),
            "intercept": log((col("positives") + 1) / (col("negatives") + 1)),
            "loss": lit(float("inf")),
            "slope_step": lit(0.0),
            "intercept_step": lit(0.0),
        }
    )


def _newton_aggregates() -> list[Column]:
    """Return aggregate expressions for the loss, gradient and Hessian at the candidate parameters."""
    x = (col("margin") - col("centre")) / col("scale")
    logit = (
        (col("slope") + col("slope_step")) * x
        + col("intercept")
        + col("intercept_step")
    )
    target = expr(
        "if(actual = 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))"
    )
    loss = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))) - target * logit
    error = sigmoid(logit) - target
    weight = sigmoid(logit) * (1 - sigmoid(logit))
    return [
        avg(loss).alias("tried_loss"),
        avg(error * x).alias("by_slope"),
        avg(error).alias("by_intercept"),
        (avg(weight * x * x) + _RIDGE).alias("square"),
        avg(weight * x).alias("mixed"),
        (avg(weight) + _RIDGE).alias("constant"),
    ]


def _update_newton_state() -> dict[str, Column]:
    """Return column updates that accept the step and compute the next one, or halve the step if the loss increased."""
    determinant = "(square * constant - mixed * mixed)"
    updates = {
        "slope": ("slope + slope_step", "slope"),
        "intercept": ("intercept + intercept_step", "intercept"),
        "loss": ("tried_loss", "loss"),
        "slope_step": (
            f"(mixed * by_intercept - constant * by_slope) / {determinant}",
            "slope_step / 2",
        ),
        "intercept_step": (
            f"(mixed * by_slope - square * by_intercept) / {determinant}",
            "intercept_step / 2",
        ),
    }
    is_accepted = f"tried_loss <= loss + {_LOSS_TOLERANCE}"
    return {
        name: expr(f"if({is_accepted}, {accepted}, {rejected})")
        for name, (accepted, rejected) in updates.items()
    }


def fit_sigmoids(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Fit one sigmoid per group and return the class counts, ``slope``, ``intercept`` and ``log_loss``.

    ``df`` must have ``margin`` and ``actual``; the probability is ``1 / (1 + exp(-(slope * margin + intercept)))``.
    Groups with a single class or constant margins are skipped. There may be any number of groups, of any size.
    """
    margins = filter_evaluable_rows(df, "margin").select(*groups, "margin", "actual")
    state, converged, aggs, updates = (
        _init_newton_state(margins, groups),
        [],
        _newton_aggregates(),
        _update_newton_state(),
    )
    magnitude = greatest(F.abs("slope"), F.abs("intercept"), lit(1.0))
    is_converged = (
        greatest(F.abs("slope_step"), F.abs("intercept_step"))
        < _STEP_TOLERANCE * magnitude
    )
    for _ in range(_MAX_ITERATIONS):
        joined = lookup_join(margins, state, groups).filter(col("scale").isNotNull())
        state_cols = [
            first(name).alias(name) for name in state.columns if name not in groups
        ]
        new_state = computed(
            joined.groupBy(*groups)
            .agg(*state_cols, *aggs)
            .withColumns(updates)
            .select(state.columns)
        )
        converged.append(new_state.filter(is_converged))
        state = new_state.filter(~is_converged)
        if state.isEmpty():
            slope = (col("slope") + col("slope_step")) / col("scale")
            intercept = col("intercept") + col("intercept_step") - slope * col("centre")
            fit_cols = [
                slope.alias("slope"),
                intercept.alias("intercept"),
                col("loss").alias("log_loss"),
            ]
            return reduce(DataFrame.union, converged).select(
                *groups, "positives", "negatives", *fit_cols
            )
    raise ArithmeticError(
        f"The sigmoid fit did not converge in {_MAX_ITERATIONS} passes"
    )


def compute_reliability_curve(
    scored: DataFrame, groups: Sequence[str], n_bands: int = RELIABILITY_BANDS
) -> DataFrame:
    """Compare the mean score with the observed churn rate per group and non-empty probability ``band``."""
    score, actual = col("score"), col("actual")
    band = least(floor(score * n_bands), lit(n_bands - 1)).cast("int")
    return (
        filter_evaluable_rows(scored)
        .groupBy(*groups, band.alias("band"))
        .agg(
            count("*").alias("row_count"),
            avg(score).alias("mean_score"),
            avg(actual).alias("churn_rate"),
            avg((score - actual) * (score - actual)).alias("brier_score"),
        )
    )
