"""Feature drift between a model's training data and the data sent for scoring."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    posexplode,
    size,
    when,
    zip_with,
)

from holdfast.functions.missing import nan_to_null
from holdfast.functions.names import named
from holdfast.operators.quantiles import exact_quantiles
from holdfast.runtime.scratch import checkpoint

BINS = 10
# Added to every bin count so that empty bins have a non-zero proportion.
_SMOOTHING = 0.5


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    values = array(*(nan_to_null(named(name).cast("double")) for name in features))
    return df.select(*id_cols, posexplode(values).alias("feature_no", "value"))


def _bin_proportions(bins: int) -> Column:
    """Build an aggregate for the smoothed proportion of non-null values per right-closed bin, as defined by ``cuts``."""
    counts_above = [
        count("value"),
        *(count_if(col("value") > get("cuts", i)) for i in range(bins - 1)),
        lit(0),
    ]
    effective_bins = F.max(size("cuts")) + 1
    proportions = [
        (above_lower - above_upper + _SMOOTHING)
        / (counts_above[0] + _SMOOTHING * effective_bins)
        for above_lower, above_upper in zip(counts_above, counts_above[1:])
    ]
    return F.slice(array(*proportions), 1, effective_bins)


def compute_drift_by_period(
    training: DataFrame,
    recent: DataFrame,
    features: Sequence[str],
    period_col: str,
    bins: int = BINS,
) -> DataFrame:
    """Per feature and ``period`` of the recent rows: their count, the missing values, the values outside the training
    range, and the population ``stability_index`` over the training rows' quantile bins, null without any value.

    An index below 0.1 is commonly read as stable, and one above 0.25 as a reason to retrain.
    """
    training_values = _unpivot_features(training, features)
    value = col("value")
    levels = {f"cut_{i}": Fraction(i, bins) for i in range(1, bins)}
    quantiles = exact_quantiles(
        training_values, "value", levels, ["feature_no"], interpolate=False
    )
    bin_edges = array_distinct(array(*levels)).alias("cuts")
    # Safe to broadcast: one row per feature.
    bounds = broadcast(
        checkpoint(quantiles.select("feature_no", "least", "greatest", bin_edges))
    )
    expected = (
        training_values.join(bounds, "feature_no")
        .groupBy("feature_no")
        .agg(_bin_proportions(bins).alias("expected"))
    )
    observed = (
        _unpivot_features(recent, features, period_col)
        .join(bounds, "feature_no", "left")
        .groupBy("feature_no", period_col)
        .agg(
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing_count"),
            count_if(~value.between(col("least"), col("greatest"))).alias(
                "out_of_range_count"
            ),
            _bin_proportions(bins).alias("observed"),
        )
    )
    psi_terms = zip_with(
        "expected",
        "observed",
        lambda p_expected, p_observed: (p_observed - p_expected)
        * log(p_observed / p_expected),
    )
    psi = coalesce(
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term), lit(0.0)
    )
    return observed.join(expected, "feature_no", "left").select(
        lit(list(features))[col("feature_no")].alias("feature"),
        period_col,
        "row_count",
        "missing_count",
        "out_of_range_count",
        when(col("missing_count") < col("row_count"), psi).alias("stability_index"),
    )
