"""DeLong's test for comparing two models' AUCs on the same customers (DeLong et al., Biometrics 1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, posexplode, sqrt, var_samp, when

from holdfast.operators.joins import left_join_all
from holdfast.operators.ordering import (
    compute_range_boundaries,
    assign_ranges_by_value,
    with_running_totals,
)
from holdfast.operators.ranking import class_count_aggregates
from holdfast.runtime.scratch import checkpoint
from holdfast.sources.tables import CUSTOMER_KEY

# Standard normal quantile for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96
_PAIR_KEYS = ["model_a", "model_b"]


def _placement_counts(scores_by_side: DataFrame, boundaries: list[float]) -> DataFrame:
    """Count negatives below and positives above each score, per model pair and side, with weight 2 (1 for ties)."""
    group_cols = [*_PAIR_KEYS, "side"]
    counts = checkpoint(
        assign_ranges_by_value(
            scores_by_side.groupBy(*group_cols, "score").agg(*class_count_aggregates()),
            "score",
            boundaries,
        )
    )
    totals = with_running_totals(
        counts,
        group_cols,
        [col("score")],
        {"left": col("positives"), "stayed": col("negatives")},
    )
    return totals.select(
        *group_cols,
        "score",
        (2 * col("stayed") - col("negatives")).alias("below"),
        (2 * (col("left_overall") - col("left")) + col("positives")).alias("above"),
    )


def compare_model_pairs(
    predictions: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Return both AUCs and the DeLong test result for each model pair, using shared customers with matching labels.

    ``predictions`` has one ``score`` and ``actual`` per ``model_id`` and customer. Pairs with fewer than two customers
    in either class are omitted. Placement values come from running totals over distinct scores, which avoids a cross
    join of positives and negatives.
    """
    scores_a, scores_b = (
        predictions.select(
            CUSTOMER_KEY,
            "actual",
            col("model_id").alias(f"model_{side}"),
            col("score").alias(side),
        )
        for side in "ab"
    )
    paired_scores = scores_a.join(scores_b, [CUSTOMER_KEY, "actual"]).filter(
        "model_a < model_b"
    )
    side_and_score = posexplode(array("a", "b")).alias("side", "score")
    scores_by_side = checkpoint(
        paired_scores.select(*_PAIR_KEYS, CUSTOMER_KEY, "actual", side_and_score)
    )
    placements = left_join_all(
        scores_by_side,
        [*_PAIR_KEYS, "side", "score"],
        unique=[
            _placement_counts(
                scores_by_side, compute_range_boundaries(predictions, "score")
            )
        ],
    )

    is_positive = col("actual") == 1
    placement_count = (
        when(is_positive, col("below")).otherwise(col("above")).cast("double")
    )
    customer_placements = placements.groupBy(*_PAIR_KEYS, CUSTOMER_KEY, "actual").agg(
        *(
            F.max(when(col("side") == i, placement_count)).alias(side)
            for i, side in enumerate("ab")
        )
    )
    placement_diff = col("a") - col("b")
    pair_stats = customer_placements.groupBy(*_PAIR_KEYS).agg(
        *class_count_aggregates(),
        *(avg(when(is_positive, col(side))).alias(side) for side in "ab"),
        var_samp(when(is_positive, placement_diff)).alias("among_positives"),
        var_samp(when(~is_positive, placement_diff)).alias("among_negatives"),
    )

    def variance_component(target_class: str, other_class: str) -> Column:
        return (
            col(f"among_{target_class}")
            / (2.0 * col(other_class)) ** 2
            / col(target_class)
        )

    auc_stats = pair_stats.filter("positives > 1 AND negatives > 1").select(
        *_PAIR_KEYS,
        "positives",
        "negatives",
        *((col(side) / (2 * col("negatives"))).alias(f"auc_{side}") for side in "ab"),
        sqrt(
            variance_component("positives", "negatives")
            + variance_component("negatives", "positives")
        ).alias("std_error"),
    )
    auc_diff = F.abs(col("auc_a") - col("auc_b"))
    return auc_stats.withColumn(
        "is_different", auc_diff > critical_value * col("std_error")
    )
