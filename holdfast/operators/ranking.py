"""Ranking metrics for churn scores. Input rows have a ``score`` and an ``actual`` class of 0 or 1.

Rows are first aggregated by group and distinct score, which collapses ties of any size, and are then sorted within
score ranges, so that no single task has to process all of a model's scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnan,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import array_literal, floor_divide
from holdfast.operators.classification import CELLS, class_measures
from holdfast.operators.ordering import (
    RANGE_COLUMN,
    compute_range_boundaries,
    assign_ranges_by_value,
    with_running_totals,
    with_lag_and_lead,
)
from holdfast.operators.quantiles import coalesce_for_sketching
from holdfast.runtime.scratch import checkpoint


def filter_evaluable_rows(df: DataFrame, value_col: str = "score") -> DataFrame:
    """Keep rows where the outcome is known and ``value_col`` is neither null nor NaN."""
    return df.filter(
        col("actual").isNotNull() & col(value_col).isNotNull() & ~isnan(value_col)
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
    ]


def _score_counts(
    scored: DataFrame,
    groups: Sequence[str],
    descending: bool,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    evaluable = filter_evaluable_rows(scored)
    counts = evaluable.groupBy(*groups, "score").agg(*class_count_aggregates())
    return assign_ranges_by_value(
        counts,
        "score",
        compute_range_boundaries(evaluable, "score") if edges is None else edges,
        descending,
    )


def _merge_wins(partials: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge ordered partial aggregates per key, adding to ``wins`` each positive paired with an earlier negative."""
    lower_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(order)
    ) - col("negatives")
    adjusted = partials.withColumn(
        "wins", col("wins") + col("positives").cast("double") * lower_negatives
    )
    return adjusted.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives", "wins"))
    )


def _pair_count() -> Column:
    return col("positives").cast("double") * col("negatives")


def roc_auc(
    scored: DataFrame, groups: Sequence[str], edges: Sequence[float] | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group.

    Ties count as half, and ``auc`` is null if only one class is present. Pass ``edges`` (see
    ``compute_range_boundaries``) if the scores can be read more cheaply elsewhere; ``scored`` is then scanned once.
    """
    counts = _score_counts(scored, groups, descending=False, edges=edges).withColumn(
        "wins", _pair_count() / 2
    )
    totals = _merge_wins(
        _merge_wins(counts, [*groups, RANGE_COLUMN], "score"), groups, RANGE_COLUMN
    )
    return totals.withColumn("auc", try_divide("wins", _pair_count())).drop("wins")


def approximate_auc(
    scored: DataFrame, groups: Sequence[str], num_quantiles: int = 1500
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``2 / num_quantiles`` in one pass that shuffles only sketches.

    Each class is represented by evenly spaced quantiles of its scores. These are observed scores, so ties are preserved.
    """
    levels = array_literal([(i + 0.5) / num_quantiles for i in range(num_quantiles)])
    sketches = (
        coalesce_for_sketching(filter_evaluable_rows(scored))
        .groupBy(*groups, "actual")
        .agg(
            count("*").alias("rows"),
            percentile_approx("score", levels, 2 * num_quantiles).alias("scores"),
        )
    )
    class_sizes = [
        F.max(when(col("actual") == actual, col("rows")).otherwise(0))
        for actual in (1, 0)
    ]
    with_sizes = sketches.withColumns(
        {
            name: size.over(Window.partitionBy(*groups))
            for name, size in zip(("churners", "stayers"), class_sizes)
        }
    )
    keys = [*groups, "churners", "stayers"]
    counts = (
        with_sizes.withColumn("score", explode("scores"))
        .groupBy(*keys, "score")
        .agg(*class_count_aggregates())
    )
    return _merge_wins(
        counts.withColumn("wins", _pair_count() / 2), keys, "score"
    ).select(
        *groups,
        col("churners").alias("positives"),
        col("stayers").alias("negatives"),
        try_divide("wins", _pair_count()).alias("auc"),
    )


def roc_points(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve: the origin and a point per distinct score, except those between equal steps."""
    counts = checkpoint(_score_counts(scored, groups, descending=True))
    sort_key = -col("score")
    step = struct("positives", "negatives")
    flagged = with_lag_and_lead(counts, groups, sort_key, step).withColumn(
        "is_kept", col("previous").isNull() | ~col("next").eqNullSafe(step)
    )
    totals = with_running_totals(
        flagged,
        groups,
        [sort_key],
        {
            "point_no": col("is_kept").cast("int"),
            "false_positives": col("negatives"),
            "true_positives": col("positives"),
        },
    )
    point = struct(
        "point_no", col("score").alias("threshold"), "false_positives", "true_positives"
    )
    origin = point.withField("threshold", lit(None).cast("double"))
    for name in ("point_no", "false_positives", "true_positives"):
        origin = origin.withField(name, lit(0).cast("bigint"))
    points = totals.filter("is_kept").select(
        *groups,
        inline(
            when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
        ),
        "false_positives_overall",
        "true_positives_overall",
    )
    return points.withColumns(
        {
            "fpr": try_divide("false_positives", "false_positives_overall"),
            "tpr": try_divide("true_positives", "true_positives_overall"),
        }
    ).drop("false_positives_overall", "true_positives_overall")


def decile_lift(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute churners, lift and cumulative gain per group and decile. Tied scores take their best rank's decile."""
    counts = _score_counts(scored, groups, descending=True).withColumn(
        "rows", col("positives") + col("negatives")
    )
    running_counts = with_running_totals(
        checkpoint(counts), groups, [col("score").desc()], {"reached": col("rows")}
    )
    decile = 1 + floor_divide(
        10 * (col("reached") - col("rows")), col("reached_overall")
    )
    deciles = running_counts.groupBy(*groups, decile.cast("int").alias("decile")).agg(
        F.sum("rows").alias("row_count"),
        F.sum("positives").alias("churners"),
        (F.sum("positives") / F.sum("rows")).alias("churn_rate"),
        (F.sum(col("score") * col("rows")) / F.sum("rows")).alias("mean_score"),
    )
    group_window = Window.partitionBy(*groups)
    total_churners = F.sum("churners").over(group_window)
    return deciles.withColumns(
        {
            "lift": try_divide(
                "churn_rate", total_churners / F.sum("row_count").over(group_window)
            ),
            "captured_share": try_divide(
                F.sum("churners").over(group_window.orderBy("decile")), total_churners
            ),
        }
    )


def sweep_thresholds(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1, predicting positive where ``score > cut_percent / 100``.

    Rows are pre-aggregated by the lowest threshold at which they are predicted negative, so only those counts are
    exploded across the 101 thresholds.
    """
    score = col("score")
    estimate = ceil(least(greatest(score, lit(0.0)), lit(1.0)) * 100)
    # score * 100 is subject to floating-point rounding, so check the estimate against the actual thresholds.
    first_negative_threshold = (
        estimate
        + (score > estimate / 100).cast("int")
        - (score <= (estimate - 1) / 100).cast("int")
    )
    counts = (
        filter_evaluable_rows(scored)
        .groupBy(*groups, "actual", first_negative_threshold.alias("first_unflagged"))
        .count()
    )
    per_threshold = counts.withColumn(
        "cut_percent", explode(sequence(lit(0), lit(100)))
    )
    prediction = (col("cut_percent") < col("first_unflagged")).cast("int")
    cells = [
        F.sum(
            when(
                (col("actual") == actual) & (prediction == predicted), col("count")
            ).otherwise(0)
        ).alias(name)
        for (actual, predicted), name in CELLS.items()
    ]
    return (
        per_threshold.groupBy(*groups, "cut_percent")
        .agg(*cells)
        .withColumns(class_measures())
    )


def rank_models(models: DataFrame, auc_col: str, order: str) -> DataFrame:
    """Add ``model_rank`` by descending ``auc_col`` (nulls last, ties broken by ``order``) and ``is_best``.

    ``models`` has only one row per model, so it is ranked in a single partition.
    """
    ranked = models.withColumn(
        "model_rank",
        row_number().over(Window.orderBy(col(auc_col).desc_nulls_last(), order)),
    )
    return ranked.withColumn(
        "is_best", (col("model_rank") == 1) & col(auc_col).isNotNull()
    )
