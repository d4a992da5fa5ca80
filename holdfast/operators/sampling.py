"""Class counts and weights, and exact stratified splits and folds. Rows need a unique key and a non-null label."""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.operators.ordering import (
    RANGE_COLUMN,
    compute_range_boundaries,
    assign_ranges_by_value,
    with_running_totals,
    with_shuffled_rank,
)
from holdfast.runtime.limits import collect_at_most
from holdfast.sources.tables import LABEL

ROW_KEY = "row_id"
TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
FOLDS = 5
_MAX_CLASSES = 100


def class_counts(
    df: DataFrame, label_col: str = LABEL, key_col: str = ROW_KEY
) -> dict[int, int]:
    """Return the row count per class, with classes ordered by their minimum key."""
    classes = df.groupBy(label_col).agg(
        F.count("*").alias("rows"), F.min(key_col).alias("first_key")
    )
    rows = collect_at_most(classes, _MAX_CLASSES, f"classes in {label_col}")
    if any(row[label_col] is None for row in rows):
        raise ValueError(f"Label column {label_col} has missing values")
    return {
        row[label_col]: row["rows"]
        for row in sorted(rows, key=lambda row: row["first_key"])
    }


def per_class(values: Mapping[int, float], label_col: str = LABEL) -> Column:
    """Map each row's class label to its entry in ``values``."""
    return coalesce(
        *(when(col(label_col) == label, value) for label, value in values.items()),
        lit(None),
    )


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Compute weights that give every class the same total weight and keep the overall total at the row count."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def with_class_weights(
    df: DataFrame, label_col: str = LABEL, key_col: str = ROW_KEY
) -> DataFrame:
    """Add each row's class size (``class_rows``), class proportion (``prior``) and balanced class ``weight``."""
    counts = class_counts(df, label_col, key_col)
    priors = {label: count / sum(counts.values()) for label, count in counts.items()}
    return df.withColumns(
        {
            "class_rows": per_class(counts, label_col).cast("bigint"),
            "prior": per_class(priors, label_col).cast("double"),
            "weight": per_class(balanced_weights(counts), label_col).cast("double"),
        }
    )


def allocate_test_counts(
    counts: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate ``ceil(total * test_fraction)`` test rows to classes by largest remainder, lower label first on ties."""
    total = sum(counts.values())
    test_size = math.ceil(total * Fraction(str(test_fraction)))
    quotas = {label: test_size * count // total for label, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(test_size * counts[label] % total), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_stratified_split(
    df: DataFrame,
    label_col: str = LABEL,
    key_col: str = ROW_KEY,
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``subset`` (``train`` or ``test``) and the per-class counts ``class_rows`` and ``class_test_rows``.

    Sizes are exact, unlike those of ``randomSplit`` and ``sampleBy``, and the split is deterministic for a given set of
    keys, regardless of row order or partitioning.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1")
    counts = class_counts(df, label_col, key_col)
    for label, count in counts.items():
        if count < 2:
            raise ValueError(f"Class {label} has one row only and cannot be split")
    quota = per_class(allocate_test_counts(counts, test_fraction), label_col).cast(
        "bigint"
    )
    ranked = with_shuffled_rank(df, [label_col], key_col, "_place", seed, "split")
    return ranked.withColumns(
        {
            "subset": when(col("_place") <= quota, TEST).otherwise(TRAIN),
            "class_rows": col("_place_overall"),
            "class_test_rows": quota,
        }
    ).drop("_place", "_place_overall")


def fold_sizes(counts: Mapping[int, int], folds: int) -> dict[int, list[int]]:
    """Return each class's row count per fold when all rows are assigned round-robin, one class after another."""
    sizes, start = {}, 0
    for label, count in counts.items():
        sizes[label] = [
            len(range(start + (fold - start) % folds, start + count, folds))
            for fold in range(folds)
        ]
        start += count
    return sizes


def with_stratified_folds(
    df: DataFrame, label_col: str = LABEL, key_col: str = ROW_KEY, folds: int = FOLDS
) -> DataFrame:
    """Add ``fold`` by splitting each class into consecutive folds in numeric key order, without randomization.

    Fold sizes differ by at most one row, both overall and within each class.
    """
    if folds < 2:
        raise ValueError("There must be at least two folds")
    fold_ends = {
        label: list(accumulate(sizes))
        for label, sizes in fold_sizes(
            class_counts(df, label_col, key_col), folds
        ).items()
    }
    ranked = with_running_totals(
        assign_ranges_by_value(df, key_col, compute_range_boundaries(df, key_col)),
        [label_col],
        [col(key_col)],
        {"_place": lit(1)},
    )
    fold_index = sum(
        (
            col("_place")
            > per_class(
                {label: fold_ends[label][fold] for label in fold_ends}, label_col
            )
        ).cast("int")
        for fold in range(folds - 1)
    )
    return ranked.withColumn("fold", fold_index).drop(
        "_place", "_place_overall", RANGE_COLUMN
    )
