"""Build training sets from labelled rows: split, scale, balance classes and repartition for iterative training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from holdfast.functions.arrays import arrow_to_matrix
from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.learning.scaling import Features, Standardizer
from holdfast.learning.stages import RAW, VECTOR
from holdfast.operators.oversampling import generate_smote_samples
from holdfast.operators.sampling import (
    FOLDS,
    ROW_KEY,
    TEST,
    TRAIN,
    balanced_weights,
    class_counts,
    per_class,
    with_stratified_folds,
    with_stratified_split,
)
from holdfast.runtime.concurrency import map_concurrently, run_concurrently
from holdfast.runtime.scratch import checkpoint
from holdfast.sources.tables import LABEL

WEIGHT, DRAW = "_weight", "_draw"
# Column params for fitting MLlib classifiers on a training set. The model's final stage adds the prediction column.
ESTIMATOR_COLUMN_PARAMS = {
    "featuresCol": VECTOR,
    "labelCol": LABEL,
    "weightCol": WEIGHT,
    "rawPredictionCol": RAW,
    "predictionCol": "",
}

# Training makes hundreds of passes, so tasks must be large enough to amortize startup but fit in executor memory.
_MIN_ROWS_PER_TASK = 30_000
_MAX_VALUES_PER_TASK = 8_000_000
_DEFAULT_TASKS = 64

# An unpruned forest's node count grows linearly with training rows, and it must fit in each scoring task's memory.
MAX_FIT_ROWS = 5_000


class ClassBalancing(StrEnum):
    """Strategy for handling class imbalance."""

    NONE = "none"
    WEIGHTS = "weights"
    SMOTE = "smote"


def l2_regularization_params(c: float, num_rows: float) -> dict:
    """Return the MLlib params that minimize half the sum of squared coefficients plus ``c`` times the total loss."""
    return {"regParam": 1 / (c * num_rows), "standardization": False}


def get_num_partitions(num_rows: int, num_columns: int) -> int:
    """Derive the partition count from data size rather than cluster size, since seeded fits depend on it."""
    partitions_by_rows = min(math.ceil(num_rows / _MIN_ROWS_PER_TASK), _DEFAULT_TASKS)
    return max(
        1, partitions_by_rows, math.ceil(num_rows * num_columns / _MAX_VALUES_PER_TASK)
    )


def get_class_sample_sizes(
    counts: Mapping[int, int], max_rows: int | None
) -> dict[int, int]:
    """Split ``max_rows`` proportionally between two classes, giving the minority at least 10% if it has enough rows."""
    minority, majority = sorted(counts, key=lambda label: (counts[label], label))
    total = counts[minority] + counts[majority]
    if max_rows is None or total <= max_rows:
        return dict(counts)
    minority_size = min(
        counts[minority], max(max_rows * counts[minority] // total, max_rows // 10, 1)
    )
    return {minority: minority_size, majority: max_rows - minority_size}


def _stratified_sample(
    df: DataFrame, counts: Mapping[int, int], sample_sizes: Mapping[int, int], seed: int
) -> DataFrame:
    """Sample an exact number of rows per class, taking those with the smallest seeded key hashes."""
    random_value = uniform(seed, "fit", col(ROW_KEY))
    samples = []
    for label, sample_size in sample_sizes.items():
        candidates_df = df.filter(
            (col(LABEL) == label)
            & (random_value < (2 * sample_size + 100) / counts[label])
        )
        samples.append(candidates_df.orderBy(random_value, ROW_KEY).limit(sample_size))
    return checkpoint(reduce(DataFrame.union, samples))


def _repartition_deterministically(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Repartition and sort by key for reproducible fits, as bootstrap samples and float sums depend on row order."""
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))


@dataclass(frozen=True)
class Split:
    """A train/test split of labelled ``rows``, recorded in the ``subset`` column."""

    rows: DataFrame

    @classmethod
    def of(cls, labelled_df: DataFrame, seed: int = DEFAULT_SEED) -> "Split":
        """Create a stratified 80/20 train/test split. Rows must have a unique ``row_id``."""
        num_partitions = get_num_partitions(
            labelled_df.count(), len(labelled_df.columns)
        )
        split_df = with_stratified_split(labelled_df, seed=seed).drop(
            "class_rows", "class_test_rows"
        )
        return cls(_repartition_deterministically(split_df, ROW_KEY, num_partitions))

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(col("subset") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter(col("subset") == TEST)


def assign_stratified_folds(labelled_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add a stratified ``fold`` column and checkpoint the result for reuse across fits."""
    num_partitions = get_num_partitions(labelled_df.count(), len(labelled_df.columns))
    return _repartition_deterministically(
        with_stratified_folds(labelled_df, folds=folds), ROW_KEY, num_partitions
    )


@dataclass(frozen=True)
class TrainingSet:
    """Standardized, class-balanced training examples that can be reused across classifiers.

    ``rows`` contains each example's feature vector, label, weight and a deterministic random number.
    Balancing is not a stage of the fitted pipeline, so rows are never resampled at scoring time.
    """

    scaler: Standardizer
    rows: DataFrame
    class_rows: dict[int, int]
    partitions: int
    seed: int

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        features: Features,
        balance: ClassBalancing = ClassBalancing.SMOTE,
        seed: int = DEFAULT_SEED,
        max_fit_rows: int | None = None,
    ) -> "TrainingSet":
        """Fit the scaler on all of ``labelled_df``, which must contain both classes, then balance the classes.

        If ``max_fit_rows`` is set, take a key-based stratified sample of at most that many rows before balancing.
        """
        counts, scaler = run_concurrently(
            labelled_df.sparkSession,
            lambda: class_counts(labelled_df),
            lambda: Standardizer.fit(labelled_df, features),
        )
        if set(counts) != {0, 1}:
            raise ValueError(
                f"Training needs the classes 0 and 1, but {LABEL} holds {sorted(counts)}"
            )
        scaled_df = labelled_df.select(ROW_KEY, LABEL, scaler.point().alias("point"))
        if (sample_sizes := get_class_sample_sizes(counts, max_fit_rows)) != counts:
            scaled_df = _stratified_sample(scaled_df, counts, sample_sizes, seed)
            counts = sample_sizes

        examples = scaled_df.select(
            xxhash64(lit(seed), ROW_KEY).alias(DRAW), LABEL, "point"
        )
        if balance == ClassBalancing.SMOTE:
            row_hash = xxhash64(lit(seed), lit("synthetic"), "draw_no").alias(DRAW)
            examples = examples.unionByName(
                generate_smote_samples(scaled_df, counts, seed=seed).select(
                    row_hash, LABEL, "point"
                )
            )
            counts = dict.fromkeys(counts, max(counts.values()))
        weight = (
            per_class(balanced_weights(counts))
            if balance == ClassBalancing.WEIGHTS
            else lit(1.0)
        )

        num_partitions = get_num_partitions(sum(counts.values()), scaler.width)
        train_df = examples.select(
            DRAW,
            LABEL,
            weight.alias(WEIGHT),
            array_to_vector(col("point")).alias(VECTOR),
        )
        return cls(
            scaler,
            _repartition_deterministically(train_df, DRAW, num_partitions),
            counts,
            num_partitions,
            seed,
        )

    @property
    def size(self) -> int:
        """The number of examples, which is also their total weight."""
        return sum(self.class_rows.values())

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits needed to saturate the cluster: 1 unless the training set is small."""
        return math.ceil(
            self.rows.sparkSession.sparkContext.defaultParallelism / self.partitions
        )

    def fit_each(self, estimators: Sequence[Estimator]) -> list[Model]:
        """Fit MLlib estimators on the training set, running up to ``fits_at_once`` concurrently."""
        return map_concurrently(
            self.rows.sparkSession,
            lambda est: est.fit(self.rows),
            estimators,
            self.fits_at_once,
        )

    def sample(self, count: int) -> np.ndarray:
        """Return the feature vectors of up to ``count`` randomly sampled examples."""
        sampled_df = self.rows.filter(
            uniform(self.seed, "sample", col(DRAW)) < 2 * count / self.size
        )
        return arrow_to_matrix(
            sampled_df.orderBy(DRAW)
            .limit(count)
            .select(vector_to_array(col(VECTOR)))
            .toArrow()[0]
        )
