"""Stratified splitting and class balancing steps for the labelled cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from holdfast.learning.scaling import Standardizer
from holdfast.operators.neighbours import find_nearest_neighbours
from holdfast.operators.oversampling import (
    NEIGHBOUR_RECALL,
    select_minority_points,
    generate_smote_samples,
)
from holdfast.operators.sampling import (
    ROW_KEY,
    class_counts,
    with_class_weights,
    with_stratified_folds,
    with_stratified_split,
)
from holdfast.operators.synthetic import synthetic_table
from holdfast.runtime.concurrency import run_concurrently
from holdfast.sources.tables import COHORT_FEATURES, LABEL, read_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_cohort").select(ROW_KEY, LABEL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's class size, class prior and balanced class weight."""
    return with_class_weights(_read_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to a seeded random 80/20 train/test split with exact stratification by class."""
    return with_stratified_split(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five unshuffled, stratified cross-validation folds of near-equal size."""
    return with_stratified_folds(_read_labels(spark, data_dir))


def _load_standardized_cohort(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[int, int]]:
    cohort = read_table(spark, data_dir, "labelled_cohort")
    scaler, counts = run_concurrently(
        spark,
        lambda: Standardizer.fit(cohort, COHORT_FEATURES),
        lambda: class_counts(cohort),
    )
    return cohort.select(ROW_KEY, LABEL, scaler.point().alias("point")), counts


def minority_neighbours(
    spark: SparkSession, data_dir: str, recall: float | None = None
) -> DataFrame:
    """Find each minority row's five nearest same-class neighbours in standardized feature space.

    The search is exact unless a target ``recall`` is given.
    """
    points = select_minority_points(*_load_standardized_cohort(spark, data_dir))
    return find_nearest_neighbours(points, recall=recall).withColumnRenamed(
        "id", ROW_KEY
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority row (about 96% recall, much cheaper than exact search)."""
    return minority_neighbours(spark, data_dir, NEIGHBOUR_RECALL)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the standardized cohort's classes with SMOTE, recording the source rows of each synthetic sample."""
    cohort, counts = _load_standardized_cohort(spark, data_dir)
    synthetic = generate_smote_samples(cohort, counts).withColumn(
        "is_synthetic", lit(True)
    )
    balanced = cohort.withColumn("is_synthetic", lit(False)).unionByName(
        synthetic, allowMissingColumns=True
    )
    features = (
        col("point")[position].alias(name)
        for position, name in enumerate(COHORT_FEATURES)
    )
    return balanced.select(
        ROW_KEY, LABEL, "is_synthetic", "base_id", "neighbour_id", "gap", *features
    )


def synthetic_validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic labelled table with the cohort's row count, feature names and class proportions."""
    row_count, churn_rate = (
        _read_labels(spark, data_dir).agg(count("*"), avg(LABEL)).first()
    )
    return synthetic_table(spark, COHORT_FEATURES, row_count, churn_rate or 0.0)
