"""Model evaluation and monitoring reports. The score log is not deduplicated unless a report states otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from holdfast.functions.dates import month_start, format_year_month
from holdfast.functions.names import slugify
from holdfast.operators import distributions, ranking
from holdfast.operators.calibration import fit_sigmoids, compute_reliability_curve
from holdfast.operators.classification import (
    accuracy,
    class_report,
    confusion_cells,
    confusion_counts,
    decided_rows,
)
from holdfast.operators.deduplication import greatest_per_key
from holdfast.operators.drift import compute_drift_by_period
from holdfast.operators.joins import left_join_all
from holdfast.operators.ordering import compute_range_boundaries
from holdfast.operators.paired_auc import compare_model_pairs
from holdfast.operators.retention import SEGMENT_RULES
from holdfast.runtime.scratch import checkpoint, resolve_output_folder
from holdfast.sources.csv_tables import write_csv
from holdfast.sources.tables import (
    COHORT_FEATURES,
    CUSTOMER_KEY,
    read_table,
    read_tables,
    write_table,
)

MODEL_KEYS = ["model_id"]
MODEL_CLASS_KEYS = ["model_id", "actual"]
COMPARISON_FOLDER = "comparison"


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def rank_registered_models(score_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each registered model's accuracy, exact AUC and rank over rows with an outcome, prediction and score."""
    complete_rows = ranking.filter_evaluable_rows(score_log).filter(
        col("predicted").isNotNull()
    )
    metrics = confusion_counts(complete_rows, MODEL_KEYS).join(
        ranking.roc_auc(complete_rows, MODEL_KEYS), MODEL_KEYS
    )
    row_count = coalesce(decided_rows(), lit(0)).alias("row_count")
    models = registry.join(metrics, MODEL_KEYS, "left").select(
        "model_id", "model_name", row_count, accuracy().alias("accuracy"), "auc"
    )
    return ranking.rank_models(models, "auc", order="model_id")


def write_comparison(ranked_models: DataFrame, output_dir: str) -> None:
    """Write the model comparison as a single CSV file with one row per model, sorted by rank."""
    write_csv(
        ranked_models.coalesce(1).sortWithinPartitions("model_rank"),
        f"{output_dir}/{COMPARISON_FOLDER}",
    )


def write_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite all classification reports, partitioned by ``model_slug``, and return the written table."""
    return write_table(reports, f"{output_dir}/reports", partition_by="model_slug")


def leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank registered models by exact AUC, with accuracy and a best-model flag, and also write the result as CSV."""
    ranked_models = checkpoint(
        rank_registered_models(
            *read_tables(spark, data_dir, "score_log", "model_registry")
        )
    )
    write_comparison(ranked_models, resolve_output_folder(spark, output_dir))
    return ranked_models


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each registered model's per-class precision, recall, F1 and support, accuracy and averages."""
    score_log, registry = read_tables(spark, data_dir, "score_log", "model_registry")
    reports = (
        class_report(score_log, MODEL_KEYS)
        .join(registry, MODEL_KEYS)
        .withColumn("model_slug", slugify(col("model_name")))
    )
    columns = [
        "model_id",
        "report_line",
        "model_slug",
        "precision_value",
        "recall_value",
        "f1",
        "support",
    ]
    return write_reports(
        reports.select(*columns), resolve_output_folder(spark, output_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    return confusion_cells(_read_score_log(spark, data_dir), MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return ranking.roc_points(_read_score_log(spark, data_dir), MODEL_KEYS)


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 in a single pass with minimal shuffle."""
    return ranking.approximate_auc(_read_score_log(spark, data_dir), MODEL_KEYS)


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC per scoring month and per age group to identify underperforming segments."""
    score_log, demographics = read_tables(
        spark, data_dir, "score_log", "customer_demographics"
    )
    scored = ranking.filter_evaluable_rows(score_log).select(
        CUSTOMER_KEY,
        "model_id",
        "actual",
        "score",
        format_year_month(col("scored_at")).alias("month"),
    )
    ages = demographics.groupBy(CUSTOMER_KEY).agg(F.max("age").alias("age"))
    scored_with_age = left_join_all(scored, [CUSTOMER_KEY], unique=[ages])
    segments = scored_with_age.withColumn(
        "age_group", SEGMENT_RULES.age_group(col("age"))
    ).unpivot(
        ["model_id", "actual", "score"], ["month", "age_group"], "dimension", "segment"
    )
    keys = ["model_id", "dimension", "segment"]
    return ranking.roc_auc(
        segments, keys, edges=compute_range_boundaries(scored, "score")
    ).select(
        *keys,
        (col("positives") + col("negatives")).alias("row_count"),
        "positives",
        "auc",
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram per model and actual class, with automatically sized bins."""
    return distributions.histogram(_read_score_log(spark, data_dir), MODEL_CLASS_KEYS)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth score density per model and actual class."""
    return distributions.density(_read_score_log(spark, data_dir), MODEL_CLASS_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, precision and recall at every whole-percent threshold."""
    return ranking.sweep_thresholds(_read_score_log(spark, data_dir), MODEL_KEYS)


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the number of churners a retention campaign would reach per model and risk decile."""
    return ranking.decile_lift(_read_score_log(spark, data_dir), MODEL_KEYS)


def margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that maps raw margins to churn probabilities for each model that logs margins."""
    return fit_sigmoids(_read_score_log(spark, data_dir), MODEL_KEYS)


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's reliability curve to check calibration; rebalanced models overstate probabilities."""
    return compute_reliability_curve(_read_score_log(spark, data_dir), MODEL_KEYS)


def model_pair_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairwise AUC differences for significance, using the latest scores of customers scored by both models."""
    scored = ranking.filter_evaluable_rows(_read_score_log(spark, data_dir))
    customer_scores = scored.select(
        *MODEL_KEYS, CUSTOMER_KEY, "scored_at", "score", "actual"
    )
    return compare_model_pairs(
        checkpoint(
            greatest_per_key(customer_scores, [*MODEL_KEYS, CUSTOMER_KEY]).drop(
                "scored_at"
            )
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift of deduplicated scoring requests against the cohort to signal when to retrain."""
    cohort, requests = read_tables(
        spark, data_dir, "labelled_cohort", "scoring_requests"
    )
    monthly = requests.select(
        "request_id",
        month_start(col("received_at")).alias("month_start"),
        *COHORT_FEATURES,
    )
    drift = compute_drift_by_period(
        cohort, monthly.distinct(), COHORT_FEATURES, "month_start"
    )
    return drift.withColumnRenamed("row_count", "request_count")
