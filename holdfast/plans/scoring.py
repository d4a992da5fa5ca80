"""Jobs that train a single model and score with it.

``max_fit_rows`` caps the number of rows a classifier is fitted on, before oversampling; ``None`` disables the cap.
Scaling and preprocessing are fitted on all training rows, and every row is scored.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.learning.examples import MAX_FIT_ROWS, ClassBalancing, Split, TrainingSet
from holdfast.learning.families import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    SVM,
    Candidate,
    fit_candidate,
)
from holdfast.learning.kernel_svm import LANDMARKS
from holdfast.learning.preparation import FEATURES, Preparation, number_or_null
from holdfast.operators.sampling import ROW_KEY
from holdfast.plans.features import customer_features_deduplicated
from holdfast.plans.preparation import REPORTING_TIME
from holdfast.runtime.scratch import resolve_output_folder
from holdfast.sources.tables import (
    COHORT_FEATURES,
    CUSTOMER_KEY,
    LABEL,
    read_table,
    read_tables,
    write_table,
)

MODEL_FOLDER = "model"

# Default hyperparameters for each model family, used when no search is run.
DEFAULT_LOGISTIC = Candidate(LOGISTIC, c=1.0)
DEFAULT_FOREST = Candidate(FOREST, trees=100)
DEFAULT_BOOSTING = Candidate(BOOSTING, trees=100, learning_rate=0.1)
DEFAULT_SVM = Candidate(SVM, c=1.0)


def _score_cohort(
    spark: SparkSession, data_dir: str, candidate: Candidate, max_fit_rows: int | None
) -> DataFrame:
    split = Split.of(
        read_table(spark, data_dir, "labelled_cohort").select(
            ROW_KEY, LABEL, *COHORT_FEATURES
        )
    )
    model = fit_candidate(
        TrainingSet.of(split.train, COHORT_FEATURES, max_fit_rows=max_fit_rows),
        candidate,
    )
    return model.transform(split.rows).drop(*COHORT_FEATURES)


def score_logistic(
    spark: SparkSession, data_dir: str, max_fit_rows: int | None = MAX_FIT_ROWS
) -> DataFrame:
    """Score every cohort row with a logistic regression fitted on the scaled, oversampled training set."""
    return _score_cohort(spark, data_dir, DEFAULT_LOGISTIC, max_fit_rows)


def score_forest(
    spark: SparkSession, data_dir: str, max_fit_rows: int | None = MAX_FIT_ROWS
) -> DataFrame:
    """Score every cohort row with a random forest fitted on the scaled, oversampled training set."""
    return _score_cohort(spark, data_dir, DEFAULT_FOREST, max_fit_rows)


def score_boosted(
    spark: SparkSession, data_dir: str, max_fit_rows: int | None = MAX_FIT_ROWS
) -> DataFrame:
    """Score every cohort row with gradient-boosted trees fitted on the scaled, oversampled training set."""
    return _score_cohort(spark, data_dir, DEFAULT_BOOSTING, max_fit_rows)


def score_kernel_svm(
    spark: SparkSession,
    data_dir: str,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Return the margin and calibrated score from an RBF-kernel SVM for every cohort row."""
    return _score_cohort(
        spark, data_dir, replace(DEFAULT_SVM, landmarks=landmarks), max_fit_rows
    )


def save_model(model: PipelineModel, output_dir: str) -> str:
    """Save a model to ``<output_dir>/model``, overwriting any existing one, and return the path."""
    path = f"{output_dir}/{MODEL_FOLDER}"
    model.write().overwrite().save(path)
    return path


def score_table(df: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    """Score ``df`` with a saved model and write its keys, ``score`` and ``prediction`` to ``<output_dir>/scores``."""
    key_columns = [
        name for name in (CUSTOMER_KEY, ROW_KEY, "request_id") if name in df.columns
    ]
    scored = PipelineModel.load(model_path).transform(df)
    return write_table(
        scored.select(*key_columns, "score", "prediction") if key_columns else scored,
        f"{output_dir}/scores",
    )


def publish_request_model(cohort: DataFrame, output_dir: str) -> str:
    """Fit a class-weighted logistic regression on the whole cohort and save it for scoring requests."""
    training_set = TrainingSet.of(cohort, COHORT_FEATURES, ClassBalancing.WEIGHTS)
    return save_model(fit_candidate(training_set, DEFAULT_LOGISTIC), output_dir)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one score per request using a saved and reloaded model, imputing missing features with the cohort mean."""
    cohort, requests = read_tables(
        spark, data_dir, "labelled_cohort", "scoring_requests"
    )
    output_dir = resolve_output_folder(spark, output_dir)
    model = PipelineModel.load(publish_request_model(cohort, output_dir))
    imputed_count = sum(
        number_or_null(name).isNull().cast("int") for name in COHORT_FEATURES
    )
    # Duplicate requests are identical, so deduplicate after scoring, when rows are only three columns wide.
    scores = (
        model.transform(requests)
        .select("request_id", imputed_count.alias("imputed_count"), "score")
        .distinct()
    )
    return write_table(scores, f"{output_dir}/scores")


def score_all_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Write a churn probability and predicted class for every customer, including new ones.

    Preprocessing and the random forest are fitted only on the training split of the labelled customers. They are saved
    as one pipeline model, which is reloaded for scoring.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    customers = customer_features_deduplicated(spark, data_dir).withColumn(
        ROW_KEY, col(CUSTOMER_KEY)
    )
    split = Split.of(customers.filter(col(LABEL).isNotNull()))
    preprocessor = Preparation.fit(
        split.train, carried=(CUSTOMER_KEY, ROW_KEY, LABEL, "subset"), as_of=as_of
    )
    training_set = TrainingSet.of(
        preprocessor.transform(split.train), FEATURES, max_fit_rows=max_fit_rows
    )
    fitted_pipeline = PipelineModel(
        [preprocessor, *fit_candidate(training_set, DEFAULT_FOREST).stages]
    )
    model = PipelineModel.load(save_model(fitted_pipeline, output_dir))

    unlabelled = customers.filter(col(LABEL).isNull()).withColumn(
        "subset", lit("unlabelled")
    )
    scores = model.transform(split.rows.unionByName(unlabelled))
    return write_table(
        scores.select(CUSTOMER_KEY, LABEL, "subset", "score", "prediction"),
        f"{output_dir}/scores",
    )
