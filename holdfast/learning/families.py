"""A common interface for the four classifier families.

Candidates in a family are fitted together to share computation: a 100-tree boosted ensemble is a prefix of the
200-tree one, and SVMs with different regularization strengths reuse the same kernel features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from holdfast.learning.boosting import fit_boosted_trees
from holdfast.learning.examples import (
    ESTIMATOR_COLUMN_PARAMS,
    TrainingSet,
    l2_regularization_params,
)
from holdfast.learning.forest import BroadcastForest, fit_random_forests
from holdfast.learning.kernel_svm import LANDMARKS, fit_kernel_svms
from holdfast.learning.stages import PROBABILITY, ProbabilityPredictor
from holdfast.runtime.limits import create_small_dataframe

LOGISTIC, FOREST, BOOSTING, SVM = FAMILIES = (
    "Logistic Regression",
    "Random Forest",
    "Gradient Boosting",
    "SVM",
)

LOGISTIC_ITERATIONS = 1000
LOGISTIC_TOLERANCE = 1e-10
TOP_FEATURES = 20


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters. ``c`` is the inverse L2 regularization strength on the summed loss."""

    model: str
    c: float | None = None
    trees: int | None = None
    learning_rate: float | None = None
    landmarks: int = LANDMARKS

    def __post_init__(self) -> None:
        if self.model not in FAMILIES:
            raise ValueError(
                f"Unknown model family {self.model!r}; choose from {', '.join(FAMILIES)}"
            )


def _fit_logistic(
    data: TrainingSet, candidates: Sequence[Candidate]
) -> list[list[Transformer]]:
    base_params = {
        "maxIter": LOGISTIC_ITERATIONS,
        "tol": LOGISTIC_TOLERANCE,
        "probabilityCol": PROBABILITY,
    }
    penalties = [
        l2_regularization_params(candidate.c, data.size) for candidate in candidates
    ]
    models = data.fit_each(
        [
            LogisticRegression(**base_params, **penalty, **ESTIMATOR_COLUMN_PARAMS)
            for penalty in penalties
        ]
    )
    return [[model, ProbabilityPredictor()] for model in models]


def _fit_forests(
    data: TrainingSet, candidates: Sequence[Candidate]
) -> list[list[Transformer]]:
    return [
        [forest, ProbabilityPredictor()]
        for forest in fit_random_forests(
            data, [candidate.trees for candidate in candidates]
        )
    ]


def _fit_boosting(
    data: TrainingSet, candidates: Sequence[Candidate]
) -> list[list[Transformer]]:
    param_grid = [
        (candidate.learning_rate, candidate.trees) for candidate in candidates
    ]
    return [
        [*stages, ProbabilityPredictor()]
        for stages in fit_boosted_trees(data, param_grid)
    ]


def _fit_svms(
    data: TrainingSet, candidates: Sequence[Candidate]
) -> list[list[Transformer]]:
    return fit_kernel_svms(
        data, [(candidate.c, candidate.landmarks) for candidate in candidates]
    )


def fit_candidates(
    data: TrainingSet, candidates: Sequence[Candidate]
) -> list[PipelineModel]:
    """Fit one pipeline model per candidate, including the scaler. All candidates must belong to the same family."""
    (family,) = {candidate.model for candidate in candidates}
    fit_fn = {
        LOGISTIC: _fit_logistic,
        FOREST: _fit_forests,
        BOOSTING: _fit_boosting,
        SVM: _fit_svms,
    }[family]
    return [
        PipelineModel([data.scaler, *stages]) for stages in fit_fn(data, candidates)
    ]


def fit_candidate(data: TrainingSet, candidate: Candidate) -> PipelineModel:
    """Fit a pipeline model for a single candidate, including the scaler."""
    return fit_candidates(data, [candidate])[0]


def optimize_for_batch_scoring(
    spark: SparkSession, model: PipelineModel
) -> PipelineModel:
    """Return an equivalent model that scores large batches faster. Use the original for saving and explainability."""
    return PipelineModel(
        [
            (
                BroadcastForest.of(spark, stage)
                if isinstance(stage, RandomForestClassificationModel)
                else stage
            )
            for stage in model.stages
        ]
    )


def _get_feature_importances(model: PipelineModel) -> list[float]:
    for stage in model.stages:
        if isinstance(stage, (RandomForestClassificationModel, GBTClassificationModel)):
            return stage.featureImportances.toArray().tolist()
    return []


def get_top_features(
    spark: SparkSession,
    model: PipelineModel,
    feature_names: Sequence[str],
    top_n: int = TOP_FEATURES,
) -> DataFrame:
    """Return the top features by impurity-based importance, higher index first on ties. Empty for non-tree models."""
    importances = sorted(
        ((score, index) for index, score in enumerate(_get_feature_importances(model))),
        reverse=True,
    )
    ranked = [
        (rank, feature_names[index], score)
        for rank, (score, index) in enumerate(importances[:top_n], 1)
    ]
    return create_small_dataframe(
        spark, ranked, "feature_rank int, feature string, importance double"
    )
