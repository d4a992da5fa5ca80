"""RBF-kernel support vector classifier with calibrated probabilities.

An exact kernel SVM evaluates the kernel for every pair of rows. The Nystroem approximation (Williams and Seeger, NIPS
2000) uses a fixed number of landmark rows instead, which lets MLlib's LinearSVC learn nearly the same decision boundary.
"""

import logging
import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, explode, lit, pmod, var_pop

from holdfast.functions.arrays import matrix_to_arrow, arrow_to_matrix
from holdfast.learning.examples import (
    DRAW,
    ESTIMATOR_COLUMN_PARAMS,
    TrainingSet,
    l2_regularization_params,
)
from holdfast.learning.stages import (
    VECTOR,
    MarginPredictor,
    PersistableTransformer,
    state,
)
from holdfast.operators.calibration import fit_sigmoids
from holdfast.runtime.concurrency import map_concurrently
from holdfast.runtime.scratch import checkpoint
from holdfast.sources.tables import LABEL

logger = logging.getLogger(__name__)

LANDMARKS = 256
CALIBRATION_FOLDS = 5
TOLERANCE = 1e-3
MAX_ITERATIONS = 1000

_MIN_EIGENVALUE = 1e-8
_MIN_SLOPE = 1e-6


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (landmarks**2).sum(axis=1)
        - 2 * points @ landmarks.T
    )
    return np.exp(-gamma * np.maximum(squared_distances, 0))


class KernelFeatures(PersistableTransformer):
    """Maps feature vectors to embeddings whose dot products approximate ``exp(-gamma * squared distance)``."""

    gamma = state("gamma", "the kernel's inverse squared width")
    landmarks = state(
        "landmarks", "the training rows against which similarity is measured"
    )

    @classmethod
    def fit(
        cls, training_set: TrainingSet, landmarks: int = LANDMARKS
    ) -> "KernelFeatures":
        """Sample landmarks from the training set and set gamma to 1 / (feature count * variance of all values)."""
        sampled = training_set.sample(landmarks)
        values_df = training_set.rows.select(
            explode(vector_to_array(col(VECTOR))).alias("entry")
        )
        variance = values_df.agg(var_pop("entry")).first()[0]
        return cls(
            gamma=1 / (sampled.shape[1] * variance) if variance else 1.0,
            landmarks=sampled.tolist(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        landmarks = np.array(self.getOrDefault(self.landmarks))
        gamma = self.getOrDefault(self.gamma)
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        mask = eigenvalues > _MIN_EIGENVALUE
        whitening = (
            eigenvectors[:, mask] / np.sqrt(eigenvalues[mask]) @ eigenvectors[:, mask].T
        )

        @arrow_udf("array<float>")
        def embed(points: pa.Array) -> pa.Array:
            return matrix_to_arrow(
                (
                    _rbf_kernel(arrow_to_matrix(points), landmarks, gamma) @ whitening
                ).astype(np.float32)
            )

        return dataset.withColumn(
            VECTOR, array_to_vector(embed(vector_to_array(col(VECTOR))))
        )


def _fit_platt_scaling(out_of_fold_df: DataFrame) -> MarginPredictor:
    """Fit an increasing sigmoid to out-of-fold margins, falling back to a nearly flat one if they are uninformative."""
    margins_df = checkpoint(
        out_of_fold_df.select(lit(0).alias("all"), "margin", col(LABEL).alias("actual"))
    )
    sigmoid_params = fit_sigmoids(margins_df, ["all"]).first()
    if sigmoid_params is None or sigmoid_params["slope"] < _MIN_SLOPE:
        positive_rate = margins_df.agg(avg("actual")).first()[0]
        return MarginPredictor(
            slope=_MIN_SLOPE, intercept=math.log(positive_rate / (1 - positive_rate))
        )
    return MarginPredictor(
        slope=sigmoid_params["slope"], intercept=sigmoid_params["intercept"]
    )


def _fit_linear(rows: DataFrame, size: int, c: float) -> LinearSVCModel:
    model = LinearSVC(
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        **l2_regularization_params(c, size),
        **ESTIMATOR_COLUMN_PARAMS
    ).fit(rows)
    if model.summary().totalIterations >= MAX_ITERATIONS:
        logger.warning(
            "The support-vector fit with C = %s did not converge in %d iterations",
            c,
            MAX_ITERATIONS,
        )
    return model


def fit_kernel_svms(
    training_set: TrainingSet, param_grid: Sequence[tuple[float, int]]
) -> list[list[Transformer]]:
    """For each (C, landmark count), fit the stages that map a vector to ``margin``, ``score`` and ``prediction``."""
    spark = training_set.rows.sparkSession
    fold_col = pmod(col(DRAW), lit(CALIBRATION_FOLDS))
    kernels = {
        landmarks: KernelFeatures.fit(training_set, landmarks)
        for landmarks in {landmarks for _, landmarks in param_grid}
    }
    embedded_dfs = {
        landmarks: checkpoint(kernel.transform(training_set.rows))
        for landmarks, kernel in kernels.items()
    }
    fold_sizes = dict(sorted(training_set.rows.groupBy(fold_col).count().collect()))
    uncalibrated = MarginPredictor(slope=1.0, intercept=0.0)

    def fit_excluding_fold(
        rows: DataFrame, c: float, held_out_fold: int | None
    ) -> LinearSVCModel:
        return _fit_linear(
            rows.filter(~fold_col.eqNullSafe(held_out_fold)),
            training_set.size - fold_sizes.get(held_out_fold, 0),
            c,
        )

    def fit_stages(params: tuple[float, int]) -> list[Transformer]:
        c, landmarks = params
        rows = embedded_dfs[landmarks]
        full_model, *fold_models = map_concurrently(
            spark,
            partial(fit_excluding_fold, rows, c),
            [None, *fold_sizes],
            training_set.fits_at_once,
        )
        out_of_fold_dfs = [
            model.transform(rows.filter(fold_col == fold))
            for fold, model in zip(fold_sizes, fold_models)
        ]
        return [
            kernels[landmarks],
            full_model,
            _fit_platt_scaling(
                uncalibrated.transform(reduce(DataFrame.union, out_of_fold_dfs))
            ),
        ]

    return map_concurrently(spark, fit_stages, param_grid, training_set.fits_at_once)
