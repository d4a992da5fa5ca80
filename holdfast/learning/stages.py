"""Base class for this library's pipeline stages, and the final prediction stages of a model."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, struct

from holdfast.functions.numbers import flag_above, sigmoid

# Intermediate columns passed between stages. A model's final stage drops them.
VECTOR = "_vector"
RAW = "_raw"
PROBABILITY = "_probability"
_INTERMEDIATE_COLUMNS = (VECTOR, RAW, PROBABILITY)
_OUTPUT_COLUMNS = ("margin", "score", "prediction")

CHURN_THRESHOLD = 0.5


def state(name: str, doc: str) -> Param:
    """Declare a Param that holds part of a stage's fitted state. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class PersistableTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted transformer that stores all of its state in params, so that Spark can save and load it."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)


class ProbabilityPredictor(PersistableTransformer):
    """Adds the classifier's churn probability as ``score``, and a ``prediction`` that flags scores above 0.5."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("score", vector_to_array(col(PROBABILITY))[1])
        return scored_df.withColumn(
            "prediction", flag_above(col("score"), CHURN_THRESHOLD)
        ).drop(*_INTERMEDIATE_COLUMNS)


class MarginPredictor(PersistableTransformer):
    """Adds the classifier's ``margin``, a sigmoid of it as ``score``, and a ``prediction`` based on its sign."""

    slope = state("slope", "the sigmoid's slope")
    intercept = state("intercept", "the sigmoid's intercept")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = col("margin")
        score = sigmoid(
            self.getOrDefault(self.slope) * margin + self.getOrDefault(self.intercept)
        )
        margins_df = dataset.withColumn("margin", vector_to_array(col(RAW))[1])
        return margins_df.withColumns(
            {"score": score, "prediction": flag_above(margin)}
        ).drop(*_INTERMEDIATE_COLUMNS)


def partition_for_scoring(df: DataFrame) -> DataFrame:
    """Coalesce materialized rows for scoring. Each task deserializes the models, which takes seconds for a forest."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def score_with_each(models: Sequence[Transformer], df: DataFrame) -> DataFrame:
    """Return one row per input row and model, with ``model_no``, ``score`` and ``prediction``, in a single scan."""
    result_cols = [f"_verdict_{i}" for i in range(len(models))]
    # Back up features whose names collide with model outputs, so that the next model can still read them.
    backup_names = {
        name: f"_input_{name}" for name in df.columns if name.lower() in _OUTPUT_COLUMNS
    }
    df = df.withColumns({backup: col(name) for name, backup in backup_names.items()})
    restored_cols = {name: col(backup) for name, backup in backup_names.items()}
    for model, result_col in zip(models, result_cols):
        df = model.transform(df).withColumns(
            {result_col: struct("score", "prediction"), **restored_cols}
        )
    exploded_results = posexplode(array(*result_cols)).alias("model_no", "_own")
    exploded_df = df.drop(*_OUTPUT_COLUMNS, *backup_names.values()).select(
        "*", exploded_results
    )
    return exploded_df.select("*", "_own.*").drop("_own", *result_cols)
