"""MLlib random forests with bootstrap sampling, Gini impurity and sqrt(num_features) candidate features per split."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from holdfast.functions.arrays import matrix_to_arrow, arrow_to_matrix
from holdfast.learning.examples import ESTIMATOR_COLUMN_PARAMS, TrainingSet
from holdfast.learning.stages import PROBABILITY, VECTOR
from holdfast.runtime.scratch import scoped_scratch_folder

# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30
# Checkpoint often, because every training task receives the splits for all levels since the last checkpoint.
_LEVELS_PER_CHECKPOINT = 2


class _Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node id, with the root at 0. Leaves have a negative ``feature``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    stayers: np.ndarray
    churners: np.ndarray

    def shares(self, features: np.ndarray) -> np.ndarray:
        """Return the two class probabilities at the leaf that each row of ``features`` reaches."""
        node_ids = np.zeros(len(features), np.intp)
        active_rows = np.arange(len(features))
        while len(active_rows := active_rows[self.feature[node_ids[active_rows]] >= 0]):
            active_nodes = node_ids[active_rows]
            goes_left = (
                features[active_rows, self.feature[active_nodes]]
                <= self.threshold[active_nodes]
            )
            node_ids[active_rows] = np.where(
                goes_left, self.left[active_nodes], self.right[active_nodes]
            )
        return np.column_stack([self.stayers[node_ids], self.churners[node_ids]])


class BroadcastForest(Transformer):
    """Reproduces a fitted forest's probabilities exactly. Valid only in the current session and cannot be saved.

    The MLlib model is deserialized by every task and scores each row against all trees, which overflows the CPU cache.
    Here each worker loads the node arrays once and scores a whole batch of rows one tree at a time.
    """

    def __init__(self, trees: Broadcast[list[_Tree]]):
        super().__init__()
        self.trees = trees

    @classmethod
    def of(
        cls, spark: SparkSession, forest: RandomForestClassificationModel
    ) -> "BroadcastForest":
        """Save the forest and broadcast its nodes, since MLlib only exposes leaf class counts in the saved model."""
        with scoped_scratch_folder(spark, "forest") as folder:
            forest.save(f"{folder}/model")
            nodes_df = spark.read.parquet(f"{folder}/model/data").select(
                "treeID", "nodeData.*"
            )
            nodes = nodes_df.selectExpr(
                "treeID",
                "id",
                "split.featureIndex AS feature",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                "leftChild AS `left`",
                "rightChild AS `right`",
                *(
                    f"coalesce(try_divide(impurityStats[{label}], impurityStats[0] + impurityStats[1]), 0D) AS {name}"
                    for label, name in enumerate(["stayers", "churners"])
                ),
            ).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        root_indices = np.flatnonzero(nodes["id"].to_numpy() == 0)
        columns = (
            np.split(nodes[name].to_numpy(), root_indices[1:]) for name in _Tree._fields
        )
        return cls(spark.sparkContext.broadcast(list(map(_Tree, *columns))))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            features = arrow_to_matrix(vectors)
            votes = sum(tree.shares(features) for tree in trees.value)
            return matrix_to_arrow(votes / votes.sum(axis=1, keepdims=True))

        return dataset.withColumn(
            PROBABILITY, array_to_vector(predict_proba(vector_to_array(col(VECTOR))))
        )


def fit_random_forests(
    data: TrainingSet, tree_counts: Sequence[int]
) -> list[RandomForestClassificationModel]:
    """Fit a seeded random forest for each tree count, growing trees until their leaves are pure.

    Forests are fitted sequentially: each pass occupies its cores for seconds and would block other fits' short passes.
    """
    estimator = RandomForestClassifier(
        maxDepth=MAX_DEPTH,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        cacheNodeIds=True,
        checkpointInterval=_LEVELS_PER_CHECKPOINT,
        seed=data.seed,
        probabilityCol=PROBABILITY,
        **ESTIMATOR_COLUMN_PARAMS,
    )
    return [
        estimator.copy({estimator.numTrees: num_trees}).fit(data.rows)
        for num_trees in tree_counts
    ]
