"""MLlib gradient-boosted trees with log loss."""

import re
from collections.abc import Sequence
from itertools import accumulate, chain

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, zip_with

from holdfast.functions.numbers import array_literal, sigmoid
from holdfast.learning.examples import ESTIMATOR_COLUMN_PARAMS, TrainingSet
from holdfast.learning.stages import PROBABILITY, PersistableTransformer, state

DEPTH = 3
_LEAVES = "_leaves"


class FirstTrees(PersistableTransformer):
    """Recomputes class probabilities from the preceding GBT stage's leaf indices, using only its first N trees."""

    leaf_values = state(
        "leaf_values",
        "for each of the first trees, its weighted leaf values from left to right",
    )

    @classmethod
    def of(cls, model: GBTClassificationModel, num_trees: int) -> "FirstTrees":
        """Build from the first ``num_trees`` trees. MLlib only exposes leaf values in ``toDebugString``, by index."""
        tree_dumps = re.split(r"\n  Tree \d+ ", model.toDebugString)[1 : num_trees + 1]
        trees = zip(
            (re.findall(r"Predict: (\S+)", dump) for dump in tree_dumps),
            model.treeWeights,
        )
        return cls(
            leaf_values=[
                [weight * float(leaf) for leaf in leaves] for leaves, weight in trees
            ]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.leaf_values)
        values = array_literal(chain(*trees))
        offsets = array_literal(accumulate(map(len, trees[:-1]), initial=0))
        leaf_indices = F.slice(vector_to_array(col(_LEAVES)), 1, len(trees))
        tree_scores = zip_with(
            offsets,
            leaf_indices,
            lambda offset, leaf: values[(offset + leaf).cast("int")],
        )
        churn_prob = col(PROBABILITY)
        scored_df = dataset.withColumn(
            PROBABILITY,
            sigmoid(2 * aggregate(tree_scores, lit(0.0), lambda acc, x: acc + x)),
        )
        return scored_df.withColumn(
            PROBABILITY, array_to_vector(array(1 - churn_prob, churn_prob))
        ).drop(_LEAVES)


def fit_boosted_trees(
    data: TrainingSet, param_grid: Sequence[tuple[float, int]]
) -> list[list[Transformer]]:
    """Return fitted stages that output class probabilities for each (learning rate, number of trees) pair.

    Each learning rate is fitted only once, since a smaller ensemble is an exact prefix of a larger one.
    """
    max_trees_by_rate = dict(sorted(param_grid))
    estimators = [
        GBTClassifier(
            maxIter=num_trees,
            stepSize=rate,
            maxDepth=DEPTH,
            seed=data.seed,
            **{
                name: column
                for name, column in ESTIMATOR_COLUMN_PARAMS.items()
                if name != "rawPredictionCol"
            },
        )
        for rate, num_trees in max_trees_by_rate.items()
    ]
    models = dict(
        zip(
            max_trees_by_rate,
            (model.setRawPredictionCol("") for model in data.fit_each(estimators)),
        )
    )

    def build_stages(rate: float, num_trees: int) -> list[Transformer]:
        model = models[rate]
        if num_trees == max_trees_by_rate[rate]:
            return [model.copy({model.probabilityCol: PROBABILITY})]
        return [
            model.copy({model.probabilityCol: PROBABILITY, model.leafCol: _LEAVES}),
            FirstTrees.of(model, num_trees),
        ]

    return [build_stages(rate, num_trees) for rate, num_trees in param_grid]
