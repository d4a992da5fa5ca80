"""Feature standardization to zero mean and unit population standard deviation."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    transform,
    try_divide,
)

from holdfast.functions.missing import nan_to_null
from holdfast.functions.names import named, quote_identifier
from holdfast.functions.numbers import array_literal, stddev_pop_or_zero
from holdfast.learning.stages import VECTOR, PersistableTransformer, state

# The names of numeric columns, or the name of one column that holds all features as an array.
Features = Sequence[str] | str


class Standardizer(PersistableTransformer):
    """Fitted standard scaler. Missing values are imputed with the mean, and zero-variance features always map to 0."""

    features = state(
        "features",
        "the names of the features in order, or the name of an array of them",
    )
    means = state("means", "each feature's mean")
    deviations = state("deviations", "each feature's population standard deviation")

    @classmethod
    def fit(cls, df: DataFrame, features: Features) -> "Standardizer":
        """Compute the mean and standard deviation of every feature in a single pass."""
        is_array = isinstance(features, str)
        feature_array = named(features) if is_array else array(*map(named, features))
        exploded_df = df.select(posexplode(feature_array).alias("position", "entry"))
        value = nan_to_null(col("entry").cast("double"))
        stats = sorted(
            exploded_df.groupBy("position")
            .agg(avg(value), stddev_pop_or_zero(value))
            .fillna(0.0)
            .collect()
        )
        _, means, stddevs = zip(
            *stats or [(position, 0.0, 0.0) for position in range(len(features))]
        )
        return cls(
            features=features if is_array else list(features),
            means=list(means),
            deviations=list(stddevs),
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.getOrDefault(self.means))

    def _formulas(self) -> dict[str, str]:
        """Build the scaling expressions as SQL strings, so any number of features can be sent in one JVM call."""
        stats = (
            self.getOrDefault(param)
            for param in (self.features, self.means, self.deviations)
        )
        return {
            name: (
                f"coalesce(nanvl(({quote_identifier(name)} - {mean!r}D) / {stddev!r}D, 0D), 0D)"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(*stats)
        }

    def standardized(self) -> list[Column]:
        """Return the standardized features under their original names. Requires one input column per feature."""
        return [
            expr(sql_expr).alias(name) for name, sql_expr in self._formulas().items()
        ]

    def point(self) -> Column:
        """Return the standardized features as a single array column."""
        features = self.getOrDefault(self.features)
        if not isinstance(features, str):
            return expr(f"array({', '.join(self._formulas().values())})")
        means, stddevs = (
            array_literal(self.getOrDefault(param))
            for param in (self.means, self.deviations)
        )

        def standardize(value: Column, position: Column) -> Column:
            return coalesce(
                nan_to_null(try_divide(value - means[position], stddevs[position])),
                lit(0.0),
            )

        return transform(named(features), standardize)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(VECTOR, array_to_vector(self.point()))
