"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform

from holdfast.runtime.scratch import materialize, scoped_scratch_folder
from holdfast.runtime.session import session_settings, shuffle_partitions

Materializer = Callable[[DataFrame], DataFrame]

_MATERIALIZE_CONF = {
    # Without this, shuffle files from completed steps stay on executor disks until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A Python worker retains the memory allocated for its largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A row group is the smallest unit a downstream task can read, and these rows are expensive to process.
    "parquet.block.size": str(8 * 2**20),
}


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to a table in shared scratch storage, so that it survives executor loss."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, folder=folder)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a version of ``stored`` whose tables are deleted when the context exits."""
    with scoped_scratch_folder(spark, purpose) as folder:
        yield partial(stored, folder=folder)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a narrow per-document result to avoid writing one small file per shuffle partition."""
    spark = df.sparkSession
    return df.coalesce(
        max(2 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // 16)
    )


def hash_join_on_doc_id(
    wide_df: DataFrame, narrow_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts or token sets to one narrow row per ``doc_id``, using a shuffle hash join to avoid sorting them."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), "doc_id", how)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute named aggregates per key, for joining back to rows whose keys may be skewed.

    The output keys come from aggregates rather than the grouping columns, which forces the join to reshuffle both sides.
    That is the only join plan in which adaptive query execution splits a hot key across tasks.
    """
    grouped = df.groupBy(*(col(key).alias(f"_by_{key}") for key in keys))
    agg_exprs = {key: F.max(key) for key in keys} | aggregates
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())).select(
        *agg_exprs
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per array element in ``body``."""
    return transform(array(value), lambda bound: body(bound))[0]
