"""Connected components of a graph with integer node ids, using the large-star/small-star algorithm (Kiveris et al.)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from holdfast.llm.frames import Materializer, compact_partitions, aggregate_by_key

EDGE_SCHEMA = "node bigint, parent bigint"


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's smallest parent."""
    min_parents = aggregate_by_key(
        edges, ["node"], least=F.min("parent")
    ).withColumnRenamed("node", "parent")
    return edges.join(min_parents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined_df = edges.join(
        aggregate_by_key(edges, ["node"], least=F.min("parent")), "node"
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter("has_parent = 1 and degree > 1").count() == 0


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one edge per non-root ``node``, whose ``parent`` is the root (smallest id) of its component."""
    oriented_edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = materialize(
        compact_partitions(oriented_edges.filter("node != parent").distinct())
    )
    while not _is_star_forest(edges):
        edges = materialize(compact_partitions(_small_star(_large_star(edges))))
    return edges


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add ``component``: the root that ``find_connected_components`` assigned to ``node_col``, or else its own id."""
    joined_df = df.join(components.toDF(node_col, "component"), node_col, "left")
    return joined_df.withColumn("component", coalesce("component", node_col))


def filter_outside_majority_component(
    postings: DataFrame, key_col: str, node_col: str, components: DataFrame
) -> DataFrame:
    """Return the postings whose node is outside the most common component for their key.

    Comparing only these with the key's other nodes finds every edge that could still merge two components. A large
    cluster of near-duplicates therefore generates no candidate pairs once it is known to be connected.
    """
    labelled_df = with_component(postings, node_col, components)
    component_sizes = labelled_df.groupBy(key_col, "component").count()
    majority_df = aggregate_by_key(
        component_sizes,
        [key_col],
        largest=F.max(struct("count", "component"))["component"],
    )
    return compact_partitions(
        labelled_df.join(majority_df, key_col)
        .filter("component != largest")
        .select(*postings.columns)
    )
