"""SMOTE (Chawla et al., JAIR 2002): balance two classes by interpolating between minority-class neighbours."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from holdfast.functions.draws import DEFAULT_SEED, uniform, uniform_int
from holdfast.operators.neighbours import DEFAULT_NEIGHBOURS, find_nearest_neighbours
from holdfast.operators.ordering import with_shuffled_rank
from holdfast.operators.sampling import ROW_KEY
from holdfast.runtime.scratch import checkpoint
from holdfast.sources.tables import LABEL

NEIGHBOUR_RECALL = 0.96


def minority_class(class_counts: Mapping[int, int]) -> int:
    """Which of the classes 0 and 1 has fewer rows; 1 on a tie."""
    return 0 if class_counts.get(0, 0) < class_counts.get(1, 0) else 1


def select_minority_points(df: DataFrame, class_counts: Mapping[int, int]) -> DataFrame:
    """Select the ``id``, label and ``point`` of the minority-class rows."""
    return df.filter(col(LABEL) == minority_class(class_counts)).select(
        col(ROW_KEY).alias("id"), LABEL, "point"
    )


def generate_smote_samples(
    df: DataFrame,
    class_counts: Mapping[int, int],
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    recall: float | None = NEIGHBOUR_RECALL,
) -> DataFrame:
    """Generate rows to balance the classes: ``draw_no``, label, ``base_id``, ``neighbour_id``, ``gap``, ``point``.

    ``df`` must have a key, a label and a ``point`` array, and ``class_counts`` holds its row count per class. Each new
    point is interpolated at a uniform random fraction (``gap``) between a uniformly sampled minority row and one of its
    k nearest minority neighbours. ``recall=None`` forces an exact neighbour search regardless of class size.
    """
    minority_label = minority_class(class_counts)
    minority_count = class_counts.get(minority_label, 0)
    if minority_count <= k:
        raise ValueError(
            f"Oversampling needs at least {k + 1} minority rows, but there are {minority_count}"
        )
    numbered = checkpoint(
        with_shuffled_rank(
            select_minority_points(df, class_counts),
            [LABEL],
            "id",
            "base_no",
            seed,
            "minority",
        )
    )
    points = numbered.select("id", "point")

    draws = df.sparkSession.range(
        class_counts[1 - minority_label] - minority_count
    ).select(
        col("id").alias("draw_no"),
        (uniform_int(minority_count, seed, "base", col("id")) + 1).alias("base_no"),
        uniform_int(k, seed, "neighbour", col("id")).cast("int").alias("choice"),
        uniform(seed, "gap", col("id")).alias("gap"),
    )
    neighbour_struct = struct("neighbour_rank", "neighbour_id", "distance")
    neighbours = find_nearest_neighbours(points, k, recall)
    neighbour_lists = neighbours.groupBy("id").agg(
        sort_array(collect_list(neighbour_struct)).alias("options")
    )
    sampled_pairs = draws.join(numbered.join(neighbour_lists, "id"), "base_no").select(
        "draw_no",
        "gap",
        col("id").alias("base_id"),
        col("point").alias("base"),
        col("options")[col("choice")].alias("pair"),
    )
    # Duplicate points share the same few neighbours. Join on their own id (same coordinates) to avoid skew.
    join_key = when(col("pair.distance") == 0, col("base_id")).otherwise(
        col("pair.neighbour_id")
    )
    return (
        sampled_pairs.withColumn("id", join_key)
        .join(points, "id")
        .select(
            "draw_no",
            lit(minority_label).alias(LABEL),
            "base_id",
            "pair.neighbour_id",
            "gap",
            zip_with(
                "base", "point", lambda start, end: start + col("gap") * (end - start)
            ).alias("point"),
        )
    )
