"""Left joins that handle data skew caused by hot keys or null keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.names import named
from holdfast.runtime.limits import (
    MAX_SMALL_ROWS,
    collect_at_most,
    materialize_if_small,
)
from holdfast.runtime.session import shuffle_partitions

ROWS_PER_TASK = 500_000
# A key outside the top 10,000 accounts for less than 0.01% of the join and is not salted.
MAX_HOT_KEYS = 10_000


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in keys))


def _find_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return each hot key's salt count (``_lanes``) and the table with most of its rows, or None if no key is hot."""
    spark = tables[0].sparkSession
    tagged = [
        table.select(*keys, lit(i).alias("_no")) for i, table in enumerate(tables)
    ]
    counts = [count_if(col("_no") == i) for i in range(len(tables))]
    key_counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*keys)
        .agg(array(*counts).alias("counts"))
    )
    estimated_rows = reduce(
        mul, (greatest(col("counts")[i], lit(1.0)) for i in range(len(tables)))
    )
    max_count = array_max("counts")
    hot_keys = (
        key_counts.filter(estimated_rows > rows_per_task)
        .orderBy(estimated_rows.desc())
        .limit(MAX_HOT_KEYS)
        .select(
            struct(*keys).alias("_key"),
            least(
                ceil(estimated_rows / rows_per_task),
                max_count,
                lit(4 * shuffle_partitions(spark)),
            ).alias("_lanes"),
            (array_position("counts", max_count) - 1).alias("_split_table"),
        )
    )
    collected = hot_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(collected, hot_keys.schema))
        if collected.num_rows
        else None
    )


def _salt_hot_keys(
    table: DataFrame, table_idx: int, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Assign each hot-key row one salt if this is the key's split table; otherwise replicate it for every salt."""
    # Row ids let identical rows get different salts. Sorting by content hash first keeps the salts deterministic when
    # a retried task receives its rows in a different order.
    numbered = table.sortWithinPartitions(
        xxhash64(*map(named, table.columns))
    ).withColumn("_origin", monotonically_increasing_id())
    tagged = numbered.withColumn("_key", struct(*keys)).join(hot_keys, "_key", "left")
    row_salt = pmod(xxhash64("_origin"), col("_lanes"))
    salts = when(col("_split_table") == table_idx, array(row_salt)).otherwise(
        sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
    )
    salted = tagged.withColumn("_lane", explode(salts)).drop(
        "_key", "_origin", "_lanes"
    )
    return salted.withColumnRenamed("_split_table", f"_split_table_{table_idx}")


def left_join_all(
    base: DataFrame,
    keys: Sequence[str],
    unique: Sequence[DataFrame] = (),
    repeating: Sequence[DataFrame] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join ``base`` to ``unique`` tables (one row per key) and ``repeating`` tables (duplicate keys allowed).

    Equivalent to plain left joins: duplicate keys multiply rows and null keys never match. Adaptive query execution
    cannot split a hot key on the right side of a left join, or within a chain of joins that share one shuffle.
    Keys are therefore counted first, and those that would give a task more than ``rows_per_task`` rows are salted.
    """
    right_tables = [
        table.filter(_keys_not_null(keys)) for table in (*repeating, *unique)
    ]
    output_cols = [
        *base.columns,
        *(
            name
            for table in (*unique, *repeating)
            for name in table.columns
            if name not in keys
        ),
    ]

    hot_keys = _find_hot_keys(
        [base, *right_tables[: len(repeating)]], keys, rows_per_task
    )
    if hot_keys is None:
        joined = reduce(
            lambda left, right: left.join(right, list(keys), "left"), right_tables, base
        )
    else:
        salted = [
            _salt_hot_keys(table, i, keys, hot_keys)
            for i, table in enumerate([base, *right_tables])
        ]
        joined = reduce(
            lambda left, right: left.join(right, [*keys, "_lane"], "left"), salted
        )
        for i in range(1, len(repeating) + 1):
            # Drop unmatched replicas of a base row; its matches have other salt values.
            joined = joined.filter(
                ~col("_split_table_0").eqNullSafe(i)
                | col(f"_split_table_{i}").isNotNull()
            )
    return joined.select(*map(named, output_cols))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_SMALL_ROWS,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with unique keys, using a broadcast join if it is small or else a salted join.

    If ``keys`` is empty, ``lookup`` must have exactly one row, whose values are added as literal columns.
    """
    if not keys:
        (row,) = collect_at_most(lookup, 1, "rows in a table without a key")
        return df.withColumns(
            {
                field.name: lit(row[field.name]).cast(field.dataType)
                for field in lookup.schema
            }
        )
    small_lookup = materialize_if_small(lookup, max_rows)
    if small_lookup is None:
        return left_join_all(df, keys, unique=[lookup])
    return df.join(broadcast(small_lookup), list(keys), "left")
