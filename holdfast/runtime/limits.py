"""Size checks applied before data is collected or broadcast."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 32 * 2**20
_NESTED_TYPES = (ArrayType, MapType, StructType)
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, *_NESTED_TYPES)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` instead of truncating if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike a list-backed one, it has a known size and needs no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _value_bytes(field: StructField) -> Column:
    value = (
        to_json(field.name)
        if isinstance(field.dataType, _NESTED_TYPES)
        else col(field.name)
    )
    return coalesce(octet_length(value), lit(0)).cast("bigint")


def _nullify_if_oversized(df: DataFrame) -> DataFrame:
    """Add a ``fits`` flag to a row-limited ``df`` and null its variable-length columns if they exceed the byte limit."""
    varlen_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    if not varlen_fields:
        return df.withColumn("fits", lit(True))
    total_bytes = F.sum(sum(map(_value_bytes, varlen_fields))).over(
        Window.partitionBy(spark_partition_id())
    )
    flagged = df.coalesce(1).withColumn("fits", total_bytes <= MAX_SMALL_BYTES)
    return flagged.withColumns(
        {field.name: when(col("fits"), col(field.name)) for field in varlen_fields}
    )


def materialize_if_small(
    df: DataFrame, max_rows: int = MAX_SMALL_ROWS
) -> DataFrame | None:
    """Return a materialized, broadcast-safe copy of ``df``, or ``None`` if it exceeds the row or byte limit.

    Variable-length columns are measured on an executor, so oversized values are never collected to the driver.
    """
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    table = _nullify_if_oversized(renamed.limit(max_rows + 1)).toArrow()
    if (
        table.num_rows > max_rows
        or table.nbytes > MAX_SMALL_BYTES
        or not table["fits"].to_numpy().all()
    ):
        return None
    return df.sparkSession.createDataFrame(
        table.drop_columns("fits").rename_columns(df.columns), df.schema
    )
