"""CSV tables whose files all share the same header, used as the interchange format between the three stages."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.functions.missing import token_to_null
from holdfast.functions.names import deduplicate_column_names, named
from holdfast.functions.parsing import inferred_type
from holdfast.runtime.filesystem import (
    change_extensions,
    create_json,
    exists,
    read_json,
)
from holdfast.runtime.session import session_settings

SCHEMA_FILE = "_schema.json"

# Escape quotes by doubling them, treat backslashes as literals, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With an explicit line separator, Spark preserves CR and LF inside values.
_LINE_END = "\n"
_CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Write ``df`` as a folder of CSV files with a sidecar schema file, overwriting existing output.

    ``header`` overrides the column names, and may contain names that differ only in case.
    """
    spark = df.sparkSession
    names = list(header or df.columns)
    # Cast timestamps to strings to keep the microseconds that the CSV writer's default format would truncate.
    casts = {
        name: named(name).cast("string")
        for name, data_type in df.dtypes
        if data_type.startswith("timestamp")
    }
    with session_settings(
        spark,
        _CASE_SENSITIVE_SETTINGS if names != deduplicate_column_names(names) else {},
    ):
        df.withColumns(casts).toDF(*names).write.options(
            **_CSV_OPTIONS, lineSep=_LINE_END
        ).csv(path, mode="overwrite")
    schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(names, df.schema)]
    )
    create_json(spark, f"{path}/{SCHEMA_FILE}", schema.jsonValue())


def csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it if necessary."""
    text = value.cast("string")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def write_csv_records(records: DataFrame, path: str, schema: StructType) -> None:
    """Like ``write_csv``, but takes one serialized CSV record per row, for tables too wide for a column per field."""
    header_buffer = io.StringIO()
    csv.writer(header_buffer).writerow(schema.names)
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    header_line = when(
        is_first_in_partition, header_buffer.getvalue().removesuffix("\r\n")
    )
    lines = records.toDF("record").select(concat_ws(_LINE_END, header_line, "record"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, lineSep=_LINE_END
    )
    change_extensions(records.sparkSession, path, ".txt", ".csv")
    create_json(records.sparkSession, f"{path}/{SCHEMA_FILE}", schema.jsonValue())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or folder. Missing-value tokens and values that cannot be cast become null.

    Types come from ``schema``, then from the ``write_csv`` sidecar file, and are otherwise inferred in one full pass.
    Column names that differ only in case are disambiguated with a suffix. The scan fails if headers differ between
    files, even only in order. If no field contains a line break, set ``line_breaks=False`` to make files splittable.
    """
    options = {**_CSV_OPTIONS, "multiLine": line_breaks}
    has_schema_file = exists(spark, f"{path}/{SCHEMA_FILE}")
    if has_schema_file:
        schema = schema or StructType.fromJson(
            read_json(spark, f"{path}/{SCHEMA_FILE}")
        )
        options |= {"lineSep": _LINE_END, "maxColumns": len(schema) + 1}

    def read_as_strings(names: Sequence[str], **extra_options: bool) -> DataFrame:
        string_schema = StructType([StructField(name, StringType()) for name in names])
        return spark.read.options(**options, **extra_options).csv(path, string_schema)

    with session_settings(spark, {} if has_schema_file else _CASE_SENSITIVE_SETTINGS):
        header = (
            schema.names if schema else spark.read.options(**options).csv(path).columns
        )
        names = deduplicate_column_names(header)
        needs_header_check = (
            not has_schema_file and len(read_as_strings(names).inputFiles()) > 1
        )
        if needs_header_check and names != header:
            # Names that differ only in case can only be validated in case-sensitive mode, so use a separate pass.
            read_as_strings(header, enforceSchema=False).write.format("noop").mode(
                "append"
            ).save()
    raw = read_as_strings(
        names, enforceSchema=not needs_header_check or names != header
    )
    cleaned = raw.select(*(token_to_null(named(name)).alias(name) for name in names))
    if schema is None:
        types = [
            dtype or "double"
            for dtype in cleaned.agg(
                *(inferred_type(named(name)) for name in names)
            ).first()
        ]
    else:
        types = [field.dataType for field in schema]
    return cleaned.select(
        *(
            named(name).try_cast(data_type).alias(name)
            for name, data_type in zip(names, types)
        )
    )
