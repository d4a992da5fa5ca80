"""Parsing for CSV extracts in which each file has its own header.

Spark's CSV source applies one header to a whole folder and does not expose record numbers. This module instead splits
each file into records and then fields using two regular expressions in the JVM. Records are repartitioned between the
two steps, so that a single task does not do most of the work for a very large file.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    when,
)

from holdfast.functions.missing import token_to_null
from holdfast.functions.parsing import inferred_type, parse_as


class ExtractColumn(NamedTuple):
    """Mapping from a source header to a target column name and data type."""

    header: str
    name: str
    data_type: str


# The layout of a labelled customer extract.
CUSTOMER_EXTRACT = (
    ExtractColumn("CustomerID", "customer_id", "bigint"),
    ExtractColumn("Age", "age", "double"),
    ExtractColumn("Gender", "gender", "string"),
    ExtractColumn("IncomeLevel", "income_level", "string"),
    ExtractColumn("Occupation", "occupation", "string"),
    ExtractColumn("AccountBalance", "account_balance", "double"),
    ExtractColumn("Paperless", "paperless", "boolean"),
    ExtractColumn("LastLoginDate", "last_login_date", "timestamp_ntz"),
    ExtractColumn("LoginFrequency", "login_frequency", "double"),
    ExtractColumn("Churn", "churn", "int"),
)
LABEL_HEADER = "Churn"
# Columns whose modelling role is determined by name rather than by type.
FIXED_ROLES = {"CustomerID": "key", LABEL_HEADER: "label", "LastLoginDate": "date"}

_RECORDS_PER_CHUNK = 10_000
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# A field is an optional quoted part, then anything up to a comma, LF or CRLF. Possessive quantifiers avoid backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_PATTERN = r'(?s)\A"(.*)"'


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _QUOTED_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _with_header(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``text`` and the ``header`` parsed from its first non-empty line."""
    text = regexp_replace(
        col("file_content").cast("string"), rf"\A{_BYTE_ORDER_MARK}?(?:\r?\n)*+", ""
    )
    first_line = regexp_extract("text", _RECORD_PATTERN, 1)
    header = when(
        col("text") != "", transform(_fields(first_line), _unquote)
    ).otherwise(array())
    return files.select("file_id", "file_name", text.alias("text")).withColumn(
        "header", header
    )


def _split_records(
    files_with_header: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per record with its ``record_no``, raw ``record``, raw ``fields`` and the header ``width``."""
    lines = array_remove(regexp_extract_all("text", lit(_RECORD_PATTERN)), "")
    projected = files_with_header.select(
        "file_id", size("header").alias("width"), "text", *extra_columns
    )
    records = projected.select(
        "*", posexplode(lines).alias("record_no", "record")
    ).drop("text")
    record_no = col("record_no").cast("bigint")
    chunked = records.filter(record_no > 0).repartition(
        "file_id", floor(record_no / _RECORDS_PER_CHUNK)
    )
    # The explode blocks predicate pushdown, which would otherwise re-evaluate the field split in downstream filters.
    return chunked.withColumn("record_no", record_no).withColumn(
        "fields", explode(array(_fields(col("record"))))
    )


def _has_extra_fields() -> Column:
    return size("fields") > col("width")


def scan_extracts(
    files: DataFrame,
    layout: Sequence[ExtractColumn] = CUSTOMER_EXTRACT,
    label_header: str = LABEL_HEADER,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse the records of all files that have the label column, using the types in ``layout``.

    Columns are matched by header. Absent columns and fields, missing-value tokens and unparseable values become null.
    A record with more fields than its header is malformed: its raw text is kept in ``overlong_record``, which is
    otherwise null.
    """
    labelled = _with_header(files).filter(array_contains("header", label_header))
    positions = array(
        *(
            (array_position("header", column.header) - 1).cast("int")
            for column in layout
        )
    )
    records = _split_records(labelled, positions.alias("positions"))
    raw_values = records.select(
        "file_id",
        "record_no",
        *(
            _unquote(get("fields", col("positions")[index])).alias(column.name)
            for index, column in enumerate(layout)
        ),
        when(_has_extra_fields(), col("record")).alias("overlong_record"),
    )
    return raw_values.withColumns(
        {
            column.name: parse_as(
                token_to_null(col(column.name)), column.data_type, date_formats
            )
            for column in layout
        }
    )


def find_unlabelled_files(
    files: DataFrame, label_header: str = LABEL_HEADER
) -> DataFrame:
    """Return the files that ``scan_extracts`` skips, with the reason for each."""
    reason = when(size("header") == 0, "empty file").otherwise(
        f"no {label_header} column"
    )
    unlabelled = _with_header(files).filter(~array_contains("header", label_header))
    return unlabelled.select("file_id", "file_name", reason.alias("problem"))


def infer_extract_schemas(files: DataFrame) -> DataFrame:
    """For every column of every file: its present and missing values, inferred type and part in modelling."""
    parsed = _with_header(files)
    names = parsed.select(
        "file_id", posexplode("header").alias("position", "column_name")
    )
    padded = transform(
        sequence(lit(0), col("width") - 1), lambda position: get("fields", position)
    )
    cells = (
        _split_records(parsed)
        .filter(~_has_extra_fields())
        .select("file_id", posexplode(padded).alias("position", "field"))
    )
    values = cells.select(
        "file_id", "position", token_to_null(_unquote(col("field"))).alias("value")
    )

    column_stats = values.groupBy("file_id", "position").agg(
        count("value").alias("present_count"),
        count_if(col("value").isNull()).alias("missing_count"),
        inferred_type(col("value")).alias("inferred_type"),
    )
    columns = names.join(column_stats, ["file_id", "position"], "left").fillna(
        0, ["present_count", "missing_count"]
    )
    roles_by_name = [
        when(col("column_name") == header, role) for header, role in FIXED_ROLES.items()
    ]
    role_by_type = (
        when(col("inferred_type").isin("bigint", "double"), "numeric")
        .when(col("inferred_type") == "string", "categorical")
        .otherwise("dropped")
    )
    return columns.select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "column_name",
        "present_count",
        "missing_count",
        "inferred_type",
        coalesce(*roles_by_name, role_by_type).alias("column_role"),
    )
