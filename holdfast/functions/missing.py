"""Normalize missing values to null, including NaN and common spreadsheet placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from holdfast.functions.names import named

# Strings that represent a missing value in spreadsheets and CSV exports. Matched exactly.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null, since Spark propagates NaN through sums and sorts it above every number."""
    return nanvl(column, lit(None))


def token_to_null(column: Column) -> Column:
    """Replace strings that exactly match one of ``MISSING_TOKENS`` with null."""
    return when(~column.isin(*MISSING_TOKENS), column)


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def missing_to_null(field: StructField) -> Column:
    """Return the field's column with the missing-value markers for its data type replaced by null."""
    column = named(field.name)
    if isinstance(field.dataType, StringType):
        return token_to_null(column)
    return nan_to_null(column) if _is_floating(field) else column


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns. String columns are unchanged."""
    return df.withColumns(
        {
            field.name: nan_to_null(named(field.name))
            for field in df.schema
            if _is_floating(field)
        }
    )
