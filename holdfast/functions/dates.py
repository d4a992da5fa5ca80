"""Timezone-naive date and timestamp helpers. Results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    extract,
    from_json,
    lit,
    make_dt_interval,
    struct,
    substring,
    to_json,
    trunc,
    when,
)
from pyspark.sql.types import StringType

# yyyy-MM-dd, optionally followed by HH:mm:ss. Year 0 is not a valid calendar year.
ISO_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_INVALID_YEAR_PATTERN = r"\A0000-|/0000\b|(\A|/)[+-]"


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a string column as a timestamp, returning null for unparseable values.

    Without a ``pattern``, only valid values in exactly ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` format are accepted.
    The format is never inferred, so day-first and month-first dates cannot be confused.
    """
    if pattern:
        # from_json is the only lenient, timezone-naive parser; try_to_timestamp shifts times in a session DST gap.
        return from_json(
            to_json(struct(text.alias("time"))),
            "time timestamp_ntz",
            {"timestampNTZFormat": pattern},
        )["time"]
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a string column as an ISO timestamp, falling back to the first matching Spark pattern in ``formats``."""
    if not formats:
        return parse_time(text)
    fallback = coalesce(*(parse_time(text, pattern) for pattern in formats))
    # Reject year 0 and signed years, which the custom patterns would otherwise accept.
    return coalesce(
        parse_time(text), when(~text.rlike(_INVALID_YEAR_PATTERN), fallback)
    )


def column_as_timestamp(
    df: DataFrame, col_name: str, formats: Sequence[str] = ()
) -> Column:
    """Return a column of ``df`` as a timestamp, parsing strings and casting other types."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return parse_timestamp(col(col_name), formats)
    return col(col_name).cast("timestamp_ntz")


def time_literal(moment: datetime | None) -> Column:
    """Return a datetime as a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat() if moment else None).cast("timestamp_ntz")


def add_days(timestamp: Column, days: int) -> Column:
    """Add ``days`` 24-hour periods to a timestamp."""
    return timestamp + make_dt_interval(lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded toward negative infinity."""
    interval = end - start
    truncated_days = extract(lit("DAY"), interval)
    return (
        truncated_days - (interval < make_dt_interval(truncated_days)).cast("int")
    ).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)
