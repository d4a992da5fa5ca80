"""Helpers for column and model names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, translate


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return col(quote_identifier(name))


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append ``~2``, ``~3``, etc. to names that collide case-insensitively with an earlier name or one in ``taken``."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}~{suffix}"
        seen.add(candidate.lower())
        result.append(candidate)
    return result


def slugify(name: Column) -> Column:
    """Convert a model name to a folder name by replacing spaces with underscores. Other characters are unchanged."""
    return translate(name, " ", "_")
