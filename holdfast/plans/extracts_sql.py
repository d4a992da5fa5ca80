"""DuckDB SQL query for the expected result of the CSV round trip."""

from holdfast.plans.common_sql import RAW_COLUMNS, text

_TEXT_COLUMNS = [
    name
    for name, kind in RAW_COLUMNS["customer_service"].items()
    if kind == "categorical"
]

CONTACTS_WITHOUT_MISSING_TOKENS = f"""
SELECT * REPLACE ({", ".join(f"{text(name)} AS {name}" for name in _TEXT_COLUMNS)}) FROM customer_service"""
