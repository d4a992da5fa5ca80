"""Copies of the smallest tables with synthetic edge-case rows appended, split into unevenly sized files."""

from datetime import datetime
from itertools import pairwise
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.tables import REQUIRED_COLUMNS

HUGE_ID = 2**63 - 1
HOT, REFUNDED, STEADY, ORPHAN = -1, -2, -3, -4
EARLY = datetime(2024, 3, 5, 1, 2, 3, 456789)
ON_CUT = datetime(2024, 12, 1)
LATE = datetime(2025, 1, 9)

# Only the first four are parseable; the fourth falls in the America/New_York daylight saving gap.
DATE_STRINGS = [
    "2024-02-29",
    "2024-03-01 00:00:00",
    "2025-01-20 23:59:59",
    "2024-03-10 02:30:00",
    None,
    "",
    " 2024-01-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "2024-1-5",
    "2024-01-05T10:00:00",
    "2023-02-29",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05 10:00:00.5",
    "0000-01-01",
    "05/01/2024",
    "today",
]
NOTES = [
    'a "quoted", listed word',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nkinds\r\n",
    "\r",
    "\n",
    "\ttabbed ",
    " NA",
    "NA",
    "",
    "#not a comment",
    '"',
    "\N{BYTE ORDER MARK}marked",
    "nul\x00byte",
    "long " * 20_000,
]

EDGE_CASE_ROWS = {
    "customer_demographics": [
        *[(HOT, 30, "F", "Single", "Low", "Clerk", 1.5, True)] * 100,
        (HOT, 31, "f", None, "NA", "a.b `c`", nan, None),
        (REFUNDED, 17, "", "Married", None, "\N{GRINNING FACE}", -0.0, False),
        (STEADY, 70, None, "null", "High", "\N{FULLWIDTH TILDE}", None, False),
        (HUGE_ID, 71, "M ", "Single", "High", "it's\ntwo lines", 1e12, True),
        *[(None, None, None, None, None, None, None, None)] * 3,
    ],
    "transaction_history": [
        *[(HOT, -1, "2024-02-10", 2.5, "Books", EARLY)] * 1500,
        *(
            (HUGE_ID, -100 - i, date_string, 1.0 + i, None, ON_CUT)
            for i, date_string in enumerate(DATE_STRINGS)
        ),
        (REFUNDED, -2, "2024-02-01", 19.99, "Books", EARLY),
        (REFUNDED, -2, "2024-02-01", -19.99, "Books", LATE),
        (None, -2, "2024-02-01", nan, None, LATE),
        *(
            (STEADY, None, "2024-01-31", 1e9 + i, "Rent", received_at)
            for i, received_at in enumerate([EARLY, ON_CUT, LATE] * 2)
        ),
        (ORPHAN, -3, None, nan, "", EARLY),
        (None, None, "2025-01-21 06:00:00", None, None, LATE),
    ],
    "customer_service": [
        *[(HOT, -1, "2024-02-10", "Inquiry", None, None, EARLY)] * 200,
        (HOT, -1, "2024-02-10", "Complaint", None, None, LATE),
        (STEADY, -1, "2024-02-10", None, None, None, ON_CUT),
        (REFUNDED, None, "2024-11-30", "Complaint", "NA", None, ON_CUT),
        *(
            (HUGE_ID, HUGE_ID - i, DATE_STRINGS[i], "complaint", " Open", note, EARLY)
            for i, note in enumerate(NOTES)
        ),
        (None, None, None, None, None, None, LATE),
    ],
    "online_activity": [
        (HOT, "2025-01-15 00:00:01", None, "App"),
        (HOT, "2025-01-15 00:00:01", 3, None),
        (HOT, "never", 99, "Website"),
        (REFUNDED, "2024-03-10 02:30:00", 0, "N/A"),
        (ORPHAN, None, None, None),
        (None, "2024-01-01", 1, "App"),
    ],
    "churn_status": [(HOT, 0), (HOT, 1), (REFUNDED, None), (ORPHAN, 1), (None, 1)],
    "labelled_cohort": [
        (-i, 40.0, 0.0, 1.0, 0.0, 0.0, 4.5, 0.0, 0.0, 5.0, 0.0, 0.0, 0.0, 1)
        for i in range(1, 101)
    ],
    "scoring_requests": [(-1, LATE, *[None, nan] * 6)] * 50,
    "score_log": [
        *[(HOT, 1, EARLY, 0.29, 0.5, 1, 0)] * 400,
        *(
            (None, 9, LATE, percent / 100, None, None, percent % 2)
            for percent in range(101)
        ),
        *(
            (STEADY, 10, LATE, 0.5 + step * 2**-20, nan, 1, int(step > 25))
            for step in range(40)
        ),
        (STEADY, 3, LATE, 1.0, None, 1, None),
        (STEADY, 3, LATE, nan, None, 1, 1),
        (REFUNDED, 3, LATE, 1.0, None, None, 0),
        (HUGE_ID, 3, EARLY, -0.0, None, 0, 1),
        (HUGE_ID, 3, EARLY, 0.0, None, 0, 0),
        (ORPHAN, 11, EARLY, 0.4, 1.0, 0, 1),
    ],
}


def write_edge_case_tables(source_dir: str, folder: Path) -> str:
    for name in REQUIRED_COLUMNS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        (folder / f"{name}.parquet").mkdir()
        for i, (start, end) in enumerate(
            pairwise(round(fraction * len(combined)) for fraction in (0, 0.55, 0.63, 1))
        ):
            pq.write_table(
                combined[start:end], folder / f"{name}.parquet" / f"part-{i}.parquet"
            )
    return str(folder)
