"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from holdfast.runtime.limits import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "count",
    "start",
    "ids",
    "size",
    "group",
    "name",
    "host",
    "spans",
    "component_id",
    "row",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "two words",
    "It's 12,345.60 — naïve café   　日本語 🙂 é ́x İ ΟΔΟΣ",
    "a  b \n c\n\nd\r\n\te \x00a\x01 \x1c \x85 <|endoftext|> don't 'll '' ",
    "a" * 3000,
    "ab " * 2000,
)


def prose(seed: int, words: int, line_words: int | None = None) -> str:
    """Generate text from random words. Texts with different seeds share no long substrings."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 11)))
        for _ in range(words)
    ]
    step = line_words or max(words, 1)
    return "\n".join(
        " ".join(random_words[start : start + step]) for start in range(0, words, step)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace randomly chosen words, using a small vocabulary so that the same edits recur across texts."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "other"])
    return " ".join(words)


def with_edge_case_texts(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Return the texts plus edge cases, keyed by sparse ids that increase from negative values to beyond 32 bits."""
    return {
        (index - 2) * 3_000_000_019: text
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:3]])
    }


def make_edge_case_table(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    hosts: Mapping[int, str] | None = None,
    num_partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame with extra rows and columns that, per the corpus rules, must not affect results."""
    rows = [
        (doc_id, text, None, (hosts or {}).get(doc_id), None)
        for doc_id, text in texts.items()
    ]
    if rows:
        rows += [
            *rows[:2],
            (rows[0][0], None, "xx", "elsewhere", 0),
            (None, rows[0][1], None, None, None),
        ]
    random.Random(1).shuffle(rows)
    df = create_small_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return df.repartition(num_partitions).withColumns(
        {name: create_map(lit(1), lit(name)) for name in CONFLICTING_COLUMNS}
    )


def fill_null_texts(texts: Mapping[int, str | None]) -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text in sorted(texts.items())}


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns (default: all but the id) into a dict keyed by doc_id, asserting ids are unique."""
    rows = df.select("doc_id", *(columns or df.columns[1:])).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(text.encode().lower().decode())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    members = {node: {node} for node in nodes}
    for left, right in edges:
        if members[left] is not members[right]:
            merged = members[left] | members[right]
            members |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in members.items()}
