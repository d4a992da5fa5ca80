import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.runtime.session import session_settings
from tests.llm.corpora import (
    WORD_PATTERN,
    make_edge_case_table,
    collect_by_id,
    fill_null_texts,
    prose,
    with_edge_case_texts,
)


def reference_exact_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    groups, results = defaultdict(list), {}
    for doc_id, text in texts.items():
        groups["".join(WORD_PATTERN.findall(text))].append(doc_id)
    for normalized_text, members in groups.items():
        keep_id = min(
            members, key=lambda member_id: (-len(texts[member_id]), member_id)
        )
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        results |= {
            doc_id: (keep_id, len(members), doc_id == keep_id, digest)
            for doc_id in members
        }
    return results


@pytest.mark.parametrize("hashes_clash", [False, True])
def test_identical_blocks_get_same_id_across_tasks_and_batches(
    spark, monkeypatch, hashes_clash
):
    if hashes_clash:
        monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) % 2)
    rng = random.Random(0)
    short_texts = [
        "".join(rng.choices(["abcd", "abce", " ", " "], k=rng.randrange(6)))
        for _ in range(300)
    ]
    hot_texts = ["one very hot text"] * 200 + ["one  very hot text"]
    texts = dict(enumerate([*short_texts, *hot_texts, "abcd" * 8, "abcd" * 7, None]))
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_batch_conf):
        actual = collect_by_id(
            find_exact_duplicates(make_edge_case_table(spark, texts), block_bytes=4)
        )
    assert actual == reference_exact_dedup(fill_null_texts(texts))


def test_deduplicates_edge_case_and_very_long_texts(spark):
    long_text = prose(1, 30_000)
    texts = with_edge_case_texts(
        [
            long_text,
            long_text.replace(" ", "\r\n"),
            long_text + "x",
            "x" + long_text[1:],
            "é é",
            "é\té",
            "éé",
        ]
    )
    assert collect_by_id(
        find_exact_duplicates(make_edge_case_table(spark, texts), 2**15)
    ) == reference_exact_dedup(fill_null_texts(texts))


def test_handles_empty_input(spark):
    assert collect_by_id(find_exact_duplicates(make_edge_case_table(spark, {}))) == {}
