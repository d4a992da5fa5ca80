import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, xxhash64

from holdfast.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    get_cleaned_texts,
    evaluate_quality,
)
from tests.llm.corpora import (
    WORD_PATTERN,
    make_edge_case_table,
    collect_by_id,
    fill_null_texts,
    prose,
    with_edge_case_texts,
)


def reference_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = with_edge_case_texts(
        [
            *(
                "".join(
                    rng.choices(["a", "bc", "#", "é|", " ", " ", "\n", "\r\n"], k=size)
                )
                for size in range(120)
            ),
            prose(1, 50_000, 12),
            prose(2, 49),
            prose(2, 50),
            f"{prose(3, 15)} {prose(4, 30)} {prose(3, 15)}",
            f"{prose(3, 15)} {prose(4, 29)} {prose(3, 15)}",
            "a a a",
            "a a a a",
            "ab c d a bc d",
        ]
    )
    actual = collect_by_id(
        evaluate_quality(make_edge_case_table(spark, texts)),
        *QUALITY_METRICS,
        "base_failed",
    )
    assert actual == {
        doc_id: reference_quality_metrics(text)
        for doc_id, text in fill_null_texts(texts).items()
    }


def test_partial_hash_collisions_do_not_count_as_repeated_ngrams(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: shiftleft(original_xxhash64(*cols), 32)
    )
    texts = dict(
        enumerate(
            [
                prose(1, 200),
                f"{prose(3, 15)} {prose(4, 30)} {prose(3, 15)}",
                "a a a",
                "a a a a",
            ]
        )
    )
    actual = collect_by_id(
        evaluate_quality(make_edge_case_table(spark, texts)),
        *QUALITY_METRICS,
        "base_failed",
    )
    assert actual == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts.items()
    }


def test_removes_boilerplate_lines_per_host(spark):
    notice = prose(0, 70)
    duplicate_text = prose(1, 60)
    host_text_pairs = [
        *(
            ("big", f"Visitor  {seed}\n{prose(seed, 60)}\n\nVISITOR 7 \r")
            for seed in range(10, 14)
        ),
        *(("big", f"{notice}\n{prose(seed, 20)}") for seed in range(20, 24)),
        *(("big", duplicate_text) for _ in range(6)),
        *(("at the limit", f"Visitor 1\n{prose(seed, 60)}") for seed in range(30, 33)),
        *((None, f"{prose(seed, 60)}\nVisitor 1") for seed in range(40, 44)),
        *(
            ("rare there", prose(seed, 60) + "\nVisitor 1" * (seed < 54))
            for seed in range(50, 70)
        ),
    ]
    hosts, texts = (dict(enumerate(column)) for column in zip(*host_text_pairs))
    docs_df = make_edge_case_table(spark, texts, hosts)
    quality_df = evaluate_quality(
        docs_df, QualityRules(max_line_documents=3, max_line_percent=20)
    )
    expected = (
        [(True, [0, 3])] * 4
        + [(False, [0])] * 4
        + [(True, [])] * 9
        + [(True, [1])] * 4
        + [(True, [])] * 20
    )
    assert collect_by_id(quality_df, "kept", "removed_lines") == dict(
        enumerate(expected)
    )
    cleaned_texts = collect_by_id(get_cleaned_texts(docs_df, quality_df))
    assert (cleaned_texts[0], cleaned_texts[8], cleaned_texts[17]) == (
        (prose(10, 60) + "\n",),
        (duplicate_text,),
        (prose(40, 60),),
    )
    assert len(cleaned_texts) == len(host_text_pairs) - 4


def test_handles_empty_input(spark):
    assert collect_by_id(evaluate_quality(make_edge_case_table(spark, {}))) == {}
