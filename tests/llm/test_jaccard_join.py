import random
from itertools import combinations

import pytest

from holdfast.llm import jaccard_join
from holdfast.llm.components import EDGE_SCHEMA, find_connected_components
from holdfast.llm.frames import workspace
from holdfast.llm.jaccard_join import find_similar_documents
from holdfast.runtime.limits import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_table,
    collect_by_id,
    replace_random_words,
    reference_connected_components,
    fill_null_texts,
    prose,
    shingles,
    with_edge_case_texts,
)


def reference_jaccard_clusters(
    texts: dict[int, str], width: int, threshold_percent: int
) -> dict[int, tuple]:
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    components = reference_connected_components(
        doc_shingles,
        [
            (a, b)
            for a, b in combinations(doc_shingles, 2)
            if is_similar(doc_shingles[a], doc_shingles[b])
        ],
    )
    return {
        doc_id: (len(doc_shingles[doc_id]), components[doc_id])
        for doc_id in doc_shingles
    }


@pytest.mark.parametrize(
    "width, percent, group_documents", [(3, 90, 256), (3, 90, 3), (5, 80, 1)]
)
def test_components_match_all_pairs_reference(spark, width, percent, group_documents):
    base_text = prose(1, 150)
    long_text = prose(2, 20_000)
    words = prose(3, 400).split()
    rng = random.Random(0)
    texts = with_edge_case_texts(
        [
            *(
                replace_random_words(base_text, seed, 1 + seed % 4)
                for seed in range(150)
            ),
            *(
                " ".join(words[start : start + 100])
                for start in rng.sample(range(0, 300, 4), 68)
            ),
            *(" ".join(words[-count:]) for count in (9, 11, 12, 14)),
            *(" ".join(rng.choices("xy", k=rng.randrange(1, 25))) for _ in range(60)),
            *[prose(4, 30)] * 40,
            long_text,
            replace_random_words(long_text, 0, 100),
            "TWO\twords",
            "É is not é",
            "é is not é",
        ]
    )
    result_df = find_similar_documents(
        make_edge_case_table(spark, texts), width, percent / 100, group_documents
    )
    assert collect_by_id(result_df) == reference_jaccard_clusters(
        fill_null_texts(texts), width, percent
    )


def test_query_count_is_linear_in_near_duplicate_count(spark, monkeypatch):
    query_count = spark.sparkContext.accumulator(0)
    original_qualifying = jaccard_join._qualifying

    def qualifying_spy(threshold, batches):
        for batch in batches:
            query_count.add(len(batch["queries"].flatten()))
            yield from original_qualifying(threshold, [batch])

    monkeypatch.setattr(jaccard_join, "_qualifying", qualifying_spy)
    base_text = prose(1, 200)
    texts = {
        seed: replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(600)
    }
    result_df = find_similar_documents(
        make_edge_case_table(spark, texts), group_documents=8
    )
    assert collect_by_id(result_df) == reference_jaccard_clusters(texts, 5, 80)
    assert 0 < query_count.value < 10 * len(texts)


def test_matches_subset_at_threshold_across_groups(spark):
    texts = {}
    for i, (full_size, subset_size) in enumerate(
        [(5, 4), (100, 80), (100, 79), (101, 81), (101, 80)]
    ):
        words = [f"w{i}_{position}" for position in range(full_size)]
        texts |= {2 * i: " ".join(words), 2 * i + 1: " ".join(words[:subset_size])}
    result_df = find_similar_documents(
        make_edge_case_table(spark, texts), shingle_words=1, group_documents=1
    )
    assert collect_by_id(result_df) == reference_jaccard_clusters(texts, 1, 80)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: prose(1, 9)}])
def test_handles_corpus_without_candidate_pairs(spark, texts):
    assert collect_by_id(
        find_similar_documents(make_edge_case_table(spark, texts))
    ) == reference_jaccard_clusters(fill_null_texts(texts), 5, 80)


def test_finds_connected_components_in_long_chains_and_stars(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (-5, -5),
        (2**62, -7),
        (-7, 2**62),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark, "test") as store:
        actual = find_connected_components(
            create_small_dataframe(spark, edges, EDGE_SCHEMA), store
        ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
