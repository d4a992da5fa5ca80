from itertools import combinations

import pyarrow as pa
import pytest

from holdfast.llm import reports
from holdfast.llm.hashing import minhash_bands, shingle_sets
from holdfast.llm.paragraph_dedup import (
    ParagraphDedupConfig,
    remove_repeated_paragraphs,
    tune_bands,
)
from tests.llm.corpora import (
    WORD_PATTERN,
    make_edge_case_table,
    collect_by_id,
    replace_random_words,
    reference_connected_components,
    fill_null_texts,
    prose,
    shingles,
    with_edge_case_texts,
)


def reference_paragraph_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    lines_by_doc = {
        doc_id: [line + "\n" for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    for lines in lines_by_doc.values():
        lines[-1] = lines[-1][:-1]
    line_shingles = {
        (doc_id, line_no): shingles(line, 5)
        for doc_id, lines in lines_by_doc.items()
        for line_no, line in enumerate(lines)
        if len(WORD_PATTERN.findall(line)) >= 25
    }
    edges = [
        (a, b)
        for a, b in combinations(line_shingles, 2)
        if 5 * len(line_shingles[a] & line_shingles[b])
        >= 4 * len(line_shingles[a] | line_shingles[b])
    ]
    first_occurrence = reference_connected_components(line_shingles, edges)
    return {
        doc_id: (
            "".join(
                line
                for line_no, line in enumerate(lines)
                if first_occurrence.get((doc_id, line_no), [doc_id])[0] == doc_id
            ),
        )
        for doc_id, lines in lines_by_doc.items()
    }


def find_docs_with_duplicate_passage(
    texts: dict[int, str], passage_words: int
) -> set[int]:
    seen, doc_ids = set(), set()
    for doc_id, text in sorted(texts.items()):
        passage_hashes = {
            hash(passage)
            for passage in shingles(text, passage_words)
            if len(passage) == passage_words
        }
        if passage_hashes & seen:
            doc_ids.add(doc_id)
        seen |= passage_hashes
    return doc_ids


def test_tuned_lsh_bands_meet_target_recall():
    num_bands, rows_per_band = tune_bands(0.8, 0.995, 80)
    assert (num_bands, rows_per_band) == (14, 5)
    # Each pair shares 80 of 100 shingles.
    pairs = [
        " ".join(prose(seed, 104).split()[start:][:94])
        for seed in range(2000)
        for start in (0, 10)
    ]
    band_keys = minhash_bands(
        shingle_sets(pa.array(pairs), 5), num_bands, rows_per_band
    )
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.8**rows_per_band, abs=0.01
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).mean() > 0.99
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.99, 8)


@pytest.mark.parametrize("block_size", [512, 2])
def test_paragraph_clusters_match_all_pairs_reference(spark, block_size):
    hot_paragraph = prose(0, 80)
    words = prose(1, 200).split()
    texts = with_edge_case_texts(
        [
            *(
                f"{prose(seed, seed % 40)}\n{replace_random_words(hot_paragraph, seed, seed % 4)}\nshort line"
                for seed in range(10, 100)
            ),
            *(
                " ".join(words[start : start + 90])
                for start in (40, 0, 24, 8, 32, 16, 100)
            ),
            f"{prose(2, 30)}\n{prose(2, 30)}",
        ]
    )
    config = ParagraphDedupConfig(
        recall=0.999_999, passage_words=10**5, block_size=block_size
    )
    deduped_df = remove_repeated_paragraphs(make_edge_case_table(spark, texts), config)
    assert collect_by_id(deduped_df, "text") == reference_paragraph_dedup(
        fill_null_texts(texts)
    )


def test_removes_duplicate_passages_within_and_across_lines(spark):
    passage = prose(0, 50, line_words=20)
    long_text = prose(1, 40_000, line_words=70)
    texts = with_edge_case_texts(
        [
            long_text,
            *(
                f"{prose(seed, 60)} {passage} {prose(1000 + seed, seed)}"
                for seed in range(2, 40)
            ),
            f"{prose(50, 30)} {' '.join(long_text.split()[-55:])}",
            f"{prose(51, 30)} {' '.join(long_text.split()[:39])}",
        ]
    )
    actual = collect_by_id(
        remove_repeated_paragraphs(make_edge_case_table(spark, texts)),
        "n_removed",
        "n_spans",
        "text",
    )
    texts = fill_null_texts(texts)
    ids_with_duplicates = find_docs_with_duplicate_passage(texts, 50)
    assert len(ids_with_duplicates) == 38
    for doc_id, (n_removed, n_spans, text) in actual.items():
        assert (n_removed, n_spans) == (
            len(texts[doc_id].encode()) - len(text.encode()),
            doc_id in ids_with_duplicates,
        )
        assert len(texts[doc_id].split()) - len(text.split()) in (
            range(40, 56) if doc_id in ids_with_duplicates else [0]
        )


def test_handles_empty_input(spark):
    assert (
        collect_by_id(remove_repeated_paragraphs(make_edge_case_table(spark, {}))) == {}
    )


def test_removes_only_duplicate_passages_from_sample_corpus(
    spark, tiny_dir, sample_texts
):
    cleaned_texts = {
        doc_id: text
        for doc_id, (text,) in collect_by_id(
            reports.repeated_paragraphs(spark, tiny_dir), "text"
        ).items()
    }
    changed_ids = {
        doc_id for doc_id, text in sample_texts.items() if cleaned_texts[doc_id] != text
    }
    assert (
        find_docs_with_duplicate_passage(sample_texts, 50)
        <= changed_ids
        <= find_docs_with_duplicate_passage(sample_texts, 12)
    )
    assert changed_ids and not find_docs_with_duplicate_passage(cleaned_texts, 50)
