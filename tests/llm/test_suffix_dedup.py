import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import reports, suffix_dedup
from holdfast.llm.bwt import StringCollection, transform
from holdfast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_edge_case_table,
    collect_by_id,
    replace_random_words,
    fill_null_texts,
    prose,
    with_edge_case_texts,
)


def reference_suffix_dedup(texts: dict[int, str], width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = text.encode()
        windows = [
            content[start : start + width] for start in range(len(content) - width + 1)
        ]
        removed_mask = np.zeros(len(content), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + width] = True
        seen.update(windows)
        n_spans = (
            np.count_nonzero(np.diff(removed_mask, prepend=False, append=False)) // 2
        )
        results[doc_id] = (
            len(content),
            removed_mask.sum(),
            n_spans,
            np.frombuffer(content, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def test_bwt_matches_naive_suffix_sort(tmp_path):
    rng = random.Random(0)
    groups = [
        sorted(
            (
                bytes(rng.choices(alphabet, k=rng.randint(1, max_length)))
                for _ in range(count)
            ),
            key=len,
            reverse=True,
        )
        for alphabet, max_length, count in (
            (b"ab", 12, 40),
            (b"a", 300, 3),
            (b"\x01\xffxyz", 5, 25),
            (b"q", 1, 1),
        )
    ]
    matrices = [
        np.array(
            [list(string.ljust(len(group[0]), b"\0")) for string in group], np.uint8
        )
        for group in groups
    ]
    collections = [StringCollection(matrix) for matrix in matrices]
    for (bwt, lcp), collection, group in zip(
        transform(collections, tmp_path.as_uri()), collections, groups
    ):
        suffixes = sorted(
            (string[offset:], i, offset)
            for i, string in enumerate(group)
            for offset in range(len(string) + 1)
        )
        assert bwt.tolist() == [
            group[i][offset - 1] if offset else 0 for _, i, offset in suffixes
        ]
        assert lcp.tolist() == [
            0,
            *(
                len(os.path.commonprefix([a[0], b[0]]))
                for a, b in zip(suffixes, suffixes[1:])
            ),
        ]
        suffix_ranks = collection.suffix_rows(bwt)
        assert [suffix_ranks[len(suffix), i] for suffix, i, _ in suffixes] == list(
            range(len(suffixes))
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "width, hot_segments", [(50, 10_000), (50, 8), (7, 40), (1, 10_000)]
)
def test_removed_bytes_match_reference(spark, width, hot_segments):
    passage, rng = prose(0, 60), random.Random(0)
    texts = with_edge_case_texts(
        [
            prose(1, 25_000),
            *(
                f"{prose(seed, seed % 9)}{passage[seed % 7 :]}{prose(-seed, 3)}"
                for seed in range(10, 50)
            ),
            *(f"<{passage[100 : 100 + size]}>" for size in range(44, 53)),
            *("".join(rng.choices(["aé", "aéb" * 9], k=12)) for _ in range(30)),
            *[prose(2, 30)] * 12,
            prose(3, 20) * 3,
            replace_random_words(prose(1, 25_000), 0, 900),
            "a" * 49,
            "a" * 50,
            "b ab" + " ab" * 17,
        ]
    )
    deduped_df = remove_repeated_bytes(
        make_edge_case_table(spark, texts), width, hot_segments
    )
    assert collect_by_id(
        deduped_df, "n_bytes", "n_removed", "n_spans", "kept"
    ) == reference_suffix_dedup(fill_null_texts(texts), width)


def test_passage_shared_by_all_documents_does_not_skew_partitions(spark):
    shape = suffix_dedup._SegmentShape(50)
    texts = pa.table(
        {
            "doc_id": range(3000),
            "text": [
                f"{prose(seed, 9)} {prose(-1, 12)} {seed}" for seed in range(2, 3002)
            ],
        }
    )
    hot_anchors = suffix_dedup._find_hot_anchors(
        spark.createDataFrame(texts), shape, hot_segments=200
    )
    records = np.concatenate(
        list(
            suffix_dedup._extract_balanced_segments(
                shape, hot_anchors, texts.to_batches()
            )
        )
    )
    assert (
        np.unique_counts(
            suffix_dedup._compute_partition_hashes(shape, records)
        ).counts.max()
        < 400
    )


def test_periodic_text_produces_few_records():
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["a" * 10**6, "abc " * 10**5]})
    assert (
        sum(
            map(
                len,
                suffix_dedup._extract_segments(suffix_dedup._SegmentShape(50), [batch]),
            )
        )
        < 100
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short"}])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    deduped_df = remove_repeated_bytes(make_edge_case_table(spark, texts))
    assert collect_by_id(deduped_df, "n_removed", "kept") == {
        doc_id: (0, text.encode()) for doc_id, text in fill_null_texts(texts).items()
    }


def test_sample_corpus_report_matches_reference(spark, tiny_dir, sample_texts):
    reference = reference_suffix_dedup(sample_texts, 50)
    expected = {
        doc_id: (*counts, hashlib.sha256(retained_bytes).hexdigest())
        for doc_id, (*counts, retained_bytes) in reference.items()
    }
    assert collect_by_id(reports.repeated_bytes(spark, tiny_dir)) == expected
