from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import records
from holdfast.llm.hashing import mix64
from holdfast.llm.jaccard_join import find_similar_documents
from holdfast.llm.records import Buckets, group_records, make_records
from holdfast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_edge_case_table,
    collect_by_id,
    replace_random_words,
    prose,
    with_edge_case_texts,
)

RECORD_DTYPE = np.dtype([("key", "i8"), ("doc_id", "i8")])


def by_key(own: np.ndarray) -> np.ndarray:
    return mix64(own["key"].view(np.uint64))


def make_buckets(spark, total_bytes: int) -> Buckets:
    return Buckets.sized_for(
        spark, RECORD_DTYPE, by_key, total_bytes // RECORD_DTYPE.itemsize
    )


def test_block_count_is_bounded_regardless_of_bucket_count(spark):
    batch = make_records(RECORD_DTYPE, key=np.arange(500_000), doc_id=7)
    for total_bytes, expected_passes in (
        (10**9, 1),
        (10**11, 1),
        (10**12, 2),
        (5 * 10**14, 2),
        (10**16, 3),
    ):
        buckets = make_buckets(spark, total_bytes)
        blocks = buckets.pack(batch)
        assert (
            len(buckets.strides) == expected_passes
            and blocks.num_rows <= records.MAX_FAN_OUT
        )
        assert sum(blocks["count"].to_pylist()) == len(batch)


def test_same_key_batches_spread_evenly_and_route_identically_on_retry(spark):
    buckets = make_buckets(spark, 10**12)
    batches_per_bucket = Counter()
    for doc_id in range(3000):
        batch = make_records(RECORD_DTYPE, key=np.arange(3), doc_id=doc_id)
        bucket_ids = buckets.pack(batch)["bucket"].to_pylist()
        assert bucket_ids == buckets.pack(batch[::-1])["bucket"].to_pylist()
        batches_per_bucket[bucket_ids[0]] += 1
    assert len(batches_per_bucket) == buckets.strides[0] and max(
        batches_per_bucket.values()
    ) < 3 * 3000 / len(batches_per_bucket)


@pytest.mark.parametrize("fan_out", [2, 3, 4096])
def test_groups_all_records_for_a_key_into_one_bucket(spark, monkeypatch, fan_out):
    def generate_records(batches):
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            yield make_records(RECORD_DTYPE, key=doc_ids % 100, doc_id=doc_ids)

    def count_by_key(own):
        return pa.table(list(np.unique_counts(own["key"])), names=["key", "count"])

    monkeypatch.setattr(records, "MAX_FAN_OUT", fan_out)
    input_df = spark.range(-1000, 2000, 1, 5).toDF("doc_id")
    counts_df = group_records(
        input_df,
        generate_records,
        by_key,
        count_by_key,
        RECORD_DTYPE,
        3000,
        "key bigint, count bigint",
    )
    assert sorted(counts_df.collect()) == [(key, 30) for key in range(100)]


@pytest.mark.parametrize("operator", [find_similar_documents, remove_repeated_bytes])
def test_multi_pass_shuffle_matches_single_pass(spark, monkeypatch, operator):
    texts = [
        *(
            replace_random_words(prose(seed % 5, 120), seed, seed % 3)
            for seed in range(20)
        ),
        prose(99, 80),
    ]
    docs_df = make_edge_case_table(spark, with_edge_case_texts(texts))
    single_pass_result = collect_by_id(operator(docs_df))
    monkeypatch.setattr(records, "MAX_FAN_OUT", 3)
    assert collect_by_id(operator(docs_df)) == single_pass_result
