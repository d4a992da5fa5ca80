from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, least, lit, xxhash64

import corpus_pipeline
from holdfast.llm import reports, reports_sql
from holdfast.llm.frames import aggregate_by_key, stored
from holdfast.runtime.session import session_settings
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    make_edge_case_table,
    collect_by_id,
    replace_random_words,
    prose,
)

BASE = prose(1, 200, 50)
PASSAGE = prose(2, 60)
LONG = prose(3, 3000, 80)
TEXTS = {
    1: BASE,
    2: BASE.replace("\n", " \n"),
    3: replace_random_words(BASE, 0, 1),
    4: f"{prose(4, 70)}\n{PASSAGE}",
    5: f"{PASSAGE}\n{prose(5, 70)}",
    6: LONG,
    7: "buy now " * 100,
    8: None,
    9: "",
}
UNCHANGED = {doc_id: (text,) for doc_id, text in TEXTS.items()}


def expected_without(*doc_ids: int) -> dict[int, tuple]:
    return {doc_id: text for doc_id, text in UNCHANGED.items() if doc_id not in doc_ids}


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.apply_quality_rules, expected_without(7, 8, 9)),
        (corpus_pipeline.drop_exact_copies, expected_without(1, 9)),
        (corpus_pipeline.drop_near_copies, expected_without(2, 3)),
        (
            corpus_pipeline.cut_repeated_passages,
            expected_without(2, 3) | {5: (prose(5, 70),), 8: ("",)},
        ),
    ],
)
def test_stage_returns_expected_documents_and_preserves_columns(spark, stage, expected):
    docs_df = make_edge_case_table(spark, TEXTS)
    result_df = stored(stage(spark, docs_df, ""))
    assert result_df.dtypes == docs_df.dtypes
    assert collect_by_id(result_df, "text") == expected
    assert result_df.filter(
        "kept[1] != 'kept' OR n_chars != length(text) OR lang IS NOT NULL"
    ).isEmpty()


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_edge_case_table(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir, sample_texts, out):
    chunks_df = corpus_pipeline.run(spark, tiny_dir, out)
    quality_ids, exact_dedup_ids, near_dedup_ids, passage_dedup_ids, packed_ids = (
        set(pq.read_table(Path(out, name))["doc_id"].to_pylist())
        for name, _ in corpus_pipeline.STAGES
    )
    assert (
        set(sample_texts)
        > quality_ids
        > exact_dedup_ids
        > near_dedup_ids
        >= passage_dedup_ids
        == packed_ids
    )
    assert (
        len(packed_ids) > 0.7 * len(sample_texts)
        and chunks_df.filter("octet_length(ids) != 4 * length").isEmpty()
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.quality_verdicts, reports_sql.QUALITY_VERDICTS),
        (reports.exact_copies, reports_sql.COPY_GROUPS),
        (reports.near_copies, reports_sql.SHINGLE_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, small_dir, report, sql):
    assert_matches_sql(report(spark, small_dir), sql, small_dir)


def test_joining_aggregate_back_on_hot_key_uses_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=6).select(
        least("id", lit(20_000)).alias("key"), xxhash64("id")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            aggregate_by_key(skewed_df, ["key"], copies=count("*")), "key"
        )
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
