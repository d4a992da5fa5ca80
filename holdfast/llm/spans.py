"""Merge byte ranges and remove them from texts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from holdfast.llm.frames import hash_join_on_doc_id, let


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into a sorted ``spans`` array per ``doc_id``."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn(
        "reached", coalesce(F.max("end").over(preceding_rows), lit(-1))
    )
    gap = when(col("start") > col("reached"), struct("reached", "start"))
    gaps = with_max_end.groupBy("doc_id").agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("last")
    )
    ends = array_append(F.slice("gaps.reached", 2, F.size("gaps")), col("last"))
    return gaps.select(
        "doc_id", zip_with("gaps.start", ends, _make_span).alias("spans")
    )


def remove_spans(texts: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Remove spans from each text, returning ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` and ``kept`` bytes."""
    spans = coalesce("spans", array())
    size = octet_length("text")

    def concat_remaining_bytes(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size)
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(parts, "").cast("binary")

    n_removed = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return hash_join_on_doc_id(texts, merged_spans, "left").select(
        "doc_id",
        size.cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        spans.alias("spans"),
        let(col("text").cast("binary"), concat_remaining_bytes).alias("kept"),
    )
