"""Helpers for reading documents according to the corpus rules and applying operator results to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

from holdfast.functions.names import named
from holdfast.llm.frames import hash_join_on_doc_id
from holdfast.runtime.filesystem import get_size_bytes
from holdfast.sources.tables import require_columns, table_path

# Spark does not create scan splits smaller than this, even though this much text takes a core seconds to process.
_MIN_SCAN_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give each core a scan partition."""
    path = table_path(spark, data_dir, "documents")
    docs = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores)
        if get_size_bytes(spark, path) < num_cores * _MIN_SCAN_BYTES
        else docs
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with all columns. Text is shuffled only if there are duplicate ids."""
    valid_docs = require_columns(docs, ("doc_id", "text"), "the documents").filter(
        col("doc_id").isNotNull()
    )
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    row = struct(*map(named, docs.columns))
    max_row = max_by(row, struct("text", to_json(row)))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, **aliases: str) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` per document. ``host="source"`` also selects ``source`` as ``host``."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    extra_cols = [
        named(column).cast("string").alias(name) for name, column in aliases.items()
    ]
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("bigint"), text.alias("text"), *extra_cols
    )


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``, with their original columns."""
    return hash_join_on_doc_id(
        deduplicate_by_doc_id(docs), ids_df.select("doc_id"), "left_semi"
    ).select(*map(named, docs.columns))


def replace_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each document's text from ``texts``, dropping unmatched documents. Recomputes ``n_chars`` if present."""
    joined_df = (
        deduplicate_by_doc_id(docs)
        .drop("text")
        .join(texts.select("doc_id", "text"), "doc_id")
    )
    if "n_chars" in docs.columns:
        joined_df = joined_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return joined_df.select(*map(named, docs.columns))
