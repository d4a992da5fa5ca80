"""Turn raw documents into packed training sequences: filter, deduplicate at three granularities, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages except the last preserve their input columns, regardless of column names or null values.
Every stage follows the corpus conventions of ``holdfast.llm``: rows with a null ``doc_id`` are dropped, rows sharing a
``doc_id`` count as one document, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.llm.corpus import filter_documents_by_id, read_documents, replace_texts
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.jaccard_join import find_similar_documents
from holdfast.llm.paragraph_dedup import remove_repeated_paragraphs
from holdfast.llm.quality import get_cleaned_texts, evaluate_quality
from holdfast.llm.reports import pack_documents
from holdfast.runtime.scratch import resolve_output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate lines and drop texts that are null, short, repetitive or have too little left."""
    return replace_texts(docs, get_cleaned_texts(docs, evaluate_quality(docs)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace and treating null as empty. Keep the longest, or the first on a tie."""
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8, 5-word shingles) and all texts with no words."""
    components = find_similar_documents(docs, shingle_words=5, threshold=0.8)
    return filter_documents_by_id(docs, components.filter("doc_id = component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and drop texts left blank as a result. Null text becomes empty."""
    deduplicated = remove_repeated_paragraphs(docs)
    return replace_texts(
        docs, deduplicated.filter((col("n_spans") == 0) | col("text").rlike(r"\S"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position. Null or empty text yields only the EOS id."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, write each stage's output as Parquet, and return the final output.

    Each stage writes to a new subfolder named after it, under ``output_dir`` or the shared scratch directory.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
