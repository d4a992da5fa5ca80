"""Reports that run each corpus operator on the ``documents`` table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from holdfast.llm import byte_bpe
from holdfast.llm.corpus import read_documents
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.jaccard_join import find_similar_documents
from holdfast.llm.language import fit_language_model, identify_languages
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.packing import pack
from holdfast.llm.paragraph_dedup import remove_repeated_paragraphs
from holdfast.llm.quality import evaluate_quality
from holdfast.llm.suffix_dedup import remove_repeated_bytes
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokens import tokenize, vocabulary_path
from holdfast.runtime.scratch import resolve_output_folder


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens. Return the pieces with their ids and checksums."""
    pieces = pack(
        tokenize(docs, vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=1)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write Huffman-coded token files, read them back, and return each document's position and checksum."""
    tokens = tokenize(
        read_documents(spark, data_dir),
        vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(tokens, tokens_dir)
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return removal counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=50)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages seen in earlier documents. Return the remaining text and removal counts."""
    return remove_repeated_paragraphs(read_documents(spark, data_dir)).drop("spans")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the ids of the matching sentences."""
    scan_results = scan_licenses(read_documents(spark, data_dir))
    return scan_results.withColumns(
        {name: array_join(name, " ") for name in ("licenses", "sentence_ids")}
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate line count, and whether it passes the quality filters."""
    results = evaluate_quality(read_documents(spark, data_dir))
    return results.withColumn(
        "n_removed_lines", size("removed_lines").cast("bigint")
    ).drop("removed_lines")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` third of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded bytes."""
    model = byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    )
    return byte_bpe.round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep from that group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_similar_documents(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
