"""Quality filters for within-document repetition and per-host boilerplate lines, using built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.corpus import select_texts
from holdfast.llm.frames import (
    hash_join_on_doc_id,
    let,
    aggregate_by_key,
    stored,
    workspace,
)

_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_START_BITS = 32
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A line is boilerplate if its per-host document count and percentage both exceed the limits."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 1.0
    min_remaining_percent: int = 50


def _packed_window_hashes(words: Column) -> Column:
    """Return a sorted array with one bigint per n-gram: half its hash in the high bits, its start index in the low bits.

    The values are packed because primitives sort many times faster than structs.
    """

    def pack_hash(word: Column, start: Column) -> Column:
        next_words = (get(words, start + offset) for offset in range(1, _WINDOW_WORDS))
        return shiftleft(xxhash64(word, *next_words), _START_BITS).bitwiseOR(start)

    return sort_array(transform(words, pack_hash))


def _count_words_in_repeated_windows(words: Column, packed_hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent, which takes O(n log n) even for fully repetitive text. Only n-grams whose
    partial hashes collide in ``packed_hashes`` can be duplicates, so only those are sorted by their full hash.
    """

    def is_candidate(packed: Column, index: Column) -> Column:
        prev_diff, next_diff = (
            shiftright(
                packed.bitwiseXOR(get(packed_hashes, index + offset)), _START_BITS
            )
            for offset in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    starts = transform(
        F.filter(packed_hashes, is_candidate),
        lambda packed: packed.bitwiseAND(2**_START_BITS - 1).cast("int"),
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            xxhash64(F.slice(words, start + 1, _WINDOW_WORDS)).alias("key"),
            start.alias("start"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["key"].isin(
                get(ngrams, index - 1)["key"], get(ngrams, index + 1)["key"]
            )

        duplicate_starts = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            duplicate_starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(positions)))

    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return when(
        size(words) > _WINDOW_WORDS, let(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def with_quality_metrics(texts: DataFrame) -> DataFrame:
    """Add a ``measures`` struct of ``QUALITY_METRICS`` for a non-null ``text``, splitting words on ASCII whitespace.

    Words and packed hashes are separate columns because Spark does not generate code for expressions inside a lambda.
    """
    text, words = col("text"), col("words")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    values = (
        size(words),
        length(array_join(words, "")),
        octet_length(text) - octet_length(regexp_replace(text, f"{_SYMBOL}+", "")),
        let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))),
        _count_words_in_repeated_windows(words, col("marks")),
    )
    metrics = struct(
        *(
            value.cast("bigint").alias(name)
            for name, value in zip(QUALITY_METRICS, values)
        )
    )
    tokenized = texts.withColumn(
        "words", regexp_extract_all(text, lit(f"{_NOT_SPACE}+"), 0)
    )
    return (
        tokenized.withColumn("marks", _packed_window_hashes(words))
        .withColumn("measures", metrics)
        .drop("words", "marks")
    )


def _normalise_lines(text: Column) -> Column:
    """Return trimmed, lowercase lines with whitespace collapsed and numbers set to 0, so dates and counters match."""
    collapsed = regexp_replace(
        lower(text), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    return transform(
        split(regexp_replace(collapsed, "[0-9]+", "0"), "\n"), lambda line: trim(line)
    )


def _profile_texts(texts: DataFrame) -> DataFrame:
    """Compute all metrics and hashes the rules need, so that the raw text is read once and never shuffled."""

    def profile_line(line: Column) -> Column:
        return struct(
            xxhash64("host", line).alias("line_key"), length(line).alias("chars")
        )

    return with_quality_metrics(texts).select(
        "doc_id",
        xxhash64("host").alias("host_key"),
        xxhash64("text").alias("text_key"),
        "measures",
        transform(_normalise_lines(col("text")), profile_line).alias("lines"),
    )


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``removed_lines`` indices and the ``removed_chars`` total for each document with boilerplate."""
    exploded = profiles.select(
        "doc_id", "host_key", "text_key", posexplode("lines").alias("number", "line")
    )
    lines = exploded.select("*", "line.*").drop("line").filter("chars > 0")
    host_counts = aggregate_by_key(
        profiles, ["host_key"], host_documents=count_distinct("text_key")
    )
    line_counts = lines.groupBy("host_key", "line_key").agg(
        count_distinct("text_key").alias("documents")
    )
    candidates = line_counts.filter(col("documents") > rules.max_line_documents).join(
        host_counts, "host_key"
    )
    boilerplate = candidates.filter(
        100 * col("documents") > rules.max_line_percent * col("host_documents")
    )
    return (
        lines.join(boilerplate.select("line_key"), "line_key", "left_semi")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each document's ``QUALITY_METRICS``, ``base_failed``, ``kept``, ``depleted`` and ``removed_lines`` indices.

    A document fails the base rules if it is too short or too many of its words are in duplicate trigrams. Normalised
    lines are hashed and counted by distinct document per host, and lines above the thresholds are removed. A document
    is ``depleted`` if too little text remains, and ``kept`` if it passes the base rules and is not depleted.

    Identical texts count as one document, so that duplicates are not all removed as boilerplate before deduplication
    can keep one. Null hosts are grouped as one host, blank lines are never removed, and a value exactly at a threshold
    passes. Null and empty texts fail the base rules, and long texts are measured in full. Null ids, duplicate ids,
    extra columns and empty tables follow the corpus rules in ``holdfast.llm``.
    """
    with workspace(docs.sparkSession, "line-profiles") as materialize:
        profiles = materialize(_profile_texts(select_texts(docs, host=host_col)))
        total_chars = aggregate(
            "lines.chars", lit(0).cast("bigint"), lambda acc, chars: acc + chars
        ).alias("chars")
        doc_stats = profiles.select("doc_id", "measures.*", total_chars).join(
            _find_boilerplate_lines(profiles, rules), "doc_id", "left"
        )
        n_words = col("n_words")
        remaining_chars = col("chars") - coalesce("removed_chars", lit(0))
        base_failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
        )
        is_depleted = 100 * remaining_chars < rules.min_remaining_percent * col("chars")
        results = doc_stats.select(
            "doc_id",
            *QUALITY_METRICS,
            base_failed.alias("base_failed"),
            (~base_failed & ~is_depleted).alias("kept"),
            is_depleted.alias("depleted"),
            coalesce("removed_lines", array()).alias("removed_lines"),
        )
        return stored(results)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(line_indices, -1)
        upper_bounds = array_append(line_indices, size(lines))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda low, high: F.slice(lines, low + 2, high - low - 1),
            )
        )

    return when(size(line_indices) == 0, text).otherwise(
        array_join(let(split(text, "\n"), get_remaining_lines), "\n")
    )


def get_cleaned_texts(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with boilerplate removed, for each document that passed ``evaluate_quality``."""
    valid_docs = hash_join_on_doc_id(
        select_texts(docs),
        quality_results.filter("kept").select("doc_id", "removed_lines"),
    )
    return valid_docs.select(
        "doc_id", _remove_lines(col("text"), col("removed_lines")).alias("text")
    )
