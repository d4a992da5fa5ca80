"""Licence detection by sentence matching (German, Manabe and Inoue), using Spark's built-in functions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from holdfast.llm.corpus import select_texts
from holdfast.llm.frames import let
from holdfast.llm.license_rules import (
    KEYWORDS,
    LICENSE_KINDS,
    NEUTRAL_SENTENCES,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    SYNONYMS,
    LicenseRule,
)

UNKNOWN = "unknown"
_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*(/\*+|\*+/?|//+|#+|;+|--+|%+|<!--)"
# Split at terminal punctuation followed by whitespace (except in "v. 2"), a blank line, or a colon that opens a list.
_SENTENCE_END_PATTERN = r"(?<!\bv)[.!?][\"')]*\s|\n[ \t\r]*\n|(?<=met|conditions):\s"


def _mentions_licensing(lowered: Column) -> Column:
    return reduce(or_, (lowered.contains(keyword) for keyword in KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    return trim(
        reduce(lambda text, synonym: regexp_replace(text, *synonym), SYNONYMS, sentence)
    )


def sentence_ids(
    text: Column, patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the ids of a text's licence-related sentences in order, using ``unknown`` where no pattern matches."""

    def classify_sentence(sentence: Column) -> Column:
        return coalesce(
            *(
                when(sentence.rlike(pattern), name)
                for name, pattern in patterns.items()
            ),
            lit(UNKNOWN),
        )

    def extract_ids(lowered: Column) -> Column:
        sentences = F.filter(
            split(
                regexp_replace(lowered, _COMMENT_PREFIX_PATTERN, ""),
                _SENTENCE_END_PATTERN,
            ),
            _mentions_licensing,
        )
        ids = transform(transform(sentences, _normalise_sentence), classify_sentence)
        return when(_mentions_licensing(lowered), ids).otherwise(array())

    return let(lower(text), extract_ids)


def _format_sentence_ids(ids: Sequence[str]) -> str:
    return "".join(f"<{sentence_id}>" for sentence_id in ids)


def match_rules(ids: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the indices of rules that match consecutive sentences in ``ids`` not consumed by an earlier rule."""
    relevant_ids = F.filter(
        ids, lambda sentence_id: ~sentence_id.isin(*NEUTRAL_SENTENCES)
    )
    formatted_ids = concat(lit("<"), array_join(relevant_ids, "><"), lit(">"))
    sequences = lit([_format_sentence_ids(rule.sentences) for rule in rules])

    def apply_rule(state: Column, rule_index: Column) -> Column:
        unmatched = state["left"]
        sequence = sequences[rule_index]
        placeholder = lit("|")
        remaining = replace(
            replace(
                unmatched,
                concat(lit(_format_sentence_ids([PREAMBLE])), sequence),
                placeholder,
            ),
            sequence,
            placeholder,
        )
        next_state = struct(
            remaining.alias("left"),
            array_append(state["found"], rule_index).alias("found"),
        )
        return when(unmatched.contains(sequence), next_state).otherwise(state)

    empty_array = array().cast("array<int>")
    initial_state = struct(formatted_ids.alias("left"), empty_array.alias("found"))
    rule_indices = aggregate(
        F.sequence(lit(0), lit(len(rules) - 1)), initial_state, apply_rule
    )["found"]
    return when(size(ids) > 0, rule_indices).otherwise(empty_array)


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Scan each document's full text and return the detected ``licenses``, the most restrictive ``license_kind`` and
    the supporting ``sentence_ids``.

    The kind is ``unknown`` if the text mentions licensing but no rule matches, and ``none`` if it is null, empty or
    does not mention licensing. Licences are deduplicated and sorted by name. Null ids, duplicate ids, extra columns
    and empty tables follow the corpus rules of ``holdfast.llm``.
    """
    license_names = lit([rule.license for rule in rules])
    kind_ranks = lit([LICENSE_KINDS.index(rule.kind) for rule in rules])

    def build_result(ids: Column, rule_indices: Column) -> Column:
        strictest_kind = lit(list(LICENSE_KINDS))[
            array_max(transform(rule_indices, lambda index: kind_ranks[index]))
        ]
        return struct(
            sort_array(
                array_distinct(
                    transform(rule_indices, lambda index: license_names[index])
                )
            ).alias("licenses"),
            when(size(rule_indices) > 0, strictest_kind)
            .when(size(ids) > 0, UNKNOWN)
            .otherwise("none")
            .alias("license_kind"),
            ids.alias("sentence_ids"),
        )

    def detect_licenses(ids: Column) -> Column:
        return let(
            match_rules(ids, rules),
            lambda rule_indices: build_result(ids, rule_indices),
        )

    return select_texts(docs).select(
        "doc_id",
        inline(array(let(sentence_ids(col("text"), patterns), detect_licenses))),
    )
