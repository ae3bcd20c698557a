"""Detect the licenses declared in each document using only Spark built-in functions.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). Sentences are normalized and mapped to the ids of known license
sentences, then rules are matched against the id sequence. Passing mentions and negated grants do
not count as declarations. The scan runs in a single pass without a shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    named_struct,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from shopmart.llm.corpus import select_texts
from shopmart.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    NORMALIZATION_RULES,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN, OTHER = "unknown", "other"
# Notices are line-wrapped inside comments, so a newline ends a sentence only after an SPDX tag, or
# if the next line is blank or looks like the start of a notice.
SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)[\"')]?\s"
    r"|\n(?<=SPDX-License-Identifier:[^\n]{0,100}\n)"
    r"|\n[ \t\r/*#;>-]*+"
    r"(?=\n|(?:Copyright|SPDX|Licen[sc]ed|Released|Distributed|This|All)\b|Licen[sc]e:)"
)


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `licenses` in declaration order and most restrictive `category`.

    Licenses joined by "and" or "or" in one sentence are all reported, in the order of `patterns`.
    `sentence_ids` lists the matched sentences. Text that refers to a license but matches no rule
    gets the category `unknown`. Other unmatched text, including empty or null text, gets `none`.
    Rows are processed independently, so duplicates and null ids need no special handling.
    """
    text = col("text")
    parts = when(
        _contains_keyword(text, keywords), split(text, SENTENCE_END)
    ).otherwise(array())
    # Drop list numbers and comment markers so that the sentences around them stay consecutive.
    sentences = F.filter(parts, lambda part: part.rlike(r"\p{L}{2}"))
    normalized = transform(
        sentences,
        lambda part: when(_contains_keyword(part, keywords), _normalize_sentence(part)),
    )
    ids = flatten(
        transform(normalized, lambda sentence: _match_sentence_ids(sentence, patterns))
    )

    preamble_pattern = f"(?:<(?:{'|'.join(PREAMBLE)})>){{0,20}}"
    notice_pattern = f"{preamble_pattern}({'|'.join(map(_rule_pattern, rules))})"
    id_sequence = concat(lit("<"), array_join("ids", "><"), lit(">"))
    notices = array_distinct(regexp_extract_all(id_sequence, lit(notice_pattern), 1))
    matched_rules = transform(
        notices, lambda notice: _first_matching_rule(notice, rules)
    )
    category_cases = [
        when(array_contains("stated.category", name), name) for name in CATEGORIES
    ]
    relevant_ids = array_except("ids", lit([OTHER, *PREAMBLE]))
    fallback = when(size(relevant_ids) > 0, UNKNOWN).otherwise("none")
    return (
        select_texts(docs)
        .select("doc_id", ids.alias("ids"))
        .withColumn("stated", matched_rules)
        .select(
            "doc_id",
            array_distinct("stated.license").alias("licenses"),
            coalesce(*category_cases, fallback).alias("category"),
            array_remove("ids", OTHER).alias("sentence_ids"),
        )
    )


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    # The single-element array binds the lowercased text to a lambda variable to evaluate it once.
    return exists(
        array(lower(text)), lambda lowered: reduce(or_, map(lowered.contains, keywords))
    )


def _normalize_sentence(sentence: Column) -> Column:
    normalized = lower(sentence)
    for pattern, replacement in NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns that match a normalized sentence.

    Falls back to `UNKNOWN` if the sentence mentions a license, and to `OTHER` if it does not.
    """
    matches = [
        when(sentence.rlike(pattern), name) for name, pattern in patterns.items()
    ]
    fallback = when(sentence.rlike(r"\blicens(?:e|ed)\b"), UNKNOWN).otherwise(OTHER)
    ids = transform(
        array(array_compact(array(*matches))),
        lambda matched: when(size(matched) > 0, matched).otherwise(array(fallback)),
    )
    return when(sentence.isNull(), array(lit(OTHER))).otherwise(flatten(ids))


def _rule_pattern(rule: LicenseRule) -> str:
    tokens = rule.sentences.split()
    return "".join(
        f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
        for token in tokens
    )


def _first_matching_rule(notice: Column, rules: Sequence[LicenseRule]) -> Column:
    def to_struct(rule: LicenseRule) -> Column:
        return named_struct(
            *map(lit, ["license", rule.license, "category", rule.category])
        )

    return coalesce(
        *[when(notice.rlike(f"^{_rule_pattern(r)}$"), to_struct(r)) for r in rules]
    )
