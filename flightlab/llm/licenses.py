"""Sentence-based license detection using only native Spark expressions.

Sentences are normalized and mapped to the ids of known license sentences. Ordered rules then match
sequences of those ids (German, Manabe and Inoue, 2010). No shuffle is required.
"""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm import license_rules as known
from flightlab.llm.expressions import let, evaluate_once
from flightlab.llm.license_rules import LicenseRule

# Terminal punctuation before whitespace (except in "v. 2.0"), or a line with no letters or digits.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = known.RULES,
    sentence_patterns: Mapping[str, str] = known.SENTENCE_PATTERNS,
    keywords: Sequence[str] = known.KEYWORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses``, strictest ``category`` and ``sentence_ids``.

    Licenses are SPDX identifiers in order of appearance, including all those joined by "or" or
    "and" in a sentence. "All rights reserved" gives category ``reserved`` only if no license is
    granted. A text that mentions a license but matches no rule is ``unknown``; any other text,
    including null or empty, is ``none``. Rows are scanned independently, even if their ids are null
    or duplicated.
    """
    lowercase_text = F.lower(F.coalesce("text", F.lit("")))
    ids = let(
        lowercase_text,
        lambda text: _match_sentence_ids(text, sentence_patterns, keywords),
    )
    sentences_df = docs.select("doc_id", evaluate_once(ids).alias("sentence_ids"))
    matched_df = sentences_df.withColumn(
        "granted", evaluate_once(_apply_rules(F.col("sentence_ids"), rules))
    )

    has_rights_reserved = F.array_contains("sentence_ids", "rights-reserved")
    category = F.when(F.size("sentence_ids") == 0, "none")
    for name in dict.fromkeys([*known.CATEGORIES, *(rule.category for rule in rules)]):
        if category_licenses := [
            rule.license for rule in rules if rule.category == name
        ]:
            category = category.when(
                F.arrays_overlap("granted", F.lit(category_licenses)), name
            )
    category = category.when(has_rights_reserved, "reserved")
    has_only_notices = F.forall(
        "sentence_ids", lambda name: name.isin("copyright", "as-is")
    )
    is_reserved = has_rights_reserved & (F.size("granted") == 0)
    return matched_df.select(
        "doc_id",
        F.when(is_reserved, F.lit([known.ALL_RIGHTS_RESERVED]))
        .otherwise(F.col("granted"))
        .alias("licenses"),
        category.when(has_only_notices, "none").otherwise("unknown").alias("category"),
        "sentence_ids",
    )


def _match_sentence_ids(
    text: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def has_keyword(col: Column) -> Column:
        return reduce(operator.or_, map(col.contains, keywords))

    def extract_ids(sentence: Column) -> Column:
        # Lists and headers often lack periods, so one sentence may match several patterns.
        tag_rules = [
            (rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>")
            for name, pattern in patterns.items()
        ]
        tagged = _apply_replacements(
            sentence,
            [*known.NORMALIZATION_RULES, known.MULTI_LICENSE_REWRITE, *tag_rules],
        )
        fallback = F.when(sentence.contains("licen"), F.lit([known.UNKNOWN]))
        return let(
            F.regexp_extract_all(tagged, F.lit("<([^>]+)>")),
            lambda matches: F.coalesce(F.when(F.size(matches) == 0, fallback), matches),
        )

    candidates = F.filter(F.split(text, _SENTENCE_END), has_keyword)
    return F.when(
        has_keyword(text), F.flatten(F.transform(candidates, extract_ids))
    ).otherwise(F.array())


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    replacements = [
        (re.escape(f"<{'><'.join(rule.sentences)}>"), f"[{rule.license}]")
        for rule in rules
    ]
    licenses = F.regexp_extract_all(
        _apply_replacements(sequence, replacements), F.lit(r"\[([^\]]+)\]")
    )
    return F.when(F.size(sentence_ids) > 0, F.array_distinct(licenses)).otherwise(
        F.array()
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: F.regexp_replace(acc, *replacement), replacements, text
    )
