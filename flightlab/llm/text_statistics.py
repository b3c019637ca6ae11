"""Text quality statistics as native Spark expressions, with no shuffle or Python UDFs.

Words are split on ASCII whitespace, which is what ``\\s`` matches in Spark.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlab.llm.expressions import let

_POSITION_MASK = 2**31 - 1


def text_counts(text: Column) -> Column:
    """Return a struct of counts for the text, all zero if it is null or empty.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_stops": F.regexp_count(text, F.lit("[.!?]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return the ratios that quality rules apply thresholds to. A ratio of 0/0 is zero."""
    ratio_fields = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stops_per_word": ("n_stops", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
    }
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in ratio_fields.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by hash for speed and verifying matches by text."""

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def extract_hash_bits(value: Column) -> Column:
        return value.bitwiseAND(~_POSITION_MASK)

    def pack_sort_key(start: Column) -> Column:
        return extract_hash_bits(F.xxhash64(*trigram_at(start))).bitwiseOR(start)

    def resolve_trigram(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    candidates = _filter_duplicates_by_key(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_sort_key),
        extract_hash_bits,
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, resolve_trigram), lambda trigram: trigram["words"]
    )
    positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep items whose ``key`` occurs more than once. The key must be a prefix of the sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, matches_neighbor)

    return let(F.sort_array(items), filter_sorted)
