"""Tests that text counts are exact and learned rules reject unseen low-quality documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from flightlab.llm import queries
from flightlab.llm.decision_list import Condition, Rule, learn_rules
from flightlab.llm.quality import apply_quality_rules, learn_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    make_df,
    split_on_whitespace,
)
from tests.support import sort_rows, collect_sorted_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "a", "#é|", "👩", " ", " ", " ", "\n", "\n", "\r\n", "\t"]
    unique_words = " ".join(map(str, range(50)))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=3 * n)) for n in range(120)),
    ]
    texts += [
        "a a a",
        "a a a a",
        unique_words,
        unique_words[2:],
        unique_words + " x" * 50,
        unique_words + " x" * 51,
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 150_000), "la " * 50_000]),
        (3, "one"),
        (None, "no id"),
    ]
    actual = collect_sorted_rows(
        apply_quality_rules(make_corpus_df(spark, rows), []),
        "doc_id",
        *COUNT_COLUMNS,
        "kept",
        "counts",
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert actual == sort_rows((*row, not row[-1], "clash") for row in expected)


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(1)
    train_features, test_features = (
        {name: rng.random(4_000) for name in "xyzw"} for _ in range(2)
    )

    def true_labels(features: dict) -> np.ndarray:
        return (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)

    rules = learn_rules(
        train_features, true_labels(train_features) ^ (rng.random(4_000) < 0.04)
    )
    assert {frozenset(c.feature for c in rule.conditions) for rule in rules[:2]} == {
        frozenset("xy"),
        frozenset("z"),
    }
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0)
            == true_labels(test_features)
        )
        > 0.99
    )


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition(name, True, 0.5),))
        for name in ("capital_share", "symbols_per_word")
    ]
    text = generate_text(1, 80)
    texts = [text, text.replace(" ", " | ").upper(), text.replace(" ", "## ")]
    result_df = apply_quality_rules(make_corpus_df(spark, enumerate(texts)), rules)
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by", "kept") == [
        (0, None, True),
        (1, "capital_share > 0.5", False),
        (2, "symbols_per_word > 0.5", False),
    ]


def test_held_out_accuracy_without_python_udfs_or_shuffle(spark, data_dir, capsys):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classified_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    base_passed_df = classified_df.where("NOT base_failed")
    held_out = base_passed_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    assert held_out.kept[held_out.quality == 1].mean() > 0.98
    assert held_out.kept[held_out.quality == 0].mean() < 0.25
    classified_df.where("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count(r"\S+") == 1


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 0), (0, 1), (1, None), (None, 0), (2, 1), (2, 1)],
        [(n, 0) for n in range(9)],
    ],
)
def test_single_class_or_empty_labels_produce_no_rules(spark, labels):
    docs_df = make_corpus_df(spark, [(n, generate_text(n, 80)) for n in range(6)] * 2)
    assert learn_quality_rules(docs_df, make_df(spark, labels, LABEL_SCHEMA)) == []


def test_empty_corpus_returns_empty_result(spark):
    docs_df = make_corpus_df(spark, [])
    assert apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, make_df(spark, [(1, 0)], LABEL_SCHEMA))
    ).isEmpty()


def test_query_computes_counts_for_every_document(spark, small_dir):
    docs = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        queries.quality_verdicts(spark, small_dir), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *reference_counts(text)) for doc_id, text in docs
    ]
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
