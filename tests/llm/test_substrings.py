"""Tests that super-k-mer bucketing removes the same words as brute-force window matching."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flightlab.llm import queries, substrings, superkmers
from flightlab.llm.substrings import remove_repeated_passages
from flightlab.llm.superkmers import Windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    run_duckdb_query,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows


def reference_kept_words(
    docs: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen_windows, kept_words = set(), {}
    for doc_id in sorted(docs):
        words = split_on_whitespace(docs[doc_id])
        windows = [
            tuple(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            n + k
            for n, window in enumerate(windows)
            if window in seen_windows
            for k in range(window_size)
        }
        kept_words[doc_id] = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        seen_windows.update(windows)
    return kept_words


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(13, 2_000), (13, 10**7), (4, 300), (2, 9_000)]
)
def test_removes_windows_seen_in_earlier_documents(spark, window, bucket_bytes):
    rng = random.Random(window)
    passage = generate_text(500, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(501, 40)] * 30,
        "la " * 300,
        "la\n" * 14,
        generate_text(502, 20_000),
    ]
    texts += [
        f"{generate_text(n, n % 20)}\t{passage[: 9 * n]} {generate_text(-n, n % 7)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(10, 90))) for _ in range(40)]
    texts += [
        f"{generate_text(503, 20)} " * 3,
        generate_text(502, 20_000)[-900:].replace(" ", " \r\n"),
    ]
    docs = {n * 61 % 163 - 9: text for n, text in enumerate(texts)}
    rows = [*docs.items(), *list(docs.items())[-4:], (None, passage)]
    actual = remove_repeated_passages(
        make_corpus_df(spark, rows), window, (), bucket_bytes
    ).collect()
    assert len(actual) == len(docs)
    assert {
        row.doc_id: split_on_whitespace(row.text) for row in actual
    } == reference_kept_words(docs, window)
    for row in actual:
        assert row.n_words == len(split_on_whitespace(docs[row.doc_id]))
        assert row.n_words == len(split_on_whitespace(row.text)) + row.n_removed
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or row.text == docs[row.doc_id]


def test_preserves_whitespace_and_passthrough_columns(spark):
    docs_df = make_corpus_df(spark, [(1, "a b c"), (2, " x\n\ty a b\nc  z\n")])
    result_df = remove_repeated_passages(docs_df, window=3, keep=["places", "n_words"])
    assert collect_sorted_rows(result_df)[1] == (
        2,
        "clash",
        " x\n\ty z\n",
        6,
        3,
        [(2, 5)],
    )


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_corpus_without_full_windows_is_unchanged(spark, texts):
    result_df = remove_repeated_passages(make_corpus_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(texts))


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(superkmers, "_MULTIPLIER", np.uint64(0))
    windows = Windows(
        pa.record_batch({"doc_id": [1, 2], "text": ["a b c d", "c b a b c"]}), 3, 2
    )
    _, runs = windows.pack(windows.minimisers)
    assert runs.repeated_places(3).tolist() == [[2, 2, 3]]


def test_frequent_minimiser_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, 12)} {generate_text(0, 8)} {generate_text(n + 5_000, 12)}"
        for n in range(1, 3_000)
    ]
    partitioning = substrings._plan_partitioning(
        make_corpus_df(spark, enumerate(texts)), 13, 3_000
    )
    windows = partitioning.windows(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    mean_bucket_size = len(windows.hashes) / partitioning.n_buckets
    assert (
        max(Counter(partitioning.bucket(windows.minimisers)).values())
        > 10 * mean_bucket_size
    )
    assert (
        max(Counter(partitioning.bucket(partitioning.keys(windows))).values())
        < 3 * mean_bucket_size
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(queries.REPEATED_PASSAGES_SQL, small_dir)
    assert collect_sorted_rows(queries.repeated_passages(spark, small_dir)) == expected
