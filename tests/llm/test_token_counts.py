"""Tests that cached per-word encoding and chunked token counts match whole-text tokenization."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightlab.llm import encoding, queries
from flightlab.llm.encoding import Encoder, compute_text_lengths
from flightlab.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,1aZé…中👩",
    "  ",
    "'s",
    "'re",
    "<|endoftext|>",
    "<|",
    "the",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def used_encoder() -> Encoder:
    return Encoder()


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_cached_encoding_matches_reference_tokenizer(used_encoder, library_ids, texts):
    ids, offsets = used_encoder.encode(pa.array(texts, pa.string()), end_id=7)
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [[*library_ids(text), 7] for text in texts]


def test_encoding_is_correct_after_cache_eviction(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 900)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert encoder.encode(pa.array(["skipped", text])[1:])[
            0
        ].tolist() == library_ids(text)


def test_text_lengths_overwrite_existing_columns(spark, encoder):
    lengths_df = compute_text_lengths(
        make_corpus_df(spark, [(None, "é b"), (1, None)]), encoder
    )
    assert collect_sorted_rows(lengths_df, "doc_id", "n_bytes", "n_tokens") == [
        (1, 0, 0),
        (None, 4, 2),
    ]


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(37, 30), (64, 2)])
def test_chunked_counts_are_exact_for_any_chunk_boundary(
    spark, encoder, library_ids, chunk_chars, overlap_chars
):
    mixed_text = " ".join(text or "" for text in EDGE_CASE_TEXTS)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 900),
        *("x" * shift + mixed_text * 2 for shift in range(40)),
    ]
    texts += ["<|endoftext|>" * 40, "'re'll" * 60, "中文" * 200, " " * 300 + "end"]
    result_df = count_tokens(
        make_corpus_df(spark, enumerate(texts)), encoder, chunk_chars, overlap_chars
    )
    expected = [
        (n, len((t or "").encode()), len(library_ids(t))) for n, t in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_overlap_widens_only_for_documents_that_need_it(spark, encoder, library_ids):
    texts = [
        generate_text(1, 900)[:4_000],
        (generate_text(2, 100) + "ab" * 150 + generate_text(3, 900))[:4_000],
    ]
    result_df = count_tokens(make_corpus_df(spark, enumerate(texts)), encoder, 100, 50)
    assert collect_sorted_rows(result_df, "doc_id", "n_chunks") == [(0, 40), (1, 9)]
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, map(library_ids, texts)))
    )


def test_handles_long_text_duplicate_and_null_ids_and_empty_input(
    spark, encoder, library_ids
):
    long_text = generate_text(4, 60_000)
    result_df = count_tokens(
        make_corpus_df(spark, [(1, long_text), (1, long_text), (2, "a"), (None, "b")]),
        encoder,
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [
        (1, len(library_ids(long_text))),
        (2, 1),
    ]
    assert count_tokens(make_corpus_df(spark, []), encoder).isEmpty()


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(37, 30), (64, 5)])
def test_sentencepiece_chunks_are_merged_at_word_boundaries(
    spark, chunk_chars, overlap_chars
):
    path = str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    mixed_text = (
        " ".join(text or "" for text in EDGE_CASE_TEXTS) + " a▁ b ▁c <s> да нет 1 2"
    )
    texts = [
        generate_text(5, 300),
        *EDGE_CASE_TEXTS,
        *("x" * shift + mixed_text * 2 for shift in range(40)),
    ]
    texts += ["中文" * 100, " " * 150 + "end"]
    docs_df = make_corpus_df(spark, enumerate(texts))
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    actual = collect_sorted_rows(
        count_tokens(docs_df, Encoder(path), chunk_chars, overlap_chars)
    )
    assert [row[2] for row in actual] == [
        len(reference_tokenizer.encode(text or "")) for text in texts
    ]
    assert actual[0][3] > 20


def test_skips_chunking_for_tokenizer_without_safe_boundaries(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = generate_text(5, 300)
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    result_df = count_tokens(
        make_corpus_df(spark, [(1, text), (2, None)]), Encoder(path), chunk_chars=50
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens", "n_chunks") == [
        (1, len(ids), 1),
        (2, 0, 1),
    ]


def test_query_counts_tokens_for_every_document(spark, small_dir, library_ids):
    docs = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected_lengths = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in docs
    ]
    result_df = queries.token_counts(spark, small_dir).drop("n_chunks")
    assert collect_sorted_rows(result_df) == [
        (*row, row[-1] > 512) for row in expected_lengths
    ]
