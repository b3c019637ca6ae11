"""Tests for each pipeline stage on synthetic, edge-case and empty input, and with task failures."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from flightlab.llm.encoding import Encoder
from flightlab.llm.queries import read_table
from flightlab.llm.token_files import read_token_files, write_token_files
from flightlab.sources.scratch import new_scratch_path
from tests.llm.support import (
    unpack_token_ids,
    generate_text,
    make_df,
    split_on_whitespace,
)
from tests.support import (
    list_files_recursively,
    sort_rows,
    collect_sorted_rows,
    stopping_before,
    inject_task_failures,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> tuple:
    return doc_id, text, "en", source, len(text or "")


@pytest.fixture(scope="module")
def good_texts(spark, small_dir) -> list[str]:
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels, "doc_id").filter(
        "quality = 1 AND n_chars > 2000"
    )
    return [
        text
        for (text,) in collect_sorted_rows(high_quality_df.select("text").distinct())
    ]


def test_quality_stage_drops_only_low_quality_documents(spark, data_dir, good_texts):
    labeled_rows = collect_sorted_rows(read_table(spark, data_dir, "documents"))
    good_rows = [make_document(-1, good_texts[0])] * 2 + [
        (None, good_texts[1], None, None, None)
    ]
    bad_texts = [
        None,
        "",
        "too short",
        "again and " * 200,
        good_texts[2].replace(" ", "$$$ "),
    ]
    rows = [
        *labeled_rows,
        *good_rows,
        *(make_document(-n, text) for n, text in enumerate(bad_texts, 2)),
    ]
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, make_df(spark, rows, SCHEMA), data_dir
    )
    assert (
        collect_sorted_rows(filtered_df.filter("doc_id < 0 OR doc_id IS NULL"))
        == good_rows
    )


def test_near_duplicate_stage_keeps_lowest_id_per_cluster(spark, small_dir):
    text = generate_text(1, 20_000)
    expected = [
        make_document(1, text),
        make_document(2, generate_text(2, 90)),
        (5, None, None, None, None),
    ]
    dropped_rows = [
        make_document(3, text + " more"),
        make_document(4, text),
        make_document(6, ""),
        make_document(None, "no id"),
    ]
    docs = make_df(spark, [*dropped_rows, *expected, *expected], SCHEMA)
    assert (
        collect_sorted_rows(
            corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
        )
        == expected
    )


def test_passage_stage_removes_repeated_passages_from_later_documents(spark, small_dir):
    passage = generate_text(1, 60)
    unique_text = generate_text(2, 20_000) + " "
    unchanged_rows = [
        make_document(1, passage),
        (4, None, None, None, None),
        make_document(5, ""),
    ]
    rows = [
        *unchanged_rows * 2,
        make_document(2, unique_text + passage),
        make_document(3, passage),
        make_document(None, "no id"),
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_df(spark, rows, SCHEMA), small_dir
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [*unchanged_rows, make_document(2, unique_text)]
    )


def test_mixing_stage_downsamples_large_source_and_upsamples_small_source(
    spark, small_dir
):
    rows = [
        make_document(n, generate_text(n, 20), "web" if n % 5 else None)
        for n in range(200)
    ]
    edge_case_rows = [
        rows[0],
        make_document(-1, None),
        make_document(-2, ""),
        make_document(None, "no id"),
    ]
    mixed_rows = collect_sorted_rows(
        corpus_pipeline.mix_to_weights(
            spark, make_df(spark, rows + edge_case_rows, SCHEMA), small_dir
        )
    )
    source_counts = Counter(row[3] for row in mixed_rows)
    assert (
        set(mixed_rows) <= set(rows)
        and 105 < source_counts["web"] < 125
        and 75 < source_counts[None] < 95
    )


def test_packing_stage_packs_every_sampled_row(spark, small_dir, library_ids):
    rows = [make_document(1, "some words")] * 2 + [(None, None, None, None, None)]
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_df(spark, rows, SCHEMA), small_dir
    )
    actual = [
        (doc_id, unpack_token_ids(ids))
        for doc_id, ids in collect_sorted_rows(pieces_df, "doc_id", "ids")
    ]
    assert actual == [(doc_id, [*library_ids(text), 0]) for doc_id, text, *_ in rows]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_empty_input(spark, small_dir, name, stage):
    result_df = stage(spark, make_df(spark, [], SCHEMA), small_dir)
    assert result_df.isEmpty() and (
        name == STAGES[-1][0] or tuple(result_df.columns) == DOCUMENT_COLUMNS
    )


def test_resumed_run_skips_completed_stage_and_deduplicates_passages(
    spark, small_dir, encoder, tmp_path
):
    with stopping_before("simhash_near_dedup/_FINISHED"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    files_before_resume = list_files_recursively(tmp_path / "quality_rules")
    pieces_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert list_files_recursively(tmp_path / "quality_rules") == files_before_resume

    token_ids_by_doc = {}
    for doc_id, _, packed_ids in collect_sorted_rows(
        pieces_df.select("doc_id", "piece", "ids").distinct()
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(packed_ids))
    word_lists = [
        split_on_whitespace(encoder.tokenizer.decode(token_ids[:-1]))
        for token_ids in token_ids_by_doc.values()
    ]
    passage_counts = Counter(
        p for words in word_lists for p in set(zip(*(words[n:] for n in range(30))))
    )
    assert 120 < len(word_lists) < 190 and max(passage_counts.values()) == 1


def token_files(spark, docs, data_dir):
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, Encoder(), end_id=2)
    return read_token_files(spark, output_dir)


@pytest.mark.parametrize(
    "step", [corpus_pipeline.cut_repeated_passages, STAGES[-1][1], token_files]
)
def test_task_retries_do_not_change_output(spark, small_dir, tmp_path, step):
    docs = read_table(spark, small_dir, "documents")
    retried_df, baseline_df = (
        step(spark, df, small_dir)
        for df in (inject_task_failures(docs, tmp_path), docs)
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(baseline_df) and any(
        tmp_path.iterdir()
    )
