"""Tests that source weights meet the target entropy and sampling stays within token quotas."""

import math

import numpy as np
import pytest

from flightlab.llm import queries
from flightlab.llm.mixing import mix_sources
from tests.llm.support import make_df
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, source string, n_tokens long"
SOURCES = ["web"] * 1_500 + ["books"] * 300 + [None] * 150 + ["wiki"] * 50
DOCS = [(n, source, 10 + n * 7 % 40) for n, source in enumerate(SOURCES)]


@pytest.fixture(scope="module")
def mixture(spread_out):
    docs_df = make_df(spread_out, DOCS, SCHEMA)
    return mix_sources(docs_df, target_entropy=0.9, max_epochs=10, block_tokens=500)


def test_weights_are_temperature_scaled_to_target_entropy(mixture):
    sources = mixture.sources.toPandas()
    scaled_shares = (sources.tokens / sources.tokens.sum()) ** mixture.exponent
    assert list(sources.weight) == pytest.approx(
        list(scaled_shares / scaled_shares.sum())
    )
    assert 0.9 <= -sources.weight @ np.log(sources.weight) / math.log(4) < 0.90001
    assert abs(sources.quota.sum() - sources.tokens.sum()) <= 2


def test_sources_fill_quotas_in_epoch_order(mixture):
    samples = mixture.draws.fillna("?").toPandas()
    assert not samples.duplicated(["doc_id", "epoch"]).any()
    for source, tokens, _, quota in mixture.sources.fillna("?").collect():
        source_samples = samples[samples.source == source].sort_values("position")
        assert quota - 50 < source_samples.n_tokens.sum() <= quota
        assert set(
            source_samples.groupby("epoch").n_tokens.sum().iloc[: quota // tokens]
        ) <= {tokens}
        assert (
            source_samples.epoch.is_monotonic_increasing
            and not source_samples.doc_id.is_monotonic_increasing
        )
        assert source_samples.n_tokens[
            source_samples.position < 0.5
        ].sum() == pytest.approx(quota / 2, abs=50)
    wiki_samples = samples[samples.source == "wiki"].sort_values("position")
    assert list(wiki_samples.doc_id[wiki_samples.epoch == 0]) != list(
        wiki_samples.doc_id[wiki_samples.epoch == 1]
    )


def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(spark, mixture):
    docs_df = make_df(spark, DOCS[::-1], SCHEMA).coalesce(1)
    same_seed_rows, other_seed_rows = (
        collect_sorted_rows(
            mix_sources(docs_df, None, 0.9, 10, 500, seed).draws, "doc_id", "epoch"
        )
        for seed in (0, 1)
    )
    assert (
        collect_sorted_rows(mixture.draws, "doc_id", "epoch")
        == same_seed_rows
        != other_seed_rows
    )


def test_max_epochs_caps_upsampling(spark):
    docs_df = make_df(spark, DOCS, SCHEMA)
    capped_mixture = mix_sources(
        docs_df, budget=40_000, target_entropy=1.0, max_epochs=2
    )
    sources = capped_mixture.sources.toPandas()
    assert 1.999 < (sources.weight * 40_000 / sources.tokens).max() <= 2
    assert collect_sorted_rows(capped_mixture.draws.select("epoch").distinct()) == [
        (0,),
        (1,),
    ]
    with pytest.raises(ValueError, match="cannot give"):
        mix_sources(docs_df, budget=10**9)


def test_samples_balanced_sources_once_and_drops_invalid_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (2, "b", 5),
        (3, "b", 0),
        (4, "c", None),
        (None, "a", 9),
    ]
    mixture = mix_sources(make_df(spark, rows, SCHEMA))
    assert mixture.exponent == 1
    assert collect_sorted_rows(mixture.draws) == [
        (1, "a", 5, 0, 0.5, 0.5),
        (2, "b", 5, 0, 0.5, 0.5),
    ]


def test_handles_single_huge_document_and_empty_input(spark):
    assert mix_sources(make_df(spark, [(1, "a", 10**15)], SCHEMA)).draws.count() == 1
    assert mix_sources(make_df(spark, [], SCHEMA)).draws.isEmpty()


def test_query_weights_documents_by_token_count(spark, small_dir, library_ids):
    docs = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    token_counts = {doc_id: len(library_ids(text)) for doc_id, text in docs}
    samples = collect_sorted_rows(
        queries.source_mixture(spark, small_dir), "doc_id", "n_tokens"
    )
    assert set(samples) <= token_counts.items()
    assert (
        0.8 * sum(token_counts.values())
        < sum(n_tokens for _, n_tokens in samples)
        <= sum(token_counts.values())
    )
