"""Tests that SimHash clusters from sharded BK-trees match brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from flightlab.llm import queries
from flightlab.llm.bktree import BKTree, hamming_distance
from flightlab.llm.simhash import compute_fingerprint, cluster_by_simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    reference_connected_components,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 3]).encode(), 42).intdigest()
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(
    docs: dict[int, str | None], radius: int
) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in docs.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(docs, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return sorted(
        (n, fingerprints[n], component_id)
        for n, component_id in reference_connected_components(docs, edges).items()
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts():
    for text in (*EDGE_CASE_TEXTS, "a b c d", "a b c " * 9, generate_text(1, 70_000)):
        assert compute_fingerprint(
            (text or "").encode(), 3
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 2, 7, 64])
def test_bktree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    random_fingerprints = rng.integers(-(2**63), 2**63, 300)
    fingerprints = np.unique(
        [
            *random_fingerprints,
            *(random_fingerprints[0] ^ rng.integers(0, 4096, 300)),
            0,
            -1,
        ]
    )
    tree, order = BKTree.build(fingerprints)
    query_fingerprints = fingerprints ^ 1
    actual = [
        (q, order[n])
        for pairs in tree.within(query_fingerprints, radius)
        for q, n in zip(*pairs)
    ]
    assert sorted(actual) == list(
        zip(
            *np.nonzero(
                hamming_distance(query_fingerprints[:, None], fingerprints) <= radius
            )
        )
    )
    parents, distances = np.divmod(tree.edges, 65)
    assert np.array_equal(
        hamming_distance(tree.fingerprints[parents], tree.fingerprints[1:]), distances
    )


@pytest.mark.parametrize(
    ("radius", "shard_size", "max_broadcast_nodes"),
    [(2, 8, 0), (2, 8, 10**6), (0, 4096, 0), (5, 30, 0)],
)
def test_clusters_match_reference_with_many_near_duplicates(
    spark, radius, shard_size, max_broadcast_nodes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 30) for n in range(40)),
        *[generate_text(99, 20)] * 60,
    ]
    texts += [f"{generate_text(100, 400)} {generate_text(n, n % 9)}" for n in range(80)]
    docs = {n * 53 % 199 - 20: text for n, text in enumerate(texts)}
    rows = [*docs.items(), *list(docs.items())[:5], (None, "no id")]
    result_df = cluster_by_simhash(
        make_corpus_df(spark, rows), 3, radius, shard_size, max_broadcast_nodes
    )
    unsigned_rows = [
        (n, fingerprint % 2**64, component_id)
        for n, fingerprint, component_id in collect_sorted_rows(result_df)
    ]
    assert unsigned_rows == reference_duplicate_groups(docs, radius)


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_by_simhash(make_corpus_df(spark, [])).isEmpty()


def test_query_clusters_every_document(spark, small_dir):
    docs = dict(
        collect_sorted_rows(
            queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (n, f"{fingerprint:016x}", component_id)
        for n, fingerprint, component_id in reference_duplicate_groups(docs, 2)
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, small_dir)) == expected
