"""Tests that HNSW search finds the same duplicate pairs as brute-force comparison."""

import math

import numpy as np
import pytest

from flightlab.llm import queries
from flightlab.llm.embedding_dedup import tune_beam_width, cluster_embeddings
from flightlab.llm.hnsw import Graph
from tests.llm.support import reference_connected_components, make_df
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors(n_random: int, n_clustered: int) -> np.ndarray:
    """Generate random vectors, neighbors on both sides of the threshold, a cluster, and an arc."""
    rng = np.random.default_rng(1)
    random_vectors = l2_normalize(rng.normal(size=(n_random, 48)))
    neighbors = random_vectors[::3] + 0.029 * rng.normal(size=random_vectors[::3].shape)
    cluster = random_vectors[1] + 0.019 * rng.normal(size=(n_clustered, 48))
    angles = np.arange(20)[:, None] * 0.15
    arc = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    return rng.permutation(
        l2_normalize(np.vstack([random_vectors, neighbors, cluster, arc]))
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple[int, int, int]]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (n, n_matches - 1, component_ids[n])
        for n, n_matches in zip(ids.tolist(), adjacency.sum(axis=1))
    )


@pytest.fixture(scope="module")
def graph() -> Graph:
    return Graph.build(make_test_vectors(2_400, 1_200), 0.98)


def test_recall_for_unindexed_query_vectors(graph):
    query_vectors = l2_normalize(
        graph.vectors[:256] + 0.02 * np.random.default_rng(2).normal(size=(256, 48))
    )
    actual = graph.matches(query_vectors, beam=32)
    expected = query_vectors @ graph.vectors.T >= 0.98
    assert not np.any(actual & ~expected)
    assert np.mean(actual.sum(axis=1) / expected.sum(axis=1)) >= 0.97
    assert len(graph.layers) == 3


def test_tuning_widens_beam_to_reach_target_recall(graph):
    beam, recall = tune_beam_width(graph, graph.vectors, beam=1, target=0.98)
    assert 1 < beam <= 128 and recall >= 0.98


def test_tuning_falls_back_to_brute_force_on_degenerate_graph():
    graph = Graph.build(make_test_vectors(60, 5), 0.98)
    beam, recall = tune_beam_width(
        graph._replace(links=graph.links * 0), graph.vectors, 4, 1.0
    )
    assert beam >= len(graph.vectors) and recall == 1


@pytest.mark.parametrize("shard_size", [70, 16_384])
def test_clusters_within_and_across_shards(spark, shard_size):
    vectors = make_test_vectors(150, 100).tolist()
    rows = [(n, vector, int(n % 5 == 0)) for n, vector in enumerate(vectors)]
    rows += [(-n, vectors[n % 7], 0) for n in range(1, 150)]
    result_df = cluster_embeddings(make_df(spark, rows, SCHEMA), shard_size=shard_size)
    assert collect_sorted_rows(
        result_df.drop("audited_recall")
    ) == reference_duplicate_groups(rows)


@pytest.mark.parametrize("element", ["float", "int"])
def test_float_and_int_vectors_are_compared_in_double_precision(spark, element):
    df = make_df(spark, [(1, [5.0, 0.0], 1), (2, [5.0, 1.0], 1)], SCHEMA)
    downcast_df = df.withColumn("embedding", df.embedding.cast(f"array<{element}>"))
    for margin, n_links in ((-1e-12, 1), (1e-12, 0)):
        result_df = cluster_embeddings(
            downcast_df, threshold=5 / math.sqrt(26) + margin
        )
        assert collect_sorted_rows(result_df, "n_links") == [(n_links,)] * 2


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [4.0], 1),
    ]
    similar_rows = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    df = make_df(
        spark, [*rows, *similar_rows, *similar_rows, (None, [1.0, 2.0], 1)], SCHEMA
    )
    expected = [*((n, 0, n) for n, *_ in rows), *((n, 2, 30) for n, *_ in similar_rows)]
    assert (
        collect_sorted_rows(cluster_embeddings(df).drop("audited_recall")) == expected
    )


def test_supports_ignoring_labels_and_empty_input(spark):
    df = make_df(spark, [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None)], SCHEMA)
    assert (
        collect_sorted_rows(
            cluster_embeddings(df, within=None), "n_links", "component_id"
        )
        == [(1, 1)] * 2
    )
    assert cluster_embeddings(df.limit(0)).isEmpty()


def test_query_clusters_every_vector(spark, small_dir):
    rows = collect_sorted_rows(queries.read_table(spark, small_dir, "embeddings"))
    result_df = queries.embedding_components(spark, small_dir).drop("audited_recall")
    assert collect_sorted_rows(result_df) == [
        (*row, row[0] == row[2]) for row in reference_duplicate_groups(rows)
    ]
