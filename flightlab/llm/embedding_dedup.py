"""Find near-duplicate embeddings with one HNSW graph per shard, verified in double precision.

All shard pairs within a label are compared, so work is quadratic in the label's shard count, but a
task holds only two shards. Tasks emit match counts and spanning edges rather than all matching
pairs. Exact deduplication and sharding use digests, and vectors are shuffled in input precision.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm.components import connected_components, union_sets
from flightlab.llm.hnsw import BLOCK_SIZE, Graph, nonzero_indices
from flightlab.llm.shards import Arrays, build_indexes, assign_shards, search_indexes
from flightlab.llm.tables import (
    salted_left_join,
    deduplicate_by_id,
    materialize,
    estimate_task_count,
)

_RECALL_SAMPLE_SIZE = 128
_MAX_SHARD_VALUES = 2**21
_GRAPH_SCHEMA = (
    "ids array<long>, copies array<long>, vectors {vector_type}, "
    "leaders array<int>, links array<int>"
)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    shard_size: int = 16_384,
    beam: int = 32,
    target_recall: float = 0.98,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and minimum ``audited_recall``.

    Two ``embedding``s are linked if they have the same ``within`` value and dimension, and a search
    finds them with a cosine similarity of at least ``threshold``. Each search doubles its ``beam``
    width until recall against brute force reaches ``target_recall``. Exact duplicates are indexed
    once and always linked.

    A vector has no links if it or its ``within`` value is null, or if it is empty, all zeros or has
    a null or non-finite element. Duplicate ids are resolved by ``deduplicate_by_id``.
    """
    if not 0 < threshold < 1 or min(shard_size, beam) < 1:
        raise ValueError(
            "the threshold must lie between 0 and 1; shards and beams need a size"
        )
    label = (F.col(within) if within else F.lit(0)).alias("label")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector_type = "array<float>" if is_float32 else "array<double>"
    columns = [
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type),
        label,
    ]
    vectors = deduplicate_by_id(embeddings.select(*columns), "vec_id")
    digests = materialize(_hash_vectors(vectors), "vector-digests")
    distinct = materialize(_deduplicate_vectors(digests), "distinct-vectors")

    max_shard_rows = F.least(
        F.lit(shard_size), F.ceil(_MAX_SHARD_VALUES / F.col("group.dimensions"))
    )
    shard_assignments = assign_shards(distinct.drop("content"), max_shard_rows).hint(
        "shuffle_hash"
    )
    graphs = build_indexes(
        vectors.selectExpr("vec_id AS id", "embedding").join(shard_assignments, "id"),
        partial(_build_graph, threshold),
        _GRAPH_SCHEMA.format(vector_type=vector_type),
        estimate_task_count(distinct, distinct.count(), shard_size / 16),
    )
    matches = search_indexes(
        graphs,
        ["ids", "copies", "vectors"],
        partial(_search_graph, threshold, beam, target_recall),
        "id long, root long, n_found long, recall double",
        meetings_per_task=0.5,
    )
    clusters = _assign_components(distinct, materialize(matches, "neighbours"))
    return salted_left_join(
        digests.drop("group"), clusters, ["content"], "vec_id"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        "audited_recall",
    )


def tune_beam_width(
    graph: Graph, queries: np.ndarray, beam: int, target: float
) -> tuple[int, float]:
    """Double ``beam`` until it reaches the target recall or graph size; return it and its recall.

    Recall is measured on a sample of the queries. Since few of those may have matches, it is also
    measured on synthetic probes just within the threshold of sampled graph vectors. The lower of
    the two is used.
    """
    rng = np.random.default_rng(0)
    centres = rng.permutation(graph.vectors)[:_RECALL_SAMPLE_SIZE]
    noise = _l2_normalize(rng.standard_normal(centres.shape))
    probes = _l2_normalize(centres + noise * math.sqrt(1 - graph.threshold**2))
    eval_sets = [
        (sample, sample @ graph.vectors.T >= graph.threshold)
        for sample in (rng.permutation(queries)[:_RECALL_SAMPLE_SIZE], probes)
    ]
    while True:
        recall = min(
            _recall(graph.matches(sample, beam), truth) for sample, truth in eval_sets
        )
        if recall >= target or beam >= len(graph.vectors):
            return beam, recall
        beam *= 2


def _recall(retrieved: np.ndarray, truth: np.ndarray) -> float:
    """Return the mean recall over queries with at least one true match, or 1 if there are none."""
    n_true = truth.sum(axis=1)
    hits = (retrieved & truth).sum(axis=1)
    return (
        float(np.mean(hits[n_true > 0] / n_true[n_true > 0])) if n_true.any() else 1.0
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hash_vectors(vectors: DataFrame) -> DataFrame:
    """Compute each vector's ``group`` and ``content`` digest, which is null for invalid rows."""
    group = F.struct("label", F.size("embedding").alias("dimensions"))
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    is_valid = F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    return vectors.select(
        "vec_id", group.alias("group"), F.when(is_valid, digest).alias("content")
    )


def _deduplicate_vectors(digests: DataFrame) -> DataFrame:
    return (
        digests.filter(F.col("content").isNotNull())
        .groupBy("content", "group")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )


def _build_graph(threshold: float, shard: pa.Table) -> Arrays:
    shard = shard.take(
        np.random.default_rng(0).permutation(np.argsort(shard["id"].to_numpy()))
    )
    values = shard["embedding"].combine_chunks().flatten().to_numpy()
    graph = Graph.build(_l2_normalize(values.reshape(len(shard), -1)), threshold)
    return {
        "ids": shard["id"].to_numpy(),
        "copies": shard["copies"].to_numpy(),
        "vectors": values,
        "leaders": graph.leaders,
        "links": graph.links,
    }


def _search_graph(
    threshold: float,
    beam: int,
    target: float,
    index: Arrays,
    block: Arrays,
    is_own_shard: bool,
) -> Arrays:
    """Return the match count and local union-find root of each indexed and query vector."""
    dim = len(index["vectors"]) // len(index["ids"])
    vectors, queries = (
        _l2_normalize(side["vectors"].reshape(-1, dim)) for side in (index, block)
    )
    graph = Graph(vectors, index["leaders"], index["links"], threshold)
    beam, recall = tune_beam_width(graph, queries, beam, target)
    sides = [index] if is_own_shard else [index, block]
    ids, copies = (
        np.concatenate([side[name] for side in sides]) for name in ("ids", "copies")
    )
    roots = np.arange(len(ids))
    n_found = np.zeros(len(ids), np.int64)
    for start in range(0, len(queries), BLOCK_SIZE):
        batch = np.arange(start, min(start + BLOCK_SIZE, len(queries)))
        query, node = nonzero_indices(
            graph.matches(queries[batch], beam, batch if is_own_shard else None)
        )
        query += start + len(ids) - len(queries)
        query, node = query[node < query], node[node < query]
        np.add.at(n_found, query, copies[node])
        np.add.at(n_found, node, copies[query])
        roots = union_sets(roots, query, node)
    return {
        "id": ids,
        "root": ids[roots],
        "n_found": n_found,
        "recall": np.full(len(ids), recall),
    }


def _assign_components(distinct: DataFrame, matches: DataFrame) -> DataFrame:
    edges = matches.filter("id != root").selectExpr("id AS a", "root AS b")
    components = connected_components(edges).withColumnRenamed("node", "id")
    totals = matches.groupBy("id").agg(
        F.sum("n_found").alias("n_found"), F.min("recall").alias("audited_recall")
    )
    return (
        distinct.join(totals, "id")
        .join(components, "id", "left")
        .select(
            "content",
            (F.col("n_found") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
            "audited_recall",
        )
    )
