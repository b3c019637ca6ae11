"""Connected components of an edge list, computed by randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.tables import salted_left_join, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``component``, the smallest reachable node.

    Each round relabels every node with the lowest-hashing node among itself and its neighbours,
    which removes a constant expected fraction of the nodes regardless of graph topology. Rounds
    repeat until at most ``edges_per_task`` edges remain, and a single task runs union-find on them.
    """
    edges = materialize(edges.select("a", "b"), "links")
    label_history = []
    while edges.count() > edges_per_task:
        labels = materialize(
            _min_neighbour_labels(edges, seed=len(label_history)), "contraction"
        )
        edges = materialize(_contract_edges(edges, labels), "links")
        label_history.append(labels)
    merged = edges.repartition(1).mapInArrow(
        _local_components, "node long, component long"
    )
    components = materialize(merged, "components")
    if not label_history:
        return components
    for labels in reversed(label_history):
        joined = salted_left_join(
            labels, components.withColumnRenamed("node", "name"), ["name"], "node"
        )
        expanded = joined.select(
            "node", F.coalesce("component", "name").alias("component")
        )
        components = materialize(expanded, "components")
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    relabelled = salted_left_join(components, min_nodes, ["component"], "node")
    return relabelled.select("node", F.col("smallest").alias("component"))


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing ``a[i]`` and ``b[i]`` and return the updated union-find roots.

    ``roots`` maps each index to the smallest index in its set; use ``arange(n)`` for singletons.
    """
    roots = roots.copy()
    while np.any(is_disjoint := roots[a] != roots[b]):
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while np.any((grandparents := roots[roots]) != roots):
            roots = grandparents
    return roots


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(F.xxhash64(F.lit(seed), side), F.col(side).alias("name"))
        for side in "ab"
    ]
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["name"].alias("name"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for side, other in ("ab", "ba"):
        labelled = salted_left_join(
            edges, labels.withColumnRenamed("node", side), [side], other
        )
        edges = labelled.select(F.col("name").alias(side), other)
    canonical = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical.filter("a != b").distinct()


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
