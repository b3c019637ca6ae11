"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within Hamming distance ``r`` match exactly on at least one of ``r + 1`` bit blocks.
These blocks serve as blocking keys, so each fingerprint queries only a few trees without missing
any match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm.arrays import slice_text_batches
from flightlab.llm.bktree import BKTree
from flightlab.llm.components import connected_components, union_sets
from flightlab.llm.shards import Arrays, build_indexes, assign_shards, search_indexes
from flightlab.llm.tables import (
    salted_left_join,
    map_batches,
    deduplicate_by_id,
    materialize,
    estimate_task_count,
)

HASH_SEED = 42

# At 20 bytes per tree node, this caps the broadcast at 8 MB.
MAX_BROADCAST_NODES = 400_000

_SHINGLE_BATCH_SIZE = 65_536
_TREES_PER_TASK = 16
_TREE_SCHEMA = "ids array<long>, fingerprints array<long>, edges array<int>"


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 4096,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each
    distinct fingerprint is searched once, however many documents share it. Null texts and texts
    without words have fingerprint zero and so form one cluster. Null and duplicate ids are handled
    by ``deduplicate_by_id``.
    """
    if shingle_words < 1 or shard_size < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingles and shards must not be empty, and the distance must be 0 to 63"
        )
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    fingerprinted = materialize(_with_fingerprints(docs, shingle_words), "fingerprints")
    distinct_df = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
        "distinct",
    )
    edges = _find_near_duplicate_edges(
        distinct_df, max_distance, shard_size, max_broadcast_nodes
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    clusters = distinct_df.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    clustered = salted_left_join(fingerprinted, clusters, ["fingerprint"], "doc_id")
    return clustered.select("doc_id", "fingerprint", "component_id")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = [
                compute_fingerprint(text or b"", shingle_words) for text in texts
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return map_batches(docs, fingerprint_batches, "doc_id long, fingerprint long")


def _find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, shard_size: int, max_broadcast_nodes: int
) -> DataFrame:
    n_nodes = distinct_df.count() * (radius + 1)
    # Size groups to half a shard on average, so that only groups with a hot blocking key are split.
    n_groups = max(math.ceil(2 * n_nodes / shard_size), 1)
    blocked_df = distinct_df.withColumn(
        "group", F.explode(_blocking_keys(F.col("fingerprint"), radius, n_groups))
    )
    n_tasks = estimate_task_count(blocked_df, n_groups, _TREES_PER_TASK)
    trees = build_indexes(
        assign_shards(blocked_df, F.lit(shard_size)), _build_tree, _TREE_SCHEMA, n_tasks
    )
    return search_indexes(
        trees,
        ["ids", "fingerprints"],
        partial(_find_spanning_edges, radius),
        "a long, b long",
        _TREES_PER_TASK,
        broadcast=n_nodes <= max_broadcast_nodes,
    )


def _blocking_keys(fingerprint: Column, radius: int, n_groups: int) -> Column:
    """Hash a fingerprint's ``radius + 1`` bit blocks to an array of distinct group ids."""
    bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    hashes = [
        F.xxhash64(
            F.lit(low),
            F.shiftrightunsigned(F.shiftleft(fingerprint, 64 - high), 64 - high + low),
        )
        for low, high in pairwise(bounds)
    ]
    return F.array_distinct(
        F.array(*(F.pmod(block_hash, F.lit(n_groups)) for block_hash in hashes))
    )


def _build_tree(shard: pa.Table) -> Arrays:
    tree, order = BKTree.build(shard["fingerprint"].to_numpy())
    return {"ids": shard["id"].to_numpy()[order], **tree._asdict()}


def _find_spanning_edges(
    radius: int, index: Arrays, queries: Arrays, is_own_shard: bool
) -> Arrays:
    """Reduce the matches to at most one edge per fingerprint, preserving connected components."""
    ids = index["ids"] if is_own_shard else np.append(index["ids"], queries["ids"])
    query_offset = len(ids) - len(queries["ids"])
    roots = np.arange(len(ids))
    tree = BKTree(index["fingerprints"], index["edges"])
    for query, node in tree.within(queries["fingerprints"], radius):
        roots = union_sets(roots, query_offset + query, node)
    is_non_root = ids != ids[roots]
    return {"a": ids[is_non_root], "b": ids[roots[is_non_root]]}
