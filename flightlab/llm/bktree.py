"""An array-backed Burkhard-Keller tree for Hamming distance search over 64-bit fingerprints."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flightlab.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65
_QUERY_BATCH_SIZE = 256


class BKTree(NamedTuple):
    """A BK-tree of distinct ``fingerprints``, stored in breadth-first order from the root.

    The edge to node ``i + 1`` is encoded as ``edges[i] = 65 * parent + distance to the parent``.
    Every node in that subtree is at the same distance from the parent. Edges are sorted ascending.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> tuple["BKTree", np.ndarray]:
        """Build the tree level by level and return it with the input index of each node."""
        order = np.zeros(1, np.int64)
        edges = np.empty(0, np.int64)
        pending = np.arange(1, len(fingerprints))
        parent = np.zeros_like(pending)
        while len(pending):
            edge = parent * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[order[parent]]
            )
            new_edges, first_idx, branch = np.unique(
                edge, return_index=True, return_inverse=True
            )
            parent = np.delete(len(order) + branch, first_idx)
            order = np.append(order, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(fingerprints[order], edges.astype(np.int32)), order

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (query index, node) pairs within Hamming distance ``radius``.

        At a node at distance ``d`` from the query, the triangle inequality prunes all edges except
        those from ``d - radius`` to ``d + radius``.
        """
        edge_counts = np.bincount(
            self.edges, minlength=len(self.fingerprints) * _NUM_DISTANCES
        )
        first_child = lengths_to_offsets(edge_counts) + 1
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            node = np.zeros_like(query)
            while len(query):
                distance = hamming_distance(queries[query], self.fingerprints[node])
                is_match = distance <= radius
                yield query[is_match], node[is_match]
                first_edge = node * _NUM_DISTANCES
                low = first_child[first_edge + np.maximum(distance - radius, 0)]
                high = first_child[
                    first_edge + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                query = np.repeat(query, high - low)
                node = concat_ranges(low, high - low)


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int16)
