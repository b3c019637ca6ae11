"""Hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) for a single shard.

Searches are batched so that each step takes only a few vectorized operations. A cluster of
near-duplicates would fill any beam and trap the search. A vector that finds a node within the cosine
threshold on insertion is therefore assigned to that node, its leader, and is retrieved through it.
"""

import math
from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 256

# Links created when a node is inserted. Each node has twice this capacity, to allow for backlinks.
_DEGREE = 16
_BUILD_BEAM_WIDTH = 48
_UPPER_LAYER_BEAM_WIDTH = 4
_MAX_VALUES_PER_BATCH = 2**20


class Graph(NamedTuple):
    """An HNSW graph: shuffled unit ``vectors``, their ``leaders``, and the ``links`` of all layers.

    Each layer contains the first 1/16 of the nodes in the layer below, which is a random sample
    because the vectors are shuffled. Unused link slots are padded with self-loops.
    """

    vectors: np.ndarray
    leaders: np.ndarray
    links: np.ndarray
    threshold: float

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> "Graph":
        """Build the graph by inserting the vectors in order, in batches of increasing size."""
        node_ids = np.concatenate(
            [np.arange(size) for size in _layer_sizes(len(vectors))]
        )
        links = np.repeat(node_ids, 2 * _DEGREE).astype(np.int32)
        leaders = np.arange(len(vectors), dtype=np.int32)
        graph = cls(vectors.astype(np.float32), leaders, links, threshold)
        start = 1
        while start < len(vectors):
            end = min(2 * start, start + BLOCK_SIZE, len(vectors))
            graph._insert(np.arange(start, end))
            start = end
        return graph._replace(vectors=vectors)

    @property
    def layers(self) -> list[np.ndarray]:
        """A view of each layer's adjacency lists, starting with the base layer."""
        ends = np.cumsum(_layer_sizes(len(self.vectors)))
        return np.split(self.links.reshape(-1, 2 * _DEGREE), ends[:-1])

    def matches(
        self, queries: np.ndarray, beam: int, query_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a query-by-vector mask of the retrieved vectors that meet the cosine threshold.

        Pass up to ``BLOCK_SIZE`` queries at a time. ``query_nodes`` gives their node indices if they
        belong to this graph. The search is exhaustive if ``beam`` is at least the number of vectors.
        """
        reached = np.full((len(queries), len(self.vectors)), beam >= len(self.vectors))
        if not reached.all():
            float32_graph = self._replace(vectors=self.vectors.astype(np.float32))
            nearest = float32_graph._descend(queries.astype(np.float32), beam, 1)[0]
            np.put_along_axis(reached, nearest, True, axis=1)
            if query_nodes is not None:
                reached[np.arange(len(queries)), self.leaders[query_nodes]] = True
            reached = self._flood(queries, reached)
        return self._at_least(
            self.threshold, queries, reached.take(self.leaders, axis=1)
        )

    def _flood(self, queries: np.ndarray, frontier: np.ndarray) -> np.ndarray:
        """Search leaders within twice the threshold angle breadth-first, with no beam limit."""
        min_cosine = math.cos(min(2 * math.acos(self.threshold), math.pi)) - 1e-4
        visited = frontier.copy()
        reached = np.zeros_like(frontier)
        while frontier.any():
            in_range = self._at_least(min_cosine, queries, frontier)
            reached |= in_range
            query_idx, node_idx = nonzero_indices(in_range)
            frontier = np.zeros_like(visited)
            for neighbors in self.layers[0].T:
                frontier[query_idx, neighbors[node_idx]] = True
            frontier &= ~visited
            visited |= frontier
        return reached

    def _at_least(
        self, min_cosine: float, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        mask = np.zeros_like(candidates)
        step = max(_MAX_VALUES_PER_BATCH // queries.shape[1], 1)
        all_queries, all_nodes = nonzero_indices(candidates)
        for start in range(0, len(all_nodes), step):
            query_idx = all_queries[start : start + step]
            node_idx = all_nodes[start : start + step]
            mask[query_idx, node_idx] = (
                np.vecdot(queries[query_idx], self.vectors[node_idx]) >= min_cosine
            )
        return mask

    def _descend(
        self, queries: np.ndarray, beam: int, n_full_beam_layers: int
    ) -> list[np.ndarray]:
        """Return the nearest nodes found per layer, using the full beam on the lowest layers."""
        nearest = [np.zeros((len(queries), 1), np.int32)]
        for level, links in reversed(list(enumerate(self.layers))):
            width = (
                beam
                if level < n_full_beam_layers
                else min(beam, _UPPER_LAYER_BEAM_WIDTH)
            )
            nearest.append(self._search_layer(links, queries, nearest[-1], width))
        return nearest[:0:-1]

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run a best-first beam search until each query's top ``width`` nodes are all expanded."""
        visited = np.zeros((len(queries), len(links)), bool)
        np.put_along_axis(visited, entry_points, True, axis=1)
        beams = np.sort(
            np.pad(entry_points, ((0, 0), (0, width - entry_points.shape[1])), "edge")
        )
        scores = np.where(
            _duplicate_mask(beams), -np.inf, self._cosines(queries, beams)
        )
        is_open = scores > -np.inf
        result = beams.copy()
        rows = np.arange(len(queries))
        while len(rows):
            row_idx = np.arange(len(rows))
            slot = np.where(is_open, scores, -np.inf).argmax(axis=1)
            is_open[row_idx, slot] = False
            neighbors = links[beams[row_idx, slot]]
            unvisited = ~visited[rows[:, None], neighbors]
            visited[rows[:, None], neighbors] = True
            neighbor_scores = np.where(
                unvisited, self._cosines(queries[rows], neighbors), -np.inf
            )
            scores = np.hstack([scores, neighbor_scores])
            beams = np.hstack([beams, neighbors])
            is_open = np.hstack([is_open, unvisited])
            top_k = (
                np.argpartition(scores, -width)[:, -width:]
                + row_idx[:, None] * scores.shape[1]
            )
            scores = scores.take(top_k)
            beams = beams.take(top_k)
            is_open = is_open.take(top_k)
            active = is_open.any(axis=1)
            result[rows[~active]] = beams[~active]
            rows = rows[active]
            scores = scores[active]
            beams = beams[active]
            is_open = is_open[active]
        return result

    def _insert(self, batch: np.ndarray) -> None:
        layers = [links for links in self.layers if len(links) > batch[0]]
        nearest_by_layer = self._descend(
            self.vectors[batch], _BUILD_BEAM_WIDTH, len(layers)
        )
        self._choose_leaders(batch, nearest_by_layer[0])
        for links, nearest in zip(layers, nearest_by_layer):
            should_link = (self.leaders[batch] == batch) & (batch < len(links))
            if should_link.any():
                nodes = batch[should_link]
                # Nodes in the same batch are not yet linked, so compare them directly.
                peers = np.argsort(self.vectors[nodes] @ self.vectors[nodes].T)[
                    :, -_DEGREE:
                ]
                candidates = np.hstack([nearest[should_link], nodes[peers]])
                links[nodes, :_DEGREE] = self._select(nodes, candidates, _DEGREE)
                self._link_back(links, nodes)

    def _choose_leaders(self, batch: np.ndarray, nearest: np.ndarray) -> None:
        cosines = self._cosines(self.vectors[batch], nearest)
        best = nearest[np.arange(len(batch)), cosines.argmax(axis=1)]
        leaders = np.where(cosines.max(axis=1) >= self.threshold, best, batch)
        is_similar = np.tril(
            self.vectors[batch] @ self.vectors[batch].T >= self.threshold, -1
        )
        for row in np.flatnonzero(is_similar.any(axis=1) & (leaders == batch)):
            leaders[row] = next(
                iter(batch[is_similar[row] & (leaders == batch)]), batch[row]
            )
        self.leaders[batch] = leaders

    def _link_back(self, links: np.ndarray, nodes: np.ndarray) -> None:
        """Add backlinks to new nodes, considering up to ``_DEGREE`` candidates per neighbor."""
        sources = np.repeat(nodes, _DEGREE)
        targets = links[nodes, :_DEGREE].ravel()
        order = np.lexsort(
            (-np.vecdot(self.vectors[sources], self.vectors[targets]), targets)
        )
        neighbors, first, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - first[row]
        candidates = np.repeat(neighbors[:, None], _DEGREE, axis=1)
        in_top_k = rank < _DEGREE
        candidates[row[in_top_k], rank[in_top_k]] = sources[order[in_top_k]]
        links[neighbors] = self._select(
            neighbors, np.hstack([links[neighbors], candidates]), 2 * _DEGREE
        )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select neighbors, preferring those closer to the node than to any already selected."""
        candidates = np.sort(candidates)
        invalid = _duplicate_mask(candidates) | (candidates == nodes[:, None])
        scores = np.where(
            invalid, -np.inf, self._cosines(self.vectors[nodes], candidates)
        )
        order = np.argsort(-scores)
        candidates = np.take_along_axis(
            np.where(invalid, nodes[:, None], candidates), order, axis=1
        )
        scores = np.take_along_axis(scores, order, axis=1)
        overfull = scores[:, max_links] > -np.inf
        vectors = self.vectors[candidates[overfull]]
        scores = scores[overfull]
        dominates = vectors @ vectors.mT > scores[:, None, :]
        pruned = scores == -np.inf
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        candidates[overfull] = np.take_along_axis(
            candidates[overfull], np.argsort(pruned, stable=True), axis=1
        )
        return candidates[:, :max_links]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the true entries in a 2D mask."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _layer_sizes(n_nodes: int) -> list[int]:
    return [
        n_nodes,
        *(_layer_sizes(n_nodes // _DEGREE) if n_nodes >= 2 * _DEGREE else ()),
    ]


def _duplicate_mask(sorted_rows: np.ndarray) -> np.ndarray:
    return np.diff(sorted_rows, prepend=-1) == 0
