"""A Burkhard-Keller tree (BK-tree) over 64-bit fingerprints, built and searched level by level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelftrace.llm.texts import expand_ranges

_NUM_DISTANCES = 65

# Queries are searched in batches, sized so that the worst-case frontier holds this many (query, node) pairs.
_MAX_FRONTIER = 1 << 20


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """A BK-tree in breadth-first order. ``edges[i]`` is the edge to node ``i + 1``, encoded as ``parent * 65 + distance``.

    The edges are sorted, so a node's children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from a non-empty array of fingerprints. Input order and duplicates do not affect the result."""
        nodes, pending = np.split(np.unique(fingerprints), [1])
        edges = np.empty(0, np.int64)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                pending, nodes[parents]
            )
            new_edges, inserted_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + inverse_idx, inserted_idx)
            nodes = np.append(nodes, pending[inserted_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for all pairs within Hamming distance ``radius``.

        By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
        """
        batch_size = max(_MAX_FRONTIER // len(self.nodes), 1)
        for start in range(0, len(queries), batch_size):
            query_idx = np.arange(start, min(start + batch_size, len(queries)))
            node_idx = np.zeros_like(query_idx)
            while len(query_idx):
                distance = _hamming_distance(queries[query_idx], self.nodes[node_idx])
                yield query_idx[distance <= radius], node_idx[distance <= radius]
                low = np.searchsorted(
                    self.edges,
                    node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0),
                )
                high = np.searchsorted(
                    self.edges,
                    node_idx * _NUM_DISTANCES + np.minimum(distance + radius, 64),
                    "right",
                )
                frontier_idx, edge_idx = expand_ranges(low, high - low)
                query_idx = query_idx[frontier_idx]
                node_idx = edge_idx + 1
