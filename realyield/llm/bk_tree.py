"""Batched construction and search of BK-trees over 64-bit fingerprints (Burkhard and Keller 1973).

A node's children are keyed by their Hamming distance to it, and every node in a child's subtree is at that same
distance. By the triangle inequality, a query at distance ``d`` from a node can only have neighbours in the
subtrees keyed ``d - radius`` to ``d + radius``.

Trees are stored as flat arrays: the concatenated nodes of all trees, each tree starting with its root, and each
node's parent index relative to its own tree.
"""

from __future__ import annotations

import numpy as np

from realyield.llm.arrays import lengths_to_offsets, ranges

_N_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each node's parent index (-1 for a root), as if each tree's nodes were inserted sequentially.

    All pending nodes descend one level per iteration. The first node to reach an unused edge is inserted there.
    """
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots - 1
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    current = roots[pending]
    while len(pending):
        edge_keys = current * _N_DISTANCES + hamming_distance(
            nodes[pending], nodes[current]
        )
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents[pending[first_idx]] = current[first_idx]
        child = pending[first_idx][inverse]
        pending, current = pending[child != pending], child[child != pending]
    return parents - roots


class BKForest:
    """A search index over multiple BK-trees, with edges sorted by parent and distance."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray, sizes: np.ndarray):
        self.nodes = nodes
        self.roots = lengths_to_offsets(sizes)[:-1]
        children = np.flatnonzero(parents >= 0)
        parent_idx = (parents + np.repeat(self.roots, sizes))[children]
        edge_keys = parent_idx * _N_DISTANCES + hamming_distance(
            nodes[children], nodes[parent_idx]
        )
        order = np.argsort(edge_keys)
        self.edges = edge_keys[order]
        self.children = children[order]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs within `radius`. `tree_ids` gives the tree to search per query."""
        matched_queries = [queries[:0]]
        matched_nodes = [queries[:0]]
        frontier = self.roots[tree_ids]
        while len(frontier):
            distance = hamming_distance(queries, self.nodes[frontier])
            matched_queries.append(queries[distance <= radius])
            matched_nodes.append(self.nodes[frontier[distance <= radius]])
            start = np.searchsorted(
                self.edges, frontier * _N_DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                frontier * _N_DISTANCES + np.minimum(distance + radius, 64),
                "right",
            )
            queries = np.repeat(queries, end - start)
            frontier = self.children[ranges(start, end - start)]
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
