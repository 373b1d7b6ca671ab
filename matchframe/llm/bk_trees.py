"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from matchframe.llm.arrays import ranges

NUM_DISTANCES = 65
PROBES_PER_BATCH = 1024


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """One BK-tree per shard. Nodes are sorted by shard, and the first node of each shard is its root.

    ``edges`` holds the keys ``parent * NUM_DISTANCES + distance`` in ascending order, and ``children``
    holds each edge's child node. Every node in an edge's subtree is at that distance from the edge's parent.
    """

    shards: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def plant(cls, shards: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        order = np.lexsort((fingerprints, shards))
        shards = shards[order]
        fingerprints = fingerprints[order]
        nodes = np.arange(len(shards))
        parents = np.searchsorted(shards, shards)
        edges, children = [nodes[:0]], [nodes[:0]]
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * NUM_DISTANCES + hamming(
                fingerprints[nodes], fingerprints[parents]
            )
            new_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(nodes[first_indices])
            parents = nodes[first_indices][inverse]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(shards, fingerprints, edges[order], children[order])

    def within(
        self, shards: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, fingerprint) pairs from the same shard within Hamming distance ``radius``."""
        roots = np.searchsorted(self.shards, shards).clip(max=len(self.shards) - 1)
        has_tree = self.shards[roots] == shards
        roots, probes = roots[has_tree], probes[has_tree]
        for start in range(0, len(probes), PROBES_PER_BATCH):
            active_probes = probes[start : start + PROBES_PER_BATCH]
            nodes = roots[start : start + PROBES_PER_BATCH]
            while len(active_probes):
                distances = hamming(active_probes, self.fingerprints[nodes])
                yield active_probes[distances <= radius], self.fingerprints[
                    nodes[distances <= radius]
                ]
                # By the triangle inequality, only subtrees whose edge is in distance +/- radius can contain matches.
                min_dist = (distances - radius).clip(min=0)
                max_dist = (distances + radius).clip(max=NUM_DISTANCES - 1)
                edge_starts = np.searchsorted(
                    self.edges, nodes * NUM_DISTANCES + min_dist
                )
                counts = (
                    np.searchsorted(
                        self.edges, nodes * NUM_DISTANCES + max_dist, "right"
                    )
                    - edge_starts
                )
                active_probes = np.repeat(active_probes, counts)
                nodes = self.children[ranges(edge_starts, counts)]
