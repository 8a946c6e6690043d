"""A forest of random-projection trees over unit vectors, searched with a shared priority queue."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node ``n`` has children ``2n`` and ``2n + 1``.

    ``normals`` and ``cuts`` define each internal node's hyperplane. Leaf IDs span all trees.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @property
    def n_leaves(self) -> int:
        return self.cuts.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector (rows) in each tree (columns)."""
        n_trees, leaves_per_tree = self.cuts.shape
        leaves = np.empty((len(vectors), n_trees), np.int32)
        for tree in range(n_trees):
            node = np.ones(len(vectors), np.int32)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                node = 2 * node + (projections > self.cuts[tree, node])
            leaves[:, tree] = (tree - 1) * leaves_per_tree + node
        return leaves

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf IDs of all trees in best-first order.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it.
        Among leaves containing the query, those with the largest minimum margin come first.
        """
        n_trees, leaves_per_tree = self.cuts.shape
        margins = (self.normals @ query - self.cuts).tolist()
        queue = [(0.0, -np.inf, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, neg_min_margin, tree, node = heappop(queue)
            if node >= leaves_per_tree:
                yield (tree - 1) * leaves_per_tree + node
                continue
            while node < leaves_per_tree:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                neg_min_margin = max(neg_min_margin, -abs(margin))
                heappush(queue, (cost + margin * margin, 0.0, tree, node ^ 1))
            heappush(queue, (cost, neg_min_margin, tree, node))


def build_forest(
    vectors: np.ndarray, n_trees: int, leaf_size: int, seed: int
) -> Forest:
    """Median-split distinct vectors along the line through a random pair, down to ``leaf_size``."""
    rng = np.random.default_rng(seed)
    leaves_per_tree = 2 ** max((len(vectors) // leaf_size).bit_length() - 1, 0)
    normals = np.zeros((n_trees, leaves_per_tree, vectors.shape[1]))
    cuts = np.zeros((n_trees, leaves_per_tree))
    for tree in range(n_trees):
        node_rows = {1: np.arange(len(vectors))}
        for node in range(1, leaves_per_tree):
            rows = node_rows.pop(node)
            pivot_a, pivot_b = vectors[rng.choice(rows, 2, replace=False)]
            normals[tree, node] = (pivot_a - pivot_b) / np.linalg.norm(
                pivot_a - pivot_b
            )
            projections = np.einsum("ij,j->i", vectors[rows], normals[tree, node])
            order = np.argsort(projections)
            mid = len(rows) // 2
            cuts[tree, node] = projections[order[mid - 1 : mid + 1]].mean()
            node_rows[2 * node], node_rows[2 * node + 1] = (
                rows[order[:mid]],
                rows[order[mid:]],
            )
    return Forest(normals, cuts)


def probes_for_recall(
    forest: Forest,
    vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    """Return the number of leaves to probe for ``queries`` to reach the target recall@k."""
    leaves = forest.leaves_of(vectors)
    neighbour_leaves = np.array(
        [leaves[np.argsort(vectors @ query)[-k:]] for query in queries]
    )
    found = np.zeros(neighbour_leaves.shape[:2], bool)
    for n_probes, probed_leaves in enumerate(zip(*map(forest.search, queries)), 1):
        found |= (neighbour_leaves == np.array(probed_leaves)[:, None, None]).any(
            axis=2
        )
        if found.mean() >= target_recall:
            return n_probes
    return forest.n_leaves
