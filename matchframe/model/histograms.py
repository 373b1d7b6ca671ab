"""The two phases of a boosting pass: per-task gradient histograms, and split finding on the merged histograms.

Gradients and Hessians are first rounded to fixed point (see ``FIXED_POINT_SCALE``). This makes their sums
exact, so the fitted trees do not depend on row order or partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from matchframe.model.trees import (
    LEAF_L2_PENALTY,
    leaf_values,
    compute_node_indices,
    split_gains,
)
from matchframe.settings import TreeSettings

# Fixed-point value of the largest row weight in a forest.
FIXED_POINT_SCALE = 2**20

# Trees with fewer levels than this share a joint histogram, keyed by the combination of their nodes.
SHARED_LEVELS = 4

# Gradients are computed in chunks of this many rows so that the arrays fit in the CPU cache.
ROWS_PER_CHUNK = 16_000


@dataclass
class Tree:
    """A decision tree on bin indices, with current depth ``levels``. Nodes are numbered as in ``Forest``."""

    offered: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    levels: int = 0

    @classmethod
    def planted(
        cls, tree_index: int, num_features: int, settings: TreeSettings
    ) -> "Tree":
        """Create a root-only tree with a random subset of features to split on."""
        shuffled = np.random.default_rng(
            [settings.seed % 2**64, tree_index, 1]
        ).permutation(num_features)
        feature_subset = np.sort(
            shuffled[: math.ceil(settings.feature_share * num_features)]
        )
        return cls(
            feature_subset,
            *(
                np.zeros(2**settings.max_depth, dtype)
                for dtype in (np.int64, np.uint8, np.float64)
            ),
        )

    def nodes(self, binned: np.ndarray) -> np.ndarray:
        """Return each row's node index within the current deepest level."""
        return compute_node_indices(
            lambda node: binned[self.feature[node]] > self.cut[node], self.levels
        )

    def deepen(self, histograms: np.ndarray, learning_rate: float) -> None:
        """Split each leaf using its per-feature ``histograms``. If no split has a gain, all its rows go left."""
        num_nodes, _, bins = histograms.shape
        left_sums = histograms.cumsum(axis=2)
        nodes = np.arange(num_nodes)
        gain = split_gains(left_sums)
        column, split_bin = np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), bins)
        split_bin[gain[nodes, column, split_bin] <= gain[nodes, column, -1]] = bins - 1
        self.feature[num_nodes : 2 * num_nodes], self.cut[num_nodes : 2 * num_nodes] = (
            self.offered[column],
            split_bin,
        )
        child_sums = np.diff(
            np.column_stack(
                [left_sums[nodes, column, split_bin], left_sums[nodes, column, -1]]
            ),
            prepend=0,
        ).ravel()
        self.leaf = (
            learning_rate * child_sums.real / (child_sums.imag + LEAF_L2_PENALTY)
        )
        self.levels += 1


class Block(NamedTuple):
    """A columnar batch of rows for one ``forest``. ``weight`` is in fixed-point units and is negative for non-draws."""

    forest: int
    binned: np.ndarray
    weight: np.ndarray
    lot: np.ndarray
    margin: np.ndarray

    def after(self, trees: Sequence[Tree]) -> "Block":
        """Return a copy of the block with the predictions of the finished ``trees`` added to its margins."""
        margin = self.margin.copy()
        for tree in trees:
            margin += leaf_values(tree.leaf.astype(np.float32), tree.nodes(self.binned))
        return self._replace(margin=margin)

    def residuals(
        self, hash_multiplier: np.uint32, subsample_rate: float
    ) -> np.ndarray:
        """Return each row's negative gradient (real part) and Hessian (imaginary part).

        Rows are subsampled by permuting their hashes (``lot``) with ``hash_multiplier``, which must be odd.
        """
        grad_hess = np.empty(len(self.lot), complex)
        hash_limit = np.uint32(subsample_rate * (2**32 - 1))
        for start in range(0, len(grad_hess), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            weight = self.weight[chunk] * (
                self.lot[chunk] * hash_multiplier <= hash_limit
            )
            signed_pred = np.tanh(self.margin[chunk] * 0.5)
            abs_weight, out = np.abs(weight), grad_hess[chunk]
            out.real, out.imag = np.rint(
                (weight - abs_weight * signed_pred) * 0.5
            ), np.rint(abs_weight * (1 - signed_pred * signed_pred) * 0.25)
        return grad_hess


class Histograms:
    """One task's histograms for the ``active_trees`` of a forest, laid out for blocks of about ``rows`` rows.

    The arrays are large, so all blocks share them, and a whole block is added to one array at a time.
    """

    def __init__(
        self, active_trees: Sequence[Tree], num_features: int, rows: int, bins: int
    ):
        tree_groups = [[tree] for tree in active_trees if tree.levels >= SHARED_LEVELS]
        tree_groups.append(
            [tree for tree in active_trees if tree.levels < SHARED_LEVELS]
        )
        self.tallies = [
            _HistogramAccumulator(trees, num_features, rows, bins)
            for trees in tree_groups
            if trees
        ]

    def add(self, binned: np.ndarray, grad_hess: np.ndarray) -> None:
        for accumulator in self.tallies:
            accumulator.add(binned, grad_hess)

    def by_node(self) -> np.ndarray:
        """Return the histograms indexed by leaf, sampled feature and bin, stacked by tree with deeper trees first."""
        return np.vstack(
            [sums for accumulator in self.tallies for sums in accumulator.by_tree()]
        )


class _HistogramAccumulator:
    """Joint histograms keyed by a group of trees' nodes and a bin. Features are paired when rows outnumber cells."""

    def __init__(self, trees: Sequence[Tree], num_features: int, rows: int, bins: int):
        self.trees = trees
        self.bins = bins
        node_counts = [2**tree.levels for tree in trees]
        self.groups = list(
            batched(
                range(num_features),
                2 if math.prod(node_counts) * bins**2 <= min(rows, 2**16) else 1,
            )
        )
        self.sums = [
            np.zeros((*node_counts, bins, bins ** (len(group) - 1)), complex)
            for group in self.groups
        ]

    def add(self, binned: np.ndarray, grad_hess: np.ndarray) -> None:
        joint_node_idx = np.zeros(len(grad_hess), np.uint16)
        for tree in self.trees:
            joint_node_idx = joint_node_idx * 2**tree.levels + tree.nodes(binned)
        for group, sums in zip(self.groups, self.sums):
            cell_idx = joint_node_idx
            for feature in group:
                cell_idx = cell_idx * self.bins + binned[feature]
            np.add.at(sums.ravel(), cell_idx.astype(np.intp), grad_hess)

    def by_tree(self) -> list[np.ndarray]:
        """Marginalize the joint histograms into one array per tree, indexed by node, sampled feature and bin."""
        per_feature = [
            sums.sum(axis)
            for group, sums in zip(self.groups, self.sums)
            for axis in (-1, -2)[: len(group)]
        ]
        sums = np.array(per_feature)
        tree_axes = range(1, len(self.trees) + 1)
        reduce_axes = (
            tuple(other for other in tree_axes if other != axis) for axis in tree_axes
        )
        return [
            sums[tree.offered].sum(axes).swapaxes(0, 1)
            for tree, axes in zip(self.trees, reduce_axes)
        ]
