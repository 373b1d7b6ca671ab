"""Array-backed forests, and standard in-memory Newton boosting for models small enough to train in one task."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from matchframe.settings import TreeSettings

# L2 regularization added to each leaf's Hessian sum, which shrinks the values of leaves with few rows.
LEAF_L2_PENALTY = 1.0

# Rows traverse all trees in batches of this size so that their decision paths fit in the CPU cache.
ROWS_PER_BATCH = 10_000


class Forest(NamedTuple):
    """One complete binary tree per array row. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @property
    def getNumTrees(self) -> int:
        """Number of trees, named to match MLlib's tree ensembles."""
        return len(self.leaf)

    def getMaxDepth(self) -> int:
        """Return the tree depth. Named to match MLlib's tree ensembles."""
        return self.leaf.shape[1].bit_length() - 1

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated draw score for each row of feature values."""
        return logistic(sum(self._steps(values)))

    def staged_margins(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' cumulative log-odds after each tree."""
        return accumulate(self._steps(values))

    def _steps(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the log-odds. Each distinct split is evaluated once, as a row bitmask."""
        thresholds, threshold_idx = np.unique(self.threshold, return_inverse=True)
        split_keys, split_idx = np.unique(
            self.feature * len(thresholds) + threshold_idx.reshape(self.feature.shape),
            return_inverse=True,
        )
        (feature_idx, threshold_idx), split_idx = np.divmod(
            split_keys, len(thresholds)
        ), split_idx.reshape(self.feature.shape)
        leaf_indices = np.zeros((len(self.leaf), len(values)), np.uint8)
        for start in range(0, len(values), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            batch_leaves = leaf_indices[:, batch]
            split_masks = np.empty(
                (len(split_keys), math.ceil(batch_leaves.shape[1] / 8)), np.uint8
            )
            for i, column in enumerate(np.ascontiguousarray(values[batch].T)):
                split_masks[feature_idx == i] = np.packbits(
                    column > thresholds[threshold_idx[feature_idx == i], None], axis=1
                )
            for branch_mask in compute_branch_masks(
                lambda node: split_masks[split_idx[:, node]], self.getMaxDepth()
            ):
                batch_leaves += batch_leaves
                batch_leaves += np.unpackbits(
                    branch_mask, axis=1, count=batch_leaves.shape[1]
                )
        return map(leaf_values, self.leaf, leaf_indices)


def leaf_values(leaf: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return ``leaf[nodes]`` for uint8 indices. Large inputs use a pairwise lookup table to fetch two rows at once."""
    if len(nodes) < 512 * len(leaf):
        return leaf.take(nodes)
    pair_table = np.empty((len(leaf), 256, 2), leaf.dtype)
    pair_table[:, : len(leaf), 0], pair_table[:, : len(leaf), 1] = leaf, leaf[:, None]
    padded_nodes = np.append(nodes, nodes[:1]) if len(nodes) % 2 else nodes
    # Indices are always in range, so use mode="wrap" to skip the bounds check.
    return (
        pair_table.reshape(-1, 2)
        .take(padded_nodes.view("<u2"), axis=0, mode="wrap")
        .ravel()[: len(nodes)]
    )


def compute_branch_masks(
    goes_right: Callable[[int], np.ndarray], depth: int, node: int = 1
) -> list[np.ndarray]:
    """Return one packed bitmask per level, starting at ``node``, marking the rows that take the right branch."""
    if depth <= 1:
        return [goes_right(node)] if depth else []
    is_right = goes_right(node)
    left_masks, right_masks = (
        compute_branch_masks(goes_right, depth - 1, child)
        for child in (2 * node, 2 * node + 1)
    )
    return [
        is_right,
        *(
            left ^ (is_right & (left ^ right))
            for left, right in zip(left_masks, right_masks)
        ),
    ]


def compute_node_indices(
    goes_right: Callable[[int], np.ndarray], depth: int, node: int = 1
) -> np.ndarray:
    """Return each row's zero-based index among the nodes ``depth`` levels below ``node``."""
    if not depth:
        return np.uint8(0)
    is_right = goes_right(node).view(np.uint8)
    if depth == 1:
        return is_right
    left_idx, right_idx = (
        compute_node_indices(goes_right, depth - 1, child)
        for child in (2 * node, 2 * node + 1)
    )
    return left_idx + is_right * (right_idx + 2 ** (depth - 1) - left_idx)


def split_gains(left_sums: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin, from cumulative gradient + i * Hessian sums along the last axis."""
    right_sums = left_sums[..., -1:] - left_sums
    gain = np.square(left_sums.real)
    right_gain = np.square(right_sums.real)
    gain /= left_sums.imag + LEAF_L2_PENALTY
    right_gain /= right_sums.imag + LEAF_L2_PENALTY
    return np.add(gain, right_gain, out=gain)


def logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def fit_boosted_trees(
    values: np.ndarray, label: np.ndarray, weight: np.ndarray, settings: TreeSettings
) -> Forest:
    """Fit each tree on the residuals of all earlier trees. Candidate splits are quantiles of all rows."""
    return fit_boosted_trees_batch([(values, label, weight)], settings)[0]


def fit_boosted_trees_batch(
    datasets: Sequence[tuple[np.ndarray, ...]], settings: TreeSettings
) -> list[Forest]:
    """Fit one forest per (values, labels, weights) dataset. Batching amortizes array overhead for small datasets."""
    values, labels, weights = zip(*datasets)
    num_datasets = len(datasets)
    num_features = values[0].shape[1]
    num_bins = settings.bins
    num_leaves = 2**settings.max_depth
    edges = np.full((num_datasets, num_features, num_bins), np.inf)
    edges[..., :-1] = [
        np.quantile(x, np.arange(1, num_bins) / num_bins, axis=0, method="lower").T
        for x in values
    ]
    binned = [
        np.array([*map(np.searchsorted, bin_edges, x.T)], np.uint8)
        for bin_edges, x in zip(edges, values)
    ]
    label = np.concatenate(labels)
    weight = np.concatenate(weights)
    row_dataset_idx = np.arange(num_datasets).repeat([*map(len, labels)])
    forest_arrays = [
        np.zeros((settings.trees, num_datasets, num_leaves), dtype)
        for dtype in (np.int64, np.float64, np.float64)
    ]
    # Datasets of equal size sample the same rows and features, so sample once per distinct size.
    rngs = {len(y): np.random.default_rng(settings.seed) for y in labels}
    dataset_idx = np.arange(num_datasets)[:, None]
    row_idx = np.arange(len(label))
    margin = np.zeros(len(label))
    subset_size = math.ceil(settings.feature_share * num_features)
    feature_offsets = num_bins * np.arange(subset_size)[:, None]
    node_stride = num_bins * subset_size
    cell_idx, flat_idx, grad_hess = (
        np.empty((subset_size, len(label)), dtype)
        for dtype in (np.intp, np.intp, complex)
    )

    for feature, threshold, leaf in zip(*forest_arrays):
        random_by_size = {
            size: (rng.random(size), rng.permutation(num_features))
            for size, rng in rngs.items()
        }
        uniforms, permutations = zip(*(random_by_size[len(y)] for y in labels))
        uniforms, feature_subsets = np.concatenate(uniforms), np.sort(
            np.array(permutations)[:, :subset_size]
        )
        sampled_weight = weight * (uniforms < settings.row_share)
        prob = logistic(margin)
        neg_gradients, hessians = sampled_weight * (
            label - prob
        ), sampled_weight * prob * (1 - prob)
        grad_hess[0].real, grad_hess[0].imag = neg_gradients, hessians
        grad_hess[1:] = grad_hess[0]
        np.concatenate(
            [x.take(columns, axis=0) for x, columns in zip(binned, feature_subsets)],
            axis=1,
            out=cell_idx,
        )
        cell_idx += feature_offsets
        # Nodes within a level are numbered consecutively across all datasets.
        node = row_dataset_idx
        for num_nodes in (2**level for level in range(settings.max_depth)):
            histograms = np.zeros(num_datasets * num_nodes * node_stride, complex)
            np.add.at(
                histograms,
                np.add(cell_idx, node * node_stride, out=flat_idx).ravel(),
                grad_hess.ravel(),
            )
            gain = split_gains(histograms.reshape(-1, num_bins).cumsum(axis=1))
            best_split = gain.reshape(num_datasets, num_nodes, node_stride).argmax(
                axis=2
            )
            column, split_bin = np.divmod(best_split, num_bins)
            split_feature = feature[:, num_nodes : 2 * num_nodes] = feature_subsets[
                dataset_idx, column
            ]
            threshold[:, num_nodes : 2 * num_nodes] = edges[
                dataset_idx, split_feature, split_bin
            ]
            node = 2 * node + (
                cell_idx.take((column * len(row_idx)).take(node) + row_idx)
                > best_split.take(node)
            )
        neg_grad_sum, hess_sum = (
            np.bincount(node, term, num_datasets * num_leaves)
            for term in (neg_gradients, hessians)
        )
        leaf[:] = (
            settings.learning_rate * neg_grad_sum / (hess_sum + LEAF_L2_PENALTY)
        ).reshape(num_datasets, num_leaves)
        margin += leaf.take(node)
    return [
        Forest(*(array[:, i].copy() for array in forest_arrays))
        for i in range(num_datasets)
    ]
