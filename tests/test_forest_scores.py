"""Check that vectorized forest scoring exactly matches a direct traversal of each tree."""

import numpy as np
import pytest

from matchframe.model import trees


@pytest.mark.parametrize(
    ("rows", "depth"), [(0, 3), (1, 1), (13, 8), (4096, 3), (20_003, 3), (131_073, 8)]
)
def test_scores_match_reference_tree_traversal(rows, depth):
    rng = np.random.default_rng(0)
    shape = (3, 2**depth)
    thresholds = rng.choice([1.0, 2.0, 3.0, np.inf], shape)
    forest = trees.Forest(
        rng.integers(4, size=shape), thresholds, rng.normal(size=shape)
    )
    values = rng.choice([0.0, 1.0, 2.0, 3.0, 4.0, np.nan], (rows, 4))
    margin = np.zeros(rows)
    for feature, threshold, leaf in zip(*forest):
        node = np.ones(rows, int)
        for _ in range(depth):
            node = 2 * node + (values[np.arange(rows), feature[node]] > threshold[node])
        leaf_index = node - 2**depth
        assert np.array_equal(
            trees.leaf_values(leaf, leaf_index.astype(np.uint8)), leaf[leaf_index]
        )
        margin += leaf[leaf_index]
    assert np.array_equal(forest.scores(values), trees.logistic(margin))
