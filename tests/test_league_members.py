from unittest import mock

import numpy as np
import pyarrow as pa

from matchframe.model import trees
from tests.support import FAST_MODEL_SETTINGS


def test_batch_fit_shares_random_draws_across_equal_size_datasets_and_matches_individual_fits(
    monkeypatch,
):
    default_rng, rng_spies = np.random.default_rng, []
    feature_matrices = [
        default_rng(seed).random((size, 5))
        for seed, size in enumerate((60, 61, 60, 60))
    ]
    datasets = [
        (x, (x[:, 0] + x[:, 3] > 1).astype(int), np.ones(len(x)))
        for x in feature_matrices
    ]
    individual_models = [
        trees.fit_boosted_trees(*dataset, FAST_MODEL_SETTINGS.trees)
        for dataset in datasets
    ]

    def make_rng_spy(seed: int) -> mock.Mock:
        rng_spies.append(mock.Mock(wraps=default_rng(seed)))
        return rng_spies[-1]

    monkeypatch.setattr(np.random, "default_rng", make_rng_spy)
    batch_models = trees.fit_boosted_trees_batch(datasets, FAST_MODEL_SETTINGS.trees)
    assert (
        sum(rng.random.call_count for rng in rng_spies)
        == 2 * FAST_MODEL_SETTINGS.trees.trees
    )
    assert all(
        all(map(np.array_equal, *model_pair))
        for model_pair in zip(batch_models, individual_models)
    )
