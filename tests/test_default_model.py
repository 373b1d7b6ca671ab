"""Check the accuracy of the default 200-tree model on held-out matches."""

from functools import partial

import pytest

from matchframe.queries import model
from tests.support import roc_auc, run_queries_concurrently


@pytest.fixture(scope="module")
def output(spark, medium_tables):
    queries = (model.fit_boosted_trees, model.calibrated_predict)
    futures = run_queries_concurrently(
        {query: partial(query, spark, medium_tables) for query in queries}
    )
    return lambda query: futures[query].result().to_pandas()


def test_boosted_trees_meet_minimum_auc_on_test_split(output):
    scores = output(model.fit_boosted_trees)
    test_pdf = scores[scores.split_name == "test"]
    assert len(scores) >= 20_000
    assert 0.38 <= scores[scores.split_name == "train"].score.mean() <= 0.55
    assert roc_auc(test_pdf.is_draw.to_numpy(), test_pdf.score.to_numpy()) >= 0.57


def test_ensemble_is_calibrated_and_beats_base_rate(output):
    test_pdf = output(model.calibrated_predict).query("split_name == 'test'")
    test_pdf = test_pdf.sort_values("raw_probability", ascending=False)
    base_rate = test_pdf.is_draw.mean()
    assert abs(test_pdf.raw_probability.mean() - base_rate) <= 0.02
    assert ((test_pdf.raw_probability - test_pdf.is_draw) ** 2).mean() < base_rate * (
        1 - base_rate
    )
    assert (
        test_pdf[
            test_pdf.is_draw.cumsum() <= 0.3 * test_pdf.is_draw.sum()
        ].is_draw.mean()
        > base_rate
    )
