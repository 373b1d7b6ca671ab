"""Check that jobs that reuse the full set of match features build it only once."""

from datetime import date, timedelta
from unittest import mock

import pytest

from matchframe.operators import features
from matchframe.queries import inputs, model
from matchframe.settings import ModelSettings, SplitSettings, TreeSettings
from tests import awkward_tables
from tests.support import result

TINY_MODEL_SETTINGS = ModelSettings(
    split=SplitSettings(folds=2), trees=TreeSettings(trees=2)
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write test tables with one synthetic match result every five days from 2019 into 2025."""
    match_dates = (date(2019, 1, 1) + timedelta(5 * i) for i in range(460))
    records = [
        result(i, str(day), "ABC"[i % 3], "DE"[i % 2], i % 7 % 3, 0)
        for i, day in enumerate(match_dates)
    ]
    tables = {"match_results": records, "fixtures": awkward_tables.fixtures()}
    return awkward_tables.write(tmp_path_factory.mktemp("seasons"), tables)


@pytest.fixture
def builds(monkeypatch) -> mock.Mock:
    monkeypatch.setattr(
        features, "match_features", mock.Mock(side_effect=features.match_features)
    )
    return features.match_features


def test_promotion_builds_features_once_for_both_model_versions(
    spark, data_dir, builds
):
    promotion_df = model.promote_draw_model(spark, data_dir, TINY_MODEL_SETTINGS)
    assert sorted(row.match_id for row in promotion_df.dropna().collect()) == list(
        range(439, 460)
    )
    assert builds.call_count == 1


def test_attribution_baseline_reuses_training_features(spark, data_dir, builds):
    attributions_df = model.attribute_fixture_scores(
        spark, data_dir, TINY_MODEL_SETTINGS
    )
    baseline = dict(attributions_df.select("feature_name", "baseline_value").collect())
    assert builds.call_count == 1
    training_df, feature_cols = features.get_complete_training_rows(
        inputs.matches(spark, data_dir)
    )
    assert baseline == pytest.approx(
        training_df.select(*feature_cols).toArrow().to_pandas().mean().to_dict()
    )
