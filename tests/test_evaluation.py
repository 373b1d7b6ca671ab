import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.operators import metrics
from matchframe.operators.features import HISTORY_FEATURES
from matchframe.operators.isotonic import (
    fit_isotonic,
    pool_adjacent_violators,
    with_calibrated_probability,
)
from tests import brute_force
from tests.support import assert_same_rows, make_df, spark_conf, collect_tuples

COUNTS_SCHEMA = "forecaster string, draw_prob double, forecasts bigint, draws bigint"


def test_metrics_match_worked_example(spark):
    probs = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.2, 0.1]
    labels = [1, 0, 0, 1, 0, 1, 0, 0]
    df = make_df(spark, "draw_prob double, is_draw int", zip(probs, labels))
    assert collect_tuples(metrics.compute_losses(df)) == [
        pytest.approx((8, 0.375, 0.698835, 0.25875), abs=1e-6)
    ]
    assert collect_tuples(metrics.compute_precision_at_recall(df)) == [
        (0.7, 1 / 3, 1 / 3, 0.375)
    ], "ties go to the lowest threshold"


def test_log_loss_is_finite_for_wrong_zero_or_one_probabilities(spark):
    df = make_df(spark, "draw_prob double, is_draw int", [(0.0, 1), (1.0, 0)])
    assert metrics.compute_losses(df).first()["log_loss"] == pytest.approx(
        52 * np.log(2)
    )


@settings(deadline=None)
@given(
    outcomes=st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any),
        min_size=1,
        max_size=12,
    ),
    cut=st.integers(0, 12),
)
def test_merging_partial_pava_fits_matches_reference_isotonic_fit(outcomes, cut):
    draws = np.array(outcomes)[:, 0]
    counts = np.sum(outcomes, axis=1)
    partial_fits = [
        pool_adjacent_violators(counts[part], draws[part])[2:]
        for part in (slice(cut), slice(cut, None))
    ]
    *_, step_counts, step_draws = pool_adjacent_violators(
        *np.concatenate(partial_fits, axis=1)
    )
    fitted = (step_draws / step_counts)[
        np.searchsorted(step_counts.cumsum(), counts.cumsum())
    ]
    points = [
        (index, positives + negatives, positives)
        for index, (positives, negatives) in enumerate(outcomes)
    ]
    assert dict(enumerate(fitted)) == brute_force.reference_isotonic_fit(points)


def test_distributed_isotonic_calibration_matches_reference_and_interpolates(
    spark, many_partitions
):
    rng = random.Random(0)
    trends = {"rising": lambda p: p, "falling": lambda p: 1 - p, "never": lambda p: 0}
    points_by_name = {"single": [(0.5, 4, 1)]}
    for name, trend in trends.items():
        probs = [round(0.1 + 0.8 * n / 50, 3) for n in range(50)]
        points_by_name[name] = [
            (p, 3, sum(rng.random() < trend(p) for _ in range(3))) for p in probs
        ]
    counts_df = make_df(
        spark,
        COUNTS_SCHEMA,
        [(name, *point) for name, points in points_by_name.items() for point in points],
    )
    raw_probs = [
        0.0,
        1.0,
        0.5,
        0.5,
        *(point[0] for point in points_by_name["rising"]),
        *(rng.random() for _ in range(80)),
    ]
    expected = [("newcomer", row_id, p, None) for row_id, p in enumerate(raw_probs)]
    for name, points in points_by_name.items():
        fitted = brute_force.reference_isotonic_fit(points)
        calibrated_probs = np.interp(
            raw_probs, list(fitted), list(fitted.values())
        ).tolist()
        expected += [
            (name, row_id, p, calibrated_probs[row_id])
            for row_id, p in enumerate(raw_probs)
        ]
    df = make_df(
        spark,
        "forecaster string, id int, draw_prob double",
        [row[:3] for row in expected],
    )
    assert_same_rows(
        with_calibrated_probability(
            df, fit_isotonic(counts_df, ["forecaster"]), ["forecaster"], ["id"]
        ),
        expected,
    )

    single_batch_fit = fit_isotonic(counts_df, ["forecaster"]).toArrow()
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(fit_isotonic(counts_df, ["forecaster"]), single_batch_fit)
