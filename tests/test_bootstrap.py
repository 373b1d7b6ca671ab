import numpy as np
import pytest

from matchframe.operators.bootstrap import bootstrap_edge_intervals, resample_edges
from tests.support import assert_same_rows, make_df, collect_tuples

FORECASTS_SCHEMA = "forecaster string, draw_prob double, is_draw int"


def make_synthetic_forecasters() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    probs_by_name = {
        "sharp": rng.random(400),
        "coarse": rng.integers(1, 5, 60) / 5,
        "tiny": rng.random(5),
    }
    forecasters = {
        name: (probs, rng.random(len(probs)) < probs)
        for name, probs in probs_by_name.items()
    }
    return forecasters | {
        "constant": (np.full(30, 0.3), np.arange(30) < 9),
        "one low draw": (
            np.array([0.9, 0.8, 0.2, 0.1]),
            np.array([False, False, True, False]),
        ),
        "no draws": (rng.random(8), np.zeros(8, bool)),
        "only draws": (rng.random(3), np.ones(3, bool)),
    }


def reference_edge(probs: np.ndarray, is_draw: np.ndarray) -> float:
    threshold_masks = probs >= np.append(np.unique(probs), np.inf)[:, None]
    selected = threshold_masks[
        np.argmin(
            np.abs(
                (threshold_masks & is_draw).sum(axis=1) / max(is_draw.sum(), 1) - 0.3
            )
        )
    ]
    return is_draw[selected].mean() - is_draw.mean() if selected.any() else 0.0


def reference_bootstrap_edges(
    probs: np.ndarray, is_draw: np.ndarray, num_resamples: int
) -> np.ndarray:
    resamples = np.random.default_rng(1).integers(
        len(probs), size=(num_resamples, len(probs))
    )
    return np.array(
        [reference_edge(probs[indices], is_draw[indices]) for indices in resamples]
    )


@pytest.mark.parametrize(
    "name", ["sharp", "coarse", "tiny", "constant", "one low draw", "only draws"]
)
def test_sampled_edges_match_reference_bootstrap_distribution(name):
    probs, is_draw = make_synthetic_forecasters()[name]
    sorted_draw_probs = np.sort(probs[is_draw])[::-1, None]
    rank_counts = np.array(
        [(probs[is_draw] > sorted_draw_probs), (probs[is_draw] >= sorted_draw_probs)]
    ).sum(axis=2)
    rank_counts = np.vstack(
        [rank_counts, (probs[~is_draw] > sorted_draw_probs).sum(axis=1)]
    )
    sampler = resample_edges(
        np.random.default_rng(2), len(probs), is_draw.sum(), 200_000, 0.3
    )
    yielded = next(sampler)
    for _ in range(2):
        yielded = sampler.send(rank_counts[:, yielded.astype(int) - 1])
    actual = np.sort(yielded)
    expected = np.sort(reference_bootstrap_edges(probs, is_draw, 8000))
    cdfs = [
        np.searchsorted(edges, expected + 1e-9) / len(edges)
        for edges in (actual, expected)
    ]
    assert np.abs(cdfs[0] - cdfs[1]).max() < 0.02


def test_intervals_approximate_reference_quantiles_in_any_row_order(
    spark, many_partitions
):
    forecasters = make_synthetic_forecasters()
    rows = [
        (name, *row)
        for name, (probs, is_draw) in forecasters.items()
        for row in zip(probs, map(int, is_draw))
    ]
    intervals = bootstrap_edge_intervals(
        make_df(spark, FORECASTS_SCHEMA, rows), ["forecaster"]
    ).toArrow()
    assert intervals.num_rows == len(forecasters)
    for name, forecast_count, edge, low, high, beats_base_rate in collect_tuples(
        intervals
    ):
        bounds = np.quantile(
            reference_bootstrap_edges(*forecasters[name], 3000),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert (forecast_count, edge) == (
            len(forecasters[name][0]),
            pytest.approx(reference_edge(*forecasters[name])),
        )
        assert (
            bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
            and bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
        )
        assert beats_base_rate == (low > 0)
    assert_same_rows(
        bootstrap_edge_intervals(
            make_df(spark, FORECASTS_SCHEMA, rows[::-1]).repartition(3), ["forecaster"]
        ),
        intervals,
    )


def test_empty_input_returns_no_intervals(spark):
    assert (
        bootstrap_edge_intervals(
            make_df(spark, FORECASTS_SCHEMA, []), ["forecaster"]
        ).count()
        == 0
    )
