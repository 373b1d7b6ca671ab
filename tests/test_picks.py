import pytest
from pyspark.sql import functions as F

from matchframe.operators import picks, tiers
from matchframe.settings import RuleThresholds, TierPlan
from tests.support import assert_same_rows, collect_dicts, make_df, collect_tuples

NEUTRAL_FEATURES = {
    "ppg_gap": 2.0,
    "season_points_gap": 20.0,
    "season_gd_gap": 20.0,
    "combined_goal_expectation": 4.0,
    "h2h_draw_rate": 0.0,
    "bookmaker_draw_prob": None,
    "raw_probability": 0.25,
}


def scored(spark, *row_overrides: dict):
    schema = ", ".join(f"{name} double" for name in NEUTRAL_FEATURES)
    return make_df(
        spark, schema, [NEUTRAL_FEATURES | overrides for overrides in row_overrides]
    )


def test_rules_trigger_at_thresholds_in_order(spark):
    at_thresholds = {
        "ppg_gap": 0.6,
        "season_points_gap": 6.0,
        "season_gd_gap": 5.0,
        "combined_goal_expectation": 2.6,
    }
    cases = [
        (
            {**at_thresholds, "h2h_draw_rate": 0.3},
            ["form", "table", "goal_diff", "low_scoring", "h2h"],
        ),
        ({"ppg_gap": 0.8 - 0.2}, ["fallback"]),
        ({"ppg_gap": None}, ["fallback"]),
        ({"bookmaker_draw_prob": 0.25}, ["market_higher"]),
        ({"bookmaker_draw_prob": 0.2499}, ["model_higher"]),
    ]
    rows = collect_dicts(
        picks.with_factors(scored(spark, *(overrides for overrides, _ in cases)))
    )
    assert [row["factors"] for row in rows] == [factors for _, factors in cases]


def test_thresholds_and_message_templates_are_configurable(spark):
    scored_df = scored(spark, {"h2h_draw_rate": 0.375}, {"h2h_draw_rate": 0.625})
    factors_df = picks.with_factors(
        scored_df,
        RuleThresholds(table=20),
        {"table": "It's close", "h2h": "{percent}% level"},
    )
    assert [row["analysis"] for row in collect_dicts(factors_df)] == [
        ["It's close", "38% level"],
        ["It's close", "62% level"],
    ]


def test_edge_and_confidence_use_unrounded_probability(spark):
    scored_df = scored(
        spark,
        *({"raw_probability": value} for value in (0.38, 0.3799, 0.3, 0.2999, 0.2866)),
    )
    assert collect_tuples(
        picks.build_picks(scored_df, 0.2814).select(
            "draw_probability", "vs_baseline", "confidence"
        )
    ) == [
        (0.38, 0.099, "High"),
        (0.38, 0.099, "Medium"),
        (0.3, 0.019, "Medium"),
        (0.3, 0.019, "Low"),
        (0.287, 0.005, "Low"),
    ]
    assert picks.build_picks(scored_df, None).first()["vs_baseline"] is None


def test_tiers_follow_plan_and_stay_empty_without_enough_picks(spark):
    fixture_rows = [
        (1, 10, 0.3506),
        (1, 11, 0.3514),
        (1, 12, 0.9),
        (1, 13, 0.1),
        (2, 20, 0.5),
    ]
    schema = "board_id bigint, fixture_id bigint, raw_probability double"
    picks_df = picks.with_draw_probability(make_df(spark, schema, fixture_rows))
    boards_df = spark.range(1, 4).select(F.col("id").alias("board_id"))
    tiers_df = tiers.fill_tiers(boards_df, picks_df, TierPlan(("Best", "Rest"), (1, 2)))
    assert_same_rows(
        tiers.explode_picks(tiers_df, ["tier_label", "fixture_id"]),
        [
            (1, "1", 1, "Best", 12),
            (1, "2", 1, "Rest", 10),
            (1, "2", 2, "Rest", 11),
            (2, "1", 1, "Best", 20),
            (2, "2", 0, "Rest", None),
            (3, "1", 0, "Best", None),
            (3, "2", 0, "Rest", None),
        ],
    )


def test_tier_plan_returns_cumulative_pick_counts_and_rejects_invalid_tiers():
    assert [TierPlan().up_to(tier).picks for tier in (1, 2, 3)] == [3, 5, 8]
    for tier in (0, 4, None, "1", True):
        with pytest.raises(ValueError, match="tier must be one of 1, 2, 3"):
            TierPlan().up_to(tier)
