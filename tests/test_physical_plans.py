"""Check physical plans for scalability regressions."""

import re

import pytest

from matchframe.operators import skew
from matchframe.operators.history import Timeline
from matchframe.queries import features, fixtures, forecasts, results
from tests.support import matches_of, random_results

LAZY_QUERIES = [
    features.match_features,
    features.features_as_known,
    fixtures.fixture_features,
    fixtures.cold_start_teams,
    results.repeated_matches,
    forecasts.settle_forecasts,
    forecasts.pr_curve,
]


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query, run: bool = False) -> str:
        df = query(spark, small_tables)
        if run:
            df.toArrow()
        df.explain("simple" if run else "formatted")
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(plan_of, query):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|remark",
        plan_of(query),
    )


def test_features_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(features.match_features)
    assert not re.findall("ReadSchema: .*(?:odds|league|loaded_at)", plan)
    assert all(
        "IsNotNull(home_goals)" in pushed_filters
        for pushed_filters in re.findall("PushedFilters: .*", plan)
    )


def test_features_use_four_shuffles_and_no_broadcast(plan_of):
    plan = plan_of(features.match_features, run=True)
    assert len(re.findall(r"\bExchange ", plan)) == 4
    assert "Broadcast" not in plan


def test_skewed_team_is_preaggregated_before_windowing(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 110)
    timeline = Timeline.of(matches_of(spark, random_results(300)))
    assert timeline.busy_teams == ["Team 0"]
    timeline.team_states("match_id").explain()
    plan = capsys.readouterr().out
    assert re.search(r"NOT \(team#\d+ = Team 0\)", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert "partial_sum" in plan
