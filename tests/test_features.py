import random
from datetime import date, timedelta
from itertools import permutations

import pytest

from matchframe.operators import features, skew
from matchframe.operators.as_known import features_as_known
from matchframe.operators.features import (
    FEATURE_COLUMNS,
    HISTORY_FEATURES,
    build_fixture_features,
    match_features,
)
from matchframe.operators.season_preview import generate_round_robin
from matchframe.settings import FeatureSettings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    matches_of,
    random_results,
    result,
    collect_tuples,
)

FIXTURE_SCHEMA = "fixture_id int, home string, away string, match_date date"
SETTINGS = [
    FeatureSettings(),
    FeatureSettings(form_games=2, span_days=40, form_prior=0.5, h2h_prior=0.1),
]
RECORDS = random_results(300)


@pytest.fixture(
    params=[10_000, 110, 1], ids=["no busy team", "some busy teams", "only busy teams"]
)
def busy_teams(request, monkeypatch) -> None:
    monkeypatch.setattr(skew, "ROWS_PER_LANE", request.param)


def random_fixtures(count: int) -> list[dict]:
    """Generate fixtures dated before, during and long after the match history, some with unknown teams."""
    rng = random.Random(1)
    boundary_days = [200, 201, 500, 501]
    return [
        {
            "fixture_id": fixture_id,
            "home": f"Team {rng.randrange(11)}",
            "away": f"Team {rng.randrange(11)}",
            "match_date": date(2023, 9, 1)
            + timedelta(rng.choice([*boundary_days, rng.randrange(-20, 1100)])),
        }
        for fixture_id in range(count)
    ]


def test_features_match_worked_example(spark):
    records = [
        result(1, "2023-01-01", "A", "B", 1, 1),
        result(2, "2023-01-02", "A", "C", 2, 0),
        result(3, "2023-02-01", "B", "C", 0, 1),
        result(4, "2023-03-01", "B", "A", 3, 1),
        result(5, "2023-03-01", "C", "A", 0, 0),
        result(6, "2023-04-01", "A", "B", 2, 2, outcome=None),
        result(7, "2023-05-01", "A", "C", 1, 0),
        result(8, "2023-10-29", "B", "A", 0, 0),
    ]
    features_df = match_features(matches_of(spark, records)).select(
        "match_id", *FEATURE_COLUMNS
    )
    rows = {row[0]: row[1:] for row in collect_tuples(features_df)}
    assert rows[1] == (
        0,
        0,
        0,
        2,
        0,
        0,
        1,
        1,
        0.25,
        0,
    ), "without a past, the priors stand in"
    assert rows[5] == (
        0.5,
        1,
        0.5,
        2,
        1,
        3,
        1.5,
        2,
        0,
        2,
    ), "the other match of the same day is not seen"
    assert rows[8] == pytest.approx(
        (0.35, 0.3, 0.25, 2.7, 4, 0, 1.25, 1.6, 1 / 3, 3)
    ), "300 days count and 301 don't"


@pytest.mark.parametrize("settings", SETTINGS)
def test_match_features_match_reference(spark, many_partitions, busy_teams, settings):
    actual = match_features(matches_of(spark, RECORDS), settings).select(
        "match_id", *FEATURE_COLUMNS
    )
    expected = [
        (match["match_id"], *brute_force.features(RECORDS, match, settings))
        for match in RECORDS
    ]
    assert sorted(collect_tuples(actual)) == sorted(expected)


@pytest.mark.parametrize("settings", SETTINGS)
def test_fixture_features_match_reference(spark, many_partitions, busy_teams, settings):
    fixtures = random_fixtures(300)
    actual = build_fixture_features(
        make_df(spark, FIXTURE_SCHEMA, fixtures), matches_of(spark, RECORDS), settings
    )
    expected = [
        (fixture["fixture_id"], *brute_force.features(RECORDS, fixture, settings))
        for fixture in fixtures
    ]
    assert (
        sorted(collect_tuples(actual.select("fixture_id", *FEATURE_COLUMNS)))
        == expected
    )


@pytest.mark.parametrize("settings", SETTINGS)
def test_point_in_time_features_match_reference(
    spark, many_partitions, busy_teams, settings
):
    features_df = features_as_known(matches_of(spark, RECORDS), settings)
    actual = features_df.select("match_id", *FEATURE_COLUMNS, "unseen_games")
    expected = [
        (
            match["match_id"],
            *brute_force.reference_point_in_time_features(RECORDS, match, settings),
        )
        for match in RECORDS
    ]
    assert sorted(collect_tuples(actual)) == sorted(expected)


def test_features_do_not_leak_same_day_or_future_results(spark):
    cutoff = date(2023, 9, 1) + timedelta(200)
    altered = [
        {**r, "home_goals": 9, "outcome": "D"} if r["match_date"] >= cutoff else r
        for r in RECORDS
    ]
    before, after = (
        match_features(matches_of(spark, records))
        .filter(f"match_date <= '{cutoff}'")
        .select("match_id", *FEATURE_COLUMNS)
        for records in (RECORDS, altered)
    )
    assert_same_rows(after, before)


def test_history_is_filtered_only_when_team_list_is_under_size_limit(
    spark, monkeypatch
):
    matches = matches_of(spark, RECORDS)
    fixtures = make_df(
        spark, FIXTURE_SCHEMA, [(1, "Team 1", "Nobody", date(2025, 1, 1))]
    )
    filtered_df = features.filter_relevant_history(matches, fixtures).select("match_id")
    assert_same_rows(
        filtered_df,
        [(r["match_id"],) for r in RECORDS if "Team 1" in (r["home"], r["away"])],
    )
    monkeypatch.setattr(features, "NARROWING_BYTES", 10)
    assert features.filter_relevant_history(matches, fixtures) is matches


def test_market_feature_is_used_when_a_row_with_enough_history_has_odds(spark):
    records = [result(day, f"2024-01-{day:02d}", "A", "B", 1, 0) for day in range(1, 7)]
    records[0]["odds_draw"] = 3.0
    training_df, feature_names = features.get_complete_training_rows(
        matches_of(spark, records)
    )
    assert (training_df.count(), feature_names) == (3, list(HISTORY_FEATURES))
    training_df, feature_names = features.get_complete_training_rows(
        matches_of(spark, [*records[:-1], {**records[-1], "odds_draw": 3.0}])
    )
    assert (training_df.count(), feature_names) == (
        1,
        [*HISTORY_FEATURES, "bookmaker_draw_prob"],
    )


def test_round_robin_generates_all_pairings_across_tiles(spark):
    teams = [("big", f"T{number}") for number in range(8)] + [
        ("small", "T0"),
        ("small", "X"),
        ("alone", "Y"),
    ]
    expected = [
        (home_league, home, away)
        for (home_league, home), (away_league, away) in permutations(teams, 2)
        if home_league == away_league
    ]
    assert_same_rows(
        generate_round_robin(
            make_df(spark, "league string, team string", teams), teams_per_tile=3
        ),
        expected,
    )
