import random
import unicodedata
from datetime import date

import pytest

from matchframe.operators.standings import table_positions
from matchframe.operators.team_graph import (
    connected_components,
    team_pools,
    fit_team_strengths,
)
from matchframe.operators.team_names import (
    link_names,
    merge_spellings,
    normalize_team_names,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    matches_of,
    random_results,
    result,
    collect_tuples,
)


def test_table_positions_match_reference_in_large_league(spark, many_partitions):
    records = [
        {**record, "league": "one", "season": "2425"}
        for record in random_results(250, teams=60)
    ]
    expected = []
    for match in records:
        prior_matches = [
            record for record in records if record["match_date"] < match["match_date"]
        ]
        standings = {}
        for team in {
            record[side] for record in prior_matches for side in ("home", "away")
        }:
            _, points, scored, conceded = zip(
                *brute_force.get_team_games(prior_matches, team)
            )
            standings[team] = (sum(points), sum(scored) - sum(conceded), sum(scored))
        home_rank, away_rank = (
            (
                1 + sum(other > standings[match[side]] for other in standings.values())
                if match[side] in standings
                else None
            )
            for side in ("home", "away")
        )
        expected.append(
            (
                match["match_id"],
                len(standings),
                home_rank,
                away_rank,
                abs(home_rank - away_rank) if home_rank and away_rank else None,
            )
        )
    assert_same_rows(table_positions(matches_of(spark, records)), expected)


def test_team_strengths_match_reference(spark):
    records = [
        *random_results(120),
        result(9000, "2024-01-01", "Team 1", "Guest", -2, 4),
    ]
    games = [
        (
            r[side],
            r[other_side],
            max(r[f"{side}_goals"], 0),
            max(r[f"{other_side}_goals"], 0),
        )
        for r in records
        for side, other_side in (("home", "away"), ("away", "home"))
    ]
    mean_goals = sum(game[2] for game in games) / len(games)
    games_by_team = {
        team: [game for game in games if game[0] == team] for team, *_ in games
    }

    def estimate_strengths(goals_index: int, opponent_strengths: dict) -> dict:
        return {
            team: (sum(game[goals_index] for game in team_games) / mean_goals + 5)
            / (sum(opponent_strengths[game[1]] for game in team_games) + 5)
            for team, team_games in games_by_team.items()
        }

    defence = dict.fromkeys(games_by_team, 1.0)
    for _ in range(10):
        attack = estimate_strengths(2, defence)
        defence = estimate_strengths(3, attack)
    expected = [
        (team, len(team_games), attack[team], defence[team])
        for team, team_games in games_by_team.items()
    ]
    assert_same_rows(fit_team_strengths(matches_of(spark, records)), expected)


def test_strengths_default_to_one_without_goals(spark):
    matches = matches_of(spark, [result(1, "2024-01-01", "A", "B", 0, -1)])
    assert_same_rows(
        fit_team_strengths(matches), [("A", 1, 1.0, 1.0), ("B", 1, 1.0, 1.0)]
    )


def test_pools_connect_teams_transitively_across_leagues(spark):
    records = [
        result(5, "2024-01-01", "A", "B", 1, 0),
        result(6, "2024-01-01", "B", "A", 1, 0),
        result(3, "2019-01-01", "C", "B", 1, 0, league="south"),
        result(9, "2024-01-01", "C", "D", 1, 0, league=None),
        result(7, "2024-01-01", "Solo", "Solo", 1, 0, league=None),
    ]
    expected = [(team, 3, 4, 4, 2) for team in "ABCD"] + [("Solo", 7, 1, 1, 0)]
    assert_same_rows(team_pools(matches_of(spark, records)), expected)


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    nodes = [(node,) for node in (*chain, *range(1000, 1300), 2000)]
    graph = make_df(spark, "node int", nodes), make_df(
        spark, "node int, neighbour int", edges
    )
    labels = collect_tuples(connected_components(*graph))
    assert len(labels) == len(nodes)
    assert len({component for _, component in labels}) == 3
    assert len({(node // 1000, component) for node, component in labels}) == 3


@pytest.fixture
def named(spark):
    match_teams = [
        ("Bréna Town", "Oak"),
        ("Oak", "Bréna Town"),
        ("BRÉNA TOWN", "St. Ives"),
        ("Oak", "Oak B"),
    ]
    matches = matches_of(
        spark,
        [result(n, "2024-01-01", *teams, 1, 0) for n, teams in enumerate(match_teams)],
    )
    fixture_teams = [
        (" bréna  town", "Oak"),
        (unicodedata.normalize("NFD", "Bréna Town"), "BRÉNA TOWN"),
        ("Brena Town", "St Ives"),
        ("Elm", "Oak"),
        ("Bréna Twon", "St. Ivess"),
    ]
    fixture_rows = [(*teams, date(2025, 1, 1)) for teams in fixture_teams]
    return (
        make_df(spark, "home string, away string, match_date date", fixture_rows),
        matches,
    )


def test_spelling_variants_are_linked_and_fuzzy_matches_only_suggested(named):
    assert_same_rows(
        link_names(*named),
        [
            ("Oak", 2, "exact", "Oak", 3, 3, None),
            (" bréna  town", 1, "respelt", "Bréna Town", 0, 2, None),
            (
                unicodedata.normalize("NFD", "Bréna Town"),
                1,
                "respelt",
                "Bréna Town",
                0,
                2,
                None,
            ),
            ("BRÉNA TOWN", 1, "respelt", "Bréna Town", 1, 2, None),
            ("Brena Town", 1, "unknown", None, 0, 0, "Bréna Town"),
            ("St Ives", 1, "unknown", None, 0, 0, "St. Ives"),
            ("Bréna Twon", 1, "unknown", None, 0, 0, "Bréna Town"),
            ("St. Ivess", 1, "unknown", None, 0, 0, "St. Ives"),
            ("Elm", 1, "unknown", None, 0, 0, None),
        ],
    )


def test_normalization_rewrites_only_linked_names(named):
    fixtures, matches = named
    normalized = [("Bréna Town", "Oak"), ("Bréna Town", "Bréna Town")]
    unchanged = [("Brena Town", "St Ives"), ("Elm", "Oak"), ("Bréna Twon", "St. Ivess")]
    assert_same_rows(
        normalize_team_names(fixtures, link_names(fixtures, matches)).select(
            "home", "away"
        ),
        normalized + unchanged,
    )


def test_merge_spellings_consolidates_history_under_canonical_name(named):
    fixtures, matches = named
    merged_df = merge_spellings(matches)
    expected_teams = [
        ("Bréna Town", "Oak"),
        ("Oak", "Bréna Town"),
        ("Bréna Town", "St. Ives"),
        ("Oak", "Oak B"),
    ]
    assert_same_rows(
        merged_df.select("match_id", "home", "away"),
        [(n, *teams) for n, teams in enumerate(expected_teams)],
    )
    assert_same_rows(merged_df.drop("home", "away"), matches.drop("home", "away"))
    links_df = link_names(fixtures, merged_df).filter("link = 'respelt'")
    assert_same_rows(
        links_df.select("linked_team", "games_linked").distinct(), [("Bréna Town", 3)]
    )
