import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest

from matchframe.operators import ratings
from matchframe.queries.results import prematch_ratings
from matchframe.settings import RatingSettings
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    matches_of,
    result,
    collect_tuples,
)


def reference_ratings(matches: list[dict]) -> list[tuple]:
    elo_by_team = defaultdict(lambda: 1500.0)
    rows = []
    get_match_date = itemgetter("match_date")
    for match_date, daily_matches in groupby(
        sorted(matches, key=get_match_date), get_match_date
    ):
        residuals_by_team = defaultdict(list)
        for match in daily_matches:
            home_elo = elo_by_team[match["home"]]
            away_elo = elo_by_team[match["away"]]
            expected_score = 1 / (1 + 10 ** ((away_elo - home_elo) / 400))
            residual = (
                np.sign(match["home_goals"] - match["away_goals"]) + 1
            ) / 2 - expected_score
            residuals_by_team[match["home"]].append(residual)
            residuals_by_team[match["away"]].append(-residual)
            rows.append(
                (match["match_id"], match_date, home_elo, away_elo, expected_score)
            )
        for team, residuals in residuals_by_team.items():
            elo_by_team[team] += 20 * fmean(residuals)
    return rows


@pytest.mark.parametrize("tables", ["small_tables", "awkward_dir", "empty_dir"])
def test_ratings_match_sequential_elo_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        prematch_ratings(spark, data_dir),
        reference_ratings(run_reference_sql("clean_results", data_dir).to_pylist()),
    )


def test_oversized_pool_is_sharded_and_converges_to_reference_ratings(
    spark, monkeypatch
):
    rng, records = random.Random(0), []
    for match_id in range(600):
        league, match_date = f"league {match_id % 6}", date(2024, 8, 1) + timedelta(
            rng.randrange(12)
        )
        default_home, away = (
            f"{league} team {team}" for team in rng.choices(range(8), k=2)
        )
        home = "Busy" if match_id % 6 and rng.random() < 0.4 else default_home
        records.append(
            result(
                match_id,
                match_date.isoformat(),
                home,
                away,
                rng.randrange(3),
                1,
                league=league,
            )
        )
    original_replay = ratings._replayed
    max_shard_sizes = []

    def record_max_shard_size(rows, settings):
        max_shard_sizes.append(
            rows.groupBy("shard").count().selectExpr("max(count)").first()[0]
        )
        return original_replay(rows, settings)

    monkeypatch.setattr(ratings, "_replayed", record_max_shard_size)
    ratings_df = ratings.compute_prematch_ratings(
        matches_of(spark, records), RatingSettings(meetings_per_task=200)
    )
    result_sets = collect_tuples(ratings_df), reference_ratings(records)
    actual, expected = (
        np.array([row[2:] for row in sorted(rows)]) for rows in result_sets
    )
    assert actual == pytest.approx(expected, abs=1e-8)
    assert len(max_shard_sizes) > 3 and max(max_shard_sizes) <= 400
