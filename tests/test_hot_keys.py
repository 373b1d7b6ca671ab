"""Data skew tests: one (team, date) key holds a third of all matches, and auto-broadcast joins are disabled."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from matchframe.operators import skew
from matchframe.operators.as_known import features_as_known
from matchframe.operators.fixtures import with_league
from matchframe.operators.splits import with_split
from matchframe.operators.standings import table_positions
from matchframe.operators.team_graph import team_pools, fit_team_strengths
from matchframe.operators.team_names import merge_spellings
from tests.support import (
    assert_same_rows,
    make_df,
    matches_of,
    random_results,
    result,
    spark_conf,
)

HOT_KEY_RECORDS = [
    result(10**6 + n, "2024-10-01", "House", f"Team {n % 40}", n % 4, n % 3)
    for n in range(300)
]
RECORDS = random_results(600, teams=40) + HOT_KEY_RECORDS
LAST_BUILD = datetime(2024, 9, 1, tzinfo=UTC)
NUM_PARTITIONS = 16


def largest_partition_share(df, keys: list[str]) -> float:
    partition_sizes = (
        df.repartition(NUM_PARTITIONS, *keys).groupBy(F.spark_partition_id()).count()
    )
    return partition_sizes.selectExpr("coalesce(max(count) / sum(count), 0)").first()[0]


@pytest.mark.parametrize("job", [features_as_known, table_positions])
def test_salting_balances_partitions_without_changing_results(spark, monkeypatch, job):
    original_in_lanes = skew.in_lanes
    largest_shares = []

    def record_partition_shares(rows, summaries, on, row_id, heavy):
        salted_df, replicated_df = original_in_lanes(rows, summaries, on, row_id, heavy)
        if row_id == "match_id":
            largest_shares.append(
                (
                    largest_partition_share(salted_df, on),
                    largest_partition_share(salted_df, [*on, "lane"]),
                )
            )
        return salted_df, replicated_df

    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unsalted_result = job(matches_of(spark, RECORDS)).toArrow()
        monkeypatch.setattr(skew, "ROWS_PER_LANE", 3)
        monkeypatch.setattr(skew, "in_lanes", record_partition_shares)
        assert_same_rows(job(matches_of(spark, RECORDS)), unsalted_result)
    assert largest_shares
    for unsalted_share, salted_share in largest_shares:
        assert salted_share < 2 / NUM_PARTITIONS < 3 / NUM_PARTITIONS < unsalted_share


def first_strengths(matches):
    return fit_team_strengths(matches, iterations=1)


@pytest.mark.parametrize("job", [first_strengths, team_pools, merge_spellings])
def test_high_degree_team_is_salted_across_partitions(spark, monkeypatch, job):
    hub_records = [
        result(
            n, "2024-10-01", "House" if n % 9 else "HOUSE", f"Guest {n}", n % 4, n % 3
        )
        for n in range(900)
    ]
    matches = matches_of(
        spark, [*hub_records, result(1000, "2024-10-02", "Oak", "Elm", 1, 1)]
    )
    original_in_lanes = skew.in_lanes
    salted_joins = []

    def record_salted_join(rows, summaries, on, row_id, heavy):
        salted_df, replicated_df = original_in_lanes(rows, summaries, on, row_id, heavy)
        salted_joins.append((salted_df, on))
        return salted_df, replicated_df

    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unsalted_result = job(matches).toArrow()
        monkeypatch.setattr(skew, "ROWS_PER_LANE", 3)
        monkeypatch.setattr(skew, "in_lanes", record_salted_join)
        assert_same_rows(job(matches), unsalted_result)
    salted_df, join_keys = salted_joins[0]
    assert (
        largest_partition_share(salted_df, [*join_keys, "lane"])
        < 2 / NUM_PARTITIONS
        < 0.4
        < largest_partition_share(salted_df, join_keys)
    )


def test_split_does_not_shuffle_by_class_label(spark, capsys):
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with_split(matches_of(spark, RECORDS)).explain()
    assert "hashpartitioning(is_draw" not in capsys.readouterr().out


def test_league_change_does_not_leak_into_earlier_fixtures(spark):
    matches = matches_of(
        spark,
        [
            *HOT_KEY_RECORDS,
            result(1, "2024-11-01", "House", "Team 1", 0, 0, league="south"),
        ],
    )
    days = [date(2024, 10, 1), date(2024, 10, 2), date(2024, 11, 1), date(2024, 11, 2)]
    fixture_rows = [(i, "Team 1", "House", day) for i, day in enumerate(days)] + [
        (4, "Team 2", "House", days[-1])
    ]
    actual_df = with_league(
        make_df(
            spark,
            "fixture_id int, home string, away string, match_date date",
            fixture_rows,
        ),
        matches,
    )
    assert_same_rows(
        actual_df.select("fixture_id", "league"),
        enumerate([None, "north", "north", "south", None]),
    )
