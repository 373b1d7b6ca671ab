import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchframe.operators import skew
from matchframe.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_n_smallest,
    with_running_max,
    with_running_sums,
)
from tests.support import assert_same_rows, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where about half the rows share a group and about half share a score."""
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None, None, "", "a", "b", "z"]
    records = [
        (
            row_id,
            rng.choice(groups),
            rng.choice([5, rng.randrange(9)]),
            rng.randrange(-3, 99),
        )
        for row_id in range(600)
    ]
    return make_df(spark, "id int, grp string, score int, amount int", records)


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_distributed_windows_match_native_windows(rows, by):
    order = [F.desc("score"), "id"]
    window = Window.partitionBy(*by).orderBy(*order)
    assert_same_rows(
        with_row_number(rows, order, "place", by),
        rows.select("*", F.row_number().over(window)),
    )
    assert_same_rows(
        with_running_sums(rows, order, ["amount"], by),
        rows.select(
            "*",
            F.sum("amount").over(window),
            F.sum("amount").over(Window.partitionBy(*by)),
        ),
    )
    expected_running_max = rows.withColumn("amount", F.max("amount").over(window))
    assert_same_rows(with_running_max(rows, order, "amount", by), expected_running_max)


def test_top_n_applies_limit_before_shuffle(rows, capsys):
    top_n_per_group(rows, ["grp"], ["id"], 3, "place").explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_salting_splits_hot_key_and_preserves_join_result(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 60)
    monkeypatch.setattr(skew, "FIRST_COPIES", 2)
    lookup_df = make_df(
        spark, "grp string, note int", [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4)]
    )
    salted_df, replicated_df = skew.in_lanes(rows, lookup_df, ["grp"], "id")
    assert_same_rows(
        salted_df.join(replicated_df, ["grp", "lane"]).drop("lane"),
        rows.join(lookup_df, "grp"),
    )
    bucket_sizes = [
        size
        for _, size in collect_tuples(
            salted_df.filter("grp = 'hot'").groupBy("lane").count()
        )
    ]
    assert len(bucket_sizes) >= 5
    assert max(bucket_sizes) < 90


def test_running_n_smallest_matches_native_window(rows):
    id_col, group_col, score_col = rows.columns[:3]
    input_df = rows.withColumn("least", F.when(F.col(id_col) % 3 > 0, F.col(score_col)))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(id_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = input_df.withColumn(
        "least",
        F.slice(F.sort_array(F.collect_list("least").over(preceding_window)), 1, 4),
    )
    assert_same_rows(
        with_running_n_smallest(input_df, [id_col], "least", 4, [group_col]), expected
    )
