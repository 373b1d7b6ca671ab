import math
from collections import Counter
from fractions import Fraction

import pytest

from matchframe.operators.splits import with_split
from matchframe.settings import SplitSettings, TierPlan, TreeSettings
from tests.support import assert_same_rows, collect_dicts, make_df


def test_stratified_split_has_exact_counts_and_balanced_folds_per_group(
    spark, many_partitions
):
    league_counts = {
        "large": (503, 131),
        "half": (10, 5),
        "tie": (4, 2),
        "none": (7, 0),
        "all": (6, 6),
        "single": (1, 1),
    }
    labels = [
        (league, int(n < draws))
        for league, (size, draws) in league_counts.items()
        for n in range(size)
    ]
    df = make_df(
        spark,
        "match_id bigint, league string, is_draw int",
        [(n, *row) for n, row in enumerate(labels)],
    )
    split_rows = collect_dicts(with_split(df, by=["league"]))
    for league, (size, draws) in league_counts.items():
        league_rows = [row for row in split_rows if row["league"] == league]
        test_rows = [row for row in league_rows if row["split_name"] == "test"]
        assert (len(league_rows), len(test_rows)) == (size, math.ceil(size / 5))
        assert sum(row["is_draw"] for row in test_rows) == math.floor(
            Fraction(len(test_rows) * draws, size) + Fraction(1, 2)
        )
        assert all(
            (row["fold"] is None) == (row["split_name"] == "test")
            for row in league_rows
        )
        for label in (0, 1):
            fold_sizes = Counter(
                row["fold"] for row in league_rows if row["is_draw"] == label
            )
            assert (
                max(fold_sizes[fold] for fold in range(5))
                - min(fold_sizes[fold] for fold in range(5))
                <= 1
            )


def test_split_is_deterministic_per_seed_and_uniform_across_ids(spark):
    df = spark.range(20_000).selectExpr("id AS match_id", "int(id % 4 = 0) AS is_draw")
    split_df = with_split(df)
    assert_same_rows(
        with_split(df.repartition(3, "is_draw").orderBy("match_id", ascending=False)),
        split_df,
    )
    assert with_split(df, SplitSettings(seed=7)).exceptAll(split_df).count() > 10_000
    bucket_counts = split_df.groupBy(
        (split_df.match_id / 5000).cast("int"), "fold"
    ).count()
    assert all(
        abs(row["count"] - (1000 if row["fold"] is None else 800)) < 100
        for row in collect_dicts(bucket_counts)
    )


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (SplitSettings, {"test_share": 0.2}),
        (SplitSettings, {"folds": 1}),
        (TreeSettings, {"max_depth": 9}),
        (TreeSettings, {"row_share": 0}),
        (TierPlan, {"sizes": (3, 2)}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
