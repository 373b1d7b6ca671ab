"""Stratified train/test split and calibration folds that preserve the draw rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.features import MARKET_FEATURE
from matchframe.operators.ordering import with_row_number
from matchframe.operators.skew import salted_join
from matchframe.settings import ModelSettings, SplitSettings


def with_split(
    df: DataFrame, settings: SplitSettings = SplitSettings(), by: Sequence[str] = ()
) -> DataFrame:
    """Add ``split_name`` ('train' or 'test') and a ``fold`` for training rows, per ``by`` group or overall.

    Each class is ordered by a seeded hash of ``match_id``. Its first rows fill its exact test set
    quota and the rest are assigned to folds round-robin, so the result is independent of row order
    and partitioning. ``df`` is scanned more than once.
    """
    sizes = df.groupBy(*by).agg(
        F.count("*").alias("usable"), F.sum("is_draw").alias("usable_draws")
    )
    quotas = _with_test_sizes(sizes, settings).selectExpr(
        *by, "stack(2, 1, test_draws, 0, test - test_draws) AS (is_draw, quota)"
    )
    hash_order = [F.xxhash64(F.lit(settings.seed), "match_id"), "match_id"]
    strata = [*by, "is_draw"]
    numbered = with_row_number(df, hash_order, "place", strata)
    # Without groups there are only two quota rows, so broadcast them.
    with_quota = (
        salted_join(numbered, quotas, strata, "match_id")
        if by
        else numbered.join(F.broadcast(quotas), strata)
    )
    return with_quota.selectExpr(
        *df.columns,
        "IF(place <= quota, 'test', 'train') AS split_name",
        f"CASE WHEN place > quota THEN int((place - quota - 1) % {settings.folds}) END AS fold",
    )


def summarize_stages(
    features: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the match count, draw count and resulting class weight at each stage before fitting.

    ``features`` must contain every match, with its features and market probability.
    """
    past_warmup = f"min_games_played >= {settings.features.warmup_games}"
    conditions = {
        "loaded": "true",
        "warmed_up": past_warmup,
        "priced": f"{past_warmup} AND {MARKET_FEATURE} IS NOT NULL",
    }
    counts = features.selectExpr(
        *(
            f"count_if({condition}) AS {stage}"
            for stage, condition in conditions.items()
        ),
        *(
            f"count_if({condition} AND is_draw = 1) AS {stage}_draws"
            for stage, condition in conditions.items()
        ),
    )
    usable_counts = counts.selectExpr(
        "*",
        "IF(priced > 0, priced, warmed_up) AS usable",
        "IF(priced > 0, priced_draws, warmed_up_draws) AS usable_draws",
    )
    sizes = _with_test_sizes(usable_counts, settings.split).selectExpr(
        "*", "usable - test AS train", "usable_draws - test_draws AS train_draws"
    )
    stages = [
        f"'{stage}', {stage}, {stage}_draws"
        for stage in ("loaded", "warmed_up", "usable", "train", "test")
    ]
    return sizes.selectExpr(
        f"stack({len(stages)}, {', '.join(stages)}) AS (stage, matches, draws)"
    ).selectExpr(
        "*",
        "try_divide(draws, matches) AS draw_rate",
        "(matches - draws) / greatest(draws, 1) AS draw_weight",
    )


def _with_test_sizes(sizes: DataFrame, settings: SplitSettings) -> DataFrame:
    """Add ``test`` (rounded up) and ``test_draws`` (rounded half up), using exact arithmetic."""
    numerator, denominator = settings.test_share.as_integer_ratio()
    draws_expr = "(2 * CAST(test AS decimal(19)) * usable_draws + usable) DIV (2 * greatest(usable, 1)) AS test_draws"
    return sizes.selectExpr(
        "*", f"(usable * {numerator} + {denominator - 1}) DIV {denominator} AS test"
    ).selectExpr("*", draws_expr)
