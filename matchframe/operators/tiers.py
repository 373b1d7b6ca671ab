"""Rank picks, assign them to release tiers, and flatten tiers back into rows.

A tier is one row with an array of picks, so an empty tier still has a row and can overwrite an
older one. Each list is limited to its top picks before they are collected into arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.ordering import top_n_per_group, with_row_number
from matchframe.operators.picks import SUPPORTING_STATS
from matchframe.settings import TierPlan

PICK_FIELDS = {
    "fixture_id": "bigint",
    "home": "string",
    "away": "string",
    "date_text": "string",
    "draw_probability": "double",
    "vs_baseline": "double",
    "confidence": "string",
    "analysis": "array<string>",
    **dict.fromkeys(SUPPORTING_STATS, "double"),
}
TIER_KEY = ["board_id", "tier"]


def ranking_order(tie_breaker: str = "fixture_id") -> list[Column]:
    """Return the sort order for picks. It uses the rounded probability, so fixtures that display as equal keep their list order."""
    return [F.desc("draw_probability"), F.asc(tie_breaker)]


def with_board_rank(picks: DataFrame) -> DataFrame:
    """Add each pick's ``board_rank``. Scales to boards of any size."""
    return with_row_number(picks, ranking_order(), "board_rank", ["board_id"])


def tier_for_rank(rank_column: str, plan: TierPlan) -> Column:
    """Return the tier key for a rank, or null if the rank is beyond the last tier."""
    keys_by_rank = [
        key for key, size in zip(plan.keys, plan.sizes) for _ in range(size)
    ]
    return F.try_element_at(F.lit(keys_by_rank), F.col(rank_column).cast("int"))


def select_daily_top_picks(
    picks: DataFrame, up_to_tier: int, plan: TierPlan = TierPlan()
) -> DataFrame:
    """Return each day's top matches, deduplicated across boards and limited to the capacity of the tiers through ``up_to_tier``."""
    pick_limit = plan.up_to(up_to_tier).picks
    best_per_match = picks.groupBy("match_date", "home", "away").agg(
        F.expr("min(struct(-draw_probability, fixture_id, draw_probability)) AS best")
    )
    matches = best_per_match.select(
        "match_date", "home", "away", "best.fixture_id", "best.draw_probability"
    )
    return top_n_per_group(
        matches, ["match_date"], ranking_order(), pick_limit, "pick_rank"
    )


def fill_tiers(
    list_keys: DataFrame, picks: DataFrame, plan: TierPlan = TierPlan()
) -> DataFrame:
    """Return one row per list and tier, filled with the list's top picks. A short list leaves some tiers empty.

    The columns of ``list_keys``, usually just ``board_id``, identify a list and must also be in ``picks``.
    Pick fields missing from ``picks`` are null.
    """
    key_columns = list_keys.columns
    fields = ", ".join(
        f"CAST({name if name in picks.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in PICK_FIELDS.items()
    )
    top_picks = top_n_per_group(
        picks, key_columns, ranking_order(), plan.picks, "place"
    ).groupBy(*key_columns)
    ranked = top_picks.agg(
        F.expr(
            f"sort_array(collect_list(struct(place, struct({fields}) AS pick))).pick AS ranked"
        )
    )
    tiers = [
        F.struct(
            F.lit(key).alias("tier"),
            F.lit(label).alias("tier_label"),
            F.slice(F.coalesce("ranked", F.array()), first_rank, size).alias("picks"),
        )
        for key, label, first_rank, size in zip(
            plan.keys, plan.labels, plan.first_ranks, plan.sizes
        )
    ]
    return (
        list_keys.distinct()
        .join(ranked.hint("merge"), key_columns, "left")
        .select(*key_columns, F.inline(F.array(*tiers)))
    )


def explode_picks(tiers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pick, numbered from 1 within its tier. An empty tier yields ``pick_no`` 0 and null pick fields.

    ``columns`` may include both tier columns and pick fields.
    """
    picks = tiers.selectExpr("*", "posexplode_outer(picks) AS (place, pick)").select(
        "*", "pick.*"
    )
    return picks.selectExpr(*TIER_KEY, "coalesce(place + 1, 0) AS pick_no", *columns)
