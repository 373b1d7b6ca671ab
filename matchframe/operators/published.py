"""Views over published data: the board page, a tier audit and pick settlement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.dates import iso_date, seconds_between, utc_date
from matchframe.functions.numbers import whole_percent
from matchframe.operators.results import deduplicate_matches
from matchframe.operators.tiers import TIER_KEY, explode_picks
from matchframe.settings import TierPlan


def build_board_view(
    documents: DataFrame, tiers: DataFrame, plan: TierPlan = TierPlan()
) -> DataFrame:
    """Build the rows of each board's page: a 'pick', an 'empty' or 'locked' tier, or a page-level 'error'.

    ``documents`` holds each document's top-level fields and ``tiers`` holds its parsed tiers.
    """
    tier_keys = F.when(F.col("readable"), F.lit(plan.keys)).otherwise(F.lit([""]))
    slots = documents.select(
        "board_id", "readable", "league_draw_rate", F.explode(tier_keys).alias("tier")
    )
    state_sql = """CASE WHEN NOT readable THEN 'error' WHEN picks IS NULL THEN 'locked'
                    WHEN size(picks) = 0 THEN 'empty' ELSE 'pick' END"""
    joined = slots.join(
        tiers.select(*TIER_KEY, "tier_label", "picks").hint("merge"), TIER_KEY, "left"
    )
    pick_rows = explode_picks(
        joined.withColumn("state", F.expr(state_sql)),
        ["state", "tier_label", "league_draw_rate", "pick"],
    )
    badge_sql = "CASE WHEN pick.confidence IN ('High', 'Low') THEN pick.confidence WHEN state = 'pick' THEN 'Medium' END"
    return pick_rows.select(
        *TIER_KEY,
        "pick_no",
        "state",
        F.expr("IF(state = 'locked', concat('Tier ', tier), tier_label) AS heading"),
        whole_percent(F.col("league_draw_rate")).alias("baseline_percent"),
        F.expr("concat(pick.home, ' vs ', pick.away) AS matchup"),
        "pick.date_text",
        whole_percent(F.col("pick.draw_probability")).alias("draw_percent"),
        whole_percent(F.col("pick.vs_baseline")).alias("edge_points"),
        F.expr(badge_sql).alias("badge"),
        F.expr(
            "CASE WHEN state = 'pick' THEN coalesce(array_size(pick.analysis), 0) END AS reasons"
        ),
    )


def audit_tiers(tiers: DataFrame) -> DataFrame:
    """Report each tier's age, whether it is stale, and how many of its picks are duplicated in other tiers.

    A tier is stale if it was released on an earlier UTC date than its document's last update. A release
    overwrites only the tiers it publishes, so both stale tiers and duplicates occur in normal use.
    """
    pick_rows = explode_picks(
        tiers, ["updated_at", "released_at", "home", "away", "date_text"]
    )
    match_window = Window.partitionBy("board_id", "home", "away", "date_text")
    in_multiple_tiers = F.min("tier").over(match_window) != F.max("tier").over(
        match_window
    )
    has_match_key = F.expr(
        "home IS NOT NULL AND away IS NOT NULL AND date_text IS NOT NULL"
    )
    tier_counts = (
        pick_rows.withColumn("repeated", has_match_key & in_multiple_tiers)
        .groupBy(*TIER_KEY, "updated_at", "released_at")
        .agg(
            F.max("pick_no").alias("picks"),
            F.count_if("repeated").cast("int").alias("repeated_picks"),
        )
    )
    released_at = F.col("released_at")
    updated_at = F.col("updated_at")
    return tier_counts.select(
        *TIER_KEY,
        "picks",
        seconds_between(released_at, updated_at).alias("age_seconds"),
        (utc_date(released_at) < utc_date(updated_at)).alias("stale"),
        "repeated_picks",
    )


def settle_picks(tiers: DataFrame, matches: DataFrame) -> DataFrame:
    """Mark each pick as 'hit', 'miss' or 'open', using the most recently loaded record of its match."""
    picks = explode_picks(
        tiers, ["home", "away", "date_text", "draw_probability"]
    ).filter("pick_no > 0")
    dated_picks = picks.withColumn("match_date", iso_date(F.col("date_text")))
    settled = dated_picks.join(
        deduplicate_matches(matches).hint("merge"),
        ["match_date", "home", "away"],
        "left",
    )
    return settled.selectExpr(
        *TIER_KEY,
        "pick_no",
        "CASE is_draw WHEN 1 THEN 'hit' WHEN 0 THEN 'miss' ELSE 'open' END AS verdict",
        "last_match_id AS match_id",
        "home_goals",
        "away_goals",
        "draw_probability",
    )


def compute_track_record(settled: DataFrame) -> DataFrame:
    """Compute each tier's hit rate and mean predicted probability over the settled picks from ``settle_picks``."""
    settled_filter = "FILTER (WHERE verdict <> 'open')"
    return settled.groupBy("tier").agg(
        F.expr("count(*) AS picks"),
        F.expr(f"count(*) {settled_filter} AS settled"),
        F.expr("count_if(verdict = 'hit') AS hits"),
        F.expr(f"avg(int(verdict = 'hit')) {settled_filter} AS hit_rate"),
        F.expr(f"avg(draw_probability) {settled_filter} AS mean_probability"),
    )
