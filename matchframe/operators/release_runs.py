"""Process release runs, which are requests to publish a board's picks up to a given tier.

A run overwrites whole tiers, so only the latest run covering a tier determines its contents. The run
log is reduced to those runs, at most one per board and tier, before any fixture is ranked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.skew import salted_join
from matchframe.operators.tiers import TIER_KEY, fill_tiers
from matchframe.settings import TierPlan

RUN_TIER_COLUMNS = (*TIER_KEY, "tier_label", "released_at", "run_id", "picks")


def filter_accepted_runs(runs: DataFrame, plan: TierPlan = TierPlan()) -> DataFrame:
    """Return the distinct runs that request a valid tier."""
    return runs.filter(_is_accepted_sql(plan)).distinct()


def filter_rejected_runs(runs: DataFrame, plan: TierPlan = TierPlan()) -> DataFrame:
    """Return the distinct runs whose requested tier is null or out of range."""
    return runs.filter(f"({_is_accepted_sql(plan)}) IS NOT TRUE").distinct()


def get_latest_runs_per_tier(
    runs: DataFrame, stored_tiers: DataFrame | None, plan: TierPlan = TierPlan()
) -> DataFrame:
    """Return the latest accepted run per board and tier, unless ``stored_tiers`` already has that run or a newer one."""
    run_tiers = runs.filter(_is_accepted_sql(plan)).selectExpr(
        "board_id",
        "explode(sequence(1, up_to_tier)) AS number",
        "struct(run_at AS released_at, run_id) AS run",
    )
    latest_runs = run_tiers.groupBy("board_id", F.expr("string(number) AS tier")).agg(
        F.max("run").alias("run")
    )
    if stored_tiers is not None:
        stored_runs = stored_tiers.filter("run_id IS NOT NULL").selectExpr(
            *TIER_KEY, "struct(released_at, run_id) AS written"
        )
        latest_runs = latest_runs.join(stored_runs, TIER_KEY, "left").filter(
            "written IS NULL OR run > written"
        )
    return latest_runs.select(*TIER_KEY, "run.*")


def fill_tiers_from_runs(
    latest_runs: DataFrame, picks: DataFrame, plan: TierPlan = TierPlan()
) -> DataFrame:
    """Fill each tier in ``latest_runs`` from the picks listed on its board as of the run's release time."""
    runs = latest_runs.groupBy("board_id", "run_id", "released_at").agg(
        F.sort_array(F.collect_list("tier")).alias("won")
    )
    eligible_picks = salted_join(picks, runs, ["board_id"], "fixture_id").filter(
        "listed_at <= released_at"
    )
    return (
        fill_tiers(runs, eligible_picks, plan)
        .filter("array_contains(won, tier)")
        .select(*RUN_TIER_COLUMNS)
    )


def _is_accepted_sql(plan: TierPlan) -> str:
    return f"up_to_tier BETWEEN 1 AND {len(plan.sizes)}"
