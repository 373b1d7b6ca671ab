"""Reconstruct the history of all published picks, which is lost when release documents are overwritten.

Boards are append-only, so a fixture's rank never improves and its time in a tier is one contiguous
interval of runs. Listings and runs are unioned into one timeline per board with a running top N of
fixtures, which avoids joining each run to all of its board's listings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.ordering import with_row_number, with_running_n_smallest
from matchframe.operators.release_runs import filter_accepted_runs
from matchframe.operators.tiers import TIER_KEY
from matchframe.settings import TierPlan


def build_pick_history(
    runs: DataFrame, picks: DataFrame, plan: TierPlan = TierPlan()
) -> DataFrame:
    """Return one row per fixture and tier it was placed in, with the first run, release count and end status.

    An interval ends at the board's next run that rewrites the tier without the fixture. ``ending`` is
    'moved' if that run shows the fixture in another tier, else 'withdrawn', and 'standing' until then.
    """
    rewrites = with_row_number(
        _get_tier_rewrites(runs, picks, plan), ["run"], "turn", TIER_KEY
    )
    intervals = (
        rewrites.withColumn("fixture_id", F.explode("placed"))
        .groupBy("fixture_id", *TIER_KEY)
        .agg(
            F.min("run").alias("opening"),
            F.count("*").alias("releases"),
            F.expr("max(turn) + 1 AS turn"),
        )
    )
    end_status_sql = """CASE WHEN run IS NULL THEN 'standing' WHEN array_contains(shown, fixture_id) THEN 'moved'
                     ELSE 'withdrawn' END AS ending"""
    return intervals.join(rewrites, [*TIER_KEY, "turn"], "left").selectExpr(
        "fixture_id",
        "tier",
        "board_id",
        "opening.run_id AS from_run_id",
        "opening.at AS shown_from",
        "run.run_id AS until_run_id",
        "run.at AS shown_until",
        "releases",
        end_status_sql,
    )


def _get_tier_rewrites(runs: DataFrame, picks: DataFrame, plan: TierPlan) -> DataFrame:
    """Return each accepted ``run``'s tiers, with the fixtures in that tier (``placed``) and in the run (``shown``)."""
    listings = picks.selectExpr(
        "board_id",
        "listed_at AS at",
        "struct(-draw_probability AS doubt, fixture_id) AS best",
    )
    accepted_runs = filter_accepted_runs(runs, plan).selectExpr(
        "board_id", "run_at AS at", "run_id", "up_to_tier"
    )
    timeline = listings.unionByName(accepted_runs, allowMissingColumns=True).withColumn(
        "listed", F.col("best.fixture_id")
    )
    ranked = with_running_n_smallest(
        timeline, ["at", "run_id", "listed"], "best", plan.picks, ["board_id"]
    )
    tier_exprs = [
        f"struct('{key}' AS tier, slice(best.fixture_id, {first_rank}, {size}) AS placed)"
        for key, first_rank, size in zip(plan.keys, plan.first_ranks, plan.sizes)
    ]
    run_tiers = ranked.filter("run_id IS NOT NULL").selectExpr(
        "board_id",
        "struct(at, run_id) AS run",
        f"slice(array({', '.join(tier_exprs)}), 1, up_to_tier) AS tiers",
    )
    return run_tiers.selectExpr(
        "board_id", "run", "flatten(tiers.placed) AS shown", "inline(tiers)"
    )
