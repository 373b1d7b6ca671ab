"""Join external forecasts to match results and evaluate them the same way as published picks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.dates import utc_date
from matchframe.functions.football import market_draw_probability
from matchframe.functions.losses import squared_error
from matchframe.operators.features import MARKET_FEATURE
from matchframe.operators.ordering import top_n_per_group
from matchframe.operators.picks import confidence_label, with_draw_probability
from matchframe.operators.tiers import ranking_order, tier_for_rank
from matchframe.session import materialize
from matchframe.settings import RuleThresholds, TierPlan

COUNT_AGGREGATES = ("count(*) AS forecasts", "sum(is_draw) AS draws")

# Doubles represent integers exactly only up to 2**53. Payouts are capped here so sums of extreme odds still fit a bigint.
MAX_PAYOUT = 2**53


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return deduplicated forecasts that have a forecaster, a match ID and a probability between 0 and 1."""
    return forecasts.filter(
        "forecaster IS NOT NULL AND match_id IS NOT NULL AND draw_prob BETWEEN 0 AND 1"
    ).distinct()


def settle(forecasts: DataFrame, matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Join each forecast to its match's date and label, dropping unmatched forecasts."""
    return forecasts.join(
        matches.select("match_id", "match_date", "is_draw", *extra_cols), "match_id"
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each forecaster and match."""
    latest = F.max(F.struct("issued_at", "forecast_id", "draw_prob")).alias("last")
    return (
        forecasts.groupBy("forecaster", "match_id")
        .agg(latest)
        .select("forecaster", "match_id", "last.*")
    )


def with_latest_flag(forecasts: DataFrame) -> DataFrame:
    """Add ``is_latest``, which is true unless the forecast was superseded by a later revision."""
    latest = get_latest_forecasts(forecasts).selectExpr(
        "forecast_id", "true AS is_latest"
    )
    return forecasts.join(latest.hint("merge"), "forecast_id", "left").fillna(
        False, ["is_latest"]
    )


def compare_with_market(settled: DataFrame) -> DataFrame:
    """Compare each forecaster's Brier score with the market's, by whether the market is higher, lower or missing."""
    stance_expr = f"""CASE WHEN {MARKET_FEATURE} IS NULL THEN 'no_market'
                      WHEN {MARKET_FEATURE} >= draw_prob THEN 'market_higher' ELSE 'model_higher' END AS stance"""
    return settled.groupBy("forecaster", F.expr(stance_expr)).agg(
        *map(F.expr, COUNT_AGGREGATES),
        F.avg(squared_error(F.col("draw_prob"), F.col("is_draw"))).alias("brier"),
        F.avg(squared_error(F.col(MARKET_FEATURE), F.col("is_draw"))).alias(
            "market_brier"
        ),
    )


def compute_hit_rates_by_confidence(
    settled: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Compute the hit rate per forecaster and confidence label, and its lift over that forecaster's base rate."""
    confidence = confidence_label(F.col("draw_prob"), thresholds).alias("confidence")
    base_rate = "sum(draws) OVER (PARTITION BY forecaster) / sum(forecasts) OVER (PARTITION BY forecaster)"
    counts = settled.groupBy("forecaster", confidence).agg(
        *map(F.expr, COUNT_AGGREGATES)
    )
    rates = counts.selectExpr("*", "draws / forecasts AS hit_rate")
    return rates.selectExpr("*", f"try_divide(hit_rate, {base_rate}) AS lift")


def backtest_tiers(
    latest_forecasts: DataFrame, plan: TierPlan = TierPlan()
) -> DataFrame:
    """Backtest a daily release of picks on each forecaster's latest settled forecasts, aggregated by tier."""
    release_key = ["forecaster", "match_date"]
    latest_forecasts = materialize(
        latest_forecasts.selectExpr(
            *release_key, "match_id", "is_draw", "draw_prob AS raw_probability"
        )
    )
    picks = top_n_per_group(
        with_draw_probability(latest_forecasts),
        release_key,
        ranking_order("match_id"),
        plan.picks,
        "rank",
    )
    tier_stats = picks.groupBy(
        "forecaster", tier_for_rank("rank", plan).alias("tier")
    ).agg(
        F.count_if(F.col("rank").isin(plan.first_ranks)).alias("match_days"),
        F.count("*").alias("picks"),
        F.sum("is_draw").alias("draws"),
        F.avg("is_draw").alias("hit_rate"),
        F.avg("raw_probability").alias("mean_prob"),
    )
    return tier_stats.join(
        latest_forecasts.groupBy("forecaster").agg(F.avg("is_draw").alias("base_rate")),
        "forecaster",
    )


def select_value_bets(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each forecaster's latest forecast before match day, if it exceeds the market probability and draw odds exceed 1."""
    with_market = matches.filter("odds_draw > 1").withColumn(
        MARKET_FEATURE, market_draw_probability()
    )
    settled = settle(forecasts, with_market, "odds_draw", MARKET_FEATURE)
    pre_match = settled.filter(utc_date(F.col("issued_at")) < F.col("match_date"))
    latest = top_n_per_group(
        pre_match,
        ["forecaster", "match_id"],
        [F.desc("issued_at"), F.desc("forecast_id")],
        1,
        "revision",
    )
    return latest.filter(f"draw_prob > {MARKET_FEATURE}")


def build_ledger(bets: DataFrame, stake: int = 100) -> DataFrame:
    """Compute profit, running balance and drawdown per forecaster and match day, using a fixed stake.

    Payouts are rounded half up to whole units, and the peak balance is never below the initial 0. Bets
    are aggregated by day first, so each forecaster's window has at most one row per date.
    """
    profit_expr = f"sum(IF(is_draw = 1, bigint(round(least(odds_draw * {stake}, {MAX_PAYOUT}))), 0) - {stake}) AS profit"
    agg_exprs = ("count(*) AS bets", "sum(is_draw) AS wins", profit_expr)
    running_window = "OVER (PARTITION BY forecaster ORDER BY match_date)"
    daily_totals = bets.groupBy("forecaster", "match_date").agg(*map(F.expr, agg_exprs))
    balances = daily_totals.selectExpr("*", f"sum(profit) {running_window} AS balance")
    return balances.selectExpr(
        "*", f"greatest(max(balance) {running_window}, 0) - balance AS drawdown"
    )
