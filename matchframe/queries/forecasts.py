"""Queries for evaluating and recalibrating external forecasters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import forecasts, metrics
from matchframe.operators.bootstrap import bootstrap_edge_intervals
from matchframe.operators.features import MARKET_FEATURE, with_market_probability
from matchframe.operators.isotonic import fit_isotonic, with_calibrated_probability
from matchframe.queries import inputs
from matchframe.session import materialize
from matchframe.sources.tables import read_table

FORECASTER_KEY = ["forecaster"]

# Forecasts for matches on or after this date are recalibrated using the forecasts for earlier matches.
RECALIBRATION_START = date(2024, 7, 1)


def settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid forecast to its match result."""
    settled_df = forecasts.settle(
        forecasts.with_latest_flag(_load_valid_forecasts(spark, data_dir)),
        inputs.matches(spark, data_dir),
    )
    return settled_df.select(
        "forecast_id",
        "forecaster",
        "match_id",
        "match_date",
        "draw_prob",
        "is_draw",
        "is_latest",
    )


def forecast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's log loss and Brier score, alongside the base rate."""
    return metrics.compute_losses(
        _load_settled_forecasts(spark, data_dir), FORECASTER_KEY
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's full precision-recall curve for draws."""
    return metrics.compute_precision_recall_curve(
        _load_settled_forecasts(spark, data_dir), FORECASTER_KEY
    ).drop("base_rate")


def precision_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's precision at the recall closest to 30%."""
    return metrics.compute_precision_at_recall(
        _load_settled_forecasts(spark, data_dir), FORECASTER_KEY
    )


def draw_edge_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's edge (precision at 30% recall minus the base rate) with a 95% bootstrap interval."""
    return bootstrap_edge_intervals(
        _load_settled_forecasts(spark, data_dir), FORECASTER_KEY
    )


def approx_precision_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forecaster's threshold for about 30% recall without building the precision-recall curve."""
    thresholds_df = metrics.estimate_precision_at_recall(
        _load_settled_forecasts(spark, data_dir), FORECASTER_KEY, "forecast_id"
    )
    return thresholds_df.select(
        "forecaster", "forecasts", "draws", "threshold", "draw_recall", "draw_precision"
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's predicted probabilities with the observed draw rates."""
    return metrics.compute_reliability(
        _load_settled_forecasts(spark, data_dir), FORECASTER_KEY
    )


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each forecaster differs from the betting market, and which of the two scores better there."""
    market_df = with_market_probability(inputs.matches(spark, data_dir))
    return forecasts.compare_with_market(
        forecasts.settle(
            _load_valid_forecasts(spark, data_dir), market_df, MARKET_FEATURE
        )
    )


def confidence_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the draw hit rate for forecasts labelled High, Medium and Low confidence."""
    return forecasts.compute_hit_rates_by_confidence(
        _load_settled_forecasts(spark, data_dir)
    )


def tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each tier's hit rate, assuming each forecaster's picks were released daily."""
    latest_df = forecasts.get_latest_forecasts(_load_valid_forecasts(spark, data_dir))
    return forecasts.backtest_tiers(
        forecasts.settle(latest_df, inputs.matches(spark, data_dir))
    )


def draw_value_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's daily profit, balance and drawdown from betting on draws they rate above the market."""
    return forecasts.build_ledger(
        forecasts.select_value_bets(
            _load_valid_forecasts(spark, data_dir), inputs.matches(spark, data_dir)
        )
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression from predicted probability to observed draw frequency for each forecaster."""
    counts_df = materialize(
        metrics.count_by_probability(
            _load_settled_forecasts(spark, data_dir), FORECASTER_KEY
        )
    )
    return with_calibrated_probability(
        counts_df, fit_isotonic(counts_df, FORECASTER_KEY), FORECASTER_KEY
    )


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate recent forecasts with an isotonic regression fitted on each forecaster's earlier forecasts."""
    settled_df = _load_settled_forecasts(spark, data_dir).select(
        "forecast_id", "forecaster", "draw_prob", "match_date", "is_draw"
    )
    settled_df = materialize(settled_df)
    is_recent = F.col("match_date") >= RECALIBRATION_START
    calibration_df = fit_isotonic(
        metrics.count_by_probability(settled_df.filter(~is_recent), FORECASTER_KEY),
        FORECASTER_KEY,
    )
    return with_calibrated_probability(
        settled_df.filter(is_recent).drop("match_date", "is_draw"),
        calibration_df,
        FORECASTER_KEY,
        ["forecast_id"],
    )


def _load_valid_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.filter_valid_forecasts(read_table(spark, data_dir, "forecasts"))


def _load_settled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.settle(
        _load_valid_forecasts(spark, data_dir), inputs.matches(spark, data_dir)
    )
