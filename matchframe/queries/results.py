"""Queries for cleaning, validating and summarising the stored match results."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.football import (
    market_draw_probability,
    overround,
    count_valid_odds,
)
from matchframe.operators import ratings, results, team_graph
from matchframe.operators.features import MARKET_FEATURE
from matchframe.operators.projection import project_tables
from matchframe.operators.standings import table_positions
from matchframe.queries import inputs
from matchframe.sources.store import quarantine_rows
from matchframe.sources.tables import read_table

# The season in progress.
CURRENT_SEASON = "2425"


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete match results with parsed dates and draw labels."""
    return inputs.matches(spark, data_dir).select(*results.MATCH_COLUMNS)


def results_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the dropped records and count them by league, season and reason."""
    raw_df = read_table(spark, data_dir, "match_results")
    quarantine_rows(
        results.get_dropped_records(raw_df),
        inputs.new_reports_folder(spark),
        "dropped_records",
    )
    return results.summarize_quality_by_season(raw_df)


def derive_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's outcome from its goals and compare it with the recorded outcome."""
    return results.check_outcomes(inputs.matches(spark, data_dir))


def repeated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches. Each duplicate is counted separately in every feature."""
    return (
        results.deduplicate_matches(inputs.matches(spark, data_dir))
        .filter("copies > 1")
        .drop("is_draw")
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each match a sequence number in date order across all leagues."""
    matches_df = inputs.matches(spark, data_dir).select(
        "match_id", "match_date", "home", "away"
    )
    return results.with_sequence_number(matches_df).select(
        "match_id", "sequence_no", "match_date", "home", "away"
    )


def implied_draw_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each match's odds to an implied draw probability with the overround removed."""
    return inputs.matches(spark, data_dir).select(
        "match_id",
        count_valid_odds().alias("usable_odds"),
        overround().alias("overround"),
        market_draw_probability().alias(MARKET_FEATURE),
    )


def league_draw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the draw rate overall, per league, and per league and season."""
    return results.compute_draw_rates(inputs.matches(spark, data_dir))


def approx_archive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of teams and pairings, per season and overall."""
    return results.estimate_distinct_counts(inputs.matches(spark, data_dir))


def table_position_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' league positions as of the start of each match day."""
    return table_positions(inputs.matches(spark, data_dir))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's opponent-adjusted attack and defence strengths."""
    return team_graph.fit_team_strengths(inputs.matches(spark, data_dir))


def prematch_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' Elo ratings as of the start of each match day, to show how evenly matched they are."""
    return ratings.compute_prematch_ratings(inputs.matches(spark, data_dir))


def project_season_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's remaining draws, final points and final position for the current season."""
    return project_tables(inputs.matches(spark, data_dir), CURRENT_SEASON)


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams linked by matches. An oversized one suggests a club name collision."""
    return team_graph.team_pools(inputs.matches(spark, data_dir))
