"""Queries that read, validate and build features for upcoming fixtures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import drift, features, fixtures
from matchframe.operators.history import H2H_COLUMNS, Timeline
from matchframe.operators.season_preview import build_season_preview
from matchframe.operators.team_names import (
    link_names,
    merge_spellings,
    normalize_team_names,
)
from matchframe.plans.release import screen_fixtures
from matchframe.queries import inputs
from matchframe.session import materialize
from matchframe.sources import fixture_files
from matchframe.sources.documents import read_lists
from matchframe.sources.store import quarantine_rows
from matchframe.sources.tables import read_table

# The season whose teams are paired for the preview, and the start date of the next season.
LAST_SEASON = "2425"
OPENING_DAY = date(2025, 8, 10)


def read_fixture_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries from fixture files in plain list format, preserving their order."""
    staging_dir = inputs.stage_documents(spark, data_dir, "fixture_files")
    documents = read_lists(spark, staging_dir, inputs.new_reports_folder(spark))
    return fixture_files.list_entries(_report_unusable_documents(documents))


def read_fixture_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduled matches from fixture files in the data provider's response format."""
    return fixture_files.scheduled_entries(
        _report_unusable_documents(read_table(spark, data_dir, "fixture_files"))
    )


def validate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fixture can be scored and whether it can be ranked. Rejected fixtures are quarantined."""
    raw_fixtures = read_table(spark, data_dir, "fixtures")
    screen_fixtures(raw_fixtures, inputs.new_reports_folder(spark))
    validated = fixtures.with_status(raw_fixtures)
    return validated.selectExpr(
        "fixture_id",
        "board_id",
        "match_date",
        "status",
        f"{fixtures.IS_RATED_SQL} AS rated",
    )


def team_stats_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' form and totals as of each fixture date."""
    return _build_timeline(spark, data_dir).team_states("fixture_id").drop("form_games")


def h2h_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two teams' head-to-head record as of each fixture date."""
    return (
        _build_timeline(spark, data_dir)
        .pair_records()
        .select("fixture_id", *H2H_COLUMNS)
    )


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten feature columns for every accepted fixture."""
    feature_rows = features.build_fixture_features(
        inputs.load_accepted_fixtures(spark, data_dir), inputs.matches(spark, data_dir)
    )
    return feature_rows.select("fixture_id", "match_date", *features.FEATURE_COLUMNS)


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's input value for each fixture and feature."""
    matches = inputs.matches(spark, data_dir)
    feature_rows = features.build_fixture_features(
        features.with_market_probability(
            inputs.load_accepted_fixtures(spark, data_dir)
        ),
        matches,
    )
    return features.feature_values(
        feature_rows,
        "fixture_id",
        features.get_model_features(features.training_table(matches)),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training data and the fixtures."""
    matches = inputs.matches(spark, data_dir)
    training_rows, feature_columns = features.get_complete_training_rows(matches)
    fixture_rows = features.build_fixture_features(
        features.with_market_probability(
            inputs.load_accepted_fixtures(spark, data_dir)
        ),
        matches,
    )
    return drift.feature_drift(training_rows, fixture_rows, feature_columns)


def round_robin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fixture of each league's next season, with its features as of the opening day."""
    preview = build_season_preview(
        inputs.matches(spark, data_dir), LAST_SEASON, OPENING_DAY
    )
    return preview.select("league", "home", "away", *features.FEATURE_COLUMNS)


def cold_start_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams whose fixtures would be scored on priors or on very little history."""
    return fixtures.build_cold_start_report(
        _build_timeline(spark, data_dir).team_states()
    )


def link_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each team name in the fixtures to its canonical spelling in the results."""
    return link_names(
        inputs.load_accepted_fixtures(spark, data_dir), inputs.matches(spark, data_dir)
    )


def linked_fixture_features(
    spark: SparkSession, data_dir: str, normalize_history: bool = False
) -> DataFrame:
    """Return the features of every accepted fixture after normalizing its team names as in ``link_team_names``.

    With ``normalize_history``, games recorded under a club's variant spellings are included too.
    """
    accepted = inputs.load_accepted_fixtures(spark, data_dir)
    matches = inputs.matches(spark, data_dir)
    history = materialize(merge_spellings(matches)) if normalize_history else matches
    feature_rows = features.build_fixture_features(
        normalize_team_names(accepted, link_names(accepted, matches)), history
    )
    return feature_rows.select(
        "fixture_id", "home", "away", "match_date", *features.FEATURE_COLUMNS
    )


def _build_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return Timeline.of(
        inputs.matches(spark, data_dir), inputs.load_accepted_fixtures(spark, data_dir)
    )


def _report_unusable_documents(documents: DataFrame) -> DataFrame:
    reports_dir = inputs.new_reports_folder(documents.sparkSession)
    quarantine_rows(
        fixture_files.unusable_files(documents), reports_dir, "unusable_fixture_files"
    )
    return documents
