"""Point-in-time features of played matches, and the training table built from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import as_known, features, history, picks
from matchframe.operators.results import clean_matches
from matchframe.plans.training import store_training_table, update_training_table
from matchframe.queries import inputs
from matchframe.session import new_scratch_folder
from matchframe.sources.tables import read_table

# Watermark for the incremental refresh: results loaded at or after this time are treated as new.
LAST_BUILD = datetime(2025, 1, 1, tzinfo=UTC)


def team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per match, one from each team's perspective."""
    games = history.explode_team_games(inputs.matches(spark, data_dir))
    return games.select(
        "match_id", "venue", "match_date", "team", "opponent", "gf", "ga", "points"
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form over the five games before each of its matches."""
    return _get_games_with_state(spark, data_dir, "form_games", *history.FORM_MEASURES)


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling totals over the 300 days before each of its matches."""
    return _get_games_with_state(spark, data_dir, *history.TOTAL_MEASURES)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of prior meetings and draws between the two teams of each match."""
    h2h_records = history.Timeline.of(inputs.matches(spark, data_dir)).pair_records()
    return h2h_records.select("match_id", "meetings", "draws", "h2h_draw_rate")


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten feature columns for every played match."""
    feature_rows = features.match_features(inputs.matches(spark, data_dir))
    return feature_rows.select("match_id", "match_date", *features.FEATURE_COLUMNS)


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match features computed only from results that had been loaded by each match date."""
    feature_rows = as_known.features_as_known(inputs.matches(spark, data_dir))
    return feature_rows.select(
        "match_id", "match_date", *features.FEATURE_COLUMNS, "unseen_games"
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: features, label and market probability for every match past the warm-up."""
    return store_training_table(
        read_table(spark, data_dir, "match_results"),
        new_scratch_folder(spark, "training"),
    )


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows inserted or updated by results loaded since the last build."""
    records = read_table(spark, data_dir, "match_results")
    table_dir = new_scratch_folder(spark, "training")
    is_new = F.col("loaded_at") >= LAST_BUILD
    store_training_table(records.filter(~is_new), table_dir)
    return update_training_table(
        clean_matches(records), clean_matches(records.filter(is_new)), table_dir
    )


def factor_draw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each explanation rule is associated with a higher historical draw rate."""
    return picks.compute_factor_draw_rates(
        features.training_table(inputs.matches(spark, data_dir))
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each feature for draws and non-draws."""
    return features.feature_quantiles(
        *features.get_complete_training_rows(inputs.matches(spark, data_dir))
    )


def _get_games_with_state(
    spark: SparkSession, data_dir: str, *stat_columns: str
) -> DataFrame:
    team_states = history.Timeline.of(inputs.matches(spark, data_dir)).team_states(
        "match_id"
    )
    return team_states.select("match_id", "venue", "team", "match_date", *stat_columns)
