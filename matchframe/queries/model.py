"""Queries for training and evaluating the draw model. Those that fit trees accept custom settings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.model import studies
from matchframe.model.boosting import fit_trees, with_score
from matchframe.model.dataset import Dataset
from matchframe.model.ensemble import DrawClassifier, with_out_of_fold_probability
from matchframe.model.saving import ModelShelf, load_model, save_model
from matchframe.model.validation import cross_validate
from matchframe.operators import features, splits
from matchframe.operators.thresholds import tune_thresholds
from matchframe.plans import training
from matchframe.plans.promotion import promote_model
from matchframe.plans.release import attribute_scores
from matchframe.queries import inputs
from matchframe.session import new_scratch_folder, temporary_scratch
from matchframe.settings import ModelSettings

# Start dates of the test seasons in the walk-forward backtest.
BACKTEST_STARTS = (date(2022, 7, 1), date(2023, 7, 1), date(2024, 7, 1))

# Cutoff dates for the initial champion model and its challenger.
CUT_OFFS = (date(2020, 7, 1), date(2025, 1, 1))

LABELLED_SPLIT_COLUMNS = ("match_id", "is_draw", "split_name")


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows that have values for all nine or ten model features."""
    complete_df, feature_cols = features.get_complete_training_rows(
        inputs.matches(spark, data_dir)
    )
    return complete_df.selectExpr(
        "match_id",
        f"{len(feature_cols)} AS feature_count",
        *features.HISTORY_FEATURES,
        features.MARKET_FEATURE,
        "is_draw",
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches and draws remaining after each preprocessing stage."""
    return splits.summarize_stages(
        features.match_features(
            features.with_market_probability(inputs.matches(spark, data_dir))
        )
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable matches into 80% training and 20% test rows, stratified by the draw label."""
    return stratified_folds(spark, data_dir).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stratified split with each training row assigned to one of five folds."""
    complete_df, _ = features.get_complete_training_rows(
        inputs.matches(spark, data_dir)
    )
    return splits.with_split(complete_df.select("match_id", "is_draw"))


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit boosted trees on the training rows and return the uncalibrated score of every usable match."""
    examples_df = _load_dataset(spark, data_dir, settings).examples()
    trees = fit_trees(examples_df.filter("split_name = 'train'"), settings.trees)
    return with_score(examples_df, trees).select(*LABELLED_SPLIT_COLUMNS, "score")


def calibrated_predict(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each calibrated ensemble member's probability, and their mean, for every usable match."""
    dataset = _load_dataset(spark, data_dir, settings)
    member_exprs = (
        f"members[{fold}] AS member_{fold}"
        for fold in range(dataset.settings.split.folds)
    )
    return (
        dataset.fit()
        .transform(dataset.rows)
        .selectExpr(*LABELLED_SPLIT_COLUMNS, *member_exprs, "raw_probability")
    )


def train_draw_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the stored results, save the model and report its metrics on held-out matches."""
    return training.train_model(
        inputs.matches(spark, data_dir), new_scratch_folder(spark, "model"), settings
    )


def train_from_archive(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train, save and evaluate the model using only a folder of downloaded results files."""
    reports_dir = inputs.new_reports_folder(spark)
    source_dir = inputs.stage_result_files(spark, data_dir, reports_dir)
    return training.train_from_files(
        spark, source_dir, new_scratch_folder(spark, "model"), reports_dir, settings
    )


def train_per_league(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train, save and evaluate a separate model for each league."""
    return training.train_league_models(
        inputs.matches(spark, data_dir), new_scratch_folder(spark, "leagues"), settings
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each accepted fixture's probability before and after saving and reloading the model."""
    matches_df = inputs.matches(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    fitted_model = Dataset.of(matches_df, settings).fit()
    save_model(spark, fitted_model, model_dir)
    loaded_model = load_model(spark, model_dir)
    features_df = features.build_fixture_features(
        features.with_market_probability(
            inputs.load_accepted_fixtures(spark, data_dir)
        ),
        matches_df,
        settings.features,
    )
    before_df = fitted_model.transform(features_df).withColumnRenamed(
        "raw_probability", "probability_before"
    )
    return loaded_model.transform(before_df).select(
        "fixture_id",
        F.lit(",".join(loaded_model.features)).alias("feature_list"),
        "probability_before",
        F.col("raw_probability").alias("probability_after"),
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the model's losses on each of three seasons, training only on earlier matches."""
    return studies.walk_forward(
        inputs.matches(spark, data_dir), BACKTEST_STARTS, settings=settings
    )


def cross_validate_draw_model(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    outer_folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate the full ensemble and return each usable match's out-of-fold probability and its fold's losses."""
    complete_df, feature_cols = features.get_complete_training_rows(
        inputs.matches(spark, data_dir), settings.features
    )
    return cross_validate(
        complete_df, DrawClassifier.of(feature_cols, settings), outer_folds, seed
    )


def promote_draw_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score the latest matches with the champion, its retrained challenger and the resulting serving model."""
    matches_df = inputs.matches(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    training_data = features.get_complete_training_rows(matches_df, settings.features)
    for cutoff_date in CUT_OFFS:
        evaluation_df = promote_model(
            matches_df, cutoff_date, model_dir, settings, training_data
        )
    return (
        load_model(spark, model_dir)
        .transform(evaluation_df)
        .selectExpr(
            "match_id",
            "match_date",
            "is_draw",
            "old_probability",
            "new_probability",
            f"{ModelShelf(spark, model_dir).serving.number} AS serving_version",
            "raw_probability AS serving_probability",
        )
    )


def attribute_fixture_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the saved model's feature attributions for each accepted fixture, relative to the average match."""
    matches_df = inputs.matches(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    complete_df, feature_cols = features.get_complete_training_rows(
        matches_df, settings.features
    )
    with temporary_scratch(spark):
        save_model(
            spark,
            Dataset.of_usable(complete_df, feature_cols, settings).fit(),
            model_dir,
        )
    return attribute_scores(
        inputs.load_accepted_fixtures(spark, data_dir),
        matches_df,
        model_dir,
        complete_df,
    ).drop("board_id")


def odds_ablation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Measure the effect of missing odds at scoring time, and evaluate a model trained without odds."""
    return studies.odds_ablation(_load_dataset(spark, data_dir, settings))


def boosting_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the training and test loss after each boosting iteration."""
    return studies.boosting_curve(_load_dataset(spark, data_dir, settings))


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Grid-search validation loss over three tree depths and 25%, 50% and 100% of the configured tree count."""
    tree_counts = [settings.trees.trees // divisor for divisor in (4, 2, 1)]
    return studies.tune_trees(
        _load_dataset(spark, data_dir, settings), tree_counts=tree_counts
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute each feature's permutation importance for the saved model on the test set."""
    dataset = _load_dataset(spark, data_dir, settings)
    model_dir = new_scratch_folder(spark, "model")
    save_model(spark, dataset.fit(), model_dir)
    return studies.permutation_importance(dataset, load_model(spark, model_dir))


def tune_rule_thresholds(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Tune the explanation and confidence thresholds on out-of-fold predictions and evaluate them on the test set."""
    dataset = _load_dataset(spark, data_dir, settings)
    return tune_thresholds(
        with_out_of_fold_probability(dataset.fit().transform(dataset.rows))
    )


def _load_dataset(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> Dataset:
    return Dataset.of(inputs.matches(spark, data_dir), settings)
