"""Retrain on newer results and promote the new model only if it outperforms the serving one."""

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.losses import squared_error
from matchframe.model.ensemble import DrawClassifier
from matchframe.model.saving import Decision, ModelShelf, Version
from matchframe.operators.features import (
    match_features,
    get_complete_training_rows,
    with_market_probability,
)
from matchframe.session import materialize
from matchframe.settings import ModelSettings

log = logging.getLogger(__name__)


def promote_model(
    matches: DataFrame,
    cut_off: date,
    model_dir: str,
    settings: ModelSettings = ModelSettings(),
    precomputed_features: tuple[DataFrame, list[str]] | None = None,
) -> DataFrame:
    """Train a challenger on the usable matches before ``cut_off`` and evaluate it against the serving version.

    The challenger is promoted only if its Brier score is strictly lower on the holdout set: the matches
    on or after both versions' cut-off dates. If that set is empty, the incumbent keeps serving. The first
    version in ``model_dir`` is always promoted. An incumbent without a cut-off date may have been
    trained on the holdout set, which biases the comparison in its favour.

    Returns the holdout matches with their features, ``old_probability`` and ``new_probability``.
    The job is idempotent: a rerun on the same results reuses the existing version and decision, so it
    resumes an interrupted run and never undoes a rollback. Raises ``InsufficientDataError`` if there
    are too few training rows.

    To reuse features across cut-offs, pass the result of ``get_complete_training_rows`` for the same
    matches and settings as ``precomputed_features``.
    """
    registry = ModelShelf(matches.sparkSession, model_dir)
    usable_rows, features = precomputed_features or get_complete_training_rows(
        matches, settings.features
    )
    challenger = _get_or_train_version(
        usable_rows.filter(F.col("match_date") < cut_off),
        features,
        cut_off,
        registry,
        settings,
    )
    prior_decision = next(
        (
            decision
            for decision in registry.decisions
            if decision.challenger == challenger.number
        ),
        None,
    )
    incumbent = (
        registry.serving
        if prior_decision is None
        else prior_decision.incumbent and registry.version(prior_decision.incumbent)
    )

    holdout_start = max(
        version.cut_off
        for version in (challenger, incumbent)
        if version and version.cut_off
    )
    holdout = usable_rows.filter(
        F.col("match_date") >= date.fromisoformat(holdout_start)
    )
    holdout = _with_probability(
        holdout, matches, registry, challenger, settings, "new_probability"
    )
    if incumbent is None:
        decision = Decision("saved", challenger.number, challenger=challenger.number)
        holdout = holdout.withColumn("old_probability", F.lit(None).cast("double"))
    else:
        holdout = materialize(
            _with_probability(
                holdout, matches, registry, incumbent, settings, "old_probability"
            )
        )
        decision = _compare_versions(holdout, incumbent.number, challenger.number)
    if prior_decision is None:
        registry.decide(decision)
        log.info("Version %d serves at %s: %s", decision.winner, model_dir, decision)
    return holdout


def _get_or_train_version(
    training: DataFrame,
    features: list[str],
    cut_off: date,
    registry: ModelShelf,
    settings: ModelSettings,
) -> Version:
    """Return the version trained on exactly these rows and settings, training and registering it if none exists."""
    row_checksum = tuple(
        training.select(
            F.count("*"), F.bit_xor(F.xxhash64("match_id", "is_draw", *features))
        ).first()
    )
    fingerprint = hashlib.sha256(
        repr((row_checksum, features, cut_off, settings)).encode()
    ).hexdigest()
    existing = next(
        (version for version in registry.versions if version.origin == fingerprint),
        None,
    )
    return existing or registry.add(
        DrawClassifier.of(features, settings).fit(training), cut_off, fingerprint
    )


def _with_probability(
    holdout: DataFrame,
    matches: DataFrame,
    registry: ModelShelf,
    version: Version,
    settings: ModelSettings,
    output_column: str,
) -> DataFrame:
    """Score the holdout set with a saved version, rebuilding the features if it was trained with different feature settings."""
    model = registry.load(version).setParams(predictionCol=output_column, membersCol="")
    if model.feature_settings == settings.features:
        return model.transform(holdout)
    rebuilt_features = match_features(
        with_market_probability(matches), model.feature_settings
    ).join(holdout, "match_id", "left_semi")
    return holdout.join(
        model.transform(rebuilt_features).select("match_id", output_column), "match_id"
    )


def _compare_versions(holdout: DataFrame, incumbent: int, challenger: int) -> Decision:
    # Decimal sums are exact, so versions with identical predictions tie regardless of summation order.
    errors = (
        squared_error(F.col(name), F.col("is_draw"))
        for name in ("old_probability", "new_probability")
    )
    row_count, old_sse, new_sse = holdout.select(
        F.count("*"), *(F.sum(error.cast("decimal(24, 18)")) for error in errors)
    ).first()
    if not row_count:
        return Decision("contest", incumbent, incumbent, challenger, judged_rows=0)
    winner = challenger if new_sse < old_sse else incumbent
    return Decision(
        "contest",
        winner,
        incumbent,
        challenger,
        float(old_sse / row_count),
        float(new_sse / row_count),
        row_count,
    )
