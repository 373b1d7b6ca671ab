"""A calibrated ensemble: matches with a predicted probability of 40% end in a draw about 40% of the time.

Each member is trained on all folds but one, then calibrated on the held-out fold by isotonic regression
of observed draws on its scores. The model predicts the mean probability of its members. The ensemble is a
single MLlib estimator, so it can be used as a ``Pipeline`` stage or tuned with a ``CrossValidator``.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.evaluation import pushdown_barrier
from matchframe.model.boosting import (
    to_weighted_examples,
    to_matrix,
    count_classes,
    fit_forests,
)
from matchframe.model.params import DrawParams, settings_to_params
from matchframe.model.trees import Forest
from matchframe.operators.isotonic import fit_isotonic
from matchframe.operators.metrics import count_by_probability
from matchframe.operators.splits import with_split
from matchframe.session import create_local_dataframe, materialize, temporary_scratch
from matchframe.settings import FeatureSettings, ModelSettings, SplitSettings

MEMBER_SCHEMA = """member int, feature array<array<bigint>>, threshold array<array<double>>,
    leaf array<array<double>>, scores array<double>, levels array<double>"""


class InsufficientDataError(ValueError):
    """Raised when the training data cannot provide a draw and a non-draw for every fold."""


class EnsembleMember(NamedTuple):
    """A boosted forest and its calibration curve, which linearly interpolates probability ``levels`` at ``scores``."""

    trees: Forest
    scores: np.ndarray
    levels: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.scores(values), self.scores, self.levels).clip(0, 1)


class DrawModel(Model, DrawParams, MLReadable, MLWritable):
    """The fitted ensemble. ``transform`` reads features by name and adds per-member probabilities and their mean."""

    def __init__(self, members: Sequence[EnsembleMember] = ()):
        super().__init__()
        self.members = list(members)

    def _transform(self, df: DataFrame) -> DataFrame:
        members = self.members

        def score(features: pa.Array) -> pa.Array:
            probs = np.column_stack(
                [member.probabilities(to_matrix(features)) for member in members]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(probs) + 1, dtype=np.int32) * len(members), probs.ravel()
            )

        feature_array = impute_features(df, self.features, self.feature_settings)
        member_probs = pushdown_barrier(
            F.arrow_udf(score, "array<double>")(feature_array)
        )
        scored_df = df.select(F.struct("*").alias("row"), member_probs.alias("each"))
        mean_prob = sum(F.col("each")[i] for i in range(len(members))) / len(members)
        output_cols = {
            self.getOrDefault(self.membersCol): F.col("each"),
            self.getPredictionCol(): mean_prob,
        }
        columns = {name: F.col("row")[name] for name in df.columns} | output_cols
        return scored_df.select(
            *(column.alias(name) for name, column in columns.items() if name)
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class DrawClassifier(
    Estimator[DrawModel], DrawParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits the ensemble on all input rows, deriving the folds and class weight from them.

    The fitted model does not depend on row order. ``fit`` raises ``InsufficientDataError`` if a class has
    fewer rows than there are folds, and fails on a label other than 0 or 1.
    """

    def __init__(self, **kwargs: object):
        super().__init__()
        self.setParams(**kwargs)

    @classmethod
    def of(
        cls, features: Sequence[str], settings: ModelSettings = ModelSettings()
    ) -> "DrawClassifier":
        return cls(inputCols=list(features), **settings_to_params(settings))

    def _fit(self, df: DataFrame) -> DrawModel:
        spark = df.sparkSession
        num_folds = self.getOrDefault(self.numFolds)
        split_settings = SplitSettings(
            Fraction(0), num_folds, self.getOrDefault(self.foldSeed)
        )
        feature_aliases = [f"feature_{i}" for i in range(len(self.features))]
        with temporary_scratch(spark):
            train_df = materialize(self._under_own_names(df, feature_aliases))
            class_counts = count_classes(train_df)
            if min(class_counts) < num_folds:
                raise InsufficientDataError(
                    f"Training needs at least {num_folds} draws and as many other matches."
                )
            if "fold" not in train_df.columns:
                train_df = materialize(with_split(train_df, split_settings))
            examples = to_weighted_examples(train_df, feature_aliases, class_counts)
            forests = fit_forests(
                examples,
                [f"fold <> {fold}" for fold in range(num_folds)],
                self.tree_settings,
            )
            return self._copyValues(DrawModel(_calibrate_forests(forests, examples)))

    def _under_own_names(
        self, df: DataFrame, feature_aliases: Sequence[str]
    ) -> DataFrame:
        if missing_cols := [name for name in self.features if name not in df.columns]:
            raise ValueError(
                f"The training rows lack the features {', '.join(missing_cols)}."
            )
        label = F.col(self.getLabelCol()).cast("double")
        fold_col = self.getOrDefault(self.foldCol)
        label_error = F.raise_error(f"{self.getLabelCol()} must be 0 or 1.")
        feature_array = impute_features(df, self.features, self.feature_settings)
        return df.select(
            F.col(self.getOrDefault(self.idCol)).alias("match_id"),
            F.when(label.isin(0, 1), label.cast("int"))
            .otherwise(label_error)
            .alias("is_draw"),
            *([F.col(fold_col).alias("fold")] if fold_col else []),
            *(feature_array[i].alias(name) for i, name in enumerate(feature_aliases)),
        )


def _calibrate_forests(
    forests: Sequence[Forest], examples: DataFrame
) -> list[EnsembleMember]:
    """Calibrate each forest with isotonic regression on its held-out fold."""

    def score(features: pa.Array, fold: pa.Array) -> pa.Array:
        values = to_matrix(features)
        scores = np.empty(len(fold))
        for fold_id, forest in enumerate(forests):
            held_out = fold.to_numpy() == fold_id
            scores[held_out] = forest.scores(values[held_out])
        return pa.array(scores)

    calibration_df = examples.where(
        F.col("fold").isin(*range(len(forests)))
    ).withColumn("fold", F.col("fold").cast("int"))
    scored_df = calibration_df.withColumn(
        "draw_prob", F.arrow_udf(score, "double")("features", "fold")
    )
    steps_pdf = (
        fit_isotonic(count_by_probability(scored_df, ["fold"]), ["fold"])
        .toArrow()
        .to_pandas()
    )
    curves = [curve for _, curve in steps_pdf.sort_values("lowest").groupby("fold")]
    if len(curves) < len(forests):
        raise InsufficientDataError("Every fold needs rows to calibrate on.")
    return [
        EnsembleMember(
            forest,
            curve[["lowest", "highest"]].to_numpy().ravel(),
            curve["level"].to_numpy().repeat(2),
        )
        for forest, curve in zip(forests, curves)
    ]


class _ModelWriter(MLWriter):
    """Saves the model's params alongside a Parquet table with one row per member."""

    def __init__(self, model: DrawModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        members = self.model.members
        records = []
        for member_id, (forest, scores, levels) in enumerate(members):
            arrays = forest._asdict() | {"scores": scores, "levels": levels}
            records.append(
                {"member": member_id}
                | {name: array.tolist() for name, array in arrays.items()}
            )
        create_local_dataframe(self.sparkSession, records, MEMBER_SCHEMA).write.parquet(
            f"{path}/members"
        )
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, {"members": len(members)}
        )


class _ModelReader(MLReader):
    def load(self, path: str) -> DrawModel:
        def deserialize_member(record: dict) -> EnsembleMember:
            forest = Forest(*(np.array(record[name]) for name in Forest._fields))
            return EnsembleMember(
                forest, np.array(record["scores"]), np.array(record["levels"])
            )

        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        records = (
            self.sparkSession.read.parquet(f"{path}/members")
            .toArrow()
            .sort_by("member")
            .to_pylist()
        )
        if len(records) != metadata["members"]:
            raise ValueError(f"The model at {path} is incomplete; train it again.")
        model = DrawModel([deserialize_member(record) for record in records])._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def impute_features(
    df: DataFrame, features: Sequence[str], settings: FeatureSettings
) -> Column:
    """Return the features as an array column, imputing ``missing_value`` for nulls and missing columns."""
    feature_exprs = (f"`{name}`" if name in df.columns else "NULL" for name in features)
    return F.array(
        *(
            F.expr(f"coalesce(double({expr}), {settings.missing_value}D)")
            for expr in feature_exprs
        )
    )


def fit_ensemble(
    train_df: DataFrame,
    features: Sequence[str],
    settings: ModelSettings = ModelSettings(),
) -> DrawModel:
    """Fit the ensemble on training rows that already have a ``fold`` column."""
    return DrawClassifier.of(features, settings).setParams(foldCol="fold").fit(train_df)


def with_out_of_fold_probability(scored_df: DataFrame) -> DataFrame:
    """Set each training row's ``raw_probability`` to the prediction of the member that held out its fold."""
    return scored_df.withColumn(
        "raw_probability", F.expr("coalesce(get(members, fold), raw_probability)")
    )
