"""MLlib params shared by the draw estimator and its fitted model."""

from dataclasses import asdict, replace

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed

from matchframe.settings import FeatureSettings, ModelSettings, TreeSettings

# Maps each ``TreeSettings`` field to its param name.
TREE_PARAMS = {
    "trees": "numTrees",
    "max_depth": "maxDepth",
    "learning_rate": "learningRate",
    "row_share": "rowShare",
    "feature_share": "featureShare",
    "seed": "seed",
    "bins": "maxBins",
    "rows_per_task": "rowsPerTask",
}


def param(name: str, doc: str, converter=TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def settings_to_params(settings: ModelSettings) -> dict[str, object]:
    """Convert model settings to param values keyed by param name."""
    return {
        name: getattr(settings.trees, field) for field, name in TREE_PARAMS.items()
    } | {
        "numFolds": settings.split.folds,
        "foldSeed": settings.split.seed,
        "missingValue": settings.features.missing_value,
        "featureSettings": asdict(settings.features),
    }


class DrawParams(HasInputCols, HasLabelCol, HasPredictionCol, HasSeed):
    """``inputCols`` lists the features in order, ``labelCol`` is 1 for a draw or else 0, and ``seed`` seeds the trees."""

    idCol = param(
        "idCol",
        "column that identifies a row, by which rows are dealt to folds and tasks",
    )
    foldCol = param(
        "foldCol",
        "column that gives each row's fold from 0; if empty, the folds are dealt by foldSeed",
    )
    membersCol = param(
        "membersCol",
        "output column for the array of the members' probabilities; none if empty",
    )
    numFolds = param(
        "numFolds",
        "number of calibration folds, and so of members",
        TypeConverters.toInt,
    )
    foldSeed = param(
        "foldSeed", "seed by which rows are dealt to the folds", TypeConverters.toInt
    )
    numTrees = param("numTrees", "trees per member", TypeConverters.toInt)
    maxDepth = param("maxDepth", "greatest depth of a tree", TypeConverters.toInt)
    learningRate = param(
        "learningRate", "weight of each further tree", TypeConverters.toFloat
    )
    rowShare = param(
        "rowShare", "share of the rows that each tree samples", TypeConverters.toFloat
    )
    featureShare = param(
        "featureShare",
        "share of the features that each tree samples",
        TypeConverters.toFloat,
    )
    maxBins = param("maxBins", "candidate splits per feature", TypeConverters.toInt)
    rowsPerTask = param(
        "rowsPerTask", "training rows that a task holds at a time", TypeConverters.toInt
    )
    missingValue = param(
        "missingValue",
        "what stands in for a null or absent feature",
        TypeConverters.toFloat,
    )
    featureSettings = param(
        "featureSettings", "how the features were built, for the jobs that score", dict
    )

    def __init__(self) -> None:
        super().__init__()
        default_cols = {
            "labelCol": "is_draw",
            "idCol": "match_id",
            "predictionCol": "raw_probability",
        }
        self._setDefault(
            **default_cols,
            foldCol="",
            membersCol="members",
            **settings_to_params(ModelSettings())
        )

    def setParams(self, **kwargs: object):
        """Set params by name and return this instance."""
        return self._set(**kwargs)

    @property
    def features(self) -> list[str]:
        return self.getInputCols()

    @property
    def feature_settings(self) -> FeatureSettings:
        stored_settings = FeatureSettings(**self.getOrDefault(self.featureSettings))
        return replace(
            stored_settings, missing_value=self.getOrDefault(self.missingValue)
        )

    @property
    def tree_settings(self) -> TreeSettings:
        return TreeSettings(
            **{field: self.getOrDefault(name) for field, name in TREE_PARAMS.items()}
        )
