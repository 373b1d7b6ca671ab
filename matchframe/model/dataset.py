"""The dataset used to train and evaluate a model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchframe.model.boosting import to_weighted_examples, count_classes
from matchframe.model.ensemble import DrawModel, fit_ensemble
from matchframe.operators.features import get_complete_training_rows
from matchframe.operators.splits import with_split
from matchframe.session import materialize
from matchframe.settings import ModelSettings


@dataclass(frozen=True)
class Dataset:
    """Materialized complete rows with ``split_name`` and ``fold`` columns, and the model's ordered feature names."""

    rows: DataFrame
    features: list[str]
    settings: ModelSettings

    @classmethod
    def of(
        cls,
        matches: DataFrame,
        settings: ModelSettings = ModelSettings(),
        by: str | None = None,
    ) -> "Dataset":
        """Build features from all matches, then split the rows globally or within each non-null value of ``by``."""
        return cls.of_usable(
            *get_complete_training_rows(matches, settings.features, [by] if by else []),
            settings,
            by,
        )

    @classmethod
    def of_usable(
        cls,
        complete_df: DataFrame,
        features: list[str],
        settings: ModelSettings = ModelSettings(),
        by: str | None = None,
    ) -> "Dataset":
        """Build a dataset from the output of ``get_complete_training_rows``, splitting it as in ``of``."""
        group_cols = [by] if by else []
        filtered_df = complete_df.filter(f"{by} IS NOT NULL") if by else complete_df
        split_df = with_split(
            filtered_df.select("match_id", "is_draw", *group_cols),
            settings.split,
            group_cols,
        )
        return cls(
            materialize(
                filtered_df.join(split_df.drop("is_draw", *group_cols), "match_id")
            ),
            features,
            settings,
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.filter("split_name = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split_name = 'test'")

    def examples(self) -> DataFrame:
        """Return all rows as weighted examples, with class weights computed from the training split."""
        return to_weighted_examples(
            self.rows, self.features, count_classes(self.training)
        )

    def fit(self) -> DrawModel:
        """Fit the calibrated ensemble on the training split."""
        return fit_ensemble(self.training, self.features, self.settings)
