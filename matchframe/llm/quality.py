"""Score document quality with kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
fit to fixed-size normal equations that are accumulated across partitions. They are summed per
fold, so the same pass also provides the out-of-fold scores needed for isotonic calibration.
"""

import math
import operator
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import to_matrix
from matchframe.llm.frames import stored, sum_vectors_by_index

CHARACTER_CLASSES = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "stops",
    "exclamations",
    "symbols",
)
STATISTIC_NAMES = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_words",
    "short_words",
    "vocabulary_growth",
    "commonest_word",
    "stutters",
    "repeated_pairs",
    "repeated_lines",
)
NUM_FOLDS = 5
ROWS_PER_TASK = 20_000
ROWS_PER_BATCH = 1024

# Ridge scores are rounded to this many decimals for calibration, which bounds the size of the calibration map.
SCORE_DECIMALS = 3


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capitals" if category == "Lu" else "letters"
    if category[0] == "N":
        return "digits"
    if character.isspace():
        return "spaces"
    return (
        "stops"
        if character in ".,;:。、，"
        else "exclamations" if character in "!?" else "symbols"
    )


def _character_class_ratios(text: str, class_cache: np.ndarray) -> np.ndarray:
    """Return the fraction of characters in each class. ``class_cache`` stores the class of each code point seen."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    for code_point in np.unique(code_points[class_cache[code_points] < 0]):
        class_cache[code_point] = CHARACTER_CLASSES.index(
            _classify_character(chr(code_point))
        )
    return np.bincount(
        class_cache[code_points], minlength=len(CHARACTER_CLASSES)
    ) / max(len(text), 1)


def _word_statistics(text: str) -> list[float]:
    words = text.split() or [""]
    lines = [line for line in text.split("\n") if line] or [""]
    word_counts = Counter(words)
    num_words = len(words)
    word_lengths = np.fromiter(map(len, words), np.int64, num_words)
    return [
        math.log(num_words),
        math.log1p(word_lengths.sum() / num_words),
        math.log1p(num_words / len(lines)),
        np.count_nonzero(word_lengths <= 3) / num_words,
        math.log1p(len(word_counts)) / math.log1p(num_words),
        (max(word_counts.values()) - 1) / num_words,
        sum(map(operator.eq, words, words[1:])) / num_words,
        (num_words - 1 - len(set(zip(words, words[1:])))) / num_words,
        1 - len(set(lines)) / len(lines),
    ]


def document_statistics(text: Column | str) -> Column:
    """Compute the full text's statistics as finite values in ``STATISTIC_NAMES`` order. Null text is treated as empty."""

    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class_cache = np.full(sys.maxunicode + 1, -1, np.int8)
        for batch in batches:
            texts = (value.as_py() or "" for value in batch)
            rows = [
                [*_character_class_ratios(text, class_cache), *_word_statistics(text)]
                for text in texts
            ]
            yield pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(compute_statistics, "array<double>")(text)


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, with a trailing intercept term of 1."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map for the kernel ``exp(-sum(((x - y) / bandwidths) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), num_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, num_features),
        )

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        cosines = np.cos(
            to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )

    def times(self, statistics: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the features by ``weights`` in batches, to avoid materialising the full feature matrix."""
        starts = range(0, max(len(statistics), 1), ROWS_PER_BATCH)
        return np.concatenate(
            [
                self(statistics.slice(start, ROWS_PER_BATCH)) @ weights
                for start in starts
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1, given the output of ``document_statistics``."""

        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features.times(batch, self.weights),
                    self.ridge_scores,
                    self.probabilities,
                )
            )

        return F.arrow_udf(predict_probability, "double")(statistics)


def fit_quality_model(
    examples: DataFrame,
    statistics_column: str = "statistics",
    label_column: str = "quality",
    num_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on all ``examples`` labelled 0 or 1. ``bandwidth`` is in standard deviations of each statistic.

    Rows with any other label or with null statistics are dropped, and duplicate rows each count.
    Identical texts are assigned to the same fold. If only one label occurs, every score equals
    that label; with no examples, every score is 0.5.
    """
    selected_df = examples.select(
        F.col(statistics_column).alias("statistics"), F.col(label_column).alias("label")
    )
    labelled_df = selected_df.selectExpr(
        "statistics",
        "double(label) AS label",
        f"pmod(xxhash64(statistics), {NUM_FOLDS}) AS fold",
    )
    labelled_df = stored(
        labelled_df.filter("label IN (0, 1) AND statistics IS NOT NULL")
    )
    stddevs = (
        F.stddev_pop(F.col("statistics")[index])
        for index in range(len(STATISTIC_NAMES))
    )
    num_rows, positive_rate, *stddevs = labelled_df.agg(
        F.count("*"), F.avg("label"), *stddevs
    ).first()
    feature_map = FourierFeatures.draw(
        bandwidth * np.array([max(stddev or 0, 0.01) for stddev in stddevs]),
        num_features,
        seed,
    )
    if positive_rate in (None, 0, 1):
        return QualityModel(
            feature_map,
            np.zeros(num_features + 1),
            np.zeros(1),
            np.array([0.5 if positive_rate is None else positive_rate]),
        )

    labelled_df = labelled_df.repartition(math.ceil(num_rows / ROWS_PER_TASK))
    equations_by_fold = _build_normal_equations(labelled_df, feature_map)
    total_equations = equations_by_fold.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total_equations - fold_equations, penalty)
            for fold_equations in equations_by_fold
        ]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_equations, penalty),
        *_fit_calibration(labelled_df, feature_map, out_of_fold_weights),
    )


def _build_normal_equations(
    labelled_df: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return each fold's feature Gram matrix, with the feature-label products appended as the last column."""
    dim = len(feature_map.phases) + 1

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch.slice(start, ROWS_PER_BATCH)
            rows = np.column_stack([feature_map(chunk["statistics"]), chunk["label"]])
            folds = chunk["fold"].to_numpy()
            for fold in range(NUM_FOLDS):
                fold_rows = rows[folds == fold]
                yield fold, (fold_rows.T @ fold_rows)[:-1].ravel()

    return sum_vectors_by_index(
        labelled_df, compute_partial_sums, (NUM_FOLDS, dim * (dim + 1))
    ).reshape(NUM_FOLDS, dim, dim + 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    labelled_df: DataFrame,
    feature_map: FourierFeatures,
    out_of_fold_weights: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Fit an isotonic regression from out-of-fold ridge scores to the positive rate, and return its breakpoints."""

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = feature_map.times(statistics, out_of_fold_weights.T)[
            np.arange(len(folds)), folds.to_numpy()
        ]
        return pa.array(scores.clip(-1, 2).round(SCORE_DECIMALS))

    scored_df = labelled_df.select(
        "label",
        F.arrow_udf(score_out_of_fold, "double")("statistics", "fold").alias(
            "features"
        ),
    )
    binned_df = scored_df.groupBy("features").agg(
        F.avg("label").alias("label"), F.count("*").alias("rows")
    )
    isotonic_model = IsotonicRegression(weightCol="rows").fit(binned_df.coalesce(1))
    return (
        isotonic_model.boundaries.toArray(),
        isotonic_model.predictions.toArray().clip(0, 1),
    )
