"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight measures how much more
likely its n-grams are in the target, and adding Gumbel noise to the weights turns top-k selection into
sampling without replacement. Weights and scores are fixed-point integers (thousandths of a natural
logarithm), so sums do not depend on aggregation order.

Each text is scanned once: separators are collapsed to single spaces, and an overlapping regex search
finds the span of each n-gram. Only the bucket indices are retained, so no text is shuffled.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import flatten_to_bytes, lengths_to_offsets
from matchframe.llm.frames import document_key, stored, sum_vectors_by_index, utf8_bytes
from matchframe.operators.ordering import with_row_number

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
MULTI_SPACE_PATTERN = re.compile(rb"  +")

FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes each n-gram of 1 to ``longest`` words into one of ``buckets`` using CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= 1 << 24:
            raise ValueError(
                "Features need at least one word, and between 1 and 2^24 buckets."
            )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def of(self, text_column: str) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``buckets`` (the bucket indices packed as bytes)."""
        num_buckets = self.buckets
        dtype = self.dtype
        orders = range(1, self.longest + 1)
        result_type = pa.struct(
            {"n_words": pa.int64(), "n_features": pa.int64(), "buckets": pa.binary()}
        )

        def extract_features(texts: pa.Array) -> pa.Array:
            patterns = [ngram_pattern(order) for order in orders]
            rows = []
            for text in texts.to_pylist():
                normalized = MULTI_SPACE_PATTERN.sub(
                    b" ", text.translate(NORMALIZATION_TABLE)
                )
                hashes_by_order = [
                    hash_ngrams(pattern, normalized) for pattern in patterns
                ]
                buckets = (np.concatenate(hashes_by_order) % num_buckets).astype(dtype)
                rows.append((len(hashes_by_order[0]), len(buckets), buckets.tobytes()))
            return pa.array(rows, result_type)

        return F.arrow_udf(
            extract_features, "struct<n_words: long, n_features: long, buckets: binary>"
        )(utf8_bytes(text_column))

    def histogram(self, features_df: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all rows. Tasks send only their partial sums."""

        def count_buckets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            yield 0, np.bincount(
                flatten_to_bytes(batch["buckets"])[0].view(self.dtype),
                minlength=self.buckets,
            )

        return sum_vectors_by_index(
            features_df.select("buckets"), count_buckets, (1, self.buckets)
        )[0]

    def mean_gain(self, buckets: Column | str, log_ratios: np.ndarray) -> Column:
        """Return the mean log ratio of a row's ``buckets``, rounded down, or 0 if the row has no features."""

        def average_log_ratios(packed_buckets: pa.Array) -> pa.Array:
            data, byte_offsets = flatten_to_bytes(packed_buckets)
            row_offsets = byte_offsets // self.dtype.itemsize
            sums = np.diff(
                lengths_to_offsets(log_ratios[data.view(self.dtype)])[row_offsets]
            )
            return pa.array(sums // np.maximum(np.diff(row_offsets), 1))

        return F.arrow_udf(average_log_ratios, "long")(buckets)


def ngram_pattern(num_words: int) -> "regex.Pattern":
    """Compile a regex matching ``num_words`` whole words. Lookarounds keep overlapping matches on word boundaries."""
    return regex.compile(
        rb"(?<![^ ])" + b" ".join([rb"[^ ]+"] * num_words) + rb"(?![^ ])"
    )


def hash_ngrams(pattern: "regex.Pattern", normalized_text: bytes) -> np.ndarray:
    """Return the CRC-32 of every match, including overlapping ones."""
    return np.fromiter(
        map(
            zlib.crc32,
            map(itemgetter(0), pattern.finditer(normalized_text, overlapped=True)),
        ),
        np.uint32,
    )


def bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    smoothed_target = target_counts + 1
    smoothed_corpus = corpus_counts + 1
    ratios = (
        smoothed_target
        * smoothed_corpus.sum()
        / (smoothed_corpus * smoothed_target.sum())
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int32
    )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    percent: float = 10,
    least_words: int = 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, 1-based ``rank``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``weight`` is the mean log ratio of the document's features, and ``score`` adds noise that depends
    only on ``seed`` and the id. Among documents with at least ``least_words`` words, the top ``percent``
    by score are sampled, with the count rounded down; ties go to the smaller id.

    Null and empty texts have no features and a weight of 0, and texts are never truncated. An empty
    target is treated as a uniform distribution over buckets, and empty ``docs`` produce no rows. A null
    id gets the same noise as an empty string and sorts last in ties. Duplicate rows are counted and
    ranked separately. Other columns in either DataFrame are ignored.
    """
    ranked_df = _score_and_rank(
        docs, target, features, percent, least_words, seed, id_column, text_column
    )
    return ranked_df.select(
        F.col("document.id").alias(id_column),
        "n_words",
        "n_features",
        "weight",
        "score",
        "rank",
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    percent: float = 10,
    least_words: int = 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows sampled by ``rank_by_importance``. If a duplicate row is sampled, all copies are returned."""
    sampled_df = _score_and_rank(
        docs, target, features, percent, least_words, seed, id_column, text_column
    ).filter("rank > 0")
    keyed_df = docs.select(
        document_key(id_column, text_column).alias("document"),
        F.struct("*").alias("row"),
    )
    return keyed_df.join(sampled_df, "document", "left_semi").select("row.*")


def _score_and_rank(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams,
    percent: float,
    least_words: int,
    seed: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must lie between 0 and 100 percent.")
    doc_key = document_key(id_column, text_column).alias("document")
    features_col = features.of(text_column).alias("found")
    features_df = stored(
        docs.select(doc_key, features_col).select("document", "found.*")
    )
    log_ratios = bucket_log_ratios(
        features.histogram(target.select(features_col).select("found.*")),
        features.histogram(features_df),
    )

    weighted_df = features_df.withColumn(
        "weight", features.mean_gain("buckets", log_ratios)
    ).drop("buckets")
    scored_df = stored(
        weighted_df.withColumn(
            "score", F.col("weight") + _gumbel_noise(F.col("document.id"), seed)
        )
    )
    has_min_words = F.col("n_words") >= least_words
    sample_size = (
        scored_df.filter(has_min_words).count() * Fraction(str(percent)) // 100
    )
    numbered_df = with_row_number(
        scored_df.filter(has_min_words), [F.desc("score"), "document"], "rank"
    )
    ranked_df = numbered_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return ranked_df.unionByName(
        scored_df.filter(~has_min_words), allowMissingColumns=True
    )


def _gumbel_noise(name: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), name.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))
