"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two classes and has its own
naive Bayes classifier over hashed byte n-grams. The predicted language is the one with the nearest
codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which weights each bit by its
training accuracy for that language. Training takes three aggregation passes over the labelled texts.
N-grams are counted per bit rather than per language, so model size is logarithmic in the number of languages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import flatten_to_bytes, iter_batch_slices
from matchframe.llm.frames import stored, sum_vectors_by_index

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4, 6)
HASH_BUCKET_BITS = 18
BYTES_AT_ONCE = 1 << 16

# Up to this many languages, use an exhaustive code with one bit for every possible binary split.
MAX_EXHAUSTIVE_LANGUAGES = 6

# Weight of the uniform distribution mixed into each n-gram distribution, to avoid zero probabilities.
SMOOTHING = 0.05

# Scores are averaged as if the text had this many extra neutral bytes, which lowers confidence on short texts.
PRIOR_BYTES = 4

# Log odds that a bit's classifier assigns to a typical text in the languages closest to its decision boundary.
TYPICAL_MARGIN = 6.0


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one -1/1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        return (
            np.arange(1, 2 ** max(num_languages - 1, 0))
            >> np.arange(num_languages)[:, None]
            & 1
        ) * 2.0 - 1
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row index, hash buckets)`` for all n-grams of the lowercased texts, in chunks of bounded size."""
    max_order = max(NGRAM_ORDERS)
    masks = np.array([[(1 << 8 * order) - 1] for order in NGRAM_ORDERS], np.uint64)
    for batch_slice in iter_batch_slices(texts, 16 * BYTES_AT_ONCE):
        lowercased = pc.utf8_lower(texts[batch_slice].cast(pa.string()).fill_null(""))
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise("", lowercased, " " * (max_order + 1), " ")
        )
        byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        for row, (start, end) in enumerate(
            pairwise(offsets.tolist()), batch_slice.start
        ):
            for chunk_start in range(start, end - max_order - 2, BYTES_AT_ONCE):
                ngrams = (
                    byte_windows[
                        chunk_start : min(
                            chunk_start + BYTES_AT_ONCE, end - max_order - 2
                        )
                    ]
                    & masks
                )
                ngrams *= np.uint64(0x9E3779B97F4A7C15)
                yield row, (ngrams >> np.uint64(64 - HASH_BUCKET_BITS)).view(
                    np.int64
                ).ravel()


def _sum_ngram_weights(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum of n-gram weights per bit, and its n-gram count."""
    sums = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros((len(texts), 1))
    for row, buckets in _hash_ngrams(texts):
        sums[row] += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        ngram_counts[row] += len(buckets)
    return sums, ngram_counts


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the log odds that each bit is 1, for each text."""
    sums, ngram_counts = _sum_ngram_weights(texts, weights)
    return sums / (ngram_counts + PRIOR_BYTES * len(NGRAM_ORDERS))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray
    ngram_weights: np.ndarray
    bit_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities; the nearest codeword gets the highest."""
        loss_if_one = np.logaddexp(0, -margins)
        loss_if_zero = np.logaddexp(0, margins)
        losses = (
            loss_if_one @ (self.bit_weights * (self.code > 0)).T
            + loss_if_zero @ (self.bit_weights * (self.code < 0)).T
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def identify(self, text: Column | str, min_score_ratio: float = 1.5) -> Column:
        """Classify the full text, returning a struct of ``language``, ``score`` (0 to 1) and an ``ambiguous`` flag.

        A prediction is ambiguous unless its score is at least ``min_score_ratio`` times the runner-up's. Ties are
        broken by language name. A text that is null or has no letters is ``und``, scores 0 and is ambiguous.
        """

        def predict_language(texts: pa.Array) -> pa.Array:
            probabilities = self.decode(_compute_margins(texts, self.ngram_weights))
            second_score, top_score = np.sort(
                np.pad(probabilities, ((0, 0), (1, 0))), axis=1
            )[:, -2:].T
            top_languages = pa.array(self.languages).take(probabilities.argmax(axis=1))
            languages = pc.if_else(_has_letter(texts), top_languages, UNDETERMINED)
            is_identified = pc.not_equal(languages, UNDETERMINED).to_numpy(
                zero_copy_only=False
            )
            fields = [
                languages,
                pa.array(top_score * is_identified),
                pa.array(~is_identified | (top_score < min_score_ratio * second_score)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["language", "score", "ambiguous"]
            )

        return F.arrow_udf(
            predict_language,
            "struct<language: string, score: double, ambiguous: boolean>",
        )(text)


def fit_language_model(
    examples: DataFrame,
    examples_per_language: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    most_languages: int = 1024,
) -> LanguageModel:
    """Fit a model on the full texts of the examples that have a label and contain at least one letter.

    Training uses a bounded sample: up to roughly ``examples_per_language`` rows for each of the
    ``most_languages`` most frequent labels, selected by a hash of id and text. A dirty, high-cardinality
    label column therefore still yields a model, but the rarest labels are never predicted. Languages are
    weighted equally, and duplicate rows count separately. A single-language model predicts that language for
    every text with a letter, and a model with no languages always predicts ``und``. Other columns are ignored.
    """
    sampling_hash = (
        F.pmod(F.xxhash64(id_column, text_column), F.lit(2**52)) / 2**52
    ).alias("lot")
    labelled_df = examples.select(
        F.col(text_column).alias("text"),
        F.col(label_column).alias("label"),
        sampling_hash,
    )
    label_counts_df = labelled_df.filter("label IS NOT NULL").groupBy("label").count()
    label_counts_df = stored(
        label_counts_df.orderBy(F.desc("count"), "label").limit(most_languages)
    )
    sampled_df = labelled_df.join(F.broadcast(label_counts_df), "label").filter(
        F.col("lot") * F.col("count") < examples_per_language
    )
    labelled_df = stored(
        sampled_df.filter(F.col("text").rlike(r"\p{L}")).select("text", "label")
    )
    bytes_per_label = dict(
        labelled_df.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    languages = tuple(sorted(bytes_per_label)) or (UNDETERMINED,)
    code = build_codewords(len(languages))
    label_to_index = {label: index for index, label in enumerate(languages)}
    if len(languages) == 1:
        return LanguageModel(
            languages, code, np.zeros((1 << HASH_BUCKET_BITS, 0), np.float32), code
        )

    def group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
        for label in batch["label"].unique():
            yield label_to_index[label.as_py()], batch["text"].filter(
                pc.equal(batch["label"], label)
            )

    # Correct for class imbalance with integer weights, so that the sums are exact in any aggregation order.
    class_weights = [max(2**36 // bytes_per_label[label], 1) for label in languages]
    group_masks = np.column_stack([code > 0, np.ones(len(languages))])

    def count_ngrams_per_group(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        counts_by_language = {
            language: _count_ngrams(texts, class_weights[language])
            for language, texts in group_by_language(batch)
        }
        language_indices = np.repeat(
            list(counts_by_language),
            [len(buckets) for buckets, _ in counts_by_language.values()],
        )
        buckets, counts = map(np.concatenate, zip(*counts_by_language.values()))
        for group, mask in enumerate(group_masks.T):
            yield group, np.bincount(
                buckets, counts * mask[language_indices], 1 << HASH_BUCKET_BITS
            )

    log_ratios, seen_mask = _log_likelihood_ratios(
        sum_vectors_by_index(
            labelled_df,
            count_ngrams_per_group,
            (group_masks.shape[1], 1 << HASH_BUCKET_BITS),
        )
    )

    def sum_log_ratios(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for language, texts in group_by_language(batch):
            yield language, np.hstack(_sum_ngram_weights(texts, log_ratios)).sum(axis=0)

    totals = sum_vectors_by_index(labelled_df, sum_log_ratios, group_masks.shape)
    weights = (
        _center_log_ratios(log_ratios, totals[:, :-1] / totals[:, -1:], code)
        * seen_mask[:, None]
    )

    def count_correct_bits(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for language, texts in group_by_language(batch):
            yield language, (_compute_margins(texts, weights) * code[language] > 0).sum(
                axis=0
            )

    correct_counts = (
        sum_vectors_by_index(labelled_df, count_correct_bits, code.shape) + 1
    )
    return LanguageModel(
        languages,
        code,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def _count_ngrams(texts: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty hash buckets of the texts' n-grams, and their counts multiplied by ``scale``."""
    counts = np.zeros(1 << HASH_BUCKET_BITS)
    for _, buckets in _hash_ngrams(texts):
        np.add.at(counts, buckets, float(scale))
    nonzero_buckets = np.flatnonzero(counts > 0)
    return nonzero_buckets, counts[nonzero_buckets]


def _log_likelihood_ratios(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood ratio per bucket and bit, and a mask of the buckets seen in training.

    ``counts`` has one row for each bit's positive class, followed by a row of totals over all languages.
    """

    def smooth(class_counts: np.ndarray) -> np.ndarray:
        return (1 - SMOOTHING) * class_counts / class_counts.sum() + SMOOTHING / len(
            class_counts
        )

    log_ratios = np.empty((counts.shape[1], len(counts) - 1), np.float32)
    for bit, positive_counts in enumerate(counts[:-1]):
        log_ratios[:, bit] = np.log(
            smooth(positive_counts) / smooth(counts[-1] - positive_counts)
        )
    return log_ratios, counts[-1] > 0


def _center_log_ratios(
    log_ratios: np.ndarray, language_means: np.ndarray, code: np.ndarray
) -> np.ndarray:
    """Shift and scale each bit so its decision boundary is midway between the closest ``language_means`` of each class."""
    language_means = language_means.astype(np.float32)
    min_positive = np.where(code > 0, language_means, np.inf).min(axis=0)
    max_negative = np.where(code < 0, language_means, -np.inf).max(axis=0)
    return (2 * log_ratios - min_positive - max_negative) * (
        TYPICAL_MARGIN / np.maximum(min_positive - max_negative, 0.1)
    )
