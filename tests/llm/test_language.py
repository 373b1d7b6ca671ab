import random
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from matchframe.llm import language
from matchframe.llm.language import build_codewords, fit_language_model
from matchframe.llm.queries import document_languages, train_language_model
from tests.llm.odd_rows import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, random_text
from tests.support import make_df, collect_tuples

# Synthetic languages; each shares half of its alphabet with each adjacent language.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzжшщ"[3 * i : 3 * i + 6] for i in range(8)
}


def random_language_text(lang: str, num_words: int, seed: int) -> str:
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(2, 6)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, random_language_text(lang, 60, seed), lang)
        for lang in ALPHABETS
        for seed in range(200 if lang == "l0" else 25)
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, (1, None, "l1"), (2, "123", "digits"), (None, "abc", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def identify_languages(spark, model, texts: list[str]) -> list[tuple]:
    df = make_df(spark, "text string", zip(texts))
    return collect_tuples(
        df.select(model.identify("text").alias("found")).select("found.*")
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 100])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= 0.28 * codewords.shape[1]
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_bit_errors_and_ignores_zero_weight_bits(model):
    margins = 3 * model.code
    margins[:, :4] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(8))
    margins[:, :4] *= 100
    assert model.decode(margins).argmax(axis=1).tolist() != list(range(8))
    masked_model = replace(
        model, bit_weights=model.bit_weights * (np.arange(model.code.shape[1]) >= 4)
    )
    assert masked_model.decode(margins).argmax(axis=1).tolist() == list(range(8))


def test_identifies_unseen_texts_and_flags_mixed_languages_as_ambiguous(spark, model):
    predictions = identify_languages(
        spark,
        model,
        [random_language_text(lang, 25, seed=-1).upper() for lang in ALPHABETS],
    )
    assert [(lang, ambiguous) for lang, _, ambiguous in predictions] == [
        (lang, False) for lang in ALPHABETS
    ]
    mixed_text = (
        f"{random_language_text('l1', 300, -1)} {random_language_text('l5', 300, -1)}"
    )
    assert [
        ambiguous
        for *_, ambiguous in identify_languages(
            spark, model, [mixed_text, "蹴球団の試合は引き分けでした"]
        )
    ] == [True, True]


def test_long_text_is_not_truncated(spark, model):
    assert (
        identify_languages(
            spark,
            model,
            [
                f"{random_language_text('l2', 20_000, 0)} {random_language_text('l6', 60_000, 0)}"
            ],
        )[0][0]
        == "l6"
    )


def test_only_languages_over_example_limit_are_downsampled(spark, examples, model):
    assert np.array_equal(
        fit_language_model(examples.repartition(5), 200).ngram_weights,
        model.ngram_weights,
    )
    sampled_model = fit_language_model(examples, examples_per_language=30)
    assert not np.array_equal(sampled_model.ngram_weights, model.ngram_weights)
    predictions = identify_languages(
        spark,
        sampled_model,
        [random_language_text(lang, 25, seed=-1) for lang in ALPHABETS],
    )
    assert [lang for lang, *_ in predictions] == list(ALPHABETS)


def test_held_out_documents_are_identified_accurately(spark, medium_tables):
    predictions = document_languages(spark, medium_tables).toArrow().to_pandas()
    test_set = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_tables}/documents.parquet")
    )
    assert len(test_set) > 150 and (test_set.lang_pred == test_set.lang).mean() >= 0.98
    assert predictions.score.between(0, 1).all() and predictions.ambiguous.mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        (n, "some words", "seen" if zlib.crc32(str(n).encode()) % 5 else "unseen")
        for n in range(40)
    ]
    assert identify_languages(
        spark, train_language_model(make_df(spark, DOCUMENTS_SCHEMA, rows)), ["any"]
    ) == [("seen", 1.0, False)]


def test_edge_case_documents_without_letters_are_undetermined(odd_docs, model):
    predictions = collect_tuples(
        odd_docs.select(model.identify("text").alias("found")).select("found.*")
    )
    for (_, text), prediction in zip(EDGE_CASE_DOCUMENTS, predictions, strict=True):
        assert (
            prediction[0] in ALPHABETS
            if any(map(str.isalpha, text or ""))
            else prediction == ("und", 0, True)
        )


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    assert identify_languages(spark, fit_language_model(no_docs), ["words"]) == [
        ("und", 0, True)
    ]


def test_fit_supports_hundreds_of_labels_and_respects_language_limit(spark, examples):
    df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, random_text(40, seed=n, vocabulary=10**6), f"label {n}")
            for n in range(300)
        ],
    )
    predictions_df = df.select(
        "lang", fit_language_model(df.coalesce(2)).identify("text")["language"]
    )
    assert (
        sum(label == predicted for label, predicted in collect_tuples(predictions_df))
        >= 297
    )
    assert fit_language_model(examples.union(df), most_languages=8).languages == tuple(
        ALPHABETS
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(
            spark, DOCUMENTS_SCHEMA, [(1, "same words", "zu"), (2, "same words", "af")]
        )
    )
    assert identify_languages(spark, tied_model, ["same words"]) == [("af", 0.5, True)]


def test_scores_match_reference(spark):
    def hash_ngrams(text: str) -> list[int]:
        padded = f" {text.lower()}{' ' * 8}".encode()
        ngrams = (
            padded[start : start + order]
            for start in range(len(padded) - 8)
            for order in language.NGRAM_ORDERS
        )
        return [
            (int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64) >> 46
            for ngram in ngrams
        ]

    langs = ["l0", "l1", "l2"]
    codewords = build_codewords(3)
    texts = [
        [random_language_text(lang, 30, seed) for seed in range(3 + 4 * i)]
        for i, lang in enumerate(langs)
    ]
    buckets = [
        [bucket for text in lang_texts for bucket in hash_ngrams(text)]
        for lang_texts in texts
    ]
    profiles = np.array(
        [
            0.95 * np.bincount(lang_buckets, minlength=2**18) / len(lang_buckets)
            + 0.05 / 2**18
            for lang_buckets in buckets
        ]
    )

    def margin(text: str, bit: int) -> float:
        is_positive = codewords[:, bit] > 0
        text_buckets = hash_ngrams(text)
        log_ratio = np.log(
            profiles[is_positive].mean(axis=0) / profiles[~is_positive].mean(axis=0)
        )
        lang_means = np.array(
            [log_ratio[lang_buckets].mean() for lang_buckets in buckets]
        )
        min_positive = lang_means[is_positive].min()
        max_negative = lang_means[~is_positive].max()
        is_seen = np.isin(text_buckets, np.concatenate(buckets))
        return (
            (2 * log_ratio[text_buckets] - min_positive - max_negative)[is_seen].sum()
            * 6
            / (min_positive - max_negative)
            / (len(text_buckets) + 12)
        )

    bits = range(codewords.shape[1])
    bit_weights = 1 + np.array(
        [
            [
                sum(margin(text, b) * codewords[n, b] > 0 for text in texts[n])
                for b in bits
            ]
            for n in range(3)
        ]
    )
    test_texts = [
        random_language_text("l1", 2, -1),
        random_language_text("l2", 40, -1),
        f"{random_language_text('l0', 9, -1)} {random_language_text('l2', 6, -2)}",
    ]
    expected = []
    for text in test_texts:
        losses = np.log1p(np.exp(-codewords * [margin(text, bit) for bit in bits]))
        likelihoods = np.exp(-np.average(losses, axis=1, weights=bit_weights))
        expected.append(
            (
                langs[likelihoods.argmax()],
                pytest.approx(likelihoods.max() / likelihoods.sum(), abs=1e-3),
            )
        )
    train_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (0, text, lang)
            for lang, lang_texts in zip(langs, texts)
            for text in lang_texts
        ],
    )
    assert [
        prediction[:2]
        for prediction in identify_languages(
            spark, fit_language_model(train_df), test_texts
        )
    ] == expected
