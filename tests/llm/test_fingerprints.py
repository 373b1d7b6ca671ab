import tracemalloc
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import fingerprints
from matchframe.llm.arrays import flatten_to_bytes, mix64
from matchframe.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    parse_phrases,
    phrase_signatures,
    deterministic_coin_tossing,
)
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, random_text
from tests.support import make_df, collect_tuples


def extract_phrases(texts: list[str], index: int) -> set[tuple[int, int]]:
    """Parse ``texts`` as one batch and return the (start, signature) of each phrase in ``texts[index]``."""
    data, offsets = flatten_to_bytes(pa.array(texts))
    phrases = (
        (start, signature)
        for level, *_ in parse_phrases(data, offsets)
        for start, signature in zip(level.starts, level.names)
    )
    return {
        (start - offsets[index], signature)
        for start, signature in phrases
        if offsets[index] <= start < offsets[index + 1]
    }


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=60, unique=True))
def test_coin_tossing_yields_at_most_six_labels_with_distinct_neighbours(signatures):
    labels = deterministic_coin_tossing(
        np.array(signatures, np.uint64), np.arange(len(signatures)) == 0
    )
    assert labels.max() < 6 and (labels[1:] != labels[:-1]).all()


@settings(deadline=None)
@given(st.lists(st.text("abé ", max_size=80), min_size=3, max_size=3))
def test_parse_is_independent_of_other_texts_in_batch(texts):
    assert extract_phrases(texts, 1) == extract_phrases(texts[1:2], 0)


def reference_parse(text: str) -> set[tuple[int, int, int]]:
    """Return the (start, length, signature) of every phrase, computed without vectorization."""

    def mix(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def coin_toss(label: int, left: int) -> int:
        bit = next(bit for bit in range(64) if (label ^ left) >> bit & 1)
        return 2 * bit + (label >> bit & 1)

    data, phrases = text.encode(), set()
    level = [(start, mix(256 + byte)) for start, byte in enumerate(data)]
    while level:
        runs = [list(run) for _, run in groupby(level, lambda symbol: symbol[1])]
        signatures = [
            mix(run[0][1] + mix(len(run))) if len(run) > 1 else run[0][1]
            for run in runs
        ]
        labels = signatures
        for _ in range(4):
            labels = [
                coin_toss(label, left)
                for label, left in zip(labels, [labels[0] ^ 1, *labels])
            ]
        local_maxima = [
            n
            for n in range(2, len(labels) - 1)
            if labels[n - 1] < labels[n] > labels[n + 1]
        ]
        level = []
        for first, end in pairwise([0, *local_maxima, len(signatures)]):
            total = sum(
                signature * (mix(position) | 1)
                for position, signature in enumerate(signatures[first:end], 1)
            )
            level.append(
                (
                    runs[first][0][0],
                    mix(total) if end - first > 1 else signatures[first],
                )
            )
        phrases |= {
            (start, end - start, signature)
            for (start, signature), (end, _) in pairwise([*level, (len(data), 0)])
        }
        level = level if len(level) > 1 else []
    return phrases


@settings(deadline=None)
@given(
    st.lists(st.text("aaabé ", max_size=150), max_size=3),
    st.sampled_from([1, 2, 7, 30, 1000]),
)
def test_parse_matches_reference_for_any_window_size(texts, window_bytes):
    data, offsets = flatten_to_bytes(
        pa.array([*texts, random_text(30, window_bytes), "a" * 70], pa.string())
    )
    actual = [set() for _ in offsets[1:]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fingerprints, "WINDOW_BYTES", window_bytes)
        for level, lengths, text_indices in parse_phrases(data, offsets):
            for start, length, signature, text_index in zip(
                level.starts, lengths, level.names, text_indices
            ):
                actual[text_index].add((start - offsets[text_index], length, signature))
    assert actual == [
        reference_parse(text)
        for text in [*texts, random_text(30, window_bytes), "a" * 70]
    ]


def test_windowing_bounds_memory_without_changing_fingerprint(monkeypatch):
    data = flatten_to_bytes(
        pa.array([random_text(200_000, seed=0) * 4 + "a" * 2_000_000])
    )
    tracemalloc.start()
    windowed_sketches = fingerprints._compute_minhash_sketches(*data)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    monkeypatch.setattr(fingerprints, "WINDOW_BYTES", 1 << 30)
    assert peak_bytes < 60 << 20 and all(
        map(
            np.array_equal,
            windowed_sketches,
            fingerprints._compute_minhash_sketches(*data),
        )
    )


def test_similarity_approximates_phrase_jaccard_similarity(spark):
    text = random_text(500, seed=1)
    other = random_text(500, seed=2)
    variants = [
        text[:prefix_len] + other[prefix_len:]
        for prefix_len in range(0, len(text), 300)
    ]
    base_set, *variant_sets = (
        {signature for _, length, signature in reference_parse(doc) if length >= 12}
        for doc in [text, *variants]
    )
    df = make_df(
        spark, "first string, second string", [(text, variant) for variant in variants]
    )
    scores = np.ravel(
        collect_tuples(
            df.select(
                fingerprint_similarity(fingerprint("first"), fingerprint("second"))
            )
        )
    )
    assert scores == pytest.approx(
        [
            len(base_set & variant_set) / len(base_set | variant_set)
            for variant_set in variant_sets
        ],
        abs=0.12,
    )


def test_interior_signatures_are_shift_invariant(spark):
    passage = random_text(600, seed=0)
    texts = [
        passage,
        *(
            f"{random_text(n, n)}{'x' * n}{passage}{random_text(40, n + 20)}"
            for n in range(1, 20)
        ),
    ]
    rows = collect_tuples(
        phrase_signatures(
            make_df(spark, "doc_id int, text string", enumerate(texts)), shortest=12
        )
    )
    signature_phrase_pairs = {
        (signature, texts[doc_id][start : start + length])
        for doc_id, signature, start, length in rows
    }
    assert len(signature_phrase_pairs) == len(
        dict(signature_phrase_pairs)
    ), "a name stands for one string"
    assert len(rows) == len(set(rows))
    interior_range = range(500, len(passage) - 300)
    interior_signatures = {
        signature
        for doc_id, signature, start, length in rows
        if doc_id == 0 and length < 60 and start in interior_range
    }
    assert len(interior_signatures) > 50
    assert all(
        interior_signatures <= {row[1] for row in rows if row[0] == doc_id}
        for doc_id in range(len(texts))
    )


def test_similarity_reflects_text_overlap(spark):
    text = random_text(2000, seed=1)
    other = random_text(2000, seed=2)
    quarter = len(text) // 4
    pairs = [(text, text), (text, "x" + text), (text, text[quarter:] + text[:quarter])]
    pairs += [
        (text, text[:-quarter] + other[:quarter]),
        (text, other),
        (text, ""),
        (None, ""),
    ]
    df = make_df(spark, "first string, second string", pairs)
    scores = np.ravel(
        collect_tuples(
            df.select(
                fingerprint_similarity(fingerprint("first"), fingerprint("second"))
            )
        )
    )
    identical, shifted, rotated, edited, unrelated, one_empty, both_empty = scores
    assert identical == both_empty == 1 and min(shifted, rotated) > 0.85
    assert 0.45 < edited < 0.75 and unrelated < 0.05 and one_empty == 0


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(odd_docs):
    fingerprints_df = odd_docs.select(
        "text", fingerprint("text"), fingerprint_similarity(fingerprint("text"), "lang")
    )
    pairs = {
        (text or "", value)
        for text, value, similarity_to_null in collect_tuples(fingerprints_df)
        if similarity_to_null is None
    }
    assert (
        len(pairs)
        == len({value for _, value in pairs})
        == len({text or "" for _, text in EDGE_CASE_DOCUMENTS})
    )
    max_length_df = (
        phrase_signatures(odd_docs, shortest=1).groupBy("doc_id").max("length")
    )
    assert dict(collect_tuples(max_length_df)) == {
        doc_id: len(text.encode()) for doc_id, text in EDGE_CASE_DOCUMENTS if text
    }


def test_empty_input_returns_no_fingerprints(no_docs):
    assert (
        collect_tuples(no_docs.select(fingerprint("text")))
        == collect_tuples(phrase_signatures(no_docs))
        == []
    )
