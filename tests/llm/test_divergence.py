import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchframe.llm import divergence
from matchframe.llm.divergence import audit_sources, count_terms
from tests.llm.odd_rows import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support import assert_same_rows, make_df

LABELLED_SCHEMA = "lang string, source string, text string"


def extract_terms(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_divergence(
    docs: list[tuple], min_doc_freq: int, times: int = 1
) -> list[tuple]:
    rows = []
    for lang in {doc[0] or "" for doc in docs}:
        lang_docs = [
            (source or "", extract_terms(text))
            for label, source, text in docs
            if (label or "") == lang
        ]
        doc_freq = Counter(term for _, terms in lang_docs for term in set(terms))
        vocab = [term for term in doc_freq if doc_freq[term] >= min_doc_freq]
        counts = {
            source: Counter(
                t for name, terms in lang_docs if name == source for t in terms
            )
            for source, _ in lang_docs
        }

        def smoothed_distribution(
            term_counts: Counter, vocab: list = vocab
        ) -> dict[bytes, int]:
            total = sum(times * term_counts[term] + 2 for term in vocab)
            return {
                term: 1 + 10**9 * (times * term_counts[term] + 2) // total
                for term in vocab
            }

        def term_divergences(p: dict, q: dict) -> dict[bytes, int]:
            return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

        q = smoothed_distribution(sum(counts.values(), Counter()))
        for source, term_counts in counts.items():
            p = smoothed_distribution(term_counts)
            pairs = [
                (
                    -sum(
                        term_divergences(
                            p, smoothed_distribution(counts[name])
                        ).values()
                    ),
                    name.encode(),
                )
                for name in counts
                if name != source
            ]
            terms = [
                (-score, term)
                for term, score in term_divergences(p, q).items()
                if term_counts[term] and p[term] > q[term]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                rows += [
                    (lang, source, part, item.decode(), -neg_score, rank)
                    for rank, (neg_score, item) in enumerate(items, 1)
                ]
    return rows


def make_mixed_source_docs() -> list[tuple]:
    rng = random.Random(0)
    sources = ["large"] * 6 + ["a", "B", "é", "￿", "😀", "f", "g", "h", "i", "j"]
    docs = [
        (rng.choice("xxy"), rng.choice(sources), random_text(rng.randrange(90), seed))
        for seed in range(150)
    ]
    return docs + [
        ("x", "silent", "123"),
        ("x", "mute", None),
        ("bare", "a", "one"),
        ("bare", "b", "two"),
    ]


@given(st.text() | st.text(st.characters(max_codepoint=200)))
def test_count_terms_matches_regex_tokenization(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divergence, "BYTES_AT_ONCE", 3)
        assert count_terms(text.encode()) == Counter(extract_terms(text))


@pytest.mark.parametrize(("sources_per_block", "terms_per_shard"), [(32, 2048), (3, 7)])
def test_audit_matches_reference(
    spark, many_partitions, monkeypatch, sources_per_block, terms_per_shard
):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources_per_block)
    monkeypatch.setattr(divergence, "TERMS_PER_SHARD", terms_per_shard)
    monkeypatch.setattr(divergence, "COUNTS_AT_ONCE", terms_per_shard**2)
    docs = make_mixed_source_docs()
    assert_same_rows(
        audit_sources(make_df(spark, LABELLED_SCHEMA, docs), least_documents=3),
        reference_divergence(docs, 3),
    )


def test_audit_is_exact_for_counts_in_the_trillions(spark, monkeypatch):
    original_partial_counts = divergence._partial_counts
    scaled_count = F.col("count") * 10**12
    monkeypatch.setattr(
        divergence,
        "_partial_counts",
        lambda df: original_partial_counts(df).withColumn("count", scaled_count),
    )
    docs = make_mixed_source_docs()
    assert_same_rows(
        audit_sources(make_df(spark, LABELLED_SCHEMA, docs)),
        reference_divergence(docs, 10, times=10**12),
    )


def test_audit_handles_edge_case_texts_nulls_and_ties(spark):
    labels = [
        (None, None),
        ("", ""),
        ("", "twin"),
        (None, "other twin"),
        ("alone", None),
    ]
    docs = [(*label, text) for label in labels for text in EDGE_CASE_TEXTS] + [
        ("", "tied", "one two words " * 50)
    ] * 2
    audit_df = audit_sources(
        with_clashing_columns(make_df(spark, LABELLED_SCHEMA, docs)), least_documents=2
    )
    assert_same_rows(audit_df, reference_divergence(docs, 2))


def test_empty_input_returns_no_rows(no_docs):
    assert audit_sources(no_docs).count() == 0
