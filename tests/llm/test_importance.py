import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe.llm import importance
from matchframe.llm.importance import HashedNgrams, rank_by_importance, resample
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

TEXTS_SCHEMA = "doc_id bigint, text string"


def reference_importance(
    docs: list[tuple],
    target: list,
    features: HashedNgrams,
    percent: int,
    min_words: int,
) -> list:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        orders = range(1, features.longest + 1)
        ngrams = (
            b" ".join(words[start : start + n])
            for n in orders
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram) % features.buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([doc[1] for doc in docs], target)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    rows = []
    for doc_id, text in docs:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            hashlib.sha256(
                f"0:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(tokenize(text)), len(log_ratios), weight, score, None])
    eligible = sorted(
        (row for row in rows if row[1] >= min_words),
        key=lambda row: (-row[4], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return rows


@pytest.mark.parametrize("features", [HashedNgrams(1, 200), HashedNgrams(3, 70_000)])
def test_ranks_match_reference(spark, many_partitions, documents, features):
    docs = [(doc["doc_id"], doc["text"]) for doc in documents]
    target = [doc["text"] for doc in documents[::9]]
    ranked_df = rank_by_importance(
        make_df(spark, TEXTS_SCHEMA, docs),
        make_df(spark, "text string", zip(target)),
        features,
        33,
    )
    assert_same_rows(ranked_df, reference_importance(docs, target, features, 33, 20))


@pytest.mark.parametrize(
    "target", [EDGE_CASE_TEXTS[:10], []], ids=["odd target", "empty target"]
)
def test_edge_case_documents_match_reference(spark, odd_docs, target):
    target_df = with_clashing_columns(make_df(spark, "text string", zip(target)))
    ranked_df = rank_by_importance(odd_docs, target_df, percent=100, least_words=2)
    assert_same_rows(
        ranked_df,
        reference_importance(EDGE_CASE_DOCUMENTS, target, HashedNgrams(), 100, 2),
    )


def test_score_ties_are_broken_by_smallest_id(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(importance, "_gumbel_noise", lambda *_: F.lit(0))
    docs_df = make_df(
        spark,
        TEXTS_SCHEMA,
        [(doc_id, random_text(20, seed=0)) for doc_id in [None, *range(30, -1, -1)]],
    )
    sampled_df = rank_by_importance(docs_df, docs_df, percent=12.5).filter(
        "rank IS NOT NULL"
    )
    assert_same_rows(
        sampled_df.select("doc_id", "rank"), [(0, 1), (1, 2), (2, 3), (3, 4)]
    )


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    rows = [
        (seed, random_text(60, seed, vocabulary=30 if seed % 5 == 0 else 3000))
        for seed in range(500)
    ]
    docs_df = with_clashing_columns(make_df(spark, TEXTS_SCHEMA, rows))
    sampled_df = resample(
        docs_df,
        make_df(spark, "text string", [(random_text(90_000, seed=-1, vocabulary=30),)]),
    )
    assert sampled_df.columns == docs_df.columns
    ids = [doc_id for doc_id, *_ in collect_tuples(sampled_df)]
    assert len(ids) == 50 and sum(doc_id % 5 == 0 for doc_id in ids) > 40


def test_empty_input_returns_no_rows_and_invalid_arguments_raise(no_docs):
    assert rank_by_importance(no_docs, no_docs).count() == 0
    with pytest.raises(ValueError, match="percent"):
        rank_by_importance(no_docs, no_docs, percent=101)
    with pytest.raises(ValueError, match="at least one word"):
        HashedNgrams(longest=0)
