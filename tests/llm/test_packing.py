import random
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchframe.llm import arrays, pieces
from matchframe.llm.bin_completion import (
    BinCompletion,
    best_fit_decreasing,
    is_dominated,
    bin_count_lower_bound,
)
from matchframe.llm.packing import assemble_sequences, pack_pieces
from matchframe.llm.pieces import WordCachingEncoder, tokenize_into_pieces
from matchframe.llm.queries import packed_pieces
from matchframe.session import materialize
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, collect_dicts, make_df, collect_tuples


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> WordCachingEncoder:
    return WordCachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_load(remaining: tuple[int, ...]) -> tuple[int, int]:
        options = (
            (*min_bins_and_load(remaining[:i] + remaining[i + 1 :]), last)
            for i, last in enumerate(remaining)
        )
        candidates = (
            (bins, load + last) if load + last <= capacity else (bins + 1, last)
            for bins, load, last in options
        )
        return min(candidates, default=(0, capacity))

    return min_bins_and_load(tuple(sorted(lengths)))[0]


def reference_pieces(doc_id: int, ids: list[int], capacity: int) -> list[tuple]:
    boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
    parts = enumerate((start, ids[start:end]) for start, end in pairwise(boundaries))
    return [
        (
            doc_id,
            n,
            start,
            len(piece_ids),
            zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids)),
        )
        for n, (start, piece_ids) in parts
    ]


def collect_sequences(packed_rows: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *starts, end = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == starts and end <= capacity
    return sequences


def test_bin_completion_finds_optimum_where_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        lengths = [
            rng.randint(*rng.choice([(1, 100), (18, 45), (18, 45)]))
            for _ in range(rng.randrange(11))
        ]
        bins = BinCompletion(lengths, 100, steps=10**6).solve()
        assert sorted(chain(*bins)) == sorted(lengths) and all(
            sum(bin_items) <= 100 for bin_items in bins
        )
        assert (
            bin_count_lower_bound(lengths, 100)
            <= len(bins)
            == optimal_bin_count(lengths, 100)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 100))
    assert num_improved >= 3


def test_any_step_budget_yields_valid_packing_no_worse_than_best_fit():
    lengths = random.Random(1).choices(range(400, 900), k=1500)
    packings = [
        BinCompletion(lengths, 2048, steps).solve() for steps in (0, 1, 3000, 100_000)
    ]
    for bins in packings:
        assert sorted(chain(*bins)) == sorted(lengths) and all(
            sum(bin_items) <= 2048 for bin_items in bins
        )
        assert len(bins) <= len(best_fit_decreasing(lengths, 2048))
    assert len(packings[-1]) < 0.97 * len(packings[0])


def test_completion_is_dominated_by_one_with_fewer_or_larger_items():
    assert (
        is_dominated([3, 2], 0, [2, 3, 5])
        and is_dominated([3], 2, [3, 4])
        and is_dominated([3], 2, [1, 3])
    )
    assert not is_dominated([3, 2], 0, [2, 3, 4]) and not is_dominated(
        [3, 2], 1, [2, 3, 7]
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.text(" \n\t  '.,sltAé1!蹴\x1c") | st.text(), max_size=4
    )
)
def test_word_caching_encoder_matches_tokenizer(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        WordCachingEncoder(
            Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
        )


def test_corpus_packing_is_complete_and_near_optimal(
    spark, small_tables, documents, plain_ids
):
    packed_rows = collect_dicts(packed_pieces(spark, small_tables))
    expected = [
        piece
        for doc in documents
        for piece in reference_pieces(doc["doc_id"], [*plain_ids(doc["text"]), 0], 2048)
    ]
    assert_same_rows([row[:5] for row in collect_tuples(packed_rows)], expected)
    assert (
        len(collect_sequences(packed_rows, 2048))
        <= bin_count_lower_bound([piece[3] for piece in expected], 2048) + 1
    )


def test_edge_case_documents_are_packed_across_shards(
    odd_docs, tokenizer_file, plain_ids, monkeypatch
):
    monkeypatch.setattr(pieces, "BYTES_AT_ONCE", 50)
    monkeypatch.setattr(arrays, "REMEMBERED_BYTES", 20)
    packed_df = materialize(
        pack_pieces(
            tokenize_into_pieces(odd_docs, tokenizer_file, 64), 64, pieces_per_shard=6
        )
    )
    expected = [
        piece
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for piece in reference_pieces(doc_id, [*plain_ids(text), 0], 64)
    ]
    assert_same_rows(packed_df.select(packed_df.columns[:5]), expected)
    assert_same_rows(
        assemble_sequences(packed_df).drop("offsets"),
        [
            (sequence_id, [i for piece in sequence for i in piece["ids"]])
            for sequence_id, sequence in collect_sequences(
                collect_dicts(packed_df), 64
            ).items()
        ],
    )


def test_pieces_with_invalid_length_are_left_unassigned(spark):
    df = make_df(
        spark,
        "length int, offset string, number int",
        [(length, "old", 1) for length in (None, 0, 11, 10, 5, 5)],
    )
    packed_df = pack_pieces(df, 10).selectExpr(
        "length", "number", "offset", "sequence_id IS NOT NULL"
    )
    unassigned = [(length, 1, None, False) for length in (None, 0, 11)]
    assert_same_rows(
        packed_df, [*unassigned, (10, 1, 0, True), (5, 1, 0, True), (5, 1, 5, True)]
    )
