import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import arrays, bpe
from matchframe.llm.queries import token_round_trip
from matchframe.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, random_text
from tests.support import assert_same_rows, make_df, collect_tuples

# This pattern splits digits into groups of three, so chunks that start inside a long number may never resynchronise.
COUNTING_PATTERN = r" ?\p{L}+|\p{N}{1,3}|[^\p{L}\p{N}]"


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.read(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def unsplit(vocabulary):
    return make_reference_encoder(Vocabulary(vocabulary.ranks, r"[\s\S]+"))


def make_reference_encoder(vocabulary: Vocabulary):
    encoding = tiktoken.Encoding(
        "",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None)
@given(
    pieces=st.lists(st.text("aeinst é", min_size=1, max_size=90) | st.text(min_size=1))
)
def test_single_and_batch_merges_match_tiktoken(vocabulary, unsplit, pieces):
    batch_ids = vocabulary.merge(pa.array(pieces, pa.large_binary())).to_pylist()
    assert (
        batch_ids
        == [vocabulary.merge_one(piece.encode()) for piece in pieces]
        == list(map(unsplit, pieces))
    )


@pytest.mark.parametrize(
    ("pattern", "chunk_chars", "overlap"),
    [(SPLIT_PATTERN, 23, 20), (SPLIT_PATTERN, 9, 9), (COUNTING_PATTERN, 31, 25)],
)
def test_token_ids_are_independent_of_chunking(
    spark, many_partitions, vocabulary, pattern, chunk_chars, overlap
):
    rng = random.Random(overlap)
    custom_vocabulary = Vocabulary(vocabulary.ranks, pattern)
    fragments = [
        "'",
        "'ll",
        "s",
        "re",
        " ",
        " ",
        "  ",
        "\n",
        "é",
        "蹴",
        "👩",
        "7",
        "!",
        "word",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        "x " * 20 + "1234567890" * 20 + " y" * 20,
        "a b " * 10 + " " * 100 + "c",
        "z" * 200,
    ]
    docs_df = make_df(spark, "doc_id int, text string", enumerate(texts))
    encoded_df = bpe.encode(docs_df, custom_vocabulary, chunk_chars, overlap)
    assert_same_rows(
        encoded_df, enumerate(map(make_reference_encoder(custom_vocabulary), texts))
    )


def test_typical_text_is_stitched_without_whole_document_fallback(spark):
    texts_df = make_df(
        spark, "document int, text string", [(1, random_text(2000, 0)), (2, "a" * 1000)]
    )
    chunks_df = bpe._chunks(texts_df, 300, 50).withColumn(
        "bounds", bpe._pretoken_boundaries("text", SPLIT_PATTERN)
    )
    assert set(
        collect_tuples(
            bpe._find_chunk_split_points(chunks_df, 300, 50).select(
                "document", "stitched"
            )
        )
    ) == {(1, True), (2, False)}


def test_edge_case_documents_round_trip(odd_docs, vocabulary, monkeypatch):
    monkeypatch.setattr(arrays, "REMEMBERED_BYTES", 100)
    monkeypatch.setattr(bpe, "BYTES_AT_ONCE", 50)
    monkeypatch.setattr("matchframe.llm.vocabulary.IDS_AT_ONCE", 50)
    reference_encode = make_reference_encoder(vocabulary)
    encoded_df = bpe.encode(odd_docs.union(odd_docs), vocabulary)
    expected = [
        (doc_id, reference_encode(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        encoded_df.select("*", bpe.decode("ids", vocabulary)), expected * 2
    )


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, vocabulary):
    utf8_lead_byte_id = vocabulary.ranks[b"\xc3"]
    df = make_df(
        spark,
        "ids array<int>",
        zip([[utf8_lead_byte_id], None, [], [1, 10**6], [-5], [None]]),
    )
    assert collect_tuples(df.select(bpe.decode("ids", vocabulary))) == list(
        zip([b"\xc3", None, b"", None, None, None])
    )


def test_corpus_digests_match_tiktoken(spark, small_tables, documents, vocabulary):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(
        documents,
        map(make_reference_encoder(vocabulary), (doc["text"] for doc in documents)),
    )
    expected = [
        (doc["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(doc["text"]))
        for doc, ids in encoded
    ]
    assert_same_rows(token_round_trip(spark, small_tables), expected)
