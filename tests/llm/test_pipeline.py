from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchframe.llm import queries
from matchframe.session import materialize
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_clashing_columns,
)
from tests.support import collect_dicts, make_df, run_queries_concurrently

COPY, REFLOWED, DIGITS = 1000, 1001, 1002


@pytest.fixture(scope="module")
def labels(small_tables) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def outputs(spark, small_tables, documents, labels) -> dict[str, list[dict]]:
    """Return each stage's output for the corpus plus edge cases, exact and reflowed duplicates, and a numeric text."""
    original = next(
        doc
        for doc in documents
        if labels.get(doc["doc_id"]) and doc["text"].count("\n") > 8
    )
    extra_texts = {
        COPY: original["text"],
        REFLOWED: original["text"].replace("\n", " "),
        DIGITS: "1 2 3",
    }
    rows = documents + [
        {**original, "doc_id": doc_id, "text": text}
        for doc_id, text in extra_texts.items()
    ]
    rows += [
        (None if doc_id is None else 2000 + doc_id % 997, text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    results = {"input": collect_dicts(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_tables))
        results[name] = collect_dicts(docs)
    return results


def get_doc_ids(rows: list[dict]) -> set[int]:
    return {row["doc_id"] for row in rows}


def test_each_stage_returns_subset_of_input_and_preserves_columns(outputs):
    assert all(
        get_doc_ids(later) <= get_doc_ids(earlier)
        for earlier, later in pairwise(outputs.values())
    )
    assert len({tuple(rows[0]) for rows in list(outputs.values())[:-1]}) == 1
    assert get_doc_ids(outputs["best_fit_packing"]) == get_doc_ids(
        outputs["simhash_near_dedup"]
    )


def test_filters_drop_low_quality_documents_and_keep_clean_ones(outputs, labels):
    good_ids, bad_ids = (
        {doc_id for doc_id, label in labels.items() if label == target}
        for target in (1, 0)
    )
    assert DIGITS not in get_doc_ids(outputs["language_id"]) and all(
        row["text"] for row in outputs["language_id"]
    )
    assert len(bad_ids & get_doc_ids(outputs["language_id"])) > 0.8 * len(bad_ids)
    assert len(good_ids & get_doc_ids(outputs["quality_classifier"])) > 0.97 * len(
        good_ids
    )
    assert len(bad_ids & get_doc_ids(outputs["quality_classifier"])) < 0.2 * len(
        bad_ids
    )


def test_duplicate_is_emptied_by_line_dedup_and_dropped_by_near_dedup(outputs):
    cleaned = {row["doc_id"]: row for row in outputs["line_dedup"]}
    assert len(outputs["line_dedup"]) == len(outputs["quality_classifier"])
    assert all(row["n_chars"] == len(row["text"]) for row in cleaned.values())
    assert cleaned[COPY]["text"] == "" != cleaned[REFLOWED]["text"]
    texts = [row["text"] for row in outputs["simhash_near_dedup"]]
    assert COPY not in get_doc_ids(outputs["simhash_near_dedup"]) and len(texts) == len(
        set(texts)
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_tables, odd_docs):
    jobs = {
        name: partial(stage, spark, odd_docs, small_tables)
        for name, stage in corpus_pipeline.STAGES
    }
    languages, quality, lines, deduped, packed = (
        future.result() for future in run_queries_concurrently(jobs).values()
    )
    assert all(
        table.column_names == odd_docs.columns
        for table in (languages, quality, lines, deduped)
    )
    assert len(languages) == len(
        EDGE_CASE_DOCUMENTS
    ), "no row has a lang, so there is nothing to reject them by"
    assert quality["doc_id"].to_pylist().count(50) in (0, 2)
    assert len(lines) == len(EDGE_CASE_DOCUMENTS) and lines["text"].null_count == 1
    assert deduped["doc_id"].to_pylist().count(50) == 1 and not {-2, -1} & set(
        deduped["doc_id"].to_pylist()
    )
    assert set(packed["doc_id"].to_pylist()) == {
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    }


def test_write_sequences_packs_cleaned_texts_and_removes_temp_tables(
    spark, small_tables, tokenizer_dir, tmp_path, monkeypatch
):
    original_pack = queries.pack_documents
    cleaned_texts = []

    def spy_pack_documents(docs, **options):
        cleaned_texts.extend(row["text"] for row in collect_dicts(docs))
        return original_pack(docs, **options)

    monkeypatch.setattr(queries, "pack_documents", spy_pack_documents)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("matchframe/*"))
    corpus_pipeline.write_sequences(spark, small_tables, f"{tmp_path}/sequences")
    assert set(checkpoint_dir.glob("matchframe/*")) == paths_before

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    encoded = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(cleaned_texts, add_special_tokens=False)
    ]
    expected = [
        ids[max(end - 2048, 0) : end]
        for ids in encoded
        for end in range(len(ids), 0, -2048)
    ]
    sequences = pq.read_table(f"{tmp_path}/sequences").to_pylist()
    chunks = [
        row["ids"][start:end]
        for row in sequences
        for start, end in pairwise([*row["offsets"], None])
    ]
    assert len(cleaned_texts) > 100 and sorted(chunks) == sorted(expected)
    assert max(len(row["ids"]) for row in sequences) <= 2048


def test_pipeline_and_queries_accept_empty_tables(spark, small_tables, tmp_path):
    for table in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{small_tables}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    jobs = [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.embedding_neighbours,
        queries.page_texts,
    ]
    jobs += [
        queries.archived_pages,
        queries.document_languages,
        queries.token_round_trip,
    ]
    futures = run_queries_concurrently(
        {job: partial(job, spark, str(tmp_path)) for job in jobs}
    )
    assert [future.result().num_rows for future in futures.values()] == [0] * len(jobs)
