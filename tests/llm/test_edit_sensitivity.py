"""Test that each document is paired with the next by id, across id ranges and wrapping from last to first."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchframe.llm.queries import edited_fingerprints

TEXTS = {
    7 * n - 50: " ".join(f"é{n * 1000 + word:x}" for word in range(10 * n))
    for n in range(40)
}
TEXTS |= {1: None, 2: "abc", 2**62: TEXTS[20], 2**63 - 1: TEXTS[20]}
TABLES = {
    "many": TEXTS,
    "large ids": {2**62 + 3 * n + 1: text for n, text in enumerate(TEXTS.values())},
}
TABLES |= {"one": {5: "a lone text"}, "none": {}}


@pytest.mark.parametrize("name", TABLES)
def test_edit_replaces_suffix_with_prefix_of_next_document(
    spark, tmp_path, capsys, name
):
    columns = {
        "doc_id": pa.array(TABLES[name].keys(), pa.int64()),
        "text": pa.array(TABLES[name].values(), pa.string()),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    result_df = edited_fingerprints(spark, str(tmp_path))
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1, "the texts are shuffled once"
    rows = sorted(result_df.collect())

    texts = [text or "" for _, text in sorted(TABLES[name].items())]
    assert [row.doc_id for row in rows] == sorted(TABLES[name])
    for row, text, next_text in zip(rows, texts, texts[1:] + texts[:1]):
        edited = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert (
            row.near_next == 1
            if text == next_text
            else row.near_next < 0.1 < row.near_edited
        )
