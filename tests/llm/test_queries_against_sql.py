"""Check that corpus queries match the rows and schema of their reference SQL definitions."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchframe.llm import plain_sql, queries
from tests.support import assert_same_rows

SQL_DEFINITIONS = {
    queries.deduplicated_passages: plain_sql.DEDUPLICATED_PASSAGES_SQL,
    queries.resampled_documents: plain_sql.RESAMPLED_DOCUMENTS_SQL,
    queries.source_divergences: plain_sql.SOURCE_DIVERGENCES_SQL,
}


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    """Write overlapping synthetic texts with letters and whitespace that Unicode and ASCII rules treat differently."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    tokens = [
        "Ab",
        "aB",
        "É",
        "é",
        "İ",
        "\N{KELVIN SIGN}",
        "k",
        "😀",
        "\ufb01",
        "a1",
        "7",
        "x_y",
        "@[`{",
        "\x7f",
        "\0",
    ]
    separators = [" "] * 12 + [
        "  ",
        "\t",
        "\r\n",
        "\v",
        "\f",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
    ]
    texts = [
        " \t\n",
        "",
        *(
            " ".join(map(str, range(word_count)))
            for word_count in (19, 20, 49, 49, 50, 50, 51)
        ),
    ]
    for _ in range(150):
        prefix = "".join(
            rng.choice(separators) + rng.choice(tokens)
            for _ in range(rng.randrange(150))
        )
        texts.append(
            prefix + rng.choice(separators) + rng.choice(texts)[rng.randrange(40) :]
        )
    texts += [None, *texts[-5:]]
    documents = {
        "doc_id": [2**63 - 1, -(2**63), *rng.sample(range(-500, 500), len(texts) - 2)],
        "text": texts,
        "lang": rng.choices(["en", "", None, "rare"], [20, 5, 5, 1], k=len(texts)),
        "source": rng.choices(["web", "Web", "", None, "😀", "\ufb01"], k=len(texts)),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"text": [None, "", *texts[20:23], texts[20]]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
@pytest.mark.parametrize("corpus", ["medium_tables", "awkward_corpus"])
def test_query_matches_reference_sql(spark, request, corpus, query):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(SQL_DEFINITIONS[query]).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
