import os

import pyarrow.parquet as pq
import pytest

from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_clashing_columns,
)
from tests.support import make_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(small_tables) -> list[dict]:
    return pq.read_table(f"{small_tables}/documents.parquet").to_pylist()


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])
