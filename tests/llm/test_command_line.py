from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchframe.llm.__main__ import main
from matchframe.llm.importance import HashedNgrams
from matchframe.session import get_shared_folder
from tests.llm import test_importance
from tests.support import assert_same_rows

ROWS = [
    (1, "a b c d", "en", "x"),
    (2, "e a b c", "en", "y"),
    (3, "d d d d", "en", "y"),
    (4, None, "en", "x"),
]


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., pa.Table]:
    """Return a function that runs a job on ``ROWS`` with custom column names and checks that no scratch files remain."""
    pq.write_table(
        pa.table(list(zip(*ROWS)), ["key", "body", "tongue", "site"]), tmp_path / "docs"
    )
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)

    def run_job(job: str, options: str) -> pa.Table:
        paths_before = set(scratch_dir.glob("matchframe/*"))
        main(
            [
                job,
                f"--documents={tmp_path}/docs",
                f"--output={tmp_path}/out",
                "--text-column=body",
                *options.split(),
            ]
        )
        assert set(scratch_dir.glob("matchframe/*")) == paths_before
        return pq.read_table(tmp_path / "out")

    return run_job


def test_passages_job_removes_duplicate_passages_and_reports_spans(run):
    output = run("passages", "--id-column key --window 3 --report-column gone")
    expected = [
        (2, "e ", "en", "y", [{"start": 1, "end": 4}]) if row[0] == 2 else (*row, [])
        for row in ROWS
    ]
    assert_same_rows(output, expected)


def test_resample_job_writes_sampled_documents_with_all_columns(run, tmp_path):
    output = run(
        "resample",
        f"--id-column key --target {tmp_path}/docs --percent 70 --least-words 4",
    )
    ranked = test_importance.reference_importance(
        [row[:2] for row in ROWS], [row[1] for row in ROWS], HashedNgrams(), 70, 4
    )
    assert len(output) == 2
    assert_same_rows(output, [row for row, (*_, rank) in zip(ROWS, ranked) if rank])


def test_audit_job_reports_most_overrepresented_term_per_source(run):
    output = run(
        "audit",
        "--lang-column tongue --source-column site --least-documents 2 --top-terms 1",
    )
    expected = [
        ("x", "pair", "y"),
        ("y", "pair", "x"),
        ("x", "term", "a"),
        ("y", "term", "d"),
    ]
    assert_same_rows(output.select(["source", "part", "item"]), expected)


def test_existing_output_path_raises_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        main(["passages", f"--documents={tmp_path}/missing", f"--output={tmp_path}"])
