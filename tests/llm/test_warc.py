import base64
import gzip
import hashlib
import io
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import warc_format
from matchframe.llm.queries import archived_pages
from matchframe.llm.warc import (
    read_archives,
    read_archives_with_quarantine,
    write_archives,
)
from matchframe.llm.warc_format import (
    CorruptRange,
    Record,
    serialize_record,
    read_entries,
)
from matchframe.operators import skew
from tests.llm.odd_rows import random_text, with_clashing_columns
from tests.support import (
    DEFAULT_RUN_TIME,
    assert_same_rows,
    collect_dicts,
    make_df,
    collect_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [random_text(20 * number, number).encode() for number in range(8)]
MANY_BLOCKS = [random_text(300, number).encode() for number in range(100)]


def make_records(blocks: list[bytes], compress: bool) -> list[bytes]:
    """Serialize synthetic WARC records for the tests to corrupt."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2025-06-01T12:00:00Z",
    }
    return [serialize_record(fields, block, compress) for block in blocks]


def parse_entries(data: bytes, limit: int = 1 << 20) -> list[Record | CorruptRange]:
    entries = list(read_entries(io.BytesIO(data), limit))
    boundaries = list(accumulate((entry.length for entry in entries), initial=0))
    assert [entry.offset for entry in entries] + [
        len(data)
    ] == boundaries, "records and gaps cover every byte once"
    return entries


@settings(deadline=None, max_examples=300)
@given(
    compress=st.booleans(),
    place=st.floats(0, 1),
    lost=st.integers(0, 700),
    junk=st.binary(max_size=30),
)
def test_recovers_all_intact_records_from_corrupt_file(compress, place, lost, junk):
    records = make_records(BLOCKS, compress)
    archive = b"".join(records)
    start = int(place * len(archive))
    entries = parse_entries(archive[:start] + junk + archive[start + lost :])
    spans = pairwise(accumulate(map(len, records), initial=0))
    intact_blocks = {
        block
        for block, (begin, end) in zip(BLOCKS, spans)
        if end <= start or begin >= start + lost
    }
    assert (
        intact_blocks
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= set(BLOCKS)
    )


@pytest.mark.parametrize(
    ("compress", "damage", "fault"),
    [
        (
            True,
            lambda record: record[:-6] + b"\0\0" + record[-4:],
            "corrupt gzip member",
        ),
        (True, lambda record: gzip.compress(b"no record"), "no version line"),
        (False, lambda record: record[:-30], "wrong length"),
        (False, lambda record: record[:-9] + b"?????" + record[-4:], "wrong digest"),
        (False, lambda record: record[:26], "bad header"),
        (
            False,
            lambda record: record.replace(
                b"Content-Length: ", b"Content-Length: 99999"
            ),
            "oversized record",
        ),
    ],
)
def test_corrupt_range_reports_offset_length_and_reason(
    monkeypatch, compress, damage, fault
):
    monkeypatch.setattr(warc_format, "READ_BYTES", 7)
    first, second, third = make_records(BLOCKS[1:4], compress)
    before, corrupt_range, after = parse_entries(first + damage(second) + third)
    assert (before.block, corrupt_range, after.block) == (
        BLOCKS[1],
        CorruptRange(len(first), len(damage(second)), fault),
        BLOCKS[3],
    )


def test_records_nested_in_valid_payload_are_not_parsed():
    inner = b"".join(make_records(BLOCKS[:2], False) + make_records(BLOCKS[:2], True))
    assert [
        entry.block for entry in parse_entries(make_records([inner], False)[0])
    ] == [inner]


@pytest.mark.parametrize("held_bytes", [0, 1 << 22])
def test_reads_single_gzip_member_larger_than_record_size_limit(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(warc_format, "HELD_MEMBER_BYTES", held_bytes)
    member = gzip.compress(b"".join(make_records(MANY_BLOCKS, False)))
    actual = [
        (entry.offset, entry.length, entry.block)
        for entry in read_entries(io.BytesIO(member), 2000)
    ]
    assert actual == [(0, len(member), block) for block in MANY_BLOCKS]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("following", [0, 2])
def test_recovers_records_from_truncated_gzip_member_without_duplicates(
    level, following
):
    records = make_records(MANY_BLOCKS, False)
    member = gzip.compress(b"".join(records), level)
    for truncated_bytes in (20, len(member) // 2):
        readable_bytes = len(
            zlib.decompressobj(31).decompress(member[:-truncated_bytes])
        )
        expected = [
            block
            for block, end in zip(MANY_BLOCKS, accumulate(map(len, records)))
            if end < readable_bytes
        ]
        entries = parse_entries(
            member[:-truncated_bytes] + b"".join(make_records(BLOCKS[:following], True))
        )
        assert [
            entry.block for entry in entries if isinstance(entry, Record)
        ] == expected + BLOCKS[:following]
        assert len(expected) >= 45 and entries[len(expected)][:2] == (
            0,
            len(member) - truncated_bytes,
        )


def test_skips_only_the_corrupt_record_in_valid_gzip_member(monkeypatch):
    monkeypatch.setattr(warc_format, "HELD_MEMBER_BYTES", 0)
    records = make_records(MANY_BLOCKS, False)
    member = gzip.compress(b"".join([*records[:40], records[40][:-50], *records[41:]]))
    actual = [
        entry.fault if isinstance(entry, CorruptRange) else entry.block
        for entry in read_entries(io.BytesIO(member), 2000)
    ]
    assert actual == [*MANY_BLOCKS[:40], "wrong length", *MANY_BLOCKS[41:]]


def test_reads_archives_from_hadoop_only_filesystem(spark, tmp_path, hadoop_only):
    (tmp_path / "some.warc.gz").write_bytes(b"".join(make_records(BLOCKS, True)))
    assert_same_rows(read_archives(spark, hadoop_only).select("payload"), zip(BLOCKS))


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, tmp_path, many_partitions, monkeypatch, compress
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 3)
    duplicate_html = "<p>é\r\n\r\nWARC/1.1\r\n"
    long_html = random_text(300_000, 0)
    rows = [
        (number, f"http://a.example/{number}", duplicate_html)
        for number in [*range(-2, 9), 8, None]
    ]
    rows += [
        (20, None, None),
        (21, "http://a.example/é \r\nWARC-Type: x", ""),
        (22, "", long_html),
        (23, "", long_html),
    ]
    output_dir = f"{tmp_path}/new [folder]"
    files_df = write_archives(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)),
        output_dir,
        DEFAULT_RUN_TIME,
        1,
        compress,
    )
    assert files_df.selectExpr("sum(records)").first()[0] == len(rows)

    entries = collect_dicts(read_archives(spark, output_dir))
    headers = [dict(entry["fields"]) for entry in entries]
    payloads = {
        header["warc-record-id"]: entry["payload"]
        for header, entry in zip(headers, entries)
    }
    restored = [
        payloads[header.get("warc-refers-to", header["warc-record-id"])]
        for header in headers
    ]
    assert [entry["payload_bytes"] for entry in entries] == list(map(len, restored))

    def get_referenced_page_id(page_id: int | None, html: str | None) -> int | None:
        max_page_id = {duplicate_html: 8, long_html: 23}.get(html)
        return None if max_page_id == page_id else max_page_id

    assert_same_rows(
        [
            (str(header.get("page-id")), str(header.get("refers-to-page-id")), payload)
            for header, payload in zip(headers, restored)
        ],
        [
            (str(i), str(get_referenced_page_id(i, html)), (html or "").encode())
            for i, _, html in rows
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, rows), output_dir, DEFAULT_RUN_TIME)


def test_quarantines_corrupt_ranges_and_recovers_later_records(spark, tmp_path):
    first, second, third = make_records(BLOCKS[1:4], True)
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "damaged.warc.gz").write_bytes(
        first + second[:-40] + third + first[:30]
    )
    (tmp_path / "crawl" / "empty.warc").touch()
    records_df = read_archives_with_quarantine(
        spark, f"{tmp_path}/crawl", f"{tmp_path}/quarantine"
    )
    assert_same_rows(records_df.select("payload"), [(BLOCKS[1],), (BLOCKS[3],)])
    corrupt_ranges = sorted(
        collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine"))
    )
    assert {Path(row[0]).name for row in corrupt_ranges} == {"damaged.warc.gz"}
    assert [row[1:3] for row in corrupt_ranges] == [
        (len(first), len(second) - 40),
        (len(first + second + third) - 40, 30),
    ]


def test_archived_pages_have_expected_digests_and_record_types(spark, small_tables):
    pages = collect_tuples(
        pq.read_table(f"{small_tables}/pages.parquet", columns=["page_id", "html"])
    )
    max_id_by_html = {html: page_id for page_id, html in sorted(pages)}
    expected = []
    for page_id, html in pages:
        type_and_ref = (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected.append((page_id, len(html.encode()), digest, *type_and_ref))
    assert_same_rows(archived_pages(spark, small_tables), expected)
