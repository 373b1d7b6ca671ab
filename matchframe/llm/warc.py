"""Write pages to deduplicated WARC files, and read archives back while tolerating corrupt records."""

import io
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.llm.frames import stored
from matchframe.llm.warc_format import (
    DOUBLE_CRLF,
    CorruptRange,
    Record,
    serialize_record,
    read_entries,
    format_sha1_digest,
)
from matchframe.operators.skew import salted_join
from matchframe.session import resolve_hadoop_path
from matchframe.sources.files import escape_glob
from matchframe.sources.named_files import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *(\d{1,18})\b", re.IGNORECASE
)
ENTRY_SCHEMA = """file string, offset long, length long, fault string, record_type string, url string,
    fields map<string, string>, payload binary, payload_bytes long, payload_digest string"""
BYTES_PER_BATCH = 4 << 20
BUFFER_BYTES = 1 << 20
MAX_RECORD_BYTES = 1 << 28


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_dedup_bytes: int = 0,
    compress: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new or empty ``output_dir``, and return each ``file`` with its size.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the largest id
    becomes a response record and the others become revisit records that refer to it. Ids are stored
    in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. Null HTML is written as an empty payload, a
    null URL as ``about:blank``, and a null id sorts first. Duplicate rows are all written, with the
    same record type. Pages are never truncated, other columns are ignored, and empty input writes
    no records.

    Each shuffle partition is written to a temporary file and renamed on completion, so a retried
    task overwrites its own output. Tasks write through Arrow, which must be able to access ``output_dir``.
    """
    spark = pages.sparkSession
    hadoop_fs, path = resolve_hadoop_path(spark, output_dir)
    if hadoop_fs.exists(path) and hadoop_fs.listLocatedStatus(path).hasNext():
        raise FileExistsError(f"The folder {output_dir} isn't empty.")
    hadoop_fs.mkdirs(path)
    if not (target := Location.of(spark, output_dir)):
        raise OSError(
            f"Arrow can't reach {output_dir}, so tasks can't write archives there."
        )
    output_uri = path.toUri().toASCIIString()
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce(html_column, F.lit("")).cast("binary")
    page = F.struct(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    hashed_pages = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = hashed_pages.groupBy("content").agg(F.max("page").alias("original"))
    records = salted_join(hashed_pages, originals, ["content"], "page").selectExpr(
        "page",
        "payload",
        f"if(page <> original AND length(payload) >= {min_dedup_bytes}, original, NULL) AS original",
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, parent_dir = target.system, target.path
        filename = f"pages-{TaskContext.get().partitionId():05}.warc" + ".gz" * compress
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
        record_count = 0
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            for batch in batches:
                for row in zip(*batch.columns):
                    file.write(
                        serialize_record(
                            *_build_record(*(cell.as_py() for cell in row), warc_date),
                            compress,
                        )
                    )
                record_count += len(batch)
            size = file.tell()
        arrow_fs.move(temp_path, f"{parent_dir}/{filename}")
        yield pa.record_batch(
            {
                "file": [f"{output_uri}/{filename}"],
                "records": [record_count],
                "bytes": [size],
            }
        )

    return stored(
        records.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def _build_record(
    page: dict, payload: bytes, original: dict | None, warc_date: str
) -> tuple[dict[str, object], bytes]:
    digest = format_sha1_digest(payload)

    def format_target_uri(page_ref: dict) -> str:
        return quote(page_ref["url"] or "about:blank", safe=string.punctuation)

    def make_record_id(page_ref: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_ref['id'], page_ref['url'], warc_date, digest))).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return fields, HTTP_HEAD % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": format_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["id"],
    }
    return fields | revisit_fields, HTTP_HEAD % len(payload)


def read_archives(
    spark: SparkSession, source: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``source``, one row per valid record or corrupt byte range.

    Every row has a ``file``, ``offset`` and ``length``. A corrupt range additionally has only a
    ``fault``. A valid record has a null ``fault``, plus its ``record_type``, ``url``, header ``fields``
    with lowercase names, and ``payload`` without HTTP headers. ``payload_bytes`` and ``payload_digest``
    describe the full payload, even for revisit records, which omit it. Empty files and directories
    produce no rows.

    Files and their gzip members are streamed, so a task parses one record at a time. A record whose
    declared length exceeds ``max_record_bytes``, e.g. because the length is corrupt, is reported as a
    corrupt range. If Arrow can't access the files, Spark loads them whole, which limits each to 2 GB.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    location = Location.of(spark, source)
    root = resolve_hadoop_path(spark, source)[1].toUri().getPath()

    def open_file(uri: str, content: bytes | None = None) -> BinaryIO:
        if location is None:
            return io.BytesIO(content)
        path = location.path + unquote(urlsplit(uri).path).removeprefix(
            root.rstrip("/")
        )
        return io.BufferedReader(location.system.open_input_file(path), BUFFER_BYTES)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri, *content in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            with open_file(uri, *content) as file:
                for entry in read_entries(file, max_record_bytes):
                    rows.append(
                        {
                            "file": unquote(uri),
                            **(
                                entry._asdict()
                                if isinstance(entry, CorruptRange)
                                else _record_to_row(entry)
                            ),
                        }
                    )
                    buffered_bytes += 1024 + len(rows[-1].get("payload", b""))
                    if buffered_bytes >= BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    columns = (
        ["_metadata.file_path"] if location else ["_metadata.file_path", "content"]
    )
    return (
        reader.load(escape_glob(source)).select(*columns).mapInArrow(read_files, schema)
    )


def _record_to_row(record: Record) -> dict[str, object]:
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(DOUBLE_CRLF)
    if fields["warc-type"] == "revisit":
        length_match = CONTENT_LENGTH_PATTERN.search(http_headers)
        size = int(length_match[1]) if length_match else None
        digest = fields.get("warc-payload-digest")
    else:
        size = len(payload)
        digest = format_sha1_digest(payload)
    return {
        "offset": record.offset,
        "length": record.length,
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def read_archives_with_quarantine(
    spark: SparkSession,
    source: str,
    quarantine_path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return the valid records from ``read_archives``, appending corrupt ranges to a Parquet log at ``quarantine_path``."""
    entries = stored(read_archives(spark, source, max_record_bytes))
    entries.where("fault IS NOT NULL").select(
        "file", "offset", "length", "fault"
    ).write.parquet(quarantine_path, "append")
    return entries.where("fault IS NULL").drop("fault")
