"""WARC 1.1 (ISO 28500) record serialization and fault-tolerant parsing.

A record is valid if its gzip checksum, version line, required fields, length, trailing blank lines
and block digest all pass validation. After a failure, the parser resumes at the next gzip member or
version line that starts a valid record, and reports the skipped bytes as a corrupt range.

A gzip member may contain many records, e.g. when a file was compressed as a whole. Its contents are
scanned the same way during streaming decompression, so it can be any size and may itself be corrupt.
"""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
DOUBLE_CRLF = b"\r\n\r\n"
VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START_PATTERN = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE_PATTERN.pattern
)
HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

# Members that decompress to more than this aren't buffered, but decompressed twice: to validate, then to read.
HELD_MEMBER_BYTES = 1 << 22


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Field names are lowercase.

    All entries in a gzip member share that member's range. A record recovered from a corrupt member has length 0.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the validation error at its start."""

    offset: int
    length: int
    fault: str


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class GzipMember(NamedTuple):
    """Result of decompressing a gzip member: end offset, decompressed size, contents (if small) and any error."""

    end: int
    size: int
    contents: bytes | None
    fault: str | None


class RewindableStream:
    """A file-like reader over byte chunks that can rewind only as far as the last ``seek`` position."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = chunks
        self._held = bytearray()
        self._start = 0
        self._read = 0

    def seek(self, position: int) -> None:
        del self._held[: position - self._start]
        self._start, self._read = position, 0

    def tell(self) -> int:
        return self._start + self._read

    def read(self, size: int) -> bytes:
        while len(self._held) < self._read + size and self._fetch():
            pass
        data = bytes(memoryview(self._held)[self._read : self._read + size])
        self._read += len(data)
        return data

    def readline(self, size: int) -> bytes:
        while (
            (end := self._held.find(b"\n", self._read)) < 0
            and len(self._held) < self._read + size
            and self._fetch()
        ):
            pass
        return self.read(size if end < 0 else min(end + 1 - self._read, size))

    def _fetch(self) -> bool:
        chunk = next(self._chunks, None)
        self._held += chunk or b""
        return chunk is not None


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record with its length and block digest, as a gzip member if ``compress``. Null fields are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    record = b"".join(["\r\n".join(lines).encode(), DOUBLE_CRLF, block, DOUBLE_CRLF])
    return zlib.compress(record, 3, GZIP_WBITS) if compress else record


def read_entries(
    file: BinaryIO, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a seekable file, in order. Together they cover every byte."""
    return _scan_entries(
        file, file.seek(0, io.SEEK_END), max_record_bytes, outermost=True
    )


def _scan_entries(
    file: BinaryIO, size: int, max_record_bytes: int, outermost: bool
) -> Iterator[Record | CorruptRange]:
    position = 0
    corrupt_range = None
    recovered_end = 0
    while position < size:
        try:
            file.seek(position)
            if file.read(len(GZIP_MAGIC)) == GZIP_MAGIC and outermost:
                member = _validate_member(file, position)
                end, entries = member.end, _read_member_entries(
                    file, position, member, max_record_bytes
                )
            elif position < recovered_end:
                # Deflate stores some blocks uncompressed, so parsing here would duplicate records already recovered.
                raise CorruptRecordError("inside a damaged gzip member")
            else:
                file.seek(position)
                record, end = _read_record(file, max_record_bytes), file.tell()
                entries = [Record(position, end - position, *record)]
            for entry in entries:
                if corrupt_range:
                    yield corrupt_range._replace(length=position - corrupt_range.offset)
                corrupt_range, recovered_end = None, end
                yield entry
            position = end
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
            position = _find_next_record_start(file, position + 1)
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _find_next_record_start(file: BinaryIO, position: int) -> int:
    """Return the offset of the next gzip header or WARC version line, or the end of the file if there is none."""
    while True:
        file.seek(position)
        window = file.read(READ_BYTES + len(b"WARC/1.1\r\n"))
        if match := RECORD_START_PATTERN.search(window):
            return position + match.start()
        if len(window) <= READ_BYTES:
            return position + len(window)
        position += READ_BYTES


def _decompress_member(
    file: BinaryIO, position: int, bytewise_from: float = math.inf
) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at ``position``, leaving the file positioned at its end.

    A failed decompress call loses its output, so set ``bytewise_from`` to read one byte at a time near a known error.
    """
    decompressor = zlib.decompressobj(GZIP_WBITS)
    file.seek(position)
    while not decompressor.eof:
        if not (data := file.read(READ_BYTES if position < bytewise_from else 1)):
            raise CorruptRecordError("cut-off gzip member")
        position += len(data)
        try:
            yield decompressor.decompress(data)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
    file.seek(position - len(decompressor.unused_data))


def _validate_member(file: BinaryIO, position: int) -> GzipMember:
    chunks, size, fault = [], 0, None
    try:
        for chunk in _decompress_member(file, position):
            size += len(chunk)
            if size <= HELD_MEMBER_BYTES:
                chunks.append(chunk)
    except CorruptRecordError as error:
        fault = str(error)
    return GzipMember(
        file.tell(),
        size,
        b"".join(chunks) if size <= HELD_MEMBER_BYTES else None,
        fault,
    )


def _read_member_entries(
    file: BinaryIO, position: int, member: GzipMember, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the entries in a gzip member. If it is corrupt, yield the recoverable records and then raise its error."""
    if member.fault:
        yield from (
            record._replace(offset=position, length=0)
            for record in _recover_records(file, position, member, max_record_bytes)
        )
        raise CorruptRecordError(member.fault)
    if not member.size:
        raise CorruptRecordError("no version line")
    contents = (
        io.BytesIO(member.contents)
        if member.contents
        else RewindableStream(_decompress_member(file, position))
    )
    for entry in _scan_entries(
        contents, member.size, max_record_bytes, outermost=False
    ):
        yield entry._replace(offset=position, length=member.end - position)


def _recover_records(
    file: BinaryIO, position: int, member: GzipMember, max_record_bytes: int
) -> Iterator[Record]:
    """Yield the records that end before the point where decompression of a gzip member fails.

    If the member is corrupt rather than just truncated, any byte may be wrong, so records also need a block digest.
    """

    def decompress_until_error() -> Iterator[bytes]:
        with suppress(CorruptRecordError):
            yield from _decompress_member(file, position, member.end - READ_BYTES)

    size = sum(map(len, decompress_until_error()))
    for entry in _scan_entries(
        RewindableStream(decompress_until_error()),
        size,
        max_record_bytes,
        outermost=False,
    ):
        is_complete = isinstance(entry, Record) and entry.offset + entry.length < size
        if is_complete and (
            member.fault.startswith("cut-off") or _parse_block_digest(entry.fields)
        ):
            yield entry


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, str] | None:
    """Return the algorithm and value of a record's block digest, or None if it is missing or unsupported."""
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    return (
        (algorithm, expected_digest)
        if algorithm in ("md5", "sha1", "sha256", "sha512")
        else None
    )


def _read_record(file: BinaryIO, max_record_bytes: int) -> tuple[dict[str, str], bytes]:
    fields = _read_fields(file)
    if not all(name in fields for name in REQUIRED_FIELDS) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad header")
    if int(fields["content-length"]) > max_record_bytes:
        raise CorruptRecordError("oversized record")
    block = file.read(int(fields["content-length"]))
    if file.read(len(DOUBLE_CRLF)) != DOUBLE_CRLF:
        raise CorruptRecordError("wrong length")
    if block_digest := _parse_block_digest(fields):
        algorithm, expected_digest = block_digest
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError("wrong digest")
    return fields, block


def _read_fields(file: BinaryIO) -> dict[str, str]:
    if not VERSION_LINE_PATTERN.fullmatch(file.readline(16)):
        raise CorruptRecordError("no version line")
    fields = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace").removesuffix("\r\n")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip()
        elif field_match := HEADER_FIELD_PATTERN.fullmatch(text):
            name = field_match[1].lower()
            # A duplicate required field indicates a truncated header running into the next record.
            if name in fields and name in REQUIRED_FIELDS:
                raise CorruptRecordError("bad header")
            fields[name] = ", ".join(
                filter(None, [fields.get(name), field_match[2].strip()])
            )
        else:
            raise CorruptRecordError("bad header")
    return fields
