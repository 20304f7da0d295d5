"""Parse web archives (WARC 1.0 and 1.1, ISO 28500), plain or gzipped, into one row per record.

Each task streams an archive record by record, so archives may be of any size. After corrupt data,
parsing resumes at the next gzip member or record.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from kindred.plans.partitioning import repartition_across_tasks
from kindred.sources import files

# Maps each output column to its WARC header.
_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "url": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}

_SCHEMA = pa.schema(
    {"file_name": pa.string(), "position": pa.int64()}
    | dict.fromkeys(_FIELDS, pa.string())
    | {
        "status": pa.int32(),
        "headers": pa.list_(pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)

# Readers yield an error message in place of any data they could not read.
_ErrorReason = str

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_CHUNKED = re.compile(r"transfer-encoding:\s*chunked\s*", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\n[ \t]+")

_READ_BYTES = 1 << 20
_COMPRESSED_CHUNK_BYTES = 1 << 14
_MAX_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD_BYTES = 1 << 10


def _is_fault(found: object) -> bool:
    return isinstance(found, _ErrorReason)


def _find_next_gzip_member(stream: BinaryIO, start: int) -> int:
    """Return the offset of the first gzip magic number at or after `start`, or the EOF offset if there is none."""
    while True:
        stream.seek(start)
        chunk = stream.read(_COMPRESSED_CHUNK_BYTES)
        if (index := chunk.find(_GZIP_MAGIC)) >= 0 or len(
            chunk
        ) < _COMPRESSED_CHUNK_BYTES:
            return start + (index if index >= 0 else len(chunk))
        start += len(chunk) - len(_GZIP_MAGIC) + 1


def _decompress_gzip(stream: BinaryIO) -> Iterator[bytes | _ErrorReason]:
    """Yield decompressed chunks of a gzip file. A member's last chunk is buffered until its checksum is verified."""
    start = 0
    while chunk := stream.read(_COMPRESSED_CHUNK_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        pending = b""
        try:
            while chunk:
                if decompressed := decompressor.decompress(chunk):
                    yield pending
                    pending = decompressed
                chunk = (
                    b"" if decompressor.eof else stream.read(_COMPRESSED_CHUNK_BYTES)
                )
            yield pending if decompressor.eof else "the gzip member is cut off"
        except zlib.error as error:
            yield str(error)
        start = (
            stream.tell() - len(decompressor.unused_data)
            if decompressor.eof
            else _find_next_gzip_member(stream, start + 1)
        )
        stream.seek(start)


class _PeekableBuffer:
    """A buffered reader over an iterator of byte chunks, with lookahead."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = filter(None, pieces)
        self._held = bytearray()

    def _load(self) -> bool:
        self._held += (chunk := next(self._pieces, b""))
        return bool(chunk)

    def peek(self, start: int, end: int) -> bytes | None:
        """Return the available bytes in `[start, end)` without consuming them, or None if `start` is past EOF."""
        while len(self._held) < end and self._load():
            pass
        return bytes(self._held[start:end]) if len(self._held) >= start else None

    def take(self, size: int) -> bytes:
        """Consume and return up to `size` bytes."""
        data = self.peek(0, size)
        del self._held[:size]
        return data

    def line(self) -> bytes:
        """Consume and return the next line, including its terminator. Very long lines are returned in parts."""
        while (
            (end := self._held.find(b"\n")) < 0
            and len(self._held) < _READ_BYTES
            and self._load()
        ):
            pass
        return self.take(end + 1 if end >= 0 else _READ_BYTES // 2)


def _parse_header_lines(raw_headers: bytes, encoding: str) -> list[str]:
    """Decode a header block into lines, unfolding continuation lines."""
    return (
        _HEADER_FOLD.sub(" ", raw_headers.decode(encoding, "replace").replace("\r", ""))
        .strip()
        .split("\n")
    )


def _decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, tolerating truncation. Return None if it is not chunk-encoded."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if offset == size_match.end():
            return b"".join(chunks)
    return b"".join(chunks) if chunks and b"\n" not in body[offset + 2 :] else None


def _parse_http_response(block: bytes) -> tuple[int | None, list[str], bytes]:
    """Parse an HTTP response into status, header lines and payload. Any other block is returned as the payload."""
    if not (status := _STATUS_LINE.match(block)):
        return None, [], block
    raw_headers, *body = _BLANK_LINE.split(block, maxsplit=1)
    headers, payload = _parse_header_lines(raw_headers, "latin-1")[1:], b"".join(body)
    filtered_headers = [line for line in headers if not _CHUNKED.fullmatch(line)]
    if (
        filtered_headers != headers
        and (decoded := _decode_chunked_body(payload)) is not None
    ):
        headers, payload = filtered_headers, decoded
    return int(status[1]), headers, payload


def _read_record(buffer: _PeekableBuffer) -> tuple | _ErrorReason:
    """Read the record after a version line.

    A block that does not match its Content-Length is left unconsumed, as it may contain other records.
    """
    lines = []
    while (line := buffer.line()).strip():
        lines.append(line)
    header_parts = (
        line.partition(":") for line in _parse_header_lines(b"".join(lines), "utf-8")
    )
    fields = {name.lower(): value.strip() for name, _, value in header_parts}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return "the record has no valid Content-Length"
    length = int(fields["content-length"])
    if (lookahead := buffer.peek(length, length + 9)) is None:
        return "the record is cut off"
    if not lookahead.startswith(b"\r\n\r\n") and lookahead.lstrip(b"\r\n")[:5] not in (
        b"",
        b"WARC/",
    ):
        return "the record does not end after its Content-Length"
    return *map(fields.get, _FIELDS.values()), *_parse_http_response(
        buffer.take(length)
    )


def _parse_records(buffer: _PeekableBuffer) -> Iterator[tuple | _ErrorReason]:
    while line := buffer.line():
        if line.strip() and not _VERSION_LINE.match(line):
            yield "no WARC record starts here"
        if _VERSION_LINE.search(line):
            yield _read_record(buffer)


def _read_archive_rows(file_name: str | None, stream: BinaryIO) -> Iterator[tuple]:
    """Yield the rows of one archive. I/O errors are not treated as corruption: they fail the task, which is retried."""
    magic = stream.read(5)
    stream.seek(0)
    is_gzipped = (
        magic.startswith(_GZIP_MAGIC)
        or magic != b"WARC/"
        and (file_name or "").endswith(".gz")
    )
    segments = groupby(
        (
            _decompress_gzip(stream)
            if is_gzipped
            else iter(partial(stream.read, _READ_BYTES), b"")
        ),
        _is_fault,
    )
    parsed = (
        item
        for is_corrupt, chunks in segments
        for item in (chunks if is_corrupt else _parse_records(_PeekableBuffer(chunks)))
    )
    rows = (
        item
        for is_corrupt, group in groupby(parsed, _is_fault)
        for item in islice(group, 1 if is_corrupt else None)
    )
    for position, row in enumerate(rows):
        yield file_name, position, *(
            (*[None] * (len(_SCHEMA) - 3), row) if _is_fault(row) else (*row, None)
        )


def _to_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    batch_rows, batch_bytes = [], 0
    for record in records:
        batch_rows.append(record)
        batch_bytes += _RECORD_OVERHEAD_BYTES + len(record[-2] or b"")
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*batch_rows)), _SCHEMA)
            batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.record_batch(list(zip(*batch_rows)), _SCHEMA)


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse a DataFrame of archives (`file_name`, `content`) into one row per record.

    Each row has the `file_name` and zero-based `position`, the WARC fields `record_id`, `warc_type`,
    `url`, `warc_date`, `profile` and `truncated`, and the HTTP `status`, `headers` (as lines) and
    `payload`. Chunked payloads are decoded and their Transfer-Encoding header is dropped. Each corrupt
    segment produces one row with `fault` set, positioned between the surrounding records. Null archives,
    empty archives and an empty DataFrame produce no rows. Archives are not deduplicated, and other
    columns are ignored.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["content"])
        )
        return _to_record_batches(
            record
            for name, content in rows
            for record in _read_archive_rows(name, io.BytesIO(content.as_py()))
        )

    return archives.select("file_name", "content").mapInArrow(
        parse_partition, from_arrow_schema(_SCHEMA)
    )


def read_archives(spark: SparkSession, source: str) -> DataFrame:
    """Read a WARC file, or all files under a directory recursively. See `parse_archives` for the output schema."""

    def read_file(uri: str, file_name: str) -> Iterator[tuple]:
        file_system, path = files.get_arrow_file_system(uri)
        with file_system.open_input_file(path) as file:
            yield from _read_archive_rows(
                file_name, io.BufferedReader(file, _READ_BYTES)
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in read_file(**row)
        )

    archives = files.list_files(spark, source).select("uri", "file_name")
    return repartition_across_tasks(archives, "uri").mapInArrow(
        read_partition, from_arrow_schema(_SCHEMA)
    )
