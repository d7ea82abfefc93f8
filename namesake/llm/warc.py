"""Read WARC archives (ISO 28500) into a DataFrame of records with their HTTP headers."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECORD_SCHEMA = (
    "archive string, record_offset bigint, record_type string, record_id string, url string, fetched_at string,"
    " profile string, truncated string, status int, headers array<struct<name: string, value: string>>,"
    " payload binary, error string"
)

# Maps WARC header fields to output columns.
_HEADER_TO_COLUMN = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-target-uri": "url",
    "warc-date": "fetched_at",
    "warc-profile": "profile",
    "warc-truncated": "truncated",
}

_BATCH_BYTES = 1 << 22
_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_HEADER = re.compile(r"^([^:\s]+)[ \t]*:(.*)", re.MULTILINE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` with ``parse_records``. A task loads each file whole, so none may exceed 2 GB."""
    return parse_records(spark.read.format("binaryFile").load(path))


def parse_records(archives: DataFrame) -> DataFrame:
    """Parse the plain or gzipped ``content`` of each archive ``path`` into one row per record.

    Records are delimited by their declared length, so a payload may itself contain WARC records. For HTTP responses,
    ``status`` and ``headers`` are populated (headers in their original order, with lowercase names) and ``payload``
    is the raw body as transferred. For other records, ``payload`` is the entire content block.

    Missing fields and unparseable dates are null. A corrupt section yields one row with an ``error``, and parsing
    resumes at the next record. Null or empty archives yield no rows, and duplicate archives are not deduplicated.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in _iter_records(content.as_py() or b""):
                    rows.append({"archive": path, **record})
                    buffered_bytes += 1000 + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    records = archives.select("path", "content").mapInArrow(parse_batches, schema)
    return records.withColumns(
        {
            "url": btrim("url", lit("<>")),
            "fetched_at": col("fetched_at").try_cast("timestamp"),
        }
    )


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    offset, in_corrupt_section = 0, False
    try:
        while line := stream.readline():
            if _VERSION_LINE.match(line):
                record = _read_record(stream)
                in_corrupt_section = "error" in record
                yield {"record_offset": offset, **record}
            elif line.strip() and not in_corrupt_section:
                in_corrupt_section = True
                yield {"record_offset": offset, "error": "not a record"}
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"record_offset": offset, "error": "broken compression"}


def _read_record(stream: BinaryIO) -> dict:
    """Read one record from a stream positioned just after the record's version line."""
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    warc_headers = dict(_parse_headers(b"".join(header_lines)))
    record = {
        column: warc_headers.get(header) for header, column in _HEADER_TO_COLUMN.items()
    }
    length = warc_headers.get("content-length", "")
    if not (length.isdecimal() and len(length) < 20 and int(length) < 1 << 31):
        return {**record, "error": "no valid length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        return {**record, "error": "cut off"}
    if record["record_type"] not in ("response", "revisit") or not (
        status_match := _STATUS_LINE.match(block)
    ):
        return {**record, "payload": block}
    separator = _BLANK_LINE.search(block)
    http_headers = _parse_headers(block[status_match.end() : separator.start()])
    return {
        **record,
        "status": int(status_match[1]),
        "headers": http_headers,
        "payload": block[separator.end() :],
    }


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    text = raw_headers.decode(errors="replace")
    unfolded = (
        _HEADER_CONTINUATION.sub(" ", text) if "\n " in text or "\n\t" in text else text
    )
    return [(name.lower(), value.strip()) for name, value in _HEADER.findall(unfolded)]
