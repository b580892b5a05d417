"""Parse WARC archives into records."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

# `offset` is in uncompressed bytes. `head` is the HTTP head or the fields of a metadata record, and `payload`
# is the raw body as transferred. Size and SHA-256 are computed on read; `stated_digest` comes from the WARC header.
RECORD_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "status": pa.int32(),
        "head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "path": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = from_arrow_schema(RECORD_ARROW_SCHEMA)
HEADER_COLUMNS = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "stated_digest",
}
GZIP_MAGIC = b"\x1f\x8b"
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ (\d{3})")
BATCH_BYTES = 4 << 20


def read_records(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of `path` and `content` into batches of records, decompressing one record at a time."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, start_offset = [], 0
            for record in _iter_records(content.as_py()):
                rows.append(
                    record
                    | {
                        "path": path,
                        "payload": record.get("payload") if payloads else None,
                    }
                )
                if record["offset"] - start_offset > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW_SCHEMA)
                    rows, start_offset = [], record["offset"]
            yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW_SCHEMA)


def _iter_records(content: bytes) -> Iterator[dict]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset = 0
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream) | {"offset": offset}
            elif line.strip():
                raise ValueError("no WARC record starts here")
            offset = stream.tell()
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield {"offset": offset, "error": str(error)}


def _parse_record(stream: BinaryIO) -> dict:
    fields: list[list[str]] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1][1] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields.append([name.lower(), value.strip(" \t")])
    headers = dict(fields)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("the record has no valid Content-Length")
    head = b""
    payload = _read_exactly(stream, int(headers["content-length"]))

    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        head, payload = [*HEADER_END_PATTERN.split(payload, maxsplit=1), b""][:2]
    elif content_type.startswith("application/warc-fields"):
        head, payload = payload, b""
    status_match = HTTP_STATUS_PATTERN.match(head)
    return {column: headers.get(name) for name, column in HEADER_COLUMNS.items()} | {
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "status": status_match and int(status_match[1]),
        "head": head.decode(errors="replace"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes in chunks, so a corrupt length cannot allocate more memory than the actual data needs."""
    chunks = []
    while size and (chunk := stream.read(min(size, BATCH_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise ValueError("the record is cut off")
    return b"".join(chunks)
