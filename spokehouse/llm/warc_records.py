"""Serialization and parsing of WARC 1.1 (ISO 28500) web archive records."""

import gzip
import zlib
from base64 import b32encode
from collections import defaultdict
from collections.abc import Iterator, Mapping
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO, NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class Record(NamedTuple):
    """A parsed WARC record. Payload size and digest are computed, except revisits only have their declared digest."""

    record_id: str
    record_type: str | None
    concurrent_to: list[str]
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    http_head: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


RECORD_TYPE = pa.struct(
    dict.fromkeys(Record._fields, pa.string())
    | {
        "concurrent_to": pa.list_(pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        1,
        wbits=31,
    )


def parse_records(path: str, content: bytes) -> Iterator[Record]:
    """Parse a plain or gzipped archive. If truncated or corrupt, end with a ``damaged`` record whose id is ``path``."""
    stream: BinaryIO = BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("no record starts here")
    except (EOFError, IndexError, OSError, OverflowError, ValueError, zlib.error):
        yield Record(path, "damaged", [])


def _read_record(stream: BinaryIO) -> Record:
    headers, values = defaultdict(list), []
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.lstrip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = headers[name.lower()]
            values.append(value.lstrip())

    length = int(headers["content-length"][0])
    block = stream.read(length)
    if len(block) != length:
        raise EOFError
    record_id = headers["warc-record-id"][0]
    get_header = {name: values[0] for name, values in headers.items()}.get
    http_head, payload = None, block
    if get_header("content-type", "").startswith("application/http"):
        raw_head, _, payload = block.partition(_BLANK_LINE)
        http_head = raw_head.decode(errors="replace")
    if get_header("warc-type") == "revisit":
        payload_fields = (
            None,
            get_header("warc-payload-digest", "").rpartition(":")[2] or None,
            None,
        )
    else:
        payload_fields = (len(payload), payload_digest(payload), payload)
    refs = (headers["warc-concurrent-to"], get_header("warc-refers-to"))
    return Record(
        record_id,
        get_header("warc-type"),
        *refs,
        get_header("warc-target-uri"),
        get_header("warc-date"),
        http_head,
        *payload_fields,
    )
