"""Write pages as WARC files, and group the records of arbitrary WARC files into captures.

A fetch produces request, response and metadata records, which may not be adjacent or even in the same file. They
reference each other through ``WARC-Concurrent-To``, so captures are assembled with joins. I/O uses Spark's built-in
data sources, so any storage backend works and task retries leave no orphaned files.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    pmod,
    regexp_extract,
    sha1,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from spokehouse.llm.expressions import null_to_empty
from spokehouse.llm.tables import materialize_for_join
from spokehouse.llm.warc_records import (
    RECORD_TYPE,
    format_record,
    parse_records,
    payload_digest,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Record types that contain or reference the fetched content.
RESPONSE_TYPES = ("response", "revisit", "resource")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 * 1024 * 1024
_RECORD_BYTES = 1024


def write_pages(
    pages: DataFrame, directory: str, fetched_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write request, response and metadata records for each page to ``.warc.gz`` files in a new ``directory``.

    The payload is the full ``html`` in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ``page_id``, then ``url``, is the response and the rest are revisits of it.
    Null ids sort lowest, null URLs become ``about:blank``, and duplicate rows share record ids. Other columns are
    ignored, and empty input produces an archive with no records. A naive ``fetched_at`` is treated as UTC.
    """
    df = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    df = df.withColumn("sha1", sha1("payload"))
    by_digest = df.where(length("payload") >= min_revisit_bytes).groupBy("sha1")
    originals = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    df = lookup_join(
        df, materialize_for_join(originals.where("copies > 1").drop("copies")), "sha1"
    ).drop("sha1")

    date = f"{fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    # The text sink writes bytes unchanged but requires a line separator, so use it to restore each row's trailing NUL.
    lines = df.mapInArrow(partial(_format_captures, date), "value binary").select(
        col("value").cast("string")
    )
    lines.write.text(directory, compression="none", lineSep="\0")
    fs = FileSystem(pages.sparkSession, directory)
    for name in fs.names(directory):
        fs.rename(
            f"{directory}/{name}", f"{directory}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_records(
    spark: SparkSession, directory: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``directory``, one row per ``warc_records.Record``.

    A task loads a whole compressed file, which must be under 2 GB. If ``with_payloads`` is false, response bodies are
    omitted, but their sizes and digests are still computed.
    """
    files = spark.read.load(
        directory,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path", "content").mapInArrow(
        partial(_parse_archives, with_payloads), from_arrow_type(RECORD_TYPE)
    )


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, and the ``requests`` and ``metadata`` arrays.

    A record is grouped with the response that references it, or otherwise with its own first reference: a response, or
    another record that links to one. Orphaned records form a capture with no response, as does a corrupt-file marker,
    which is placed in ``metadata``. Records are deduplicated. A capture with more than ``records_per_row`` records is
    split across rows numbered by ``part``, and only the first contains the response.
    """
    record = struct(*RECORD_TYPE.names).alias("record")
    is_response = coalesce(col("record_type").isin(*RESPONSE_TYPES), lit(False))
    responses = records.where(is_response)
    non_responses = records.where(
        ~is_response & expr("record_type IS DISTINCT FROM 'warcinfo'")
    )

    response_refs = responses.selectExpr(
        "record_id AS claimed_by", "explode(concurrent_to) AS record_id"
    )
    response_refs = response_refs.groupBy("record_id").agg(
        F.min("claimed_by").alias("claimed_by")
    )
    linked = lookup_join(
        non_responses.select("record_id", record), response_refs, "record_id"
    )
    linked = linked.selectExpr(
        "record",
        "coalesce(claimed_by, get(record.concurrent_to, 0), record_id) AS target",
    )
    next_hops = linked.groupBy(col("record.record_id").alias("via")).agg(
        F.min("target").alias("beyond")
    )
    resolved = lookup_join(
        linked, next_hops.withColumnRenamed("via", "target"), "target"
    )
    resolved = materialize(
        resolved.selectExpr("coalesce(beyond, target) AS capture_id", "record")
    )

    part_counts = resolved.groupBy("capture_id").agg(
        ceil(count("*") / records_per_row).alias("parts")
    )
    resolved = lookup_join(
        resolved, materialize_for_join(part_counts.where("parts > 1")), "capture_id"
    )
    part = pmod(xxhash64("record.record_id"), coalesce("parts", lit(1))).alias("part")
    all_records = resolved.select("capture_id", part, "record").union(
        responses.select("record_id", lit(0), record)
    )

    record_type = col("record.record_type")
    role = (
        when(record_type.isin(*RESPONSE_TYPES), "response")
        .when(record_type == "request", "requests")
        .otherwise("metadata")
    )
    role_aggs = {
        name: sort_array(collect_set(when(role == name, col("record")))).alias(name)
        for name in ("response", "requests", "metadata")
    }
    return (
        all_records.groupBy("capture_id", "part")
        .agg(*role_aggs.values())
        .withColumn("response", get("response", 0))
    )


def read_pages(
    spark: SparkSession, directory: str, with_payloads: bool = True
) -> DataFrame:
    """Read the output of ``write_pages`` and resolve revisits, returning one row per distinct page.

    The columns are ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a
    revisit's original page id) and ``html``, which is null if ``with_payloads`` is false.
    """
    captures = assemble_captures(
        materialize(read_records(spark, directory, with_payloads))
    )
    metadata_text = concat_ws("\n", col("metadata.payload").cast("array<string>"))
    page_id = (
        regexp_extract(metadata_text, r"(?m)^page-id: (-?[0-9]+)", 1)
        .try_cast("long")
        .alias("page_id")
    )
    pages = captures.where("response IS NOT NULL").select(page_id, "response.*")
    pages = materialize(pages.drop("concurrent_to", "date", "http_head"))

    content = struct("page_id", "payload_bytes", "payload")
    originals = pages.select(
        col("record_id").alias("refers_to"), content.alias("original")
    )
    revisits = lookup_join(
        pages.where("record_type = 'revisit'"), originals, "refers_to"
    )
    return revisits.unionByName(
        pages.where("record_type != 'revisit'"), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "target_uri AS url",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "string(coalesce(original.payload, payload)) AS html",
    )


def _format_captures(date: str, batches: Batches) -> Batches:
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in ("page_id", "url", "original")),
            batch["payload"],
        )
        captures = (
            _format_capture(date, *page, payload.as_py()) for *page, payload in rows
        )
        # A gzip member ends with the high byte of its uncompressed size, which is zero for records under 16 MB.
        padded = (
            capture + gzip.compress(b"", mtime=0) if capture[-1] else capture
            for capture in captures
        )
        yield pa.record_batch(
            [pa.array((capture[:-1] for capture in padded), pa.binary())], ["value"]
        )


def _format_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    original: dict | None,
    payload: bytes,
) -> bytes:
    digest = payload_digest(payload)
    uri = _encode_uri(url)

    def build_record_id(record_type: str, page_id: int | None, url: str | None) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{record_type} {page_id} {digest} {url!r}').urn}>"
        )

    def build_record(
        record_type: str, content_type: str, headers: dict[str, str], block: bytes
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(record_type, page_id, url),
            "WARC-Date": date,
        }
        return format_record(
            base_headers
            | {"WARC-Target-URI": uri, "Content-Type": content_type}
            | headers,
            block,
        )

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    payload_headers = {"WARC-Payload-Digest": f"sha1:{digest}"}
    if original not in (None, {"page_id": page_id, "url": url}):
        payload = b""
        payload_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id("response", **original),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        }
    host, _, path = uri.partition("#")[0].partition("//")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    ref_headers = {"WARC-Concurrent-To": build_record_id("response", page_id, url)}
    return (
        build_record(
            "response",
            "application/http; msgtype=response",
            payload_headers,
            http_head.encode() + payload,
        )
        + build_record(
            "request",
            "application/http; msgtype=request",
            ref_headers,
            request.encode(),
        )
        + build_record(
            "metadata",
            "application/warc-fields",
            ref_headers,
            b"" if page_id is None else b"page-id: %d\r\n" % page_id,
        )
    )


def _encode_uri(url: str | None) -> str:
    """Percent-encode the URL to printable ASCII so that it is safe to use in a header."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _parse_archives(with_payloads: bool, batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for record in parse_records(path.as_py(), content.as_py()):
                if not with_payloads and record.record_type in RESPONSE_TYPES:
                    record = record._replace(payload=None)
                records.append(record)
                buffered_bytes += _RECORD_BYTES + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, RECORD_TYPE)
                    )
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(records, RECORD_TYPE))
