import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

from spokehouse.llm import warc
from spokehouse.llm.queries import ARCHIVE_DATE
from tests.llm.corpora import to_multiset
from tests.llm.test_html_extraction import pages


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


def record(record_type, record_id, *concurrent_to, block=b""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    link_headers = "".join(
        f"warc-concurrent-to:\r\n  {target}\r\n" for target in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{link_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_captures(spark, archive_dir, **options):
    captures_df = warc.assemble_captures(
        warc.read_records(spark, str(archive_dir)), **options
    )
    return captures_df.select(
        "capture_id", "response.record_id", "requests.record_id", "metadata.record_id"
    )


def test_pages_round_trip_with_deduplicated_payloads(strained, tmp_path):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    large_html = "long " * 3_500_000
    expected = [
        (1, "http://a.example/1", "same", "revisit", 7),
        (7, "http://a.example/7", "same", "response", None),
        (None, "http://a.example/0", "same", "revisit", 7),
        (-2, "http://a.example/2", None, "revisit", 3),
        (3, None, "", "response", None),
        (4, "http://a.example/ü\r\nWARC-Type: x", warc_like_html, "response", None),
        (5, "http://a.example/5", large_html, "response", None),
    ]
    rows = [row[:3] for row in expected]
    archive_dir = str(tmp_path / "archive")
    warc.write_pages(pages(strained, rows + rows[:2]), archive_dir, ARCHIVE_DATE)
    assert to_multiset(
        warc.read_pages(strained, archive_dir).drop("url")
    ) == to_multiset(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            record_type,
            original_id,
            html or "",
        )
        for page_id, _, html, record_type, original_id in expected
    )


def test_writes_one_gzip_member_per_record_and_skips_revisits_for_small_payloads(
    spark, tmp_path
):
    rows = [(1, "http://a.example/x?y#z", "tiny"), (2, "http://a.example/", "tiny")]
    warc.write_pages(
        pages(spark, rows), str(tmp_path / "archive"), ARCHIVE_DATE, min_revisit_bytes=5
    )
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "archive").glob("part-*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = [
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    ]
    assert record_types == [b"response", b"request", b"metadata"] * 2
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert any(
        b"GET /x?y HTTP/1.1\r\nHost: a.example\r\n" in member for member in members
    )


def test_records_are_joined_across_files_regardless_of_reference_direction(
    strained, tmp_path
):
    records_a = [
        record("warcinfo", "info"),
        record("request", "q1", "r1"),
        record("response", "r2", "q2"),
    ]
    records_a += [
        record("metadata", "m2", "q2"),
        record("metadata", "m3", "q3"),
        record("metadata", "m1b", "q1", "r1"),
    ]
    records_b = [
        record("response", "r1"),
        record("request", "q2"),
        *[record("metadata", "m1a", "r1")] * 2,
    ]
    records_b += [
        record("request", "q3"),
        record("revisit", "r4", "q4"),
        record("request", "q4", "r4"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    assert to_multiset(read_captures(strained, tmp_path)) == to_multiset(
        [
            ("r1", "r1", ["q1"], ["m1a", "m1b"]),
            ("r2", "r2", ["q2"], ["m2"]),
            ("q3", None, ["q3"], ["m3"]),
            ("r4", "r4", ["q4"], []),
        ]
    )


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_ids = [f"m{number}" for number in range(200)]
    (tmp_path / "a.warc").write_bytes(
        record("response", "r")
        + b"".join(record("metadata", record_id, "r") for record_id in metadata_ids)
    )
    rows = read_captures(spark, tmp_path, records_per_row=20).collect()
    assert sorted(record_id for row in rows for record_id in row[3]) == sorted(
        metadata_ids
    )
    assert [row[1] for row in rows].count("r") == 1 and max(
        len(row[3]) for row in rows
    ) < 50


def test_truncated_file_keeps_complete_records_and_is_reported_as_damaged(
    spark, tmp_path
):
    first_member = gzip.compress(record("response", "r1"))
    second_member = gzip.compress(record("response", "r2", block=b"x" * 99))
    (tmp_path / "a.warc.gz").write_bytes(first_member + second_member[:-20])
    records = (
        warc.read_records(spark, str(tmp_path))
        .select("record_type", "record_id")
        .collect()
    )
    assert [record_type for record_type, _ in records] == [
        "response",
        "damaged",
    ] and records[1].record_id.endswith("a.warc.gz")


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_pages(pages(spark, []), str(tmp_path / "archive"), ARCHIVE_DATE)
    assert warc.read_pages(spark, str(tmp_path / "archive")).collect() == []
