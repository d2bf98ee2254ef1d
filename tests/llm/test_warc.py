"""Tests for WARC write/read round trips and for grouping records into captures."""

import base64
import gzip
import hashlib
import random

from rankshelf.llm.queries import archived_pages
from rankshelf.llm.warc import assemble_captures, read_warc, write_warc
from tests.llm.corpus import create_df, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some with embedded WARC or HTTP syntax.
PAGES = [
    (7, "https://a.example/x?y=1#z", "<p>twice é</p>"),
    (3, "https://b.example/", "<p>twice é</p>"),
    (3, "https://b.example/", "<p>twice é</p>"),
    (None, "https://c.example/", "<p>twice é</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://d.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    *(
        (10 + seed, "http://e.example/", random.Random(seed).randbytes(1_100_000).hex())
        for seed in range(3)
    ),
]


def test_round_trip_deduplicates_pages(spark, tmp_path):
    create_df(spark, PAGES, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = set()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.add(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
                1,
            )
        )
    assert sort_rows(archived_pages(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


def test_archives_are_valid_gzip_split_by_size_and_preserve_payloads(spark, tmp_path):
    output_dir = tmp_path / "archives"
    write_warc(
        create_df(spark, PAGES, PAGE_SCHEMA),
        str(output_dir),
        min_revisit_bytes=1,
        archive_bytes=1 << 20,
    )
    archives = list(output_dir.glob("*.warc.gz"))
    assert len(archives) >= 3 and all(
        gzip.decompress(path.read_bytes()).endswith(b"\r\n\r\n") for path in archives
    )
    captures = assemble_captures(read_warc(spark, str(output_dir))).collect()
    assert {
        (row.metadata[0].fields.get("page-id", "None"), row.content.payload.decode())
        for row in captures
    } == {(str(page_id), html or "") for page_id, _, html in PAGES}
    assert all(
        row.answer.declared_digest == f"sha1:{row.content.payload_digest}"
        for row in captures
    )
    revisit_requests = {
        row.requests[0].http_head
        for row in captures
        if row.answer.record_type == "revisit"
    }
    assert revisit_requests == {
        "GET /x?y=1 HTTP/1.1\r\nHost: a.example",
        "GET / HTTP/1.1\r\nHost: c.example",
    }


def build_warc_record(
    record_type: str, record_id: str, *headers: str, block: str = ""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_resolves_links_in_both_directions_across_files_and_reports_corrupt_records(
    spark, tmp_path
):
    # Synthetic records; the last one is deliberately truncated.
    (tmp_path / "a.warc").write_bytes(
        build_warc_record(
            "response",
            "r1",
            "WARC-Concurrent-To: q1",
            "WARC-Concurrent-To: m1",
            block="one",
        )
        + build_warc_record("revisit", "r2", "WARC-Refers-To: r1")
        + build_warc_record("revisit", "r3", "WARC-Refers-To: elsewhere")
        + build_warc_record("request", "lost", "WARC-Concurrent-To: elsewhere")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            build_warc_record("request", "q1")
            + build_warc_record("metadata", "m1", "WARC-Concurrent-To: r1")
            + build_warc_record("request", "q2", "WARC-Concurrent-To: r2")
            + build_warc_record("metadata", "m2", "WARC-Concurrent-To: q2")
            + build_warc_record("response", "r4", block="x" * 50)[:-30]
        )
    )
    records_df = read_warc(spark, str(tmp_path))
    assert [
        row.record_no for row in records_df.where("record_type = 'damaged'").collect()
    ] == [4]
    columns = (
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "content.payload",
    )
    assert sort_rows(assemble_captures(records_df).select(*columns).collect()) == [
        ("r1", ["q1"], ["m1"], b"one"),
        ("r2", ["q2"], ["m2"], b"one"),
        ("r3", [], [], None),
    ]


def test_empty_input(spark, tmp_path):
    create_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
