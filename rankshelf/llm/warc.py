"""WARC archives (ISO 28500): writing pages with deduplication, reading records, and assembling them into captures.

A fetch produces several records, such as a request, a response and metadata. They may be stored in different files
and are linked only by their ``WARC-Concurrent-To`` headers.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from rankshelf.functions.expressions import named_exprs
from rankshelf.llm.batches import SLICE_BYTES, iter_text_slices
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import first_per_key
from rankshelf.sources.filesystem import Storage
from rankshelf.sources.scratch import Workspace, materialize

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
IS_CAPTURE_RECORD = "record_type IN ('response', 'revisit', 'resource')"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_FORMAT = 31
GZIP_LEVEL = 3
CHUNK_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _make_target_uri(page_id: int | None, url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def _serialize_record(
    record_type: str,
    record_id: str,
    content_type: str,
    block: bytes,
    headers: dict[str, str],
) -> bytes:
    """Serialize one record as a standalone gzip member."""
    fields = {"WARC-Type": record_type, "WARC-Record-ID": record_id, **headers}
    fields |= {"Content-Type": content_type, "Content-Length": len(block)}
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        GZIP_LEVEL,
        GZIP_FORMAT,
    )


def _serialize_page_records(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Serialize the response (or revisit), request and metadata records for one page."""
    digest = payload_digest(payload)
    uri = _make_target_uri(page_id, url)
    response_id, request_id, metadata_id = (
        _make_record_id(index, page_id, url, digest, date) for index in range(3)
    )
    headers = {"WARC-Date": date, "WARC-Target-URI": uri}
    linked_headers = headers | {"WARC-Concurrent-To": response_id}

    headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    is_revisit = original is not None and (original["page_id"], original["url"]) != (
        page_id,
        url,
    )
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(
            0, original["page_id"], original["url"], digest, date
        )
        headers["WARC-Refers-To-Target-URI"] = _make_target_uri(
            original["page_id"], original["url"]
        )
        headers["WARC-Refers-To-Date"] = date
    else:
        block += payload

    host, path = re.match(r"(?:[^:/?#]+://([^/?#]*))?/?([^#]*)", uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    return (
        _serialize_record(
            "revisit" if is_revisit else "response",
            response_id,
            "application/http;msgtype=response",
            block,
            headers,
        )
        + _serialize_record(
            "request",
            request_id,
            "application/http;msgtype=request",
            request,
            linked_headers,
        )
        + _serialize_record(
            "metadata", metadata_id, WARC_FIELDS_CONTENT_TYPE, metadata, linked_headers
        )
    )


def _to_text_writer_batch(members: bytearray) -> pa.RecordBatch:
    """Wrap gzip members in a batch, dropping the last byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the last member's size field, so it is zero for a metadata record. Using
    the text writer supports any file system and ensures that task retries leave no duplicate output.
    """
    return pa.record_batch({"members": [bytes(members[:-1])]})


def _serialize_chunks(
    date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = bytearray()
    for pages in iter_text_slices(batches, column="payload"):
        for page in pages.to_pylist():
            members += _serialize_page_records(date, **page)
            if len(members) >= CHUNK_BYTES:
                yield _to_text_writer_batch(members)
                members.clear()
    if members:
        yield _to_text_writer_batch(members)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in ``folder``, which must not exist yet.

    Each page produces a response with its HTML in UTF-8, a request, and a metadata record with a ``page-id`` field.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by ``page_id`` and then ``url`` keeps
    its response, and the others get a revisit record that refers to it.

    A null ``html`` is treated as empty. A null ``url`` becomes ``urn:page:<id>``, and spaces and control characters in
    URLs are percent-encoded. A null ``page_id`` sorts last and omits the ``page-id`` field. Duplicate rows are written
    with the same record ids, so they form one capture. Other columns are ignored. Empty input yields an empty archive.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed = payloads.withColumn("content_key", expr("unhex(sha2(payload, 256))"))
    by_content = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    content_groups = by_content.agg(
        *named_exprs(
            n="count(*)",
            original="min(struct(page_id IS NULL AS is_last, page_id, url))",
        )
    )
    with Workspace() as workspace:
        originals = workspace.materialize(
            content_groups.where("n > 1").drop("n"), "warc-originals"
        )
        with_originals = skew_join(hashed, originals, "content_key", "left").drop(
            "content_key"
        )
        chunks = with_originals.mapInArrow(
            partial(_serialize_chunks, date), "members binary"
        ).selectExpr("string(members)")
        chunks.write.option(
            "maxRecordsPerFile", max(archive_bytes // CHUNK_BYTES, 1)
        ).text(folder, "none", lineSep="\0")
    storage = Storage(pages.sparkSession, folder)
    for entry in storage.entries(folder):
        storage.rename(entry.path, entry.path.removesuffix(".txt") + ".warc.gz")


def _parse_named_fields(lines: Iterable[bytes]) -> dict[str, list[str]]:
    """Parse ``Name: value`` lines into lists of values keyed by lowercase name. Indented lines are continuations."""
    fields, values = defaultdict(list), [""]
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")):
            values[-1] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            values = fields[name.lower()]
            values.append(value.strip(" \t\r\n"))
    return fields


def _iter_records(content: pa.Buffer) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield the headers and block of each record. Gzipped archives are decompressed as a stream."""
    source = pa.BufferReader(content)
    is_gzip = content[:2].to_pybytes() == GZIP_MAGIC
    stream = io.BufferedReader(
        pa.CompressedInputStream(source, "gzip") if is_gzip else source
    )
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        headers = _parse_named_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        (length,) = map(int, headers["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the record is cut off")
        yield headers, block


def _record_to_row(
    headers: dict[str, list[str]], block: bytes, with_payload: bool
) -> dict:
    first_values = {name: values[0] for name, values in headers.items()}
    content_type = first_values.get("content-type", "").lower()
    http_head = None
    fields = None
    payload = block
    if content_type.startswith("application/http"):
        head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_head = head.decode(errors="replace")
        payload = b"".join(body)
    elif content_type.startswith(WARC_FIELDS_CONTENT_TYPE):
        fields = [
            (name, "\n".join(values))
            for name, values in _parse_named_fields(block.splitlines()).items()
        ]
    return {
        "record_id": first_values.get("warc-record-id"),
        "record_type": first_values.get("warc-type"),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "concurrent_to": headers["warc-concurrent-to"],
        "refers_to": first_values.get("warc-refers-to"),
        "declared_digest": first_values.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": fields,
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }


def _read_archive(
    archive: str, content: pa.Buffer, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes, record_no = [], 0, 0
    try:
        for headers, block in _iter_records(content):
            rows.append(
                {
                    "archive": archive,
                    "record_no": record_no,
                    **_record_to_row(headers, block, with_payloads),
                }
            )
            buffered_bytes, record_no = (
                buffered_bytes + len(block) + 1024,
                record_no + 1,
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    except (OSError, ValueError) as error:
        error_row = {"record_type": "damaged", "fields": [("error", str(error))]}
        rows.append({"archive": archive, "record_no": record_no, **error_row})
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the uncompressed or gzipped archives at ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read, even if ``payload`` is left null to keep
    rows small. A corrupt archive ends with a row of type ``damaged`` that has the error in ``fields``. Each archive is
    loaded into memory as stored on disk, so none may exceed 2 GB.
    """

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                yield from _read_archive(
                    archive.as_py(), content.as_buffer(), with_payloads
                )

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(parse_archives, from_arrow_schema(RECORD_SCHEMA))


def _collect_related_records(records: DataFrame) -> DataFrame:
    """Collect each capture's requests and metadata, following links in both directions and through requests."""
    directed_links = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    links = directed_links.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (via, record_id)"
    )
    capture_ids = records.where(IS_CAPTURE_RECORD).selectExpr(
        "record_id AS via", "record_id AS capture_id"
    )
    auxiliary_records = records.where("record_type IN ('request', 'metadata')")
    details = auxiliary_records.select(
        "record_id", "record_type", "http_head", "fields", "payload"
    )

    direct_matches = skew_join(
        skew_join(links, capture_ids, "via").drop("via"), details, "record_id"
    )
    requests = direct_matches.where("record_type = 'request'").selectExpr(
        "record_id AS via", "capture_id"
    )
    indirect_links = (
        skew_join(links, requests, "via").where("record_id != capture_id").drop("via")
    )
    related = direct_matches.unionByName(
        skew_join(
            indirect_links, details.where("record_type = 'metadata'"), "record_id"
        )
    )
    aggregated = related.groupBy("capture_id").agg(
        *named_exprs(
            requests="collect_list(struct(record_id, http_head, payload)) FILTER (WHERE record_type = 'request')",
            metadata="collect_list(struct(record_id, map_entries(fields) AS fields, payload)) "
            "FILTER (WHERE record_type = 'metadata')",
        )
    )
    return aggregated.selectExpr(
        "capture_id",
        "array_sort(array_distinct(requests)) AS requests",
        "transform(array_sort(array_distinct(metadata)), "
        "each -> struct(each.record_id, map_from_entries(each.fields) AS fields, each.payload)) AS metadata",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response, revisit or resource record in the output of ``read_warc``.

    Each row has ``capture_id``, ``target_uri``, ``date``, an ``answer`` struct describing that record, and the arrays
    ``requests`` and ``metadata``, sorted by record id and empty if there are none. The ``content`` struct holds the
    full payload with its size, digest and record id. For a revisit, it comes from the referenced record and is null if
    that record is missing from ``records``.

    Records are deduplicated by id. Records without an id, and requests and metadata not linked to any capture, are
    dropped. Other columns are ignored.
    """
    valid_records = records.select(*RECORD_SCHEMA.names).where("record_id IS NOT NULL")
    unique_records = materialize(
        first_per_key(valid_records, ["record_id"], ["archive", "record_no"]),
        "warc-records",
    )
    content_expr = "struct(record_id, payload, payload_bytes, payload_digest)"
    capture_records = unique_records.where(IS_CAPTURE_RECORD)
    captures = capture_records.selectExpr(
        "record_id AS capture_id",
        "target_uri",
        "date",
        "struct(record_type, http_head, declared_digest, refers_to, archive, record_no) AS answer",
        f"{content_expr} AS content",
        "refers_to",
    )
    is_revisit = col("answer.record_type") == "revisit"
    originals = capture_records.where("record_type != 'revisit'").selectExpr(
        "record_id AS refers_to", f"{content_expr} AS content"
    )
    revisits = skew_join(
        captures.where(is_revisit).drop("content"), originals, "refers_to", "left"
    )
    resolved = captures.where(~is_revisit).unionByName(revisits).drop("refers_to")
    return resolved.join(
        _collect_related_records(unique_records), "capture_id", "left"
    ).withColumns(
        {name: expr(f"coalesce({name}, array())") for name in ("requests", "metadata")}
    )
