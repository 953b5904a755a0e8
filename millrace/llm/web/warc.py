"""Write pages to WARC archives, make whole-file gzip archives seekable, and read them by index.

An archive compressed as a single gzip stream is not splittable. Normalization decompresses it once
and writes each record as a separate gzip member, with a sidecar index of offsets. This allows
random access to records and lets multiple tasks read one archive in parallel.

Payloads are never shuffled. Archive manifests are DataFrames of arbitrary size and only reference
fully written files.
"""

import gzip
import hashlib
import io
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.frames import limit_arrow_batch_size, sanitize_text
from millrace.llm.web.records import (
    RECORD_END,
    Header,
    new_file,
    open_file,
    payload_digest,
)
from millrace.operators.joins import salted_join
from millrace.session import materialize, get_shuffle_partitions

ARCHIVE_BYTES, ARCHIVE_RECORDS = 1 << 30, 50_000
SPAN_BYTES = 4 << 20
GZIP_LEVEL, GZIP_FRAMING = 1, 31

INDEX_SUFFIX = ".idx"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
HTTP_RESPONSE = "application/http; msgtype=response"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

CATALOGUE_SCHEMA = """
    path string, record_id string, page_id long, payload_bytes long, payload_digest string
"""
ARCHIVE_SCHEMA = """
    source string, path string, n_records long, spans array<struct<start long, end long>>
"""
RECORD_SCHEMA = """
    path string, offset long, length long, record_id string, record_type string, url string,
    page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary
"""


def write_archives(
    pages: DataFrame, folder: str, fetched_at: datetime | None = None
) -> DataFrame:
    """Write (``page_id``, ``url``, ``html``) rows as response records in whole-file gzip archives.

    Returns the materialized catalogue: ``path``, ``record_id``, ``page_id``, ``payload_bytes`` and
    ``payload_digest``. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and
    a null ID is omitted from the header. Every row is written, including duplicates and regardless
    of size. Other columns are ignored, and empty input produces no files.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for first_row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            entries = []
            with (
                new_file(path) as file,
                gzip.GzipFile("", "wb", GZIP_LEVEL, file, 0) as stream,
            ):
                for page in itertools.chain([first_row], rows):
                    entries.append(
                        {"path": path, **_write_response(stream, page, date)}
                    )
                    if len(entries) >= ARCHIVE_RECORDS or file.tell() >= ARCHIVE_BYTES:
                        break
            yield entries

    rows = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    return materialize(_map_rows(rows, write_partition, CATALOGUE_SCHEMA))


def with_revisits(catalogue: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return each archive's ``path`` with its duplicate-payload records listed in ``revisits``.

    Payloads of at least ``min_bytes`` are deduplicated by digest. The record with the largest page
    ID is canonical and keeps the payload; ties are broken by record ID.
    """
    eligible = catalogue.where(F.col("payload_bytes") >= min_bytes)
    digest_groups = eligible.groupBy("payload_digest").agg(
        F.max(F.struct("page_id", "record_id")).alias("keeper"),
        F.count("*").alias("records"),
    )
    is_revisit = F.col("record_id") != F.col("keeper.record_id")
    revisit = F.when(is_revisit, F.struct("record_id", "keeper"))
    joined = salted_join(
        catalogue, digest_groups.where("records > 1"), ["payload_digest"], "left"
    )
    # Each collected list is bounded by the number of records in one archive.
    return joined.groupBy("path").agg(F.collect_list(revisit).alias("revisits"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each ``.warc.gz`` file in ``folder``."""
    return spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder`` with one gzip member per record.

    Records are streamed byte for byte, except that those listed in the optional ``revisits``
    column become revisit records. Each output archive has a sidecar JSON Lines index with every
    member's ``offset`` and ``length``. Returns a materialized manifest of the new archives:
    ``source``, ``path``, ``n_records`` and ``spans`` (index byte ranges, each read by one task).

    Null paths are dropped and paths are deduplicated. An empty archive produces an empty output,
    and a corrupt archive fails the job. Reruns are idempotent and overwrite the same files.
    """

    def normalize_partition(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for row in rows:
            source = row["path"]
            path_hash = hashlib.sha256(source.encode()).hexdigest()[:32]
            revisit_targets = {
                entry["record_id"]: entry["keeper"]
                for entry in row.get("revisits") or ()
            }
            yield [
                _normalize_archive(
                    source, f"{folder}/{path_hash}.warc.gz", revisit_targets
                )
            ]

    manifest = archives.select(
        *(name for name in ("path", "revisits") if name in archives.columns)
    )
    repartitioned = (
        manifest.dropna(subset="path")
        .dropDuplicates(["path"])
        .repartition(_get_num_partitions(archives))
    )
    return materialize(_map_rows(repartitioned, normalize_partition, ARCHIVE_SCHEMA))


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read records by offset from the archives returned by ``normalize_archives``.

    Payload size and digest are computed from the bytes read, and a digest mismatch fails the job.
    Revisit records have no payload, so their size and digest come from their headers.
    """

    def read_partition(spans: Iterator[dict]) -> Iterator[list[dict]]:
        for span in spans:
            with open_file(span["path"] + INDEX_SUFFIX) as index:
                lines = index.read_at(
                    span["end"] - span["start"], span["start"]
                ).splitlines()
            yield from _fetch_records(
                span["path"], [json.loads(line) for line in lines]
            )

    spans = manifest.select("path", F.inline("spans"))
    return _map_rows(
        spans.repartition(_get_num_partitions(spans), "path", "start"),
        read_partition,
        RECORD_SCHEMA,
    )


def _get_num_partitions(rows: DataFrame) -> int:
    """Return an explicit partition count, since Spark would coalesce tiny file-metadata rows."""
    return get_shuffle_partitions(rows.sparkSession)


def _map_rows(rows: DataFrame, partition_func, columns: str) -> DataFrame:
    """Apply ``partition_func`` to each partition's rows, emitting each yielded list as a batch."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        return (
            pa.RecordBatch.from_pylist(output_rows, schema)
            for output_rows in partition_func(input_rows)
        )

    return limit_arrow_batch_size(rows).mapInArrow(map_batches, columns)


def _write_response(stream: BinaryIO, page: dict, date: str) -> dict:
    payload = page["html"].encode()
    http_headers = HTTP_HEAD % len(payload)
    digest = payload_digest(payload)
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", page["url"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(http_headers) + len(payload),
    }
    stream.write(b"".join([Header.of(fields).raw, http_headers, payload, RECORD_END]))
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page["page_id"],
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _normalize_archive(
    source: str, path: str, revisit_targets: dict[str, dict]
) -> dict:
    record_count = 0
    spans = []
    span_start = -SPAN_BYTES
    with (
        open_file(source) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
        new_file(path + INDEX_SUFFIX) as index,
        new_file(path) as archive,
    ):
        while header := Header.read(decompressed):
            block = header.block(decompressed)
            if canonical_record := revisit_targets.get(
                header.fields.get("warc-record-id")
            ):
                header, block = _to_revisit_record(
                    header, b"".join(block), canonical_record
                )
            if (offset := archive.tell()) - span_start >= SPAN_BYTES:
                span_start = offset
                spans.append({"start": index.tell()})
            _write_gzip_member(
                archive, itertools.chain([header.raw], block, [RECORD_END])
            )
            entry = {
                "offset": offset,
                "length": archive.tell() - offset,
                "record_id": header.fields.get("warc-record-id"),
                "record_type": header.fields.get("warc-type"),
                "url": header.fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            record_count, spans[-1]["end"] = record_count + 1, index.tell()
    return {"source": source, "path": path, "n_records": record_count, "spans": spans}


def _write_gzip_member(archive: BinaryIO, chunks: Iterable[bytes]) -> None:
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_FRAMING)
    for chunk in chunks:
        archive.write(compressor.compress(chunk))
    archive.write(compressor.flush())


def _to_revisit_record(
    header: Header, block: bytes, canonical_record: dict
) -> tuple[Header, list[bytes]]:
    """Build a revisit record referring to ``canonical_record``, with HTTP headers but no payload."""
    http_headers = b"".join(block.partition(RECORD_END)[:2])
    preserved_fields = (
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Payload-Digest",
        PAGE_ID,
    )
    fields = {
        "WARC-Type": "revisit",
        **{name: header.fields.get(name.lower()) for name in preserved_fields},
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": canonical_record["record_id"],
        REFERS_TO_PAGE_ID: canonical_record["page_id"],
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(http_headers),
    }
    return Header.of(fields), [http_headers]


def _fetch_records(path: str, entries: list[dict]) -> Iterator[list[dict]]:
    """Yield the records for contiguous index entries in batches bounded by decompressed size."""
    base_offset = entries[0]["offset"]
    records = []
    batch_bytes = 0
    with open_file(path) as archive:
        members = archive.read_at(
            entries[-1]["offset"] + entries[-1]["length"] - base_offset, base_offset
        )
    for entry in entries:
        start = entry["offset"] - base_offset
        record = zlib.decompress(members[start : start + entry["length"]], GZIP_FRAMING)
        records.append(
            {"path": path, **entry, **_parse_record_content(io.BytesIO(record))}
        )
        if (batch_bytes := batch_bytes + len(record)) >= SPAN_BYTES:
            yield records
            records, batch_bytes = [], 0
    yield records


def _parse_record_content(record: BinaryIO) -> dict:
    header = Header.read(record)
    fields = header.fields
    http_headers = b""
    payload = b"".join(header.block(record))
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(RECORD_END)
    declared_digest = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if fields.get("warc-type") == "revisit":
        length_match = re.search(rb"(?im)^content-length: *(\d+)", http_headers)
        size = length_match and int(length_match[1])
        digest = declared_digest and declared_digest[1]
        payload = None
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if (
            declared_digest
            and declared_digest[1] != digest
            and "warc-truncated" not in fields
        ):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} has another digest"
            )
    page_id, refers_to = (
        fields.get(name.lower()) for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id and int(page_id),
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
