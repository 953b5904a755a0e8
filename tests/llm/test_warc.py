"""WARC write and read round-trip tests. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from millrace.llm.queries import archived_pages
from millrace.llm.web import warc
from tests.llm.corpus import track_salted_keys
from tests.support import make_df, local, rows

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LOOKALIKE = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def make_external_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: two\r\n lines\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_payload_deduplication_keeps_highest_page_id(spark, inputs):
    large_html = "<p>long</p>" * 600_000
    htmls = ["same", None, "same", "", RECORD_LOOKALIKE, large_html, "same"]
    pages = [
        (n, None if n % 2 else "http://a/\r\nb c", html) for n, html in enumerate(htmls)
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, [*pages, pages[-1], (None, "", "same")])
    result_df = archived_pages(
        spark, inputs(pages=pages_df.withColumn("path", F.lit("own")))
    )
    assert rows(result_df) == [
        (0, 4, digest("same"), "revisit", 6),
        (1, 0, digest(""), "revisit", 3),
        (2, 4, digest("same"), "revisit", 6),
        (3, 0, digest(""), "response", None),
        (4, len(RECORD_LOOKALIKE) + 1, digest(RECORD_LOOKALIKE), "response", None),
        (5, len(large_html), digest(large_html), "response", None),
        (6, 4, digest("same"), "response", None),
        (6, 4, digest("same"), "revisit", 6),
        (None, 4, digest("same"), "revisit", 6),
    ]


def test_skewed_payload_is_salted_and_deduplicated(spark, inputs, monkeypatch):
    salted_keys = track_salted_keys(monkeypatch)
    pages = [(n, None, f"page {n}" if n % 3 else "not found") for n in range(60)]
    result_df = archived_pages(spark, inputs(pages=make_df(spark, PAGE_SCHEMA, pages)))
    expected = [(n, None if n % 3 or n == 57 else 57) for n in range(60)]
    assert rows(result_df, "page_id", "refers_to") == expected and salted_keys == {
        "payload_digest"
    }


def test_multi_file_round_trip_does_not_deduplicate_small_payloads(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 7)
    monkeypatch.setattr(warc, "SPAN_BYTES", 600)
    pages = [(n, f"http://a/{n}", f"page {n}" if n % 3 else "ab") for n in range(40)]
    pages_df = make_df(spark, PAGE_SCHEMA, pages).coalesce(1)
    catalog_df = warc.write_archives(pages_df, workspace.path("whole"))
    archives_df = warc.normalize_archives(
        warc.with_revisits(catalog_df, 3), workspace.path("members")
    )
    assert archives_df.count() == 6 < archives_df.select(F.explode("spans")).count()
    actual = rows(warc.read_archives(archives_df), "page_id", "url", "payload")
    assert actual == [(n, url, html.encode()) for n, url, html in pages]


def test_external_archive_is_normalized_to_one_indexed_gzip_member_per_record(
    spark, tmp_path
):
    records = [
        make_external_record("warcinfo", b""),
        make_external_record("resource", b"\x00\xff" * 900_000),
    ]
    (tmp_path / "crawl 1.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    listing_df = warc.list_archives(spark, str(tmp_path))
    archives_df = warc.normalize_archives(
        listing_df.union(listing_df), str(tmp_path / "members")
    )
    (empty_count, _), (record_count, path) = rows(archives_df, "n_records", "path")
    assert (empty_count, record_count) == (0, 2)

    compressed = local(path).read_bytes()
    index = map(json.loads, local(path + warc.INDEX_SUFFIX).read_text().splitlines())
    assert [
        gzip.decompress(compressed[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == records
    assert gzip.decompress(compressed) == b"".join(records)
    actual = rows(warc.read_archives(archives_df), "record_type", "payload_bytes")
    assert actual == [("resource", 1_800_000), ("warcinfo", 0)]


def test_truncated_archive_raises_and_leaves_no_output_archive(spark, tmp_path):
    truncated_record = make_external_record("resource", b"0123456789")[:-9]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(truncated_record))
    with pytest.raises(Exception, match="5 bytes early"):
        warc.normalize_archives(
            warc.list_archives(spark, str(tmp_path)), str(tmp_path / "members")
        )
    assert list(tmp_path.glob("members/*.warc.gz*")) == []


def test_empty_input_returns_no_records(spark, inputs):
    assert (
        rows(archived_pages(spark, inputs(pages=make_df(spark, PAGE_SCHEMA, [])))) == []
    )
