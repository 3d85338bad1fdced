"""Web archives: round trips, revisits, filters on headers, and archives written by others."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from rowvec.llm import warc
from rowvec.llm.jobs import archive_pages
from rowvec.sources.tables import load

PAGES = "id long, url string, body binary, _key string, _first string"  # the last two clash with working names


@pytest.fixture(scope="module")
def pages():
    """Invented pages; payloads hold record marks, other alphabets, bytes that are no text, and nothing."""
    bodies = [b"<html>one</html>", b"WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n", "äöü €".encode(), b"\xff\x00\xfe", None, b"", b"x" * 300_000, b"tiny"]
    rows = [(n, f"http://example.org/{n}", bodies[n % len(bodies)], "k", "f") for n in range(40, 0, -1)]
    return [*rows, (50, None, b"no url", "k", "f"), (51, "http://example.org/a b\r\nWARC-Type: x", b"odd url", None, None),
            (None, "http://example.org/lost", b"<html>one</html>", "k", "f")]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip(spark, tmp_path, pages, compression):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(3), path, "id", "url", "body", revisit_from=5, compression=compression)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    first = {}
    for key, _, body, *_ in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(body or b"", key)
    for key, url, body, *_ in pages:
        body = body or b""
        row = got.pop(f"<urn:record:{key}>") if key else next(r for i, r in got.items() if i.startswith("<urn:uuid:"))
        again = len(body) >= 5 and first[body] != key
        assert row.record_type == ("revisit" if again else "response")
        assert row.refers_to == (f"<urn:record:{first[body]}>" if again else None)
        assert (row.payload, row.payload_length) == (None if again else body, len(body))
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.target_uri == (url and url.replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A"))


def test_filters_reach_the_headers(spark, tmp_path, pages):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, PAGES), path, "id", "url", "body")
    every = warc.read_archives(spark, path).toPandas()
    for condition, kept in [
        (F.col("record_type") == "revisit", every.record_type == "revisit"),
        (F.col("record_type").isin("response", "none") & F.col("target_uri").startswith("http://example.org/1"),
         (every.record_type == "response") & every.target_uri.str.startswith("http://example.org/1", na=False)),
        (F.col("refers_to").isNotNull() & (F.col("payload_length") > 10), every.refers_to.notna() & (every.payload_length > 10)),
        (F.col("refers_to").isNull(), every.refers_to.isna()),
    ]:
        found = warc.read_archives(spark, path, payloads=False).where(condition)
        assert sorted(r.record_id for r in found.collect()) == sorted(every.record_id[kept])
    plan = warc.read_archives(spark, path).where("record_type = 'revisit'")._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan


class Unread(io.BytesIO):
    """Fails if a payload is read instead of passed over."""

    def read(self, *size):
        raise AssertionError("payload was read")


def test_unwanted_payloads_are_passed_over():
    """A record made up for the test: header lines that go on, and content that is no web page."""
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://example.org/\r\n  long\r\ncontent-length: 9\r\n\r\nsome text\r\n\r\n"
    rows = list(warc.read_records(Unread(record * 3), payloads=False))
    assert [(r["record_type"], r["target_uri"], r["payload_length"]) for r in rows] == [("resource", "http://example.org/ long", 9)] * 3
    assert list(warc.read_records(Unread(record), [warc.EqualTo(("record_type",), "response")])) == []
    members = io.BytesIO(gzip.compress(record) + gzip.compress(record))  # one compressed member per record
    assert [r["payload"] for r in warc.read_records(gzip.GzipFile(fileobj=members))] == [b"some text"] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(b"no archive")))


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], PAGES), path, "id", "url", "body")
    assert warc.read_archives(spark, path).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archived_pages(spark, data_root, scale):
    """Every column of the listing against the pages themselves."""
    if not os.path.isdir(folder := os.path.join(data_root, scale)):
        pytest.skip(f"no {scale} tables")
    pages = {r.page_id: (r.html or "").encode() for r in load(spark, folder, "pages").select("page_id", "html").collect()}
    first: dict[bytes, int] = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    digest = lambda body: base64.b32encode(hashlib.sha1(body).digest()).decode()
    want = {(p, len(b), digest(b), *(("response", None) if first[b] == p else ("revisit", first[b]))) for p, b in pages.items()}
    listed = archive_pages(spark, folder)
    assert listed.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, listed.collect()), key=repr) == sorted(want, key=repr)
