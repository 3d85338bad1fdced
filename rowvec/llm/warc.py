"""Web archives (WARC) as a Spark data source, and a writer for them.

``spark.read.format("warc").load(path)`` gives one row per record. Whole files are
dealt to partitions by size. Headers are read first: where a filter on a header column
refuses the record, or no payload is asked for, its content is passed over.

The writer leaves files to Spark's text sink, as a WARC record ends with a fixed mark just
like a line. So a lost task is repeated without leaving half a file.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith,
)
from pyspark.sql.types import StructType

from rowvec.llm.common import free_names
from rowvec.session import cut_lineage, ship_package

# Columns read from headers, by the header's lower-cased name.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "content_type": "content-type",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
END = "\r\n\r\n"
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the next empty line, names lower-cased; lines that go on are joined."""
    found: dict[str, str] = {}
    name = ""
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def read_records(stream: io.BufferedIOBase, wanted: Sequence[Filter] = (), payloads: bool = True) -> Iterator[dict]:
    """The records of one archive that fit all ``wanted`` filters, as dicts of :data:`SCHEMA`.

    The payload is what follows the HTTP headers, where there are such, else the whole content. A
    revisit holds no payload, yet its HTTP headers may tell its length.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = _headers(stream)
        row = {column: head.get(name) for column, name in HEADERS.items()}
        length = int(head.get("content-length", 0))
        if not all(_fits(f, row) for f in wanted):
            stream.seek(length, io.SEEK_CUR)
            continue
        if (row["content_type"] or "").startswith("application/http"):
            start = stream.tell()
            stream.readline()  # the status line
            http = _headers(stream)
            length -= stream.tell() - start
            told = http.get("content-length", "")
            row["payload_length"] = int(told) if row["record_type"] == "revisit" and told.isdigit() else length
        else:
            row["payload_length"] = length
        if payloads and row["record_type"] != "revisit":
            row["payload"] = stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
        yield row


def _fits(f: Filter, row: dict) -> bool:
    value = row[f.attribute[0]]
    if isinstance(f, IsNotNull):
        return value is not None
    if isinstance(f, EqualTo):
        return value is not None and value == f.value
    if isinstance(f, In):
        return value is not None and value in f.value
    return value is not None and value.startswith(f.value)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop's name for S3 is understood too."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class WarcReader(DataSourceReader):
    """Deals files to tasks and applies filters on headers while reading."""

    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.names = schema.fieldNames()
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, root = _store(self.path)
        given = store.get_file_info(root)
        found = store.get_file_info(fs.FileSelector(root, recursive=True)) if given.type == fs.FileType.Directory else [given]
        files = [f for f in found if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))]
        parts: list[Files] = []
        room = 0
        for f in sorted(files, key=lambda f: (-f.size, f.path)):
            if f.size > room or not parts:
                parts.append(Files([]))
                room = PARTITION_BYTES
            parts[-1].paths.append(f.path)
            room -= f.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in self.names])
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                gzipped = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                stream = gzip.GzipFile(fileobj=raw) if gzipped else io.BufferedReader(raw, 1 << 16)
                for row in read_records(stream, self.filters, "payload" in self.names):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """``warc``: rows of :data:`SCHEMA`. Naming fewer columns with ``.schema(...)`` saves reading payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives at ``path``: a file or folder, plain or gzipped.

    ``path`` is a URI that all machines reach (``file:``, ``hdfs:``, ``s3:``, ``gs:``) or a
    local path. Headers that a record lacks are null. ``payload`` is null for revisits, and absent without ``payloads``.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc")
    return (reader if payloads else reader.schema(SCHEMA.rsplit(",", 1)[0])).load(path)


def base32_sha1(content: Column) -> Column:
    """SHA-1 in base 32, as archives write digests: eight groups of 20 bits with four digits each."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(content), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z",
                   revisit_from: int = 0, compression: str = "none") -> None:
    """Write a record per row, payloads as HTTP responses; repeated payloads are stored once.

    Of equal payloads of at least ``revisit_from`` bytes, the one with the smallest ``key`` is a response and the
    others are revisits that refer to it. Record ids are ``<urn:record:KEY>``. Text payloads are written
    in UTF-8, null ones are empty. Rows without a key get a random id and are never referred to, and
    rows that repeat a response's key and payload are responses too. Blanks and line breaks in urls are
    percent-encoded; rows without a url get no target header. Other columns are left out.
    """
    key_of, url_of, body, digest, first = free_names(pages, "_key", "_url", "_body", "_digest", "_first")
    rows = pages.select(F.col(key).cast("string").alias(key_of), F.col(key).alias("order"), F.col(url).alias(url_of),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias(body)).withColumn(digest, base32_sha1(F.col(body)))
    repeated = (rows.where(F.octet_length(body) >= revisit_from).groupBy(digest)
                .agg(F.min("order").cast("string").alias(first), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Written first, so that a payload shared by very many pages can be split over tasks in the join.
    placed = rows.join(cut_lineage(repeated), digest, "left")
    again = F.col(first).isNotNull() & ~F.col(key_of).eqNullSafe(F.col(first))
    address = F.col(url_of)
    for code in (*range(33), 127):
        address = F.replace(address, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:"), F.coalesce(F.concat(F.lit("record:"), key_of), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">"))),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        F.when(again, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.concat(F.lit("<urn:record:"), first, F.lit(">")))))
        .otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)), line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length(body))).cast("string")),
        F.lit("\r\n"), http, F.when(again, "").otherwise(F.col(body).cast("string")))
    placed.select(record.alias("value")).write.option("lineSep", END).option("compression", compression).text(path)
