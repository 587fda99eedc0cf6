"""Web pages in WARC archives: a Spark data source that reads and writes them.

``register(spark)`` makes the format ``warc`` known. Reading plans one partition
a file. Record headers are parsed first, and predicates on them are pushed into
the reader, so payloads of unwanted records are never decoded: each compressed
record that this writer made carries its length, and the reader jumps to the
next one. Archives of other writers are read as well. With the option
``payload`` set to ``false``, no payload is decoded.

Paths can be of any store that pyarrow knows (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage

from marquee.llm.common import stored

SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload_bytes long, payload binary"
#: Column by record header.
HEADERS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Payload-Digest": "payload_digest", "WARC-Refers-To": "refers_to"}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Rows are handed to Spark once they hold this many bytes.
BATCH_BYTES = 8 << 20
#: Files that a write makes, and the start of the name of the list of those that belong to it.
PART, LIST = r"(^|/)part-[0-9a-f]{32}-[0-9a-f]{32}\.warc\.gz$", "_written-"


def _member(record: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and plain length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    length = 10 + 2 + 12 + len(body) + 8
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(record) & 0xFFFFFFFF) + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def encode_record(row: dict) -> bytes:
    """One record of HTTP content. A revisit keeps the HTTP header, not the payload."""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + (row["payload"] or b"")
    bracketed = {"record_id", "refers_to"}
    lines = ["WARC/1.1"]
    for header, column in HEADERS.items():
        if row[column] is not None:
            value = re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", row[column])
            lines.append(f"{header}: <{value}>" if column in bracketed else f"{header}: {value}")
    lines += [f"WARC-Profile: {IDENTICAL}"] * revisit + ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _read_headers(stream) -> dict[str, str] | None:
    """The header lines of the next record by lower-case name; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    found = {}
    while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _row(headers: dict[str, str]) -> dict:
    row = {column: headers.get(name.lower()) for name, column in HEADERS.items()}
    return row | {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]} | {"payload_bytes": None, "payload": None}


def _content(stream, headers: dict[str, str], row: dict, keep: bool) -> None:
    """Read a record's content and fill in the payload behind its HTTP header."""
    block = stream.read(int(headers["content-length"]))
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    else:
        payload, length = block, None
    row["payload_bytes"] = int(length[1]) if length and row["record_type"] == "revisit" else len(payload)
    if keep and row["record_type"] != "revisit":
        row["payload"] = payload


def read_records(file, wanted=lambda row: True, payloads: bool = True) -> Iterator[dict]:
    """The records of an open archive whose headers satisfy ``wanted``."""
    stream, start = file, 0
    while True:
        member = None
        if stream is file:
            file.seek(start)
            head = file.read(24)
            file.seek(start)
            if head[:2] == b"\x1f\x8b":
                member = struct.unpack("<I", head[16:20])[0] if head[3] & 4 and head[12:14] == b"sl" else None
                stream = gzip.GzipFile(fileobj=file)
        if (headers := _read_headers(stream)) is None:
            return
        row, length = _row(headers), int(headers["content-length"])
        if keep := wanted(row):
            if payloads or row["record_type"] == "revisit":
                _content(stream, headers, row, payloads)
        elif member is None:
            stream.seek(length, 1)
        if keep and not payloads and row["record_type"] != "revisit" and member is None:
            stream.seek(length, 1)
        if member is not None:
            stream, start = file, start + member
        elif stream is file:
            start = file.tell()
        if keep:
            yield row


@dataclass
class ArchiveFile(InputPartition):
    path: str


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.tests = path, payloads, []

    def pushFilters(self, filters):
        """Take over predicates on single headers; the others stay with Spark."""
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)) and len(test.attribute) == 1 and test.attribute[0] in HEADERS.values():
                self.tests.append(test)
            else:
                yield test

    def partitions(self):
        store, root = _store(self.path)
        if store.get_file_info(root).type == fs.FileType.File:
            return [ArchiveFile(root)]
        files = [f.path for f in store.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True)) if f.type == fs.FileType.File]
        finished = set()
        for path in files:
            if re.search(rf"(^|/){LIST}[0-9a-f]{{32}}$", path):
                with store.open_input_file(path) as listed:
                    finished.update(f"{path.rpartition('/')[0]}/{name}" for name in listed.read().decode().split())
        return [ArchiveFile(p) for p in files if re.search(r"(^|/)[^._/][^/]*\.warc(\.gz)?$", p) and (p in finished or not re.search(PART, p))]

    def _wanted(self, row: dict) -> bool:
        for test in self.tests:
            value = row[test.attribute[0]]
            if value is None:
                return False
            if isinstance(test, EqualTo) and value != test.value or isinstance(test, In) and value not in test.value or isinstance(test, StringStartsWith) and not value.startswith(test.value):
                return False
        return True

    def read(self, partition):
        if partition is None:
            return
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in SCHEMA.split(", ")])
        rows, size = [], 0
        with _store(self.path)[0].open_input_file(partition.path) as file:
            for row in read_records(io.BufferedReader(file, 1 << 20), self._wanted, self.payloads):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file. The commit lists those that count; the reader
    leaves out what other attempts and interrupted writes left behind."""

    def __init__(self, path: str):
        self.path, self.id = path, uuid.uuid4().hex

    def write(self, iterator):
        store, root = _store(self.path)
        name, out = f"part-{self.id}-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            if batch.num_rows and out is None:
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            for at in range(batch.num_rows):
                out.write(_member(encode_record(batch.slice(at, 1).to_pylist()[0])))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages):
        store, root = _store(self.path)
        if names := [m.name for m in messages if m and m.name]:
            with store.open_output_stream(f"{root}/.{LIST}{self.id}", compression=None) as out:
                out.write("\n".join(names).encode())
            store.move(f"{root}/.{LIST}{self.id}", f"{root}/{LIST}{self.id}")

    def abort(self, messages):
        store, root = _store(self.path)
        for name in [m.name for m in messages if m and m.name]:
            store.delete_file(f"{root}/{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added: write with mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` work, with predicates pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 100) -> DataFrame:
    """A record for each page, in the columns of ``SCHEMA``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest id is the response and the others revisit it. Smaller payloads are
    not worth a reference. NULL html is an empty payload, a NULL url leaves its
    header out, and pages without an id are responses with the id ``none``. Rows
    that share an id share their type.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = stored(rows.select("id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes")).where(F.col("bytes") >= least_bytes), "warc_digests")
    shared = digests.groupBy("digest", "bytes").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(digests.join(shared, ["digest", "bytes"]).where("id <> first_id").select(F.col("id").alias("of"), F.col("digest").alias("of_digest"), "first_id").distinct(), "warc_revisits")

    def urn(page):
        return F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none")))

    again = F.col("first_id").isNotNull()
    digest = F.sha2("payload", 256)
    return rows.join(revisits, (rows["id"] == revisits["of"]) & (digest == revisits["of_digest"]), "left").select(
        urn(F.col("id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.concat(F.lit("sha256:"), digest).alias("payload_digest"),
        F.when(again, urn(F.col("first_id"))).alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"))
