"""Web pages as WARC records in ZIP packages, written by Spark and read back by ranges.

A package is an uncompressed ZIP file with the records in `archive/` and their places in
`indexes/`.  A reader needs only its directory and index to find a record, and then reads that
range of the file: nothing is unpacked, and the ranges of one large package are read by many tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import posixpath
import struct
import zipfile
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.llm.storage import Workspace

#: Records that lie together are read in ranges of about so many bytes.
RANGE_BYTES = 8 << 20

ARCHIVE, INDEX = "archive/data.warc", "indexes/index.cdxj"
RECORDS = ("package string, record_id string, record_type string, url string, payload_digest string, payload_bytes long, "
           "refers_to string, payload binary, error string")
_RANGES = "package string, member string, start long, length long, error string"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_packages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, written: dt.datetime | None = None) -> None:
    """Writes every row as a record, one package for each partition, to the new folder `path`.

    Of rows with equal payloads of at least `least_bytes` the one with the smallest id is a
    response; the others only refer to it.  Rows without an id, and repeats of that smallest
    id, are responses.  A null payload is written as an empty one, and a missing URL is left
    out.  An empty table gives packages without records.  Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    # Only digests that repeat are looked up.  Their table has a measured size, which decides whether pages have to move.
    firsts = (rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first"))
    rows = rows.join(Workspace(spark, "archives").keep(firsts, "repeated"), "digest", "left")
    refers_to = F.when((F.length("payload") >= least_bytes) & (F.col("first") != F.col("id")), F.col("first"))
    date = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part in _package(records, date):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], names=["part"])

    parts = rows.select(F.col("id").cast("string"), "url", "payload", "digest", refers_to.cast("string")).mapInArrow(pack, "part binary")
    # The text writer ends each row with a line feed and leaves its bytes as they are.  Every part ends so.
    parts.select(F.col("part").cast("string")).write.text(path, compression="none", lineSep="\n")


def _package(rows: Iterable[tuple], date: str) -> Iterator[bytes]:
    """The bytes of one package, in parts that each lack a final line feed."""
    out, index = _Parts(), []
    with zipfile.ZipFile(out, "w") as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            start = 0
            for page, url, payload, digest, refers_to in rows:
                record = _record(page, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), refers_to, date)
                archive.write(record)
                place = json.dumps({"url": url, "offset": str(start), "length": str(len(record)), "filename": posixpath.basename(ARCHIVE)})
                index.append(f"{_on_one_line(url or '-')} {''.join(c for c in date if c.isdigit())} {place}\n")
                start += len(record)
                yield out.take()
        package.writestr(INDEX, "".join(index))
        package.comment = b"\n"
    yield out.take()


class _Parts(io.RawIOBase):
    """Collects what a ZIP writer writes from front to end."""

    def __init__(self):
        self.held = []

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.held.append(bytes(data))
        return len(data)

    def take(self) -> bytes:
        data, self.held = b"".join(self.held), []
        return data[:-1]


def _record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the response's headers, which tell the payload's size."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _uri(page or ""), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = _on_one_line(url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _uri(refers_to)}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _uri(page: str) -> str:
    return f"<urn:page:{quote(page, safe='')}>"


def _on_one_line(url: str) -> str:
    """A URL as header fields and index lines can hold it: white space and controls are escaped."""
    return "".join(quote(c) if c.isspace() or not c.isprintable() else c for c in url)


def open_path(uri: str) -> BinaryIO:
    """A file on local, mounted or object storage, open for reading at any place."""
    if uri.startswith("file:"):
        return open(unquote(uri.removeprefix("file:").replace("//", "/")), "rb")
    system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return system.open_input_file(path)


def read_packages(spark: SparkSession, path: str, payloads: bool = True, open_file: Callable[[str], BinaryIO] = open_path) -> DataFrame:
    """Every record of the packages below `path`.

    `payload` is null for revisits, and for all records unless `payloads`; digests of responses
    are computed from what is read.  Archives need not be compressed record by record, but
    may be (`.warc.gz`), and may lack an index.  A package or range that cannot be read gives
    one row with an `error` and leaves the others alone.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column(0).to_pylist():
                yield _batch(_ranges(package, open_file), _RANGES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                held, size = [], 0
                for record in _read_range(place, open_file, payloads):
                    held.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > RANGE_BYTES:
                        yield _batch(held, RECORDS)
                        held, size = [], 0
                yield _batch(held, RECORDS)

    packages = spark.read.format("binaryFile").load(path).select("path")
    ranges = Workspace(spark, "archives").keep(packages.mapInArrow(locate, _RANGES), "ranges")
    tasks = max(1, min(ranges.count(), 10 * spark.sparkContext.defaultParallelism))
    return ranges.repartition(tasks).mapInArrow(read, RECORDS)


def _batch(rows: Iterable[dict], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(list(rows), pa.schema([(name, types[kind]) for name, kind in fields]))


def _ranges(package: str, open_file: Callable[[str], BinaryIO]) -> list[dict]:
    """Where the package holds records, from its directory and indexes."""
    found = []
    try:
        with open_file(package) as file, zipfile.ZipFile(file) as directory:
            members = directory.infolist()
            places = {}
            for member in members:
                if member.filename.startswith("indexes/") and member.filename.endswith((".cdx", ".cdxj")):
                    for line in directory.read(member).decode().splitlines():
                        entry = json.loads(line[line.index("{") :])
                        places.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
            for member in members:
                if not member.filename.startswith("archive/") or member.is_dir():
                    continue
                if member.compress_type != zipfile.ZIP_STORED:
                    found.append({"package": package, "member": member.filename, "error": "the archive is compressed as a whole"})
                    continue
                begin = _data_start(file, member)
                for start, length in _joined(places.get(posixpath.basename(member.filename), [(0, member.file_size)])):
                    found.append({"package": package, "member": member.filename, "start": begin + start, "length": length})
    except (OSError, ValueError, KeyError, zipfile.BadZipFile, struct.error) as problem:
        return [{"package": package, "error": str(problem)}]
    return found


def _data_start(file: BinaryIO, member: zipfile.ZipInfo) -> int:
    """Data follow a local header, whose extra fields may differ from those in the directory."""
    file.seek(member.header_offset + 26)
    name, extra = struct.unpack("<HH", file.read(4))
    return member.header_offset + 30 + name + extra


def _joined(places: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Neighbouring records as one range, up to RANGE_BYTES."""
    start = end = None
    for at, length in sorted(places):
        if start is not None and at == end and end + length - start <= RANGE_BYTES:
            end += length
            continue
        if start is not None:
            yield start, end - start
        start, end = at, at + length
    if start is not None and end > start:
        yield start, end - start


class _Range(io.RawIOBase):
    """A part of an open file as a file of its own."""

    def __init__(self, file: BinaryIO, start: int, length: int):
        self.file, self.left = file, length
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


def _read_range(place: dict, open_file: Callable[[str], BinaryIO], payloads: bool) -> Iterator[dict]:
    package = {"package": place["package"]}
    if place["error"]:
        yield package | {"error": place["error"]}
        return
    try:
        with open_file(place["package"]) as file:
            stream = io.BufferedReader(_Range(file, place["start"], place["length"]), 1 << 20)
            if stream.peek(2)[:2] == b"\x1f\x8b":
                stream = gzip.GzipFile(fileobj=stream)
            while (record := _next_record(stream, payloads)) is not None:
                yield package | record
    except (OSError, ValueError, KeyError, EOFError) as problem:
        yield package | {"error": f"{place['member']} from byte {place['start']}: {problem}"}


def _next_record(stream: BinaryIO, payloads: bool) -> dict | None:
    version = stream.readline()
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no record starts with {version[:20]!r}")
    fields = _fields(stream)
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) < length or stream.read(4) != b"\r\n\r\n":
        raise ValueError("a record ends too early")
    page = lambda name: unquote(fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) or None
    found = {"record_id": page("warc-record-id"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
             "refers_to": page("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if found["record_type"] in ("response", "revisit"):
        inner = io.BytesIO(block)
        inner.readline()
        headers = _fields(inner)
        if found["record_type"] == "revisit":
            return found | {"payload_bytes": int(headers["content-length"]) if "content-length" in headers else None}
        block = inner.read()
        found["payload_digest"] = base64.b32encode(hashlib.sha1(block).digest()).decode()
    return found | {"payload_bytes": len(block), "payload": block if payloads else None}


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.decode().strip()
    return fields
