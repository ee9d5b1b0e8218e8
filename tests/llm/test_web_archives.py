import base64
import glob
import gzip
import hashlib
import io
import zipfile

from pyspark.sql import functions as F

from lossledger.llm import web_archives
from lossledger.llm.web_archives import read_packages, write_packages

SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()


def test_every_page_comes_back(spark, scratch_dir):
    """Made-up pages: copies, nulls, line breaks in a URL, repeated and missing ids, an empty and a very long text."""
    long = "ünï\r\n\r\nWARC/1.1\r\n" * 50_000
    rows = [(7, "http://a/1", "one"), (3, "http://a/2", "one"), (9, "http://a/3", "one"), (3, "http://a/4", "one"), (None, None, "one"),
            (4, "http://a/x y\r\nz", "two\n"), (5, "http://b/é", None), (6, "", ""), (8, "http://b/2", long), (10, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, SCHEMA).withColumns({"digest": F.lit("x"), "first": F.lit(1)})
    write_packages(pages.repartition(3), f"{scratch_dir}/packages")
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload) for r in read_packages(spark, f"{scratch_dir}/packages").collect()]
    refers = {7: "3", 9: "3", 6: "5"}
    want = [(None if i is None else str(i), "revisit" if i in refers else "response", refers.get(i), digest(html or ""), len((html or "").encode()),
             None if i in refers else bytearray((html or "").encode())) for i, _, html in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    urls = {r.record_id: r.url for r in read_packages(spark, f"{scratch_dir}/packages", payloads=False).collect()}
    assert urls["4"] == "http://a/x%20y%0D%0Az" and urls["5"] == "http://b/é" and urls[None] is None

    for file in glob.glob(f"{scratch_dir}/packages/part-*"):
        with zipfile.ZipFile(file) as package:
            assert package.testzip() is None and package.namelist() == [web_archives.ARCHIVE, web_archives.INDEX]


def test_short_payloads_are_kept_and_an_empty_table_has_no_records(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], SCHEMA)
    write_packages(pages, f"{scratch_dir}/some", least_bytes=4)
    assert sorted((r.record_id, r.refers_to) for r in read_packages(spark, f"{scratch_dir}/some").collect()) == [("1", None), ("2", None), ("3", None), ("4", "3")]
    write_packages(pages.limit(0), f"{scratch_dir}/none")
    assert read_packages(spark, f"{scratch_dir}/none").collect() == []


def test_packages_of_other_writers(spark, scratch_dir, monkeypatch):
    """Made-up packages: one without an index, one with ZIP64 records and compressed ones, one deflated and one damaged."""
    records = [web_archives._record(str(k), f"http://a/{k}", b"text" * k, "A" * 32, None, "2024-01-01T00:00:00Z") for k in range(5)]
    with zipfile.ZipFile(f"{scratch_dir}/plain.wacz", "w") as package:
        package.writestr("archive/x.warc", b"".join(records))
    with monkeypatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 10)
        with zipfile.ZipFile(f"{scratch_dir}/zip64.wacz", "w") as package:
            package.writestr("archive/x.warc.gz", b"".join(gzip.compress(r) for r in records))
    assert b"PK\x06\x06" in open(f"{scratch_dir}/zip64.wacz", "rb").read()
    with zipfile.ZipFile(f"{scratch_dir}/deflated.wacz", "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/x.warc", b"".join(records))
    with zipfile.ZipFile(f"{scratch_dir}/cut.wacz", "w") as package:
        package.writestr("archive/x.warc", b"".join(records)[:-30])
    with open(f"{scratch_dir}/broken.wacz", "wb") as file:
        file.write(b"PK no package")
    got = {}
    for r in read_packages(spark, scratch_dir).collect():
        got.setdefault(r.package.rsplit("/", 1)[1], []).append(r.record_id if r.error is None else r.error)
    whole = [str(k) for k in range(5)]
    assert sorted(got["plain.wacz"]) == sorted(got["zip64.wacz"]) == whole
    assert got["deflated.wacz"] == ["the archive is compressed as a whole"] and got["broken.wacz"] == ["File is not a zip file"]
    assert got["cut.wacz"][:4] == whole[:4] and got["cut.wacz"][4].endswith("a record ends too early")


def test_only_ranges_are_read(tmp_path, monkeypatch):
    """A record is found and read without touching the rest of its package."""
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 1000)
    rows = [(str(k), f"http://a/{k}", b"x" * 100_000, "00" * 20, None) for k in range(50)]
    data = b"".join(part + b"\n" for part in web_archives._package(rows, "2024-01-01T00:00:00Z"))

    class Counted(io.BytesIO):
        read_bytes = 0

        def read(self, *size):
            part = super().read(*size)
            Counted.read_bytes += len(part)
            return part

    ranges = web_archives._ranges("p", lambda _: Counted(data))
    assert len(ranges) == 50 and Counted.read_bytes < 100_000
    (record,) = web_archives._read_range(ranges[30] | {"error": None}, lambda _: Counted(data), True)
    assert record["record_id"] == "30" and Counted.read_bytes < 300_000
