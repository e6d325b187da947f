"""WARC archives packaged as ZIP files: written by tasks, read back by byte range.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, one gzip member for
each WARC record, and ``indexes/index.cdxj``, a line for each record with its place.  The reader
finds both through the ZIP's central directory and fetches only the ranges it needs; nothing is
extracted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.storage import filesystem, new_file, new_folder, stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A package is closed at this size and the next one begun.
PACKAGE_BYTES = 1 << 30
#: Most bytes fetched at once; neighbouring records share a fetch.
FETCH_BYTES = 8 << 20

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class Member(NamedTuple):
    """A file in a ZIP archive: its compression method (0: stored), place and size."""

    name: str
    method: int
    start: int
    size: int


def zip_members(source) -> dict[str, Member]:
    """The members of an open archive by name, from its central directory, ZIP64 or not.

    ``source`` offers ``size()`` and ``read_at(length, offset)``.  Raises ValueError where no
    central directory is found.
    """
    size = source.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = source.read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator")
        record = source.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        if record[:4] != b"PK\x06\x06":
            raise ValueError("no ZIP64 end record")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = source.read_at(length, start), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP central directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, more = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while more + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, more)
            if kind == 1:  # holds, in this order, only the fields that don't fit above
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, more + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            more += 4 + n
        local = source.read_at(30, header)
        found[name] = Member(name, method, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to`` without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if line)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return None if number in ("", "None") else int(number)


def parse_record(record: bytes) -> dict:
    """The page, payload size, digest and type of a record; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    size = int(_headers(http)["Content-Length"])
    if kind == "response" and (size != len(payload) or _base32(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": _page(fields.get("WARC-Refers-To"))}


def _base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class PackageWriter:
    """Writes one package: records as they come, then their index."""

    def __init__(self, path: str):
        self.path, (system, inner) = path, filesystem(path)
        self.out = system.open_output_stream(inner)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)
        self.places: list[str] = []
        self.size = 0

    def add(self, record: bytes, page_id: int | None) -> None:
        packer = zlib.compressobj(wbits=31)
        packed = packer.compress(record) + packer.flush()
        self.data.write(packed)
        self.places.append(json.dumps({"page_id": page_id, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> dict:
        self.data.close()
        self.zip.writestr(INDEX, "\n".join(self.places))
        self.zip.close()
        self.out.close()
        return {"path": self.path, "records": len(self.places)}


def plan_records(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload`` and ``refers_to``: null for responses.

    The payload is the page's html in UTF-8, null counting as empty.  Of equal payloads of at least
    ``smallest`` bytes, the one with the largest ``page_id`` is kept and the others refer to it; rows
    that repeat that ``page_id`` are kept too.  Only digests that occur more than once are joined back.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    plain = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    plain = plain.withColumn("sha1", F.unhex(F.sha1("payload")))
    repeated = (plain.filter(F.length("payload") >= smallest).groupBy("sha1")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                .filter("copies > 1").select("sha1", "original"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return plain.join(repeated, "sha1", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records as packages in ``folder``; returns ``path`` and ``records`` of each."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, payload, refers_to = (c[i].as_py() for c in batch.columns)
                writer = writer or PackageWriter(new_file(folder, ".wacz"))
                writer.add(warc_record(page_id, url, payload, _base32(payload), refers_to, date), page_id)
                if writer.size >= PACKAGE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return stored(records.mapInArrow(write, "path string, records long"), "packages")


def package_records(source) -> Iterator[bytes]:
    """Each WARC record of an open package, fetched by the ranges that its index gives."""
    members = zip_members(source)
    data, index = members[DATA], members[INDEX]
    if data.method or index.method:
        raise ValueError("members of a package must be stored")
    lines = source.read_at(index.size, index.start).decode().split("\n")
    places = sorted((x["offset"], x["length"]) for x in map(json.loads, filter(None, lines)))
    at = 0
    while at < len(places):
        first, upto = places[at][0], at + 1
        while upto < len(places) and sum(places[upto]) - first <= FETCH_BYTES:
            upto += 1
        fetched = source.read_at(sum(places[upto - 1]) - first, data.start + first)
        for offset, length in places[at:upto]:
            yield zlib.decompress(fetched[offset - first:offset - first + length], wbits=31)
        at = upto


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of all listed packages (see ``parse_record``)."""
    columns = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                         ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = filesystem(path)
                with system.open_input_file(inner) as source:
                    rows = []
                    for record in package_records(source):
                        rows.append(parse_record(record))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, columns)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, columns)

    tasks = packages.sparkSession.sparkContext.defaultParallelism * 4
    return packages.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all of ``pages`` as WARC packages and read every record back."""
    records = plan_records(read_table(spark, data_dir, "pages"))
    return read_packages(write_packages(records, new_folder(spark, "archives")))
