"""Web archives: writing pages as WARC records and reading damaged archives.

Each record is a gzip member of its own, so damage to one leaves the others
readable.  A member ends with a zero byte, the highest of its content's size, so
Spark's text writer can write archives with that as line end, on any store.  The
reader checks each record.  Where a check fails it looks for the next valid
record and reports the bytes it had to skip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.common import empty_if_null

VERSION = b"WARC/1.1\r\n"
VERSIONS = re.compile(rb"WARC/1\.[01]\r\n")  # as long as VERSION
END = "\r\n\r\n"
GZIP = b"\x1f\x8b\x08"
NOTHING = gzip.compress(b"", mtime=0)
PAGES_A_FILE = 5000
RECORD = ("file string, offset long, length long, problem string, record_id string, record_type string, uri string, "
          "payload_digest string, refers_to string, payload_bytes long, payload binary")
HEADER = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*)\r\n")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hex digits make four of base 32."""
    code = F.sha1(data)
    digits = F.concat(*(F.lpad(F.conv(F.substring(code, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, a zero."""
    for batch in batches:
        members = (gzip.compress(record, 6, mtime=0) for record in batch.column(0).to_pylist())
        # From 16 MB on the size's highest byte isn't zero; an empty member after it ends with one.
        ends = [(member if member[-1] == 0 else member + NOTHING)[:-1] for member in members]
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary())], ["value"])


def name_archives(spark: SparkSession, path: str) -> None:
    """Give the files just written to ``path`` the usual ending of compressed archives."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = paths(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in store.listStatus(folder):
        name = file.getPath().getName()
        if name.endswith(".txt") and not store.rename(file.getPath(), paths(folder, name.removesuffix(".txt") + ".warc.gz")):
            raise OSError(f"{file.getPath()} can't be renamed")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record for each row (page_id, url, html) to archives in ``path``.

    Of equal payloads of at least ``least_bytes``, the one with the smallest
    page_id is written in full; the others are revisit records that name it.  Rows
    that repeat that page_id are written in full too, as are pages without an
    id.  A null html is an empty payload, a null url an empty address.
    """
    html = empty_if_null("html")
    rows = pages.select("page_id", F.regexp_replace(empty_if_null("url"), r"\s", "%20").alias("url"), html.alias("html"),
                        base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    first = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null").drop("n")
    revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    lines = [
        (F.lit("WARC-Type"), F.when(revisit, "revisit").otherwise("response")),
        (F.lit("WARC-Record-ID"), page_name(F.col("page_id"))),
        (F.lit("WARC-Date"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        (F.lit("WARC-Target-URI"), F.col("url")),
        (F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha1:"), "digest")),
        (F.lit("WARC-Block-Digest"), F.concat(F.lit("sha1:"), base32_sha1(F.col("block")))),
        (F.lit("Content-Type"), F.lit("application/http; msgtype=response")),
        (F.lit("Content-Length"), F.octet_length("block").cast("string")),
    ]
    seen = F.when(revisit, F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        page_name(F.col("first_id")), F.lit("\r\n"))).otherwise("")
    head = F.concat(F.lit(VERSION.decode()), *(F.concat(name, F.lit(": "), value, F.lit("\r\n")) for name, value in lines), seen)
    joined = rows.join(first, "digest", "left").withColumn("block", block)
    records = joined.select(F.concat(head, F.lit("\r\n"), "block", F.lit(END)).cast("binary").alias("value"))
    members = records.mapInArrow(_members, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", PAGES_A_FILE).text(path)
    name_archives(pages.sparkSession, path)


def inflate(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``at`` holds up to its end or damage, where that is, and whether it is whole."""
    member, found, step = zlib.decompressobj(wbits=31), [], 1 << 12
    while at < len(data) and not member.eof:
        before = member.copy()
        try:
            found.append(member.decompress(data[at:at + step]))
            at = min(len(data), at + step)
        except zlib.error:  # gives nothing of this step, so take smaller ones up to the damage
            if step == 1:
                return b"".join(found), at, False
            member, step = before, step >> 4
    return b"".join(found), at - len(member.unused_data), member.eof


def unzip(data: bytes) -> Iterator[tuple[int, int, bytes, bool]]:
    """(offset, length, content, whole) of each gzip member; a damaged one reaches to the next that holds a record."""
    at = 0
    while at < len(data):
        content, stop, whole = inflate(data, at) if data.startswith(GZIP, at) else (b"", at, False)
        if not whole:
            stop = data.find(GZIP, at + 1)
            while stop >= 0 and not VERSIONS.search(inflate(data, stop)[0]):
                stop = data.find(GZIP, stop + 1)
            stop = len(data) if stop < 0 else stop
        yield at, stop - at, content, whole
        at = stop


def zipped(name: str, data: bytes) -> bool:
    """Whether an archive is compressed, even if its start is damaged."""
    if VERSIONS.match(data):
        return False
    return data.startswith(GZIP) or name.endswith(".gz") or GZIP in data and not VERSIONS.search(data)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def differs(stated: str, data: bytes) -> bool:
    """Whether a labelled digest is not that of ``data``; one of an unknown algorithm or encoding is not checked."""
    name, _, said = stated.strip().partition(":")
    name, said = name.lower().replace("-", ""), said.strip().rstrip("=").upper()
    if name not in {"md5", "sha1", "sha256", "sha384", "sha512"}:
        return False
    code = hashlib.new(name, data).digest()
    forms = {code.hex().upper(), base64.b32encode(code).decode().rstrip("=")}
    return len(said) in map(len, forms) and said not in forms


def parse(data: bytes, at: int) -> tuple[dict | None, int, str]:
    """The record that starts at ``at``, where it ends, and what is wrong with it."""
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return None, at, "header cut off"
    fields = {name.lower(): value.decode("utf-8", "replace") for name, value in HEADER.findall(data, at + len(VERSION), head_end + 2)}
    length = fields.get(b"content-length", "")
    if not length.isdecimal():
        return None, at, "no length"
    start, stop = head_end + 4, head_end + 4 + int(length)
    block = data[start:stop]
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None, at, "no record end after the stated length"
    if differs(fields.get(b"warc-block-digest", ""), block):
        return None, at, "block digest differs"
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get(b"content-type", "") else (b"", b"", block)
    stated = {name.lower(): value for name, value in HEADER.findall(http + b"\r\n")}.get(b"content-length", b"")
    kind, name = fields.get(b"warc-type"), fields.get(b"warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and differs(fields.get(b"warc-payload-digest", ""), payload):
        return None, at, "payload digest differs"
    return {"record_id": fields.get(b"warc-record-id"), "record_type": kind, "uri": fields.get(b"warc-target-uri"),
            "payload_digest": name or digest(payload), "refers_to": fields.get(b"warc-refers-to"),
            "payload_bytes": int(stated) if kind == "revisit" and stated.isdigit() else len(payload), "payload": payload}, stop + 4, ""


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive's content, and a row with ``problem`` for each gap between them."""
    at = 0
    while at < len(data):
        record, stop, problem = parse(data, at) if VERSIONS.match(data, at) else (None, at, "no version line")
        if record:
            yield record | {"offset": at, "length": stop - at}
            at = stop
            continue
        # A version line may also be inside a payload or start another damaged record.
        starts = (found.start() for found in VERSIONS.finditer(data, at + 1))
        after = next((start for start in starts if parse(data, start)[0]), len(data))
        yield {"offset": at, "length": after - at, "problem": problem}
        at = after


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = data.as_py()
            rows, size = [], 0
            for start, length, content, whole in unzip(data) if zipped(name, data) else [(0, len(data), data, True)]:
                for row in salvage(content):
                    if whole or not row.get("problem"):
                        rows.append(row | {"file": name, "offset": start if start else row["offset"]})
                        size += row["length"]
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if not whole:
                    rows.append({"file": name, "offset": start, "length": length, "problem": "damaged gzip member"})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives in ``path``, compressed or not.

    A record has a null ``problem``.  A gap has only file, offset and length in
    the unpacked archive, and the first problem met there.  In archives with a
    gzip member for each record, the offset is the member's.  For a damaged
    member, offset and length are those of its compressed bytes.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(partial(_read, schema=to_arrow_schema(StructType.fromDDL(RECORD))), RECORD)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Write the pages to archives and tell from the archives what became of each.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    write_archives(pages, path, least_bytes)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(pages.sparkSession, path).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
