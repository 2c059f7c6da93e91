"""Web pages in WARC archives: a writer, and a reader that salvages damaged files.

Every record is a gzip member of its own.  Pages with equal payloads are stored
once; the others are revisit records that name it.

The reader checks each record: the member's checksum, the version line, the
content length and the block's digest.  Where a check fails it searches for the
next member or version line that starts a valid record and goes on from there;
the bytes in between are reported as a gap.

Archives are written by Spark's text writer, which puts the bytes of a row and a
line end into a file, so they can lie wherever Spark writes, and their names end
in ``.txt``.  The line end is a zero byte: the last byte of a gzip member below
16 MB, and padding that gzip readers skip after a larger one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import work_path, write_table

ARCHIVE_BYTES = 16 << 20
SALT = 16
VERSION = b"WARC/1.1"
END = b"\r\n"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
PADDING = re.compile(rb"\0+")
URN = "urn:page:"
INFLATE = 1 << 16
RECORD = ("archive string, offset long, length long, problem string, page_id long, url string, record_type string, "
          "refers_to long, payload_bytes long, payload_digest string, payload binary")


def record(kind: str, page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None) -> bytes:
    """One WARC record: the page's HTTP response, without its payload where it revisits page ``first_id``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{URN}{'' if page_id is None else page_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<{URN}{first_id}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = END.join([VERSION, *(f"{k}: {v}".encode() for k, v in fields.items() if v)])
    return head + END * 2 + block + END * 2


def member(data: bytes) -> bytes:
    """``data`` as one gzip member."""
    squeeze = zlib.compressobj(4, wbits=31)
    return squeeze.compress(data) + squeeze.flush()


def inflate(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``at``; None if it is damaged or cut off."""
    stream, parts = zlib.decompressobj(wbits=31), []
    try:
        while not stream.eof and at < len(data):
            parts.append(stream.decompress(data[at:at + INFLATE]))
            at += min(INFLATE, len(data) - at)
    except zlib.error:
        return None
    return (b"".join(parts), at - len(stream.unused_data)) if stream.eof else None


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int] | str:
    """Header fields, block and end of the record at ``at`` of ``data``, or what is wrong with it."""
    head_end = data.find(END * 2, at)
    if not re.match(rb"WARC/1\.[01]\r\n", data[at:at + 10]) or head_end < 0:
        return "no version line"
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return "no content length"
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end:end + 4] != END * 2:
        return "wrong content length"
    block = data[start:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != hashlib.sha256(block).hexdigest():
        return "wrong block digest"
    return fields, block, end + 4


def _read_one(data: memoryview, at: int) -> tuple[dict[str, str], bytes, int] | str:
    if data[at:at + 2] == b"\x1f\x8b":
        found = inflate(data, at)
        if found is None:
            return "damaged member"
        parsed = parse(found[0])
        return parsed if isinstance(parsed, str) else (*parsed[:2], found[1])
    return parse(data.obj, at)


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(offset, end, problem, header fields, block) of each record and gap of an archive, in order.

    A gap has a problem and neither fields nor a block.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        found = _read_one(view, at) if START.match(data, at) else "no record"
        if isinstance(found, str):
            if gap is None and data[at] == 0:
                at = PADDING.match(data, at).end()
                continue
            gap = gap or (at, found)
            later = START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap:
            yield gap[0], at, gap[1], {}, b""
            gap = None
        fields, block, end = found
        yield at, end, None, fields, block
        at = end
    if gap:
        yield gap[0], len(data), gap[1], {}, b""


def _page(fields: dict[str, str], block: bytes) -> tuple:
    """The columns of ``RECORD`` from page_id on."""
    number = {name: re.fullmatch(rf"<{URN}(-?\d+)>", fields.get(name, ""))
              for name in ("warc-record-id", "warc-refers-to")}
    page_id, refers_to = (found and int(found[1]) for found in number.values())
    http, _, payload = block.partition(END * 2)
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    kind = fields.get("warc-type")
    return (page_id, fields.get("warc-target-uri"), kind, refers_to, int(size[1]) if size else len(payload),
            fields.get("warc-payload-digest", "").removeprefix("sha256:"), payload if kind == "response" else None)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole archives: members up to ``ARCHIVE_BYTES``, without the last zero byte."""
    members, size = [], 0

    def archive() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"".join(members).removesuffix(b"\0")], pa.binary())], ["archive"])

    for batch in batches:
        for row in zip(*(batch.column(name) for name in ("kind", "page_id", "url", "payload", "digest", "first_id")),
                       strict=True):
            members.append(member(record(*(value.as_py() for value in row))))
            size += len(members[-1])
            if size >= ARCHIVE_BYTES:
                yield archive()
                members, size = [], 0
    if members:
        yield archive()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                        for c in RECORD.split(", ")])

    def part(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
            schema=schema)

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows = []
            for at, end, problem, fields, block in salvage(content.as_py()):
                page = (None,) * 7 if problem else _page(fields, block)
                rows.append((path.as_py(), at, end - at, problem, *page))
                if len(rows) == 1000:
                    yield part(rows)
                    rows = []
            if rows:
                yield part(rows)


def payload_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """What to write for each page: kind, page_id, url, payload, digest and first_id.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    smallest page_id is the response.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(SALT))
    firsts = (rows.filter(F.length("payload") >= least).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
              .select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))).alias("salt")))
    kind = F.when(F.col("page_id") != F.col("first_id"), "revisit").otherwise("response")
    return (rows.withColumn("salt", salt).join(firsts, ["digest", "salt"], "left")
            .select(kind.alias("kind"), "page_id", "url", "payload", "digest", "first_id"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``pages`` to archives in folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null html counts as empty, a null or empty url is left out, and line breaks in
    a url are percent-encoded.  Rows without page_id and
    rows that repeat the smallest page_id are stored whole.
    """
    (payload_records(pages).mapInArrow(_write, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives in ``path``: archive, offset, length, problem and the page's columns.

    ``problem`` is null for records.  ``payload`` is null for revisits, whose
    length and digest are those of the page they refer to.  An archive is read
    whole by one task, so it must fit its memory.
    """
    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, RECORD))


def archive_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write ``pages`` to archives in a fresh shared folder and read them back: (records, gaps).

    Both are read from a stored log of the scan that holds no payloads.  An
    empty table gives two empty ones.
    """
    spark = pages.sparkSession
    base = work_path(spark, "web_archives")
    write_archives(pages, f"{base}/archives")
    log = write_table(scan_archives(spark, f"{base}/archives").drop("payload"), f"{base}/log")
    gap = F.col("problem").isNotNull()
    return (log.filter(~gap).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"),
            log.filter(gap).select("archive", "offset", "length", "problem"))
