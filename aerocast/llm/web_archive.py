"""WARC archives: gzip members written by Spark's own writer, and a reader that splits files."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.frames import table
from aerocast.session import job_folder

#: Equal payloads of at least this many bytes are stored once; the other records revisit it.
MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 4
#: Bytes read behind a range to see whether a member that starts at its end is real.
PEEK_BYTES = 1 << 10
MAGIC = b"\x1f\x8b\x08"

_RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as gzip members whose last byte is NUL."""
    kind = "response" if refers_to is None else "revisit"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    member = gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=6, mtime=0)
    # A member ends with its size; the last byte is NUL below 16 MB. An empty member follows others.
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            rows = [c.to_pylist() for c in batch.slice(first, 256).columns]
            yield pa.RecordBatch.from_arrays([pa.array([_record(*row)[:-1] for row in zip(*rows, strict=True)], pa.binary())], names=["value"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes one WARC record for each page (page_id, url, html), one archive for each partition.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of 1000 bytes or
    more, the one with the largest page_id is stored as a response and the others revisit it.
    A row without a page_id has no record. Rows that repeat a page_id all have one.

    Spark's text writer puts the records into files: it writes each row's bytes as they are and a
    NUL after it, which is the last byte of every record's last gzip member.
    """
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint"), F.coalesce("url", F.lit("")).alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.min("page_id").alias("least")).where("first > least").select("digest", "first")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))
    members = records.mapInArrow(_write, "value binary")
    members.select(F.col("value").cast("string").alias("value")).write.option("lineSep", "\0").option("compression", "none").text(folder)


def _starts(data: bytes, stop: int) -> Iterator[int]:
    """Places before stop where a gzip member starts that holds a WARC record."""
    at = data.find(MAGIC)
    while 0 <= at < stop:
        try:
            if zlib.decompressobj(31).decompress(data[at : at + PEEK_BYTES], 5) == b"WARC/":
                yield at
        except zlib.error:
            pass
        at = data.find(MAGIC, at + 1)


def _parse(member: bytes) -> tuple:
    head, _, body = zlib.decompressobj(31).decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    refers = fields.get("WARC-Refers-To")
    if refers is None and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    number = lambda urn: int(urn[len("<urn:page:") : -1])
    return (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
            refers and number(refers), payload if refers is None else None)


_PARTS = f"path string, piece int, kind string, bytes binary, record struct<{', '.join(c.strip().replace(' ', ':', 1) for c in _RECORDS.split(','))}>"
_RECORD_TYPE = pa.struct([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark gives it, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _seekable(path: str) -> bool:
    try:
        store, inside = _store(path)
        return store.get_file_info(inside).type == fs.FileType.File
    except (OSError, ValueError, NotImplementedError):
        return False


def _read(path: str, at: int, size: int) -> bytes:
    store, inside = _store(path)
    with store.open_input_file(inside) as file:
        file.seek(at)
        return file.read(size)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that lie within a range, and the ends of the range that others must complete."""
    for batch in batches:
        for row in batch.to_pylist():
            data, stop = row["data"], row["size"]
            if data is None:
                data = _read(row["path"], row["at"], stop + PEEK_BYTES)
            starts = list(_starts(data, stop))
            out = [("head", data[: starts[0] if starts else stop], None)]
            out += [("record", None, _parse(data[a:b])) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            if starts:
                out.append(("tail", data[starts[-1] : stop], None))
            for first in range(0, len(out), 256):
                kinds, parts, records = zip(*out[first : first + 256], strict=True)
                names = [f.name for f in _RECORD_TYPE]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["path"]] * len(kinds)), pa.array([row["piece"]] * len(kinds), pa.int32()), pa.array(kinds),
                    pa.array(parts, pa.binary()), pa.array([r and dict(zip(names, r, strict=True)) for r in records], _RECORD_TYPE),
                ], names=["path", "piece", "kind", "bytes", "record"])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts in batch.column(0).to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(_parse(b"".join(parts)), _RECORD_TYPE, strict=True)],
                                             names=[f.name for f in _RECORD_TYPE])


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all archives in a folder.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload (null
    for a revisit). Each file is dealt out in byte ranges. A task finds the gzip members that start
    in its range, checks that they open a WARC record, and reads those that end there. The last one
    may reach over the end: its bytes meet those at the head of the next ranges.

    Each task reads its own ranges only. Where the folder is in a store that Spark alone can open,
    Spark loads each file whole first, which it does up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(folder)
    last = F.expr(f"int(greatest(length - 1, 0) div {range_bytes})")
    any_path, pieces = files.agg(F.max("path"), F.sum(last + 1)).first()
    at = F.col("piece").cast("bigint") * range_bytes
    seekable = any_path is None or _seekable(any_path)
    data = F.lit(None).cast("binary") if seekable else F.substring("content", (at + 1).cast("int"), F.lit(range_bytes + PEEK_BYTES))
    ranges = files.select("path", "length", *([] if seekable else ["content"]), F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "path", "piece", at.alias("at"), F.least(F.lit(range_bytes), F.col("length") - at).alias("size"), data.alias("data"))
    # Ranges without their bytes are small rows, which would all be put into one task if not counted.
    scanned = ranges.repartition(-(-(pieces or 1) // RANGES_PER_TASK)).mapInArrow(_scan, _PARTS)
    ends = scanned.where("kind <> 'record'")
    # A tail belongs with the heads after it, up to the next range that has a tail of its own.
    order = Window.partitionBy("path").orderBy("piece", "kind")
    owner = F.last(F.when(F.col("kind") == "tail", F.col("piece")), ignorenulls=True).over(order)
    joined = ends.select("path", "piece", "kind", "bytes", owner.alias("owner")).where("owner is not null").groupBy("path", "owner").agg(
        F.array_sort(F.collect_list(F.struct("piece", "kind", "bytes"))).alias("parts")).select("parts.bytes")
    return scanned.where("kind = 'record'").select("record.*").union(joined.mapInArrow(_finish, _RECORDS))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages table written as WARC archives and read back."""
    out = job_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), out)
    return read_archives(spark, out).drop("payload", "url")
