"""Write pages to WARC archives in a fixed order, and read them back.

The same pages give the same files, byte for byte, on any cluster. Each record is compressed first to learn
its size. The compressed sizes, summed in the order of page ids, say in which file a record belongs. Page ids
make the record ids, and all records carry the given date.

A task writes its files under temporary names of its own and reports them in a manifest. Only files in the
manifest of the finished job get their final names, so lost executors and repeated tasks leave no
half-written archive. Equal payloads are stored once; later pages refer to the first.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import math
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables, map_batches

FILE_BYTES = 16 << 20
DATE = "2025-01-01T00:00:00Z"

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20
#: In a file's order, a payload comes right before the response that it belongs to.
_PAYLOAD, _RESPONSE = -2, -1
#: Copies of a payload that holds at least one in so many pages are dropped before the shuffle.
COMMON = 10_000


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _identity(url: str | None, html: str | None) -> tuple[bytes, str, str]:
    """Payload, its digest, and a name that only pages with the same address and payload share."""
    payload = (html or "").encode()
    digest = _digest(payload)
    return payload, digest, hashlib.blake2b(f"{digest} {url}".encode(), digest_size=12).hexdigest()


def _record(kind: str, name: str, date: str, block: bytes, **headers: str | None) -> bytes:
    """One compressed record; headers given as None are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             *[f"{key.replace('_', '-')}: {value}" for key, value in headers.items() if value is not None],
             f"WARC-Block-Digest: sha1:{_digest(block)}", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page: int, url: str | None, payload: bytes | None, size: int, digest: str, date: str,
                refers_to: int | None = None) -> bytes:
    """A response with its payload, or a revisit of the page ``refers_to``, which has the same payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return _record(
        "response" if refers_to is None else "revisit", f"urn:page:{page}", date, head + (payload or b""),
        WARC_Target_URI=None if url is None else urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"),
        WARC_Payload_Digest=f"sha1:{digest}", Content_Type="application/http;msgtype=response",
        WARC_Profile=None if refers_to is None else _SAME_PAYLOAD,
        WARC_Refers_To=None if refers_to is None else f"<urn:page:{refers_to}>")


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that executors share."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return fs.LocalFileSystem(), path


def _in_files(records: DataFrame, work: WorkTables, file_bytes: int) -> DataFrame:
    """Add the file of each record: running compressed size in record order, cut every ``file_bytes``."""
    order = ("id", "same", "nth")
    sizes = work.keep(records.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sizes")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = work.keep(parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")), "parts")
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (sizes.withColumn("sum", F.sum("size").over(inside)).join(F.broadcast(parts), "part")
            .select(F.floor((F.col("base") + F.col("sum") - F.col("size")) / file_bytes).alias("file"), *order, "record"))


def write_archives(spark: SparkSession, pages: DataFrame, file_bytes: int = FILE_BYTES, date: str = DATE,
                   least_revisit: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files and return their manifest: ``file``, ``path``,
    ``records``, ``bytes``, ``digest``.

    Of equal payloads of at least ``least_revisit`` bytes, the smallest page id holds the response. A null
    html is an empty payload and a null url is left out of the headers. Pages without an id are left out. A
    page id that repeats makes a record each time. A file passes ``file_bytes`` by one record at most.
    An empty table gives an empty manifest.

    Pages are read twice: once for the sizes of their records, once to write them. So only short rows are
    stored and joined, and a payload is shuffled once, straight to its file. The driver holds one short key
    per file; raise ``file_bytes`` where that would be millions.
    """
    work = WorkTables(spark, "warc")
    pages = pages.select(F.col("page_id").cast("long").alias("id"), "url", "html").where("id IS NOT NULL")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for page, url, html in zip(*[column.to_pylist() for column in batch.columns]):
            payload, digest, same = _identity(url, html)
            record = page_record(page, url, payload, len(payload), digest, date)
            short = len(payload) < least_revisit
            rows.append((page, url, len(payload), digest, same, len(record), record if short else None))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))],
            ["id", "url", "payload", "digest", "same", "size", "record"])
    measured = map_batches(pages, measure,
                           "id long, url string, payload long, digest string, same string, size long, record binary")
    measured = work.keep(measured.withColumn("nth", F.monotonically_increasing_id()), "measured")
    firsts = work.keep(measured.where("record IS NULL").groupBy("digest")
                       .agg(F.min(F.struct("id", "same", "nth")).alias("first"), F.count("*").alias("n"))
                       .where("n > 1"), "firsts")

    def revisit(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [page_record(r["id"], r["url"], None, r["payload"], r["digest"], date, r["first_id"])
                for r in batch.to_pylist()]
        return pa.RecordBatch.from_arrays(
            [*batch.select(["id", "same", "nth"]).columns, pa.array(map(len, made), pa.int64()), pa.array(made, pa.binary())],
            ["id", "same", "nth", "size", "record"])
    known = measured.join(firsts, "digest", "left")
    again = F.col("record").isNull() & F.coalesce(F.struct("id", "same", "nth") != F.col("first"), F.lit(False))
    schema = "id long, same string, nth long, size long, record binary"
    revisits = map_batches(known.where(again).select("id", "same", "nth", "url", "payload", "digest",
                                                     F.col("first.id").alias("first_id")), revisit, schema)
    responses = known.where(~again).select(
        "id", "same", F.when(F.col("record").isNull(), _RESPONSE).otherwise(F.col("nth")).alias("nth"), "size", "record")
    placed = work.keep(_in_files(responses.union(revisits), work, file_bytes), "placed")
    starts = sorted((*r.start, r.file) for r in
                    placed.groupBy("file").agg(F.min(F.struct("id", "same", "nth")).alias("start")).collect())
    # At most COMMON payloads can hold that share of the pages each, so this list is short.
    common = {r.digest: (r.id, r.same) for r in firsts.where(F.col("n") * COMMON >= measured.count())
              .select("digest", "first.id", "first.same").collect()}
    shared = spark.sparkContext.broadcast((starts, common))

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (starts, common), sent = shared.value, set()
        for batch in batches:
            rows = []
            for page, url, html in zip(*[column.to_pylist() for column in batch.columns]):
                payload, digest, same = _identity(url, html)
                if len(payload) < least_revisit:
                    continue
                if digest in common:
                    if common[digest] != (page, same) or digest in sent:
                        continue
                    sent.add(digest)
                file = starts[bisect.bisect_right(starts, (page, same, _RESPONSE, math.inf)) - 1][-1]
                rows.append((file, page, same, _PAYLOAD, page_record(page, url, payload, len(payload), digest, date)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "id", "same", "nth", "record"])

    root = f"{work.root}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _storage(root)
        attempt, out, made = f"{folder}/_temporary-{uuid.uuid4().hex}", None, []
        waiting = None, None

        def close() -> None:
            out.close()
            made[-1]["digest"] = made[-1]["digest"].hexdigest()
        for batch in batches:
            for file, page, same, nth, record in zip(*[column.to_pylist() for column in batch.columns]):
                if nth == _PAYLOAD:
                    waiting = (page, same), record
                    continue
                if nth == _RESPONSE:
                    if waiting[0] != (page, same):
                        raise ValueError(f"page {page} changed while it was archived")
                    record = waiting[1]
                if not made or made[-1]["file"] != file:
                    if out:
                        close()
                    system.create_dir(attempt)
                    made.append({"file": file, "path": f"{attempt}/{file:08d}.warc.gz", "records": 0, "bytes": 0,
                                 "digest": hashlib.sha256()})
                    out = system.open_output_stream(made[-1]["path"], compression=None)
                    record = _record("warcinfo", f"urn:file:{file}", date, b"format: WARC File Format 1.1\r\n",
                                     Content_Type="application/warc-fields") + record
                out.write(record)
                made[-1]["records"] += 1
                made[-1]["bytes"] += len(record)
                made[-1]["digest"].update(record)
        if out:
            close()
            yield pa.RecordBatch.from_pylist(made)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _storage(root)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                final = f"{folder}/{row['file']:08d}.warc.gz"
                if system.get_file_info(row["path"]).type != fs.FileType.NotFound:
                    system.move(row["path"], final)
                elif system.get_file_info(final).size != row["bytes"]:
                    raise FileNotFoundError(f"{row['path']} is in the manifest but was not written")
                row["path"] = f"{root}/{row['file']:08d}.warc.gz"
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
    schema = "file long, path string, records long, bytes long, digest string"
    located = placed.union(pages.mapInArrow(payloads, "file long, id long, same string, nth long, record binary"))
    located = located.repartition("file").sortWithinPartitions("file", "id", "same", "nth")
    manifest = work.keep(located.mapInArrow(write, schema), "written")
    return work.keep(manifest.mapInArrow(publish, schema), "manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each compressed record of an archive, one at a time."""
    rest = b""
    while rest or (rest := stream.read(_READ)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not rest and not (rest := stream.read(_READ)):
                raise EOFError("the archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, block[:int(headers["Content-Length"])]


def read_archives(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """The pages of the archives in a manifest: ``page_id``, ``url``, ``kind``, ``refers_to``, ``payload`` (null
    for revisits), ``payload_bytes``, ``payload_digest``. Digests of blocks and payloads are checked."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("kind", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, place = _storage(path)
            rows, size = [], 0
            with system.open_input_stream(place, compression=None) as stream:
                for headers, block in _records(stream):
                    if headers["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
                        raise ValueError(f"{path}: damaged record {headers['WARC-Record-ID']}")
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest, refers = headers["WARC-Payload-Digest"][5:], headers.get("WARC-Refers-To")
                    if refers is None and _digest(payload) != digest:
                        raise ValueError(f"{path}: damaged payload {headers['WARC-Record-ID']}")
                    rows.append({
                        "page_id": int(headers["WARC-Record-ID"][10:-1]), "url": headers.get("WARC-Target-URI"),
                        "kind": headers["WARC-Type"], "refers_to": refers and int(refers[10:-1]),
                        "payload": payload if refers is None else None, "payload_digest": digest,
                        "payload_bytes": int(head.rpartition(b"Content-Length: ")[2])})
                    size += len(payload)
                    if size > _READ * 8 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
    tasks = max(1, min(manifest.count(), 4 * spark.sparkContext.defaultParallelism))
    return manifest.select("path").repartition(tasks, "path").mapInArrow(
        read, "page_id long, url string, kind string, refers_to long, payload binary, payload_bytes long, payload_digest string")
