"""Web archives (WARC) with one gzip member per record.

A WARC file that was compressed as a whole can only be read from its start.
:func:`normalise_archives` inflates such a stream once, compresses every
record anew as a member of its own, and writes an index of their places next
to the archive. Records can then be read one by one, and in parallel.

Archives are written by the tasks, into a folder that all executors share.
Every attempt of a task writes under a new name, and only files named in the
returned table count, so a repeated or lost task leaves no broken archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored
from usagelake.session import scratch_path

#: Uncompressed bytes after which a task starts another archive, compressed bytes that one task reads, and bytes held at a time.
ARCHIVE_BYTES, SPLIT_BYTES, CHUNK = 1 << 30, 32 << 20, 1 << 20

_GZIP = 31
_LEVEL = 5
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def with_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of records with equal payloads of at least ``least_bytes`` bytes, the smallest id, for all others of them."""
    digest = F.sha1("payload")
    repeated = records.where(F.octet_length("payload") >= least_bytes).groupBy(digest.alias("digest")).agg(F.min("id").alias("original"), F.count("*").alias("times")).where("times > 1").drop("times")
    joined = records.withColumn("digest", digest).join(stored(repeated, "repeated-payloads"), "digest", "left")
    fits = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("id")) & (F.octet_length("payload") >= least_bytes)
    return joined.select("id", "url", "payload", F.when(fits, F.col("original")).alias("refers_to"))


def _record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{'' if key is None else key}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``id``, ``url``, ``payload`` (binary) and ``refers_to`` as WARC files, each one gzip stream; returns their ``archive`` paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        out, size = None, 0
        for batch in batches:
            for key, url, payload, refers_to in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))):
                if out is None:
                    name, size = f"part-{uuid.uuid4().hex}.warc.gz", 0
                    system.create_dir(base, recursive=True)
                    out, gzip = system.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(_LEVEL, wbits=_GZIP)
                record = _record(key.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                out.write(gzip.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(gzip.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(records.select("id", "url", "payload", "refers_to").mapInArrow(run, "archive string"), "archives")


class _Inflated:
    """The uncompressed bytes of a gzip file of one or more members, read forwards."""

    def __init__(self, source):
        self.source, self.gzip, self.ready = source, zlib.decompressobj(_GZIP), bytearray()

    def more(self) -> bool:
        rest = self.gzip.unconsumed_tail
        if self.gzip.eof:
            rest = self.gzip.unused_data
            if rest or (rest := self.source.read(CHUNK)):
                self.gzip = zlib.decompressobj(_GZIP)
        packed = rest or self.source.read(CHUNK)
        if not packed:
            if not self.gzip.eof:
                raise EOFError("the archive ends within a gzip member")
            return False
        self.ready += self.gzip.decompress(packed, CHUNK)
        return True

    def head(self) -> bytes:
        """Up to and with the next empty line; nothing at the end of the file."""
        seen = 0
        while (at := self.ready.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.ready)
            if not self.more():
                if self.ready.strip():
                    raise EOFError("the archive ends within a record")
                return b""
        return self.take(at + 4)

    def take(self, size: int) -> bytes:
        part = bytes(self.ready[:size])
        del self.ready[:size]
        return part

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise EOFError("the archive ends within a record")
            part = self.take(size)
            size -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def _spread(files: DataFrame, most: int = 100_000) -> DataFrame:
    """One row per task, or as few as ``most`` tasks allow.

    Rows name files and are small, so without a fixed number Spark would merge them into one task.
    """
    return files.repartitionByRange(max(1, min(files.count(), most)), *files.columns)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC files so that every record is its own gzip member.

    Next to each new archive, ``<archive>.idx`` lists offset, length, type and
    id of its records. Returns ranges of whole records for parallel reading:
    ``archive``, ``first`` and ``records`` (places in the index). Damaged
    archives fail the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                system, at = _open(path)
                target, base = _open(folder)
                target.create_dir(base, recursive=True)
                name = f"records-{uuid.uuid4().hex}.warc.gz"
                index, splits, offset = [], [(0, 0)], 0
                with system.open_input_stream(at, compression=None) as source, target.open_output_stream(f"{base}/{name}", compression=None) as out:
                    stream = _Inflated(source)
                    while head := stream.head():
                        fields, member = _fields(head), zlib.compressobj(_LEVEL, wbits=_GZIP)
                        length = out.write(member.compress(head))
                        for part in stream.body(int(fields["content-length"]) + 4):
                            length += out.write(member.compress(part))
                        length += out.write(member.flush())
                        index.append(f"{offset} {length} {fields['warc-type']} {fields['warc-record-id']}\n")
                        offset += length
                        if offset - splits[-1][1] >= SPLIT_BYTES:
                            splits.append((len(index), offset))
                with target.open_output_stream(f"{base}/{name}.idx", compression=None) as out:
                    out.write("".join(index).encode())
                firsts = [first for first, _ in splits if first < len(index)]
                ends = [*firsts[1:], len(index)]
                yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"] * len(firsts), "first": firsts, "records": [e - f for f, e in zip(firsts, ends)]}, pa.schema([("archive", pa.string()), ("first", pa.int64()), ("records", pa.int64())]))

    return stored(_spread(archives).mapInArrow(run, "archive string, first bigint, records bigint"), "archive-records")


def read_archives(ranges: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of normalised archives.

    Returns ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``
    and ``payload_digest`` (base32 SHA-1), both of the full payload also for a
    revisit record, and ``payload`` (null for revisits, and without ``payloads``).
    A payload that does not have its recorded digest fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path, first, count in zip(*(batch.column(c).to_pylist() for c in ("archive", "first", "records"))):
                system, at = _open(path)
                with system.open_input_stream(f"{at}.idx", compression=None) as source:
                    places = [line.split(b" ")[:2] for line in source.read().splitlines()[first : first + count]]
                rows, held = [], 0
                with system.open_input_file(at) as source:
                    for offset, length in places:
                        source.seek(int(offset))
                        record = zlib.decompress(source.read(int(length)), _GZIP)
                        head, _, block = record.partition(b"\r\n\r\n")
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        fields, size = _fields(head), int(_fields(http)["content-length"])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        whole = fields["warc-type"] == "response"
                        if whole and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                            raise ValueError(f"damaged payload in {path} at {offset.decode()}")
                        key, refers_to = (int(n) if (n := x.rpartition(":")[2].rstrip(">")) else None for x in (fields["warc-record-id"], fields.get("warc-refers-to", "")))
                        rows.append((key, fields.get("warc-target-uri"), fields["warc-type"], refers_to, size, digest, payload if whole and payloads else None))
                        held += len(payload) if payloads else 0
                        if len(rows) == 5000 or held > SPLIT_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return _spread(ranges).mapInArrow(run, "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to web archives, normalise these, and read all records back.

    ``pages`` needs ``page_id`` (BIGINT, unique), ``url`` and ``html``; other
    columns are ignored. A null or empty html is an empty payload; a null url
    leaves the target out. A page without ``page_id`` gets a record without a
    number, to which no other refers. Repeated rows give repeated records. See
    :func:`read_archives` for the result.
    """
    spark = pages.sparkSession
    payload = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    records = with_revisits(pages.select(pages["page_id"].alias("id"), pages["url"], payload.alias("payload")), least_bytes)
    whole = write_archives(records, scratch_path(spark, "whole-archives"))
    return read_archives(normalise_archives(whole, scratch_path(spark, "record-archives")), payloads=False)
