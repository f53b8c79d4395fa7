"""WARC archives of web pages: written by Spark tasks, read back record by record.

Every record is a gzip member of its own.  A page whose payload an earlier one
holds becomes a revisit record.  Archives are files in a shared folder, reached
through Arrow's file systems (local or mounted paths, HDFS, object stores).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.store import written

#: A task starts a new archive beyond this size.
ARCHIVE_BYTES = 256 << 20
CHUNK_BYTES = 1 << 18
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >> 63 else number


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record, uncompressed.  A revisit keeps the HTTP head and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20%\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": SAME_PAYLOAD}
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 4) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes


class Damaged(ValueError):
    """An archive breaks the format or a digest does not match."""


class _Member:
    """Reads one gzip member at a time from a stream, a chunk at a time."""

    def __init__(self, stream):
        self.stream, self.packed, self.plain = stream, b"", bytearray()

    def start(self) -> bool:
        self.packed = self.packed or self.stream.read(CHUNK_BYTES)
        self.unpacker, self.plain = zlib.decompressobj(31), bytearray()
        return bool(self.packed)

    def more(self) -> bool:
        """Decompress the next piece; False at the member's end."""
        if self.unpacker.eof:
            return False
        self.packed = self.packed or self.stream.read(CHUNK_BYTES)
        if not self.packed:
            raise Damaged("the archive ends within a record")
        self.plain += self.unpacker.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.plain.find(mark)) < 0:
            if not self.more():
                raise Damaged("a record has no end of its header")
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self.more():
                raise Damaged("a record is shorter than its content length")
        out = bytes(self.plain[:size])
        del self.plain[:size]
        return out


def read_records(stream) -> Iterator[Record]:
    """The records of an archive in order, framed by their content length, block digests checked."""
    member = _Member(stream)
    while member.start():
        version, *lines = member.until(b"\r\n\r\n").decode().split("\r\n")[:-2]
        if not version.startswith("WARC/"):
            raise Damaged(f"a record starts with {version[:20]!r}")
        headers = dict(line.split(": ", 1) for line in lines)
        block = member.take(int(headers["Content-Length"]))
        if member.take(4) != b"\r\n\r\n" or member.plain or member.more() and (member.plain or member.more()):
            raise Damaged(f"record {headers.get('WARC-Record-ID')} is longer than its content length")
        if headers.get("WARC-Block-Digest", "sha1:" + digest(block)) != "sha1:" + digest(block):
            raise Damaged(f"the block of record {headers.get('WARC-Record-ID')} does not match its digest")
        yield Record(headers, block)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, size, count = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [name], "bytes": [size], "records": [count]})

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))):
                if out is None:
                    name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip_member(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= ARCHIVE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in ``folder``; return ``(archive, bytes, records)``.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one
    with the smallest id holds it and the others refer to it.  A null html is
    an empty payload; a null url leaves its header out.  Rows without a page id
    are left out, since no record could name them.  A task that runs again
    writes new files; only those of tasks that succeeded are listed.
    """
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    prints = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("print"))
    prints = written(prints, "page-digests")
    holders = prints.groupBy("print").agg(F.min("page_id").alias("refers_to"))
    revisits = prints.join(holders, "print").where("page_id <> refers_to").groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(rows.join(revisits, "page_id", "left").mapInArrow(_write(folder, date), "archive string, bytes long, records long"), "archives")


def _read(folder: str, with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for found in read_records(stream):
                        rows.append(_row(found, with_payload))
                        held += len(found.block) if with_payload else 200
                        if held > 1 << 23:
                            yield _table(rows)
                            rows, held = [], 0
                if rows:
                    yield _table(rows)

    return run


def _row(found: Record, with_payload: bool) -> tuple:
    head, http = found.headers, found.block.index(b"\r\n\r\n") + 4
    revisit = head["WARC-Type"] == "revisit"
    payload = None if revisit else found.block[http:]
    named = head["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(re.search(rb"Content-Length: (\d+)", found.block[:http])[1])
    if not revisit and (digest(payload) != named or len(payload) != length):
        raise Damaged(f"the payload of record {head['WARC-Record-ID']} does not match its digest")
    refers_to = _page_id(head["WARC-Refers-To"]) if revisit else None
    url = re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)), head["WARC-Target-URI"]) if "WARC-Target-URI" in head else None
    return _page_id(head["WARC-Record-ID"]), url, head["WARC-Type"], refers_to, length, named, payload if with_payload else None


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [part.split()[0] for part in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the listed archives: one task reads one archive from front to end.

    ``payload`` is null for revisits, whose length and digest are those of the
    payload they refer to.  A damaged archive ends the job with an error.
    """
    spread = archives.select("archive").repartition(max(archives.count(), 1))
    return spread.mapInArrow(_read(folder, with_payload), _RECORDS)
