"""WARC records in ZIP packages: write them, and read them back by ranges.

A package is a ZIP file whose members are stored, not compressed: the records,
each a gzip member of its own, and an index of their places.  A reader takes
the central directory from the file's end, finds the members, reads the index
and then only the records wanted, straight from the package.

Files are opened through `pyarrow.fs`, so packages may lie in any store that
it knows by URI and that all executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.session import ensure_checkpoint_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
# The end record, its longest comment, and the ZIP64 locator before it.
_TAIL_BYTES = 22 + 0xFFFF + 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: str, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit of page `first` has no payload of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if first is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if first is None else _record_id(first),
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": first,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC fields, HTTP fields, payload) of one record."""

    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
        return {name: value for name, _, value in pairs}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    block = rest[: int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """(first byte, length) of each stored member, from the central directory.

    Sizes and offsets beyond 4 GB, and more than 65,535 members, are taken
    from the ZIP64 records.  A compressed or encrypted member can't be read by
    ranges and raises a ValueError, as does a file that is no ZIP package.
    """
    tail_at = max(0, size - _TAIL_BYTES)
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP package: no end record")
    count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR64:
        end64 = _read(file, struct.unpack("<Q", tail[end - 12 : end - 4])[0], 56)
        if end64[:4] != _END64:
            raise ValueError("broken ZIP64 end record")
        count, length, at = struct.unpack("<QQQ", end64[32:56])
    directory = _read(file, at, length)
    members, at = {}, 0
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("broken central directory")
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, unpacked, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        local = struct.unpack("<I", directory[at + 42 : at + 46])[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, part = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the values that don't fit above, in this order
                wide = iter(struct.unpack(f"<{part // 8}Q", extra[4 : 4 + part // 8 * 8]))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + part :]
        if method or flags & 1:
            raise ValueError(f"{name} is not stored plainly")
        head = _read(file, local, 30)
        if head[:4] != _LOCAL:
            raise ValueError(f"broken local header of {name}")
        members[name] = (local + 30 + sum(struct.unpack("<HH", head[26:30])), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> DataFrame:
    """Write a record per row into packages under `folder`, a URI; returns their `path`s.

    Of rows with equal payloads of `min_revisit_bytes` or more, the row with
    the least id becomes a response and the others revisits of it; rows that
    repeat that id are all responses.  A null payload is empty.  Where all
    rows of a payload lack an id, all are responses.  Every task writes one
    package; a repeated task writes another, and only the one that finished is
    returned.  An empty table writes nothing.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("key"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1(F.col("payload").cast("binary")))
    copied = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("key").cast("string").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("sha1", "first")
    )
    first = F.when(F.col("first") != F.coalesce("id", F.lit("")), F.col("first"))
    records = rows.join(copied, "sha1", "left").select("id", "url", F.col("payload").cast("binary").alias("payload"), "sha1", first.alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.zip"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        index: list[str] = []
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                at = 0
                while batch is not None:
                    for page, url, payload, sha1, first in zip(*(c.to_pylist() for c in batch.columns)):
                        digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                        packed = gzip.compress(warc_record(page or "", url, payload, digest, first, date), 6, mtime=0)
                        records.write(packed)
                        index.append(f"{at}\t{len(packed)}")
                        at += len(packed)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{name}"])], ["path"])

    # Kept as a table: reading it again must not write the packages again.
    ensure_checkpoint_dir(pages.sparkSession)
    return records.mapInArrow(write, "path string").checkpoint()


def _open(path: str) -> tuple[BinaryIO, int]:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name), store.get_file_info(name).size


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The records of the packages at `path`, one row each, read by ranges.

    Returns `page_id` (text, null if the page had none), `url`, `record_type`,
    `refers_to`, `payload` (null for a revisit, which has none of its own),
    `payload_bytes` and `payload_digest`, both of the full payload.  The digest
    of every payload read is checked; a difference raises a ValueError.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                file, size = _open(path)
                with file:
                    members = stored_members(file, size)
                    lines = _read(file, *members[INDEX]).decode().split("\n")
                start = members[RECORDS][0]
                for i in range(0, len(lines), 10_000):
                    at, length = zip(*(map(int, line.split("\t")) for line in lines[i : i + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(at)), pa.array([start + a for a in at]), pa.array(length, pa.int64())], ["path", "at", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
        kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = []
                for name, at, length in zip(*(c.to_pylist() for c in batch.slice(i, 256).columns)):
                    if name != path:
                        if file:
                            file.close()
                        path, (file, _) = name, _open(name)
                    warc, http, payload = parse_record(gzip.decompress(_read(file, at, length)))
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = warc["WARC-Type"] == "revisit"
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record at {at} of {name}")
                    size = int(http["Content-Length"]) if revisit else len(payload)
                    rows.append((warc["X-Page-ID"] or None, warc.get("WARC-Target-URI"), warc["WARC-Type"], warc.get("X-Refers-To-Page-ID"), None if revisit else payload, size, digest))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if file:
            file.close()

    found = archives.select("path").mapInArrow(places, "path string, at bigint, length bigint")
    return found.mapInArrow(
        records,
        "page_id string, url string, record_type string, refers_to string, payload binary, payload_bytes bigint, payload_digest string",
    )
