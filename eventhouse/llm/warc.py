"""WARC archives of web pages, and a two-level capture index to read single records from them.

Each task writes one archive of separately compressed records to the shared folder. The index sorts
captures by reversed-host URL keys into files of compressed blocks. Level one is a sparse directory at
the end of each index file, with the first key of each block; the driver keeps only the first key of
each file. A lookup bisects the files, then the directory, then reads one block and one record by range.

A task names its files anew on each attempt, and only files of committed tasks are referred to, so lost
executors leave nothing but unused files. Folders can lie in any file system that pyarrow opens by URI,
with the credentials that pyarrow finds; ``s3a://`` folders are opened as ``s3://``.

Defined results: a null html is an empty payload, a null url is the empty URL. Of equal payloads, all
records with the smallest page_id are responses and the others revisit it (null ids come last);
repeated rows each get their own, equal row. Other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm.common import map_batches, table, written
from eventhouse.session import new_folder

#: Captures in one compressed index block.
BLOCK_LINES = 1000
#: Payloads smaller than this are stored with each record instead of being revisited.
MIN_REVISIT_BYTES = 0
CAPTURED = "2025-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Hadoop's names of object stores, and pyarrow's.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_BASE32, _CONV32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def clean_url(url: str | None) -> str:
    """The URL with everything escaped that may not stand in a header; cleaning twice changes nothing."""
    return quote((url or "").strip(), safe="/:?&=%#[]@!$'()*+,;~")


def url_key(url: str | None) -> str:
    """``http://www.Example.com/a?b`` as ``com,example)/a?b``, so that a domain's captures are neighbours."""
    url = clean_url(url)
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1, made from the hexadecimal one in steps of 20 bits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _CONV32, _BASE32)


def _record(headers: dict, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _page_uri(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def response_record(page_id, url: str, digest: str, payload: bytes) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    return _record({"WARC-Type": "response", "WARC-Record-ID": _page_uri(page_id), "WARC-Date": CAPTURED,
                    "WARC-Target-URI": clean_url(url), "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http; msgtype=response"}, http + payload)


def revisit_record(page_id, url: str, digest: str, refers_to, refers_to_url: str) -> bytes:
    return _record({"WARC-Type": "revisit", "WARC-Record-ID": _page_uri(page_id), "WARC-Date": CAPTURED,
                    "WARC-Target-URI": clean_url(url), "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Profile": IDENTICAL, "WARC-Refers-To": _page_uri(refers_to),
                    "WARC-Refers-To-Target-URI": clean_url(refers_to_url),
                    "Content-Type": "application/http; msgtype=response"}, b"HTTP/1.1 200 OK\r\n\r\n")


def parse_record(data: bytes) -> tuple[dict, bytes]:
    """Headers of a record, and its payload without the HTTP headers."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _open(uri: str, mode: str):
    system, path = pafs.FileSystem.from_uri(uri)
    if mode == "w":
        system.create_dir(path.rpartition("/")[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_file(path)


def _uri(folder: str) -> str:
    """``folder`` as pyarrow names it; raises at once for a kind of file system that it can't open."""
    if folder.startswith("/"):
        return f"file://{folder}"
    scheme, colon, rest = folder.partition(":")
    uri = f"{_SCHEMES.get(scheme, scheme)}{colon}{rest}"
    pafs.FileSystem.from_uri(uri)
    return uri


def _sort_key(url: str | None, page_id, digest: str) -> str:
    return f"{url_key(url)} {'' if page_id is None else page_id} {digest}"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes a record for each page and returns where it lies: key, file, position and size."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"], F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                        payload_digest(html).alias("digest"))
    known = (rows.where(F.length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min(F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "url")).alias("first"),
                  F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    marked = rows.join(known, "digest", "left").select(
        "page_id", "url", "digest", F.when(revisits, F.lit(b"")).otherwise(F.col("html")).alias("html"),
        F.when(revisits, F.col("first.page_id")).alias("refers_to"),
        F.when(revisits, F.col("first.url")).alias("refers_to_url"))
    target = _uri(folder)

    def write(batches):
        out = name = None
        at = 0
        for batch in batches:
            lines = []
            for r in batch.to_pylist():
                if r["refers_to_url"] is None:
                    record = response_record(r["page_id"], r["url"], r["digest"], r["html"])
                else:
                    record = revisit_record(r["page_id"], r["url"], r["digest"], r["refers_to"], r["refers_to_url"])
                packed = gzip.compress(record, 5, mtime=0)
                if out is None:
                    name = f"{target}/pages-{uuid.uuid4().hex}.warc.gz"
                    out = _open(name, "w")
                out.write(packed)
                lines.append((_sort_key(r["url"], r["page_id"], r["digest"]), name, at, len(packed)))
                at += len(packed)
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines, strict=True)],
                                                 ["key", "file", "position", "size"])
        if out:
            out.close()

    return written(marked.mapInArrow(write, "key string, file string, position long, size long"), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The index files in key order, each known by its first key."""

    first_keys: tuple[str, ...]
    files: tuple[str, ...]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sorts captures into index files; the driver gets one row for each file."""
    target = _uri(folder)

    def write(batches):
        out, directory, block, at, name = None, [], [], 0, ""

        def close_block():
            nonlocal at
            packed = zlib.compress("\n".join(map(json.dumps, block)).encode())
            out.write(packed)
            directory.append((block[0][0], at, len(packed)))
            at += len(packed)
            block.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name = f"{target}/index-{uuid.uuid4().hex}.cdx"
                    out = _open(name, "w")
                block.append(line)
                if len(block) == BLOCK_LINES:
                    close_block()
        if out:
            if block:
                close_block()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], ["first_key", "file"])

    ordered = captures.select("key", "file", "position", "size").repartitionByRange("key").sortWithinPartitions("key")
    files = sorted(tuple(r) for r in ordered.mapInArrow(write, "first_key string, file string").collect())
    return CaptureIndex(tuple(k for k, _ in files), tuple(f for _, f in files))


class Reader:
    """Reads records by key; keeps a few open files, directories, blocks and payload facts."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        self.file = lru_cache(64)(lambda uri: _open(uri, "r"))
        self.directory = lru_cache(16)(self._directory)
        self.block = lru_cache(64)(self._block)
        self.payload = lru_cache(1000)(self._payload)

    def _directory(self, uri: str) -> tuple[list, list]:
        file = self.file(uri)
        size = int.from_bytes(file.read_at(8, file.size() - 8), "little")
        rows = json.loads(zlib.decompress(file.read_at(size, file.size() - 8 - size)))
        return [r[0] for r in rows], rows

    def _block(self, uri: str, position: int, size: int) -> dict[str, tuple]:
        lines = zlib.decompress(self.file(uri).read_at(size, position)).decode().split("\n")
        return {key: tuple(place) for key, *place in map(json.loads, lines)}

    def record(self, key: str) -> tuple[dict, bytes]:
        uri = self.index.files[bisect_right(self.index.first_keys, key) - 1]
        keys, rows = self.directory(uri)
        file, position, size = self.block(uri, *rows[bisect_right(keys, key) - 1][1:])[key]
        return parse_record(gzip.decompress(self.file(file).read_at(size, position)))

    def _payload(self, key: str) -> tuple[int, str]:
        payload = self.record(key)[1]
        return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def capture(self, key: str) -> tuple:
        """Size and digest of the full payload, the record's type, and the page it refers to."""
        headers, payload = self.record(key)
        if headers["WARC-Type"] == "response":
            return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response", None
        refers_to = headers["WARC-Refers-To"][len("<urn:page:"):-1]
        original = _sort_key(headers["WARC-Refers-To-Target-URI"], refers_to,
                             headers["WARC-Payload-Digest"].removeprefix("sha1:"))
        return *self.payload(original), "revisit", int(refers_to)


def look_up(keys: DataFrame, index: CaptureIndex) -> DataFrame:
    """Reads the record of each (page_id, key), in key order so that neighbours share blocks."""
    shared = keys.sparkSession.sparkContext.broadcast(index)  # one entry for each index file

    def read(batches):
        reader = Reader(shared.value)
        for batch in batches:
            found = [reader.capture(k) for k in batch.column(1).to_pylist()]
            if found:
                size, digest, kind, refers_to = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(size, pa.int64()), pa.array(digest), pa.array(kind),
                     pa.array(refers_to, pa.int64())],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return keys.select("page_id", "key").repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def capture_keys(pages: DataFrame) -> DataFrame:
    """page_id and index key of each page."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long"), "url", payload_digest(html).alias("digest"))
    return map_batches(rows, "page_id long, key string", lambda b: [[
        b.column(0), [_sort_key(*r) for r in zip(b.column(1).to_pylist(), b.column(0).to_pylist(),
                                                 b.column(2).to_pylist(), strict=True)]]])


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, indexes the archives, and reads every page's record back by its URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = new_folder(spark, "warc")
    index = build_index(write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    return look_up(capture_keys(pages), index)
