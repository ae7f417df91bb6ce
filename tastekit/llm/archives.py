"""Web archive files with a two-level index of captures.

Pages become compressed WARC records, each of which can be read by itself.
The index lists all captures by their address with the host reversed, sorted
and cut into compressed blocks. Each index file ends in a directory with the
first key of each of its blocks, and a short list has the first key of each
file. A lookup searches list, directory and block, and then reads one record.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import zlib
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.llm.files import create, file_system
from tastekit.llm.words import slices
from tastekit.runtime import materialize, read_table, scratch_path

LEAST_REVISIT_BYTES = 100
BLOCK_CAPTURES = 2000
INDEX_CAPTURES = 2_000_000
CAPTURE_DATE = "2000-01-01T00:00:00Z"
COMPRESSION = 3

_HOST = re.compile(r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?(.*)$", re.IGNORECASE | re.DOTALL)


class CaptureIndex(NamedTuple):
    """First key, path and directory place of each index file, in key order."""

    firsts: list[tuple[str, int]]
    files: list[tuple[str, int, int]]


def reversed_host_key(url: str | None) -> str:
    """``http://www.example.com/a?b`` as ``com,example,www)/a?b``, so that a site's pages sort together."""
    host, rest = _HOST.match(url or "").groups()
    return f"{','.join(reversed(host.lower().split('.')))}){rest}"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {CAPTURE_DATE}",
        f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=chr(37) + '/:?#[]@!$&()*+,;=~' + chr(39))}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(COMPRESSION, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """Headers of one compressed record and of the response in it, and its payload (None for a revisit)."""
    head, _, block = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    answer = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"warc": fields, "http": answer, "payload": payload if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page and return where each is: ``key, page_id, file, offset, length``.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes, the one with the smallest ``page_id`` keeps
    the payload; the others are revisits that refer to it. Pages without an id
    are not archived. Only ``page_id``, ``url`` and ``html`` are read.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", payload.alias("text"))
    sums = materialize(pages.where(F.octet_length("text") >= LEAST_REVISIT_BYTES).select("page_id", F.unhex(F.sha2("text", 256)).alias("digest")), "payloads")
    shared = sums.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    revisits = sums.join(materialize(shared.select("digest", "refers_to"), "shared-payloads"), "digest").where("page_id > refers_to")

    def write(batches):
        path = out = None
        offset = 0
        for batch in slices(batches):
            if out is None:
                path, out = create(folder, "pages.warc.gz")
            rows = []
            for page_id, url, text, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "text", "refers_to"))):
                payload = text.encode()
                record = _record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), refers_to)
                out.write(record)
                rows.append((reversed_host_key(url), page_id, path, offset, len(record)))
                offset += len(record)
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    joined = pages.join(materialize(revisits.select("page_id", "refers_to").distinct(), "revisits"), "page_id", "left")
    return materialize(joined.mapInArrow(write, "key string, page_id long, file string, offset long, length long"), "captures")


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Write the sorted captures as compressed blocks; a file holds up to about ``INDEX_CAPTURES`` of them."""

    def write(batches):
        path = out = first = None
        offset, held, directory = 0, [], []

        def flush():
            nonlocal offset
            data = zlib.compress("\n".join(map(json.dumps, held)).encode(), 6)
            out.write(data)
            directory.append([held[0][0], held[0][1], offset, len(data)])
            offset += len(data)
            held.clear()

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "page_id", "file", "offset", "length"))):
                if out is None:
                    path, out = create(folder, "captures.idx")
                    first = row[:2]
                held.append(row)
                if len(held) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if held:
                flush()
            data = zlib.compress(json.dumps(directory).encode(), 6)
            out.write(data)
            out.close()
            columns = [[first[0]], [first[1]], [path], [offset], [len(data)]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["key", "page_id", "file", "offset", "length"])

    files = max(1, -(-captures.count() // INDEX_CAPTURES))
    placed = captures.repartitionByRange(files, "key", "page_id").sortWithinPartitions("key", "page_id")
    written = materialize(placed.mapInArrow(write, "key string, page_id long, file string, offset long, length long"), "index-files")
    rows = sorted(map(tuple, written.collect()))  # one row per index file
    return CaptureIndex([r[:2] for r in rows], [r[2:] for r in rows])


class CaptureReader:
    """Finds and reads single captures; keeps the last directory, block and archive open, for requests in key order."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        self.kept: dict[str, tuple] = {}
        self.streams: dict = {}

    def _range(self, path: str, offset: int, length: int) -> bytes:
        if path not in self.streams:
            if len(self.streams) >= 64:
                self.streams.pop(next(iter(self.streams))).close()
            system, inner = file_system(path)
            self.streams[path] = system.open_input_file(inner)
        return self.streams[path].read_at(length, offset)

    def _load(self, kind: str, place: tuple) -> list:
        if self.kept.get(kind, (None,))[0] != place:
            text = zlib.decompress(self._range(*place)).decode()
            rows = json.loads(text) if kind == "directory" else [json.loads(line) for line in text.split("\n")]
            self.kept[kind] = place, rows, [tuple(r[:2]) for r in rows]
        return self.kept[kind][1:]

    def read(self, url: str | None, page_id: int) -> dict | None:
        """The record of one capture, or None if the archive has none."""
        key = reversed_host_key(url), page_id
        at = bisect.bisect_right(self.index.firsts, key) - 1
        if at < 0:
            return None
        path, offset, length = self.index.files[at]
        blocks, firsts = self._load("directory", (path, offset, length))
        block = blocks[bisect.bisect_right(firsts, key) - 1]
        rows, keys = self._load("block", (path, block[2], block[3]))
        found = bisect.bisect_left(keys, key)
        return parse_record(self._range(*rows[found][2:])) if found < len(keys) and keys[found] == key else None


def read_captures(requests: DataFrame, index: CaptureIndex) -> DataFrame:
    """Read the capture of each requested ``url, page_id`` from the archives.

    ``html`` is the stored payload, null for revisits; ``payload_bytes`` and
    ``payload_digest`` describe the full payload of either. Requests that the
    archives do not hold are left out.
    """
    shared = requests.sparkSession.sparkContext.broadcast(index)

    def read(batches):
        reader = CaptureReader(shared.value)
        for batch in batches:
            rows = []
            for url, page_id in zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist()):
                record = reader.read(url, page_id)
                if record is None:
                    continue
                warc, payload = record["warc"], record["payload"]
                if payload is None:
                    size, digest = int(record["http"]["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
                else:
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                refers_to = warc.get("WARC-Refers-To")
                rows.append((page_id, size, digest, warc["WARC-Type"], int(refers_to[10:-1]) if refers_to else None, payload))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return requests.select("url", F.col("page_id").cast("long")).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look each up in the index and describe what the archives hold."""
    pages = read_table(spark, data_dir, "pages")
    folder = scratch_path(spark, "archives")
    index = build_index(write_archives(pages, folder), folder)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    requests = pages.select("url", "page_id").repartitionByRange(tasks, F.reverse(F.substring_index(F.substring_index("url", "/", 3), "/", -1)), "url")
    return read_captures(requests.sortWithinPartitions("url", "page_id"), index).drop("html")
