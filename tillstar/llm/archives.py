"""Web archives packaged as ZIP files: WARC records plus an index of where each begins.

An archive stores two members without ZIP compression: ``archive/data.warc.gz``,
whose records are compressed one by one, and ``indexes/index.cdxj`` with a line per
record, sorted by url key and time. Stored members can be read in place, so a reader
takes the ZIP directory from the file's end, finds the members' byte ranges, and fetches
just the records it wants. ZIP64 directories are read too, and written for archives that need them.

Archives lie in a folder that all executors reach, named by a URI that pyarrow
can open (``file:``, ``hdfs:``, ``s3:``, ``gs:`` and others) or by a plain path.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words
from tillstar.llm.storage import open_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_32, _NO_16 = 0xFFFFFFFF, 0xFFFF


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class Member(NamedTuple):
    """A member's name, ZIP method (0: stored) and the byte range of its content."""

    name: str
    method: int
    start: int
    size: int


def read_directory(file, size: int) -> list[Member]:
    """Members of a ZIP file, read from its central directory.

    Raises ``ValueError`` if the file has no directory.
    """
    tail_at = max(0, size - 22 - 0xFFFF - 20)
    tail = _range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    entries, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        entries, length, at = struct.unpack("<QQQ", _range(file, wide_at, 56)[32:56])
    directory = _range(file, at, length)
    found, i = [], 0
    for _ in range(entries):
        method, packed, full, names, extras, notes, header_at = struct.unpack("<10xH8xIIHHH8xI", directory[i : i + 46])
        name = directory[i + 46 : i + 46 + names].decode()
        extra = directory[i + 46 + names : i + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only of those fields that are full
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == _NO_32 else full
                packed = next(wide) if packed == _NO_32 else packed
                header_at = next(wide) if header_at == _NO_32 else header_at
            extra = extra[4 + n :]
        own_names, own_extras = struct.unpack("<HH", _range(file, header_at + 26, 4))
        found.append(Member(name, method, header_at + 30 + own_names + own_extras, packed))
        i += 46 + names + extras + notes
    return found


def _range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


class ZipWriter:
    """Writes stored members one after another; content may come in pieces."""

    def __init__(self, out):
        self.out, self.at, self.directory, self.n = out, 0, [], 0

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, name: str, pieces: Iterator[bytes]) -> None:
        label, begins, crc, size = name.encode(), self.at, 0, 0
        # Sizes follow the content, in 64 bits as its length is not known before.
        self._put(struct.pack("<4sHHHHHIIIHH", b"PK\x03\x04", 45, 8, 0, 0, 0x21, 0, _NO_32, _NO_32, len(label), 20) + label + struct.pack("<HHQQ", 1, 16, 0, 0))
        for piece in pieces:
            crc, size = zlib.crc32(piece, crc), size + len(piece)
            self._put(piece)
        self._put(struct.pack("<4sIQQ", b"PK\x07\x08", crc, size, size))
        extra = struct.pack("<HHQQQ", 1, 24, size, size, begins)
        self.directory.append(struct.pack("<4sHHHHHHIIIHHHHHII", b"PK\x01\x02", 45, 45, 8, 0, 0, 0x21, crc, _NO_32, _NO_32, len(label), len(extra), 0, 0, 0, 0, _NO_32) + label + extra)

    def close(self) -> None:
        at, entries, n = self.at, b"".join(self.directory), len(self.directory)
        self._put(entries)
        wide_at = self.at
        self._put(struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, n, n, len(entries), at))
        self._put(struct.pack("<4sIQI", b"PK\x06\x07", 0, wide_at, 1))
        self._put(struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, _NO_16, _NO_16, _NO_32, _NO_32, 0))


def url_key(url: str) -> str:
    """The key that archive indexes sort by: host parts from the last to the first, then the path."""
    host, _, path = re.sub(r"^[^/?#]*://", "", url).partition("#")[0].partition("/")
    host = re.sub(r"^www\d*\.|:(80|443)$", "", host.lower())
    return re.sub(r"\s", "%20", f"{','.join(reversed(host.split('.')))})/{path.lower()}")


def _header_text(url: str | None) -> str:
    return (url or "").encode("unicode_escape").decode()  # line ends inside a header would end it


def _record(row: dict, payload: bytes, digest: str, date: str) -> bytes:
    """One WARC record; its block is an HTTP response, without the body if the record is a revisit."""
    first, revisit = row["first"] or {"id": None, "url": None}, row["revisit"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": _header_text(row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Page-Id": "" if row["id"] is None else str(row["id"]),
        "X-Payload-Length": str(len(payload)),
    }
    if revisit:
        head |= {
            "WARC-Profile": _SAME_PAYLOAD,
            "WARC-Refers-To-Target-URI": _header_text(first["url"]),
            "WARC-Refers-To-Date": date,
            "X-Refers-To-Page-Id": "" if first["id"] is None else str(first["id"]),
        }
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_revisit: int = 0, max_bytes: int = 64 << 20, captured: datetime | None = None) -> DataFrame:
    """Write every page into archives under ``folder``; returns their ``path`` and ``size``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with the
    smallest id keeps the payload and the others become revisit records that name
    it; rows that share the smallest id all keep theirs. A row without an id refers to
    the smallest id there is; if no row of equal payload has one, all keep theirs. A null
    payload is empty, and a null url is stored as an empty one. Records are dated
    ``captured``, with a time zone, or else the time of this call.
    An archive closes once it holds ``max_bytes`` of compressed records. A task that
    is repeated writes new files, and only those of the attempt that counts are in
    the result, which is stored, so reading it writes nothing again.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    first = rows.groupBy("digest").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url"))).alias("first"))
    marked = rows.join(first, "digest").withColumn("revisit", ~F.col("id").eqNullSafe(F.col("first.id")) & (F.octet_length("html") >= least_revisit))
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    stamp = re.sub(r"\D", "", date)

    def write(batches):
        files, root = open_folder(folder)
        rows = (row for batch in batches for part in words.slices(batch, "html") for row in part.to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            index: list[str] = []
            with files.open_output_stream(path) as out:

                def records():
                    nonlocal row
                    at = 0
                    while row is not None and at < max_bytes:
                        payload = row["html"].encode()
                        digest = payload_digest(payload)
                        packed = gzip.compress(_record(row, payload, digest, date), 3, mtime=0)
                        url = row["url"] or ""
                        entry = {"url": url, "mime": "warc/revisit" if row["revisit"] else "text/html", "status": "200", "digest": f"sha1:{digest}"}
                        entry |= {"length": str(len(packed)), "offset": str(at), "filename": DATA.split("/")[-1]}
                        index.append(f"{url_key(url)} {stamp} {json.dumps(entry)}\n")
                        at += len(packed)
                        row = next(rows, None)
                        yield packed

                archive = ZipWriter(out)
                archive.add(DATA, records())
                archive.add(INDEX, (line.encode() for line in sorted(index)))
                archive.close()
            yield pa.record_batch([pa.array([path]), pa.array([files.get_file_info(path).size])], ["path", "size"])

    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    return marked.select("id", "url", "html", "first", "revisit").mapInArrow(write, "path string, size long").checkpoint()


def read_archives(archives: DataFrame, folder: str, records_per_read: int = 500, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the archives listed by ``path`` and ``size``.

    One pass reads directories and indexes and deals out byte ranges of
    ``records_per_read`` neighbouring records; the next fetches those ranges, record by
    record, and passes them on whenever it holds ``batch_bytes`` of payload.
    Gives ``page_id``, ``url``, ``record_type``, ``payload_digest`` and
    ``payload_bytes`` of the full payload, ``refers_to`` and the ``payload``, which is
    null for revisits. Archives without the two members, or with compressed ones,
    raise ``ValueError``.
    """

    def ranges(batches):
        files, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as file:
                    members = {m.name: m for m in read_directory(file, row["size"])}
                    data, index = members.get(DATA), members.get(INDEX)
                    if not data or not index or data.method or index.method:
                        raise ValueError(f"{row['path']}: stored members {DATA} and {INDEX} are needed")
                    entries = (json.loads(x.split(b" ", 2)[2]) for x in _range(file, index.start, index.size).splitlines())
                    lines = sorted((int(x["offset"]), int(x["length"])) for x in entries)
                for i in range(0, len(lines), records_per_read):
                    some = lines[i : i + records_per_read]
                    yield pa.record_batch(
                        [pa.array([row["path"]]), pa.array([data.start + some[0][0]]), pa.array([[n for _, n in some]], pa.list_(pa.int64()))],
                        ["path", "start", "lengths"],
                    )

    def records(batches):
        files, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as file:
                    file.seek(row["start"])
                    held, size = [], 0
                    for n in row["lengths"]:
                        held.append(_parse(gzip.decompress(file.read(n))))
                        size += len(held[-1]["payload"] or b"")
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(held, _SCHEMA)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, _SCHEMA)

    spread = archives.select("path", "size").mapInArrow(ranges, "path string, start long, lengths array<long>")
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread.repartition(parts, "path", "start").mapInArrow(
        records, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    )


_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(lines[name]) if lines.get(name) else None
    kind = lines["WARC-Type"]
    return {
        "page_id": number("X-Page-Id"),
        "url": lines["WARC-Target-URI"].encode().decode("unicode_escape"),
        "record_type": kind,
        "payload_digest": lines["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": number("X-Payload-Length"),
        "refers_to": number("X-Refers-To-Page-Id"),
        "payload": None if kind == "revisit" else rest[: number("Content-Length")].partition(b"\r\n\r\n")[2],
    }
