"""Web pages as WARC records in ZIP packages, written and read in parallel.

Each package is a ZIP file whose members are stored, not compressed again: a
WARC file of separately compressed records, and an index with the place of each
record. The reader finds the members through the ZIP's central directory (in
its ZIP64 form too), reads the indexes, and then fetches ranges of records
directly from within the package, so that many tasks can share a large one.
Packages of other writers may hold several WARC files and CDXJ indexes.

Packages lie on any storage that pyarrow reaches by URI (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofsheet.session import ensure_checkpoint_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Packages are closed at about this size, and records read in stretches of it.
PACKAGE_BYTES = 1 << 30
STRETCH_BYTES = 32 << 20
# Payloads under this size are written again instead of referred to.
LEAST_REVISIT_BYTES = 100


def _open(path: str):
    found, inner = fs.FileSystem.from_uri(path)
    return found, inner


# --- writing ------------------------------------------------------------------

def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add payload, digest and refers_to, the smallest page_id with an equal payload.

    ``pages`` has page_id, url and html (null: empty). refers_to is null for
    pages to be written in full: the one with the smallest id of each payload,
    and all with payloads under 100 bytes. Rows that repeat that smallest id
    are all written in full.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(first, "digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response, or a revisit that keeps only the HTTP header."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(marked: DataFrame, folder: str) -> DataFrame:
    """Write the pages of :func:`mark_revisits` to packages; returns their paths.

    Every attempt of a task writes files of its own, and only those of the
    attempt that succeeded are listed, so a lost executor leaves no gap and no
    repeat. The list is checkpointed: reading it doesn't write again.
    """
    ensure_checkpoint_dir(marked.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for small in _small(batch) for row in small.to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            store, inner = _open(path)
            store.create_dir(inner.rpartition("/")[0])
            places, at = [], 0
            with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        record = gzip.compress(warc_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                                           row["refers_to"], date), 1, mtime=0)
                        data.write(record)
                        places.append((at, len(record)))
                        at += len(record)
                        row = next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as index:
                    for offset, length in places:
                        index.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
            yield pa.record_batch([pa.array([path])], names=["path"])

    columns = marked.select("page_id", "url", "payload", "digest", "refers_to")
    return columns.mapInArrow(write, "path string").checkpoint()


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for low in range(0, len(batch), 100):
        yield batch.slice(low, 100)


# --- reading ------------------------------------------------------------------

def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Stored members of a ZIP file: name to (place of the data, length).

    Reads the end of the file, the central directory and one local header per
    member, never the members. Raises ValueError for anything but a ZIP, and
    leaves out compressed members.
    """
    def at(place: int, length: int) -> bytes:
        file.seek(place)
        return file.read(length)

    tail_at = max(0, size - 65_557)  # the end record may be followed by a comment
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20):end][:4] == b"PK\6\7":
        record = at(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, here, found = at(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, here + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, here + 20)
        place, = struct.unpack_from("<I", directory, here + 42)
        name = directory[here + 46:here + 46 + name_size]
        extra = directory[here + 46 + name_size:here + 46 + name_size + extra_size]
        # 64-bit values stand in an extra field, in this order, if the short ones are full.
        while extra:
            kind, part = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{part // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                place = next(wide) if place == 0xFFFFFFFF else place
            extra = extra[4 + part:]
        if method == 0:
            local = struct.unpack("<HH", at(place + 26, 4))
            found[name.decode("utf-8", "replace")] = place + 30 + sum(local), packed
        here += 46 + name_size + extra_size + note_size
    return found


def index_entries(index: bytes) -> Iterator[dict]:
    """The JSON part of every CDXJ line, whether or not a key and a time stand before it."""
    for line in index.splitlines():
        if line.strip() and not line.startswith(b"!"):  # such lines describe the index
            yield json.loads(line if line.startswith(b"{") else line.split(b" ", 2)[2])


def gzip_places(file: BinaryIO, start: int, length: int) -> Iterator[tuple[int, int]]:
    """Place and length of each separately compressed record in a part of a file."""
    file.seek(start)
    at, read, data, unpack = start, start, b"", zlib.decompressobj(31)
    while data or read < start + length:
        if not data:
            data = file.read(min(1 << 16, start + length - read))
            if not data:
                raise ValueError("the package ends within a WARC file")
            read += len(data)
        unpack.decompress(data)
        data = unpack.unused_data
        if unpack.eof:
            yield at, read - len(data) - at
            at, unpack = read - len(data), zlib.decompressobj(31)
    if at < read:
        raise ValueError("a WARC file ends within a record")


def record_places(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Place and length of the records in one package.

    All indexes count, and a record in several of them counts once. WARC files
    that no index mentions are searched for their records.
    """
    members = zip_members(file, size)
    places, indexed = {}, set()
    for name, (start, length) in members.items():
        if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
            continue
        file.seek(start)
        index = file.read(length)
        for entry in index_entries(gzip.decompress(index) if name.endswith(".gz") else index):
            stated = entry.get("filename", DATA)
            member = stated if stated in members else f"archive/{stated}"
            if member not in members:
                raise ValueError(f"{name} mentions {stated}, which is not stored in the package")
            indexed.add(member)
            places[members[member][0] + int(entry["offset"])] = int(entry["length"])
    for name, (start, length) in members.items():
        if re.fullmatch(r"archive/.*\.warc(\.gz)?", name) and name not in indexed and length:
            if not name.endswith(".gz"):
                raise ValueError(f"no index mentions the uncompressed {name}")
            places.update(gzip_places(file, start, length))
    return sorted(places.items())


def list_records(packages: DataFrame) -> DataFrame:
    """Place and length of every record in the packages of a ``path`` column."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = _open(path)
                with store.open_input_file(inner) as file:
                    places = record_places(file, file.size())
                yield pa.record_batch([pa.array([path] * len(places), pa.string()), pa.array([p[0] for p in places], pa.int64()),
                                       pa.array([p[1] for p in places], pa.int64())], names=["path", "offset", "length"])

    return packages.select("path").mapInArrow(read, "path string, offset long, length long")


_RECORD = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                     ("payload_digest", pa.string()), ("digest_matches", pa.bool_()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together; a malformed one as it is."""
    parts, at = [], 0
    while match := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size = int(match[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[match.end():match.end() + size])
        at = match.end() + size + 2
    return body


def digest_matches(stated: str, payload: bytes) -> bool | None:
    """Whether a digest like ``sha1:`` and base 32 or hex is the payload's; null for unknown kinds."""
    kind, _, value = stated.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return None
    found = hashlib.new(kind, payload)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def parse_record(data: bytes, with_payload: bool = True) -> dict:
    """Header fields and payload of one uncompressed WARC record; fields it lacks are null."""
    head, _, block = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    http, payload = b"", block[:int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    stated = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", http)
    refers_to, digest = fields.get("warc-refers-to"), fields.get("warc-payload-digest")
    matches = digest_matches(digest, payload) if digest and not revisit else None
    if matches is False and re.search(rb"(?im)^Transfer-Encoding:.*chunked", http):  # some writers hash the joined chunks
        matches = digest_matches(digest, _unchunked(payload))
    return {"record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "refers_to": refers_to.strip("<>") if revisit and refers_to else None,
            "payload_digest": digest and digest.removeprefix("sha256:"), "digest_matches": matches,
            "payload_bytes": (int(stated[1]) if stated else None) if revisit else len(payload),
            "payload": payload if with_payload and not revisit else None}


def read_records(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the packages; a revisit has the size and digest of what it refers to.

    digest_matches is false where a payload is not the one its record's digest
    was taken of, and null where there is no payload or digest to compare.
    """
    places = list_records(packages)
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    # Index rows are tiny, so the number of tasks follows the records they stand for.
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // STRETCH_BYTES + 1
    places = places.repartition(tasks, "path", stretch).sortWithinPartitions("path", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for small in _small(batch):
                out = []
                for row in small.to_pylist():
                    if row["path"] != path:
                        if file:
                            file.close()
                        path = row["path"]
                        store, inner = _open(path)
                        file = store.open_input_file(inner)
                    file.seek(row["offset"])
                    record = file.read(row["length"])
                    out.append(parse_record(gzip.decompress(record) if record.startswith(b"\x1f\x8b") else record, with_payload))
                yield pa.RecordBatch.from_pylist(out, _RECORD)
        if file:
            file.close()

    return places.mapInArrow(read, "record_id string, type string, url string, refers_to string, payload_digest string, "
                                   "digest_matches boolean, payload_bytes long, payload binary")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for packages under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/proofsheet/packages-{uuid.uuid4().hex}"
