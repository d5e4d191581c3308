"""ZIP archives held as binary rows, expanded on executors.

Spark has no ZIP source, so each task opens its archives with the standard
``zipfile`` module inside ``mapInPandas`` and streams members or text lines
out in Arrow batches. Member names are data only: nothing is written to
disk, so unsafe names such as ``../outside.csv`` cannot escape anywhere.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.shipping import ship_by_value

ship_by_value(__name__)

MEMBER_SCHEMA = "archive_name string, member_name string, size bigint, data binary"
LINE_SCHEMA = "archive_name string, member_name string, line_no int, line string"

# Lines per Arrow batch handed back to Spark when splitting a member.
LINES_PER_BATCH = 50_000


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    data = zf.read(info)
                    yield pd.DataFrame({"archive_name": [name], "member_name": [info.filename],
                                        "size": [len(data)], "data": [data]})


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per file member of every archive (directories excluded):
    ``(archive_name, member_name, size, data)`` with uncompressed bytes."""
    return archives.select("archive_name", "content").mapInPandas(_expand, MEMBER_SCHEMA)


def _decode(raw: bytes) -> str:
    if raw.endswith(b"\n"):
        raw = raw[:-1]
    if raw.endswith(b"\r"):
        raw = raw[:-1]
    return raw.decode("utf-8", errors="replace")


def _line_batches(archive: str, member: str, stream) -> Iterator[pd.DataFrame]:
    """Stream a member's lines in batches: binary iteration splits at line
    feeds only, and a final empty piece after a trailing feed is no line."""
    chunk: list[str] = []
    first = 1
    for raw in stream:
        chunk.append(_decode(raw))
        if len(chunk) == LINES_PER_BATCH:
            yield _lines_frame(archive, member, first, chunk)
            first += len(chunk)
            chunk = []
    if chunk:
        yield _lines_frame(archive, member, first, chunk)


def _lines_frame(archive: str, member: str, first: int, chunk: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"archive_name": archive, "member_name": member,
                         "line_no": pd.Series(range(first, first + len(chunk)), dtype="int32"),
                         "line": chunk})


def _lines_of(select) -> callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["archive_name"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in select(zf):
                        with zf.open(info) as stream:
                            yield from _line_batches(name, info.filename, stream)
    return run


def member_lines(archives: DataFrame, member: str = "export/liquor_sales.csv") -> DataFrame:
    """Text lines of the first member named exactly ``member`` in each
    archive: ``(archive_name, line_no, line)``. Archives without it give no
    rows. Lines split at line feeds; a trailing carriage return is dropped."""
    def first_named(zf: zipfile.ZipFile):
        for info in zf.infolist():
            if info.filename == member and not info.is_dir():
                return [info]
        return []
    return (archives.select("archive_name", "content")
            .mapInPandas(_lines_of(first_named), LINE_SCHEMA)
            .drop("member_name"))


def csv_member_lines(archives: DataFrame) -> DataFrame:
    """Lines of every member whose name ends in ``.csv`` (any case):
    ``(archive_name, member_name, line_no, line)``."""
    def csv_members(zf: zipfile.ZipFile):
        return [i for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")]
    return archives.select("archive_name", "content").mapInPandas(_lines_of(csv_members),
                                                                  LINE_SCHEMA)


def read_archive_files(spark, paths: list[str] | str) -> DataFrame:
    """Archives stored as files, as ``(archive_name, size_bytes, content)``."""
    return (spark.read.format("binaryFile").load(paths)
            .select(F.col("path").alias("archive_name"), F.col("length").alias("size_bytes"),
                    "content"))
