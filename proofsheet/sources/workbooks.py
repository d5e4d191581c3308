"""Spreadsheet (``.xlsx``) workbooks to ordered rows of cell text.

Spark has no spreadsheet source, and no spreadsheet library is assumed, so
each workbook is opened on an executor with ``zipfile`` and its first sheet
streamed with ``xml.etree.ElementTree.iterparse``. Cells are placed by their
column reference, so an absent cell is a null and never shifts later ones.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofsheet.shipping import ship_by_value

ship_by_value(__name__)

ROW_SCHEMA = "file_name string, row_idx int, cells array<string>"
ROWS_PER_BATCH = 20_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as fh:
        return [_text_of(si) for si in ET.parse(fh).getroot().findall(f"{_MAIN}si")]


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    with zf.open("xl/workbook.xml") as fh:
        sheet = ET.parse(fh).getroot().find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for rel in ET.parse(fh).getroot().findall(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
                if target.startswith("/"):
                    return target.lstrip("/")
                return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook names no first sheet")


def _cell_value(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else ""
    v = cell.find(f"{_MAIN}v")
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text or ""


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(row_idx, cells)`` of a workbook's first sheet, 0-based, including
    empty rows between rows that hold cells; cells end at the last present
    cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        with zf.open(_first_sheet_path(zf)) as fh:
            next_idx = 0
            for _, row in ET.iterparse(fh):
                if row.tag != f"{_MAIN}row":
                    continue
                idx = int(row.get("r")) - 1 if row.get("r") else next_idx
                values: dict[int, str | None] = {}
                for pos, cell in enumerate(row.findall(f"{_MAIN}c")):
                    ref = _REF.match(cell.get("r") or "")
                    col = _column_index(ref.group(1)) if ref else pos
                    values[col] = _cell_value(cell, shared)
                row.clear()
                present = [c for c, v in values.items() if v is not None]
                cells = [values.get(c) for c in range(max(present) + 1)] if present else []
                if not cells:
                    continue
                for gap in range(next_idx, idx):
                    yield gap, []
                yield idx, cells
                next_idx = idx + 1


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            rows: list[tuple[int, list]] = []
            for row in sheet_rows(content):
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield _frame(name, rows)
                    rows = []
            if rows:
                yield _frame(name, rows)


def _frame(name: str, rows: list[tuple[int, list]]) -> pd.DataFrame:
    return pd.DataFrame({"file_name": name,
                         "row_idx": pd.Series([r[0] for r in rows], dtype="int32"),
                         "cells": [r[1] for r in rows]})


def workbook_rows(workbooks: DataFrame) -> DataFrame:
    """``(file_name, content)`` workbooks to ``(file_name, row_idx, cells)``."""
    return workbooks.select("file_name", "content").mapInPandas(_read, ROW_SCHEMA)


def read_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Workbook files (e.g. a folder glob of ``*.xlsx``) to cell rows."""
    files = (spark.read.format("binaryFile").load(paths)
             .select(F.col("path").alias("file_name"), "content"))
    return workbook_rows(files)
