"""Yearly crime workbooks, held as rows of cell text, to crime rows.

Two sheet layouts exist. Before 2020 each workbook covers one state: title
rows, a ``City`` header, one row per city, continuation rows with an empty
first cell, and footnotes. From 2020 each workbook is national: the state
label stands in the first cell of its first row only, so it is carried down
the sheet with a forward fill before one state's section is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import join_plain_fields, truncate_whole
from proofsheet.operators.windows import DEFAULT_FILL_ROWS, forward_fill_blocks
from proofsheet.schemas import CRIME_COLUMNS, OFFENCES

SECTIONED_FROM_YEAR = 2020
DEFAULT_SECTION = "HEARTLAND"

_FILE_YEAR = r"(?:^|[^0-9])([0-9]{4})(?:[^0-9]|$)"


def file_year(file_name: Column) -> Column:
    """The first stand-alone four-digit number in a file's name, folders left out."""
    return F.regexp_extract(F.substring_index(file_name, "/", -1), _FILE_YEAR, 1).try_cast("int")


def with_state(cells: DataFrame, block_rows: int = DEFAULT_FILL_ROWS) -> DataFrame:
    """Add ``state``: the last non-empty first cell at or before each row of
    its sheet, as written; null before any. Filled in blocks of rows, so one
    long sheet is spread over several tasks."""
    first = F.get(F.col("cells"), 0)
    return forward_fill_blocks(cells, first, ["file_name"], "row_idx", "state", block_rows)


def filter_section(cells: DataFrame, section: str = DEFAULT_SECTION) -> DataFrame:
    """Rows of one state section, the state cell dropped. The label compares
    ignoring case but not blanks, so ``Heartland3`` is another section."""
    kept = with_state(cells).filter(F.lower("state") == F.lower(F.lit(section)))
    rest = F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0)))
    return kept.select("file_name", "row_idx", F.when(F.size("cells") >= 1, rest)
                       .otherwise(F.array().cast("array<string>")).alias("cells"))


def drop_header_rows(cells: DataFrame, label: str = "City") -> DataFrame:
    """Rows whose first cell is present, non-empty and not exactly ``label``.
    Titles and footnotes survive."""
    first = F.get(F.col("cells"), 0)
    return cells.filter(first.isNotNull() & (first != "") & (first != label)).select(
        "file_name", "row_idx", "cells")


def cells_to_crime(rows: DataFrame) -> DataFrame:
    """Cells by position: city, population and the ten counts. Numbers are
    decimal text truncated to whole; empty, absent or unreadable give null."""
    c = F.col("cells")
    return rows.select(file_year(F.col("file_name")).alias("year"),
                       F.get(c, 0).alias("city"),
                       truncate_whole(F.get(c, 1)).alias("population"),
                       *[truncate_whole(F.get(c, 2 + i)).alias(n) for i, n in enumerate(OFFENCES)])


def sectioned_report(cells: DataFrame, section: str = DEFAULT_SECTION) -> DataFrame:
    """National workbooks (2020 on) to crime rows of one state."""
    national = cells.filter(file_year(F.col("file_name")) >= SECTIONED_FROM_YEAR)
    return cells_to_crime(filter_section(national, section))


def flat_report(cells: DataFrame) -> DataFrame:
    """Single-state workbooks (before 2020) to crime rows; titles and
    footnotes appear with null numbers."""
    state = cells.filter(file_year(F.col("file_name")) < SECTIONED_FROM_YEAR)
    return cells_to_crime(drop_header_rows(state))


def crime_reports(cells: DataFrame, section: str = DEFAULT_SECTION) -> DataFrame:
    """Every workbook to crime rows, the layout chosen by the file's year."""
    return flat_report(cells).unionByName(sectioned_report(cells, section))


def crime_text_lines(crime: DataFrame, keep_year: bool = False) -> DataFrame:
    """Crime rows as unquoted comma-separated text: 13 fields, null empty.
    ``keep_year`` keeps the year column for writing one folder per year."""
    line = join_plain_fields([F.col(c) for c in CRIME_COLUMNS]).alias("line")
    return crime.select(line, "year") if keep_year else crime.select(line)
