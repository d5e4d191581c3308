"""The sales feed as a Spark data source: fetch a date range, day by day.

``spark.read.format("sales_feed")`` plans one input partition per slice of
days, so executors fetch slices in parallel. For each slice the reader first
asks the feed how many rows the slice holds, then pages through the rows in
a stable order (by invoice line) and fails if fewer rows arrive than were
counted. Rows come back as the feed's text; :func:`type_feed_rows` converts
them with Spark expressions.

Two transports exist, picked by the endpoint's scheme:

* ``http(s)://`` - a SoQL-style open-data API: ``$select=count(*)`` for the
  count, then ``$where``/``$order``/``$limit``/``$offset`` pages as CSV.
* ``file://`` - a landed extract laid out as ``day=YYYY-MM-DD/*.csv`` (with a
  header), answering the same two questions from files.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from proofsheet.functions import (
    parse_decimal_text, parse_double_text, parse_integer_text,
)
from proofsheet.schemas import SALES_COLUMNS, SALES_FIELDS
from proofsheet.shipping import ship_by_value

ship_by_value(__name__)

TEXT_SCHEMA = ", ".join(f"{c} string" for c in SALES_COLUMNS) + ", fetched_at timestamp"


# The open-data API's name of each sales column.
API_FIELDS = dict(zip(SALES_COLUMNS, [
    "invoice_line_no", "date", "store", "name", "address", "city", "zipcode", "store_location",
    "county_number", "county", "category", "category_name", "vendor_no", "vendor_name", "itemno",
    "im_desc", "pack", "bottle_volume_ml", "state_bottle_cost", "state_bottle_retail",
    "sale_bottles", "sale_dollars", "sale_liters", "sale_gallons"], strict=True))


def _records(lines: Iterable[str], names: dict[str, str]) -> Iterator[dict]:
    """CSV rows by sales column; ``names`` gives each column's name in the header."""
    rows = csv.DictReader(lines)
    missing = set(names.values()) - set(rows.fieldnames or names.values())
    if missing:
        raise ValueError(f"the feed lacks columns: {', '.join(sorted(missing))}")
    for row in rows:
        yield {column: row[name] for column, name in names.items()}


class SliceTransport:
    """Answers count and page requests for one inclusive day range."""

    def count(self, lo: dt.date, hi: dt.date) -> int:
        raise NotImplementedError

    def pages(self, lo: dt.date, hi: dt.date, page_size: int) -> Iterator[list[dict]]:
        raise NotImplementedError


class HttpTransport(SliceTransport):
    """A SoQL-style endpoint (``<base>.json`` and ``<base>.csv``)."""

    def __init__(self, endpoint: str, fields: dict[str, str] = API_FIELDS, timeout: float = 120.0):
        self.base = endpoint.rstrip("/")
        self.fields = fields
        self.timeout = timeout

    def _where(self, lo: dt.date, hi: dt.date) -> str:
        return (f"{self.fields['date']} between '{lo.isoformat()}T00:00:00' "
                f"and '{hi.isoformat()}T23:59:59'")

    def _get(self, url: str) -> bytes:
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            return resp.read()

    def count(self, lo: dt.date, hi: dt.date) -> int:
        q = urllib.parse.urlencode({"$select": "count(*)", "$where": self._where(lo, hi)})
        body = json.loads(self._get(f"{self.base}.json?{q}"))
        return int(next(iter(body[0].values())))

    def pages(self, lo: dt.date, hi: dt.date, page_size: int) -> Iterator[list[dict]]:
        offset = 0
        while True:
            q = urllib.parse.urlencode({"$where": self._where(lo, hi), "$order": self.fields["invoice_item_number"],
                                        "$limit": page_size, "$offset": offset})
            page = io.StringIO(self._get(f"{self.base}.csv?{q}").decode(), newline="")
            rows = list(_records(page, self.fields))
            if not rows:
                return
            yield rows
            offset += len(rows)


class FileTransport(SliceTransport):
    """A landed extract: ``<root>/day=YYYY-MM-DD/*.csv`` files with headers."""

    def __init__(self, endpoint: str):
        self.root = urllib.parse.urlparse(endpoint).path

    def _files(self, lo: dt.date, hi: dt.date) -> list[str]:
        out = []
        day = lo
        while day <= hi:
            out += sorted(glob.glob(os.path.join(self.root, f"day={day.isoformat()}", "*.csv")))
            day += dt.timedelta(days=1)
        return out

    def _records(self, lo: dt.date, hi: dt.date) -> Iterator[dict]:
        for path in self._files(lo, hi):
            with open(path, newline="", encoding="utf-8") as fh:
                yield from _records(fh, {c: c for c in SALES_COLUMNS})

    def count(self, lo: dt.date, hi: dt.date) -> int:
        return sum(1 for _ in self._records(lo, hi))

    def pages(self, lo: dt.date, hi: dt.date, page_size: int) -> Iterator[list[dict]]:
        """Pages in file order (days ascending, files by name), streamed."""
        page: list[dict] = []
        for rec in self._records(lo, hi):
            page.append(rec)
            if len(page) == page_size:
                yield page
                page = []
        if page:
            yield page


def make_transport(endpoint: str) -> SliceTransport:
    scheme = urllib.parse.urlparse(endpoint).scheme
    if scheme in ("http", "https"):
        return HttpTransport(endpoint)
    if scheme == "file":
        return FileTransport(endpoint)
    raise ValueError(f"unsupported feed endpoint: {endpoint}")


class DaySlice(InputPartition):
    def __init__(self, lo: str, hi: str):
        super().__init__((lo, hi))
        self.lo = lo
        self.hi = hi


class IncompleteFetchError(RuntimeError):
    """Fewer rows arrived than the feed counted for a slice."""


class SalesFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.slice_days = int(options.get("slice_days", 1))
        self.page_size = int(options.get("page_size", 50_000))
        if self.end < self.start or self.slice_days < 1:
            raise ValueError("need start <= end and slice_days >= 1")

    def partitions(self) -> list[DaySlice]:
        out = []
        lo = self.start
        while lo <= self.end:
            hi = min(lo + dt.timedelta(days=self.slice_days - 1), self.end)
            out.append(DaySlice(lo.isoformat(), hi.isoformat()))
            lo = hi + dt.timedelta(days=1)
        return out

    def read(self, partition: DaySlice):
        transport = make_transport(self.endpoint)
        lo, hi = dt.date.fromisoformat(partition.lo), dt.date.fromisoformat(partition.hi)
        expected = transport.count(lo, hi)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        got = 0
        for page in transport.pages(lo, hi, self.page_size):
            for rec in page:
                got += 1
                yield tuple(rec.get(c) or None for c in SALES_COLUMNS) + (fetched_at,)
        if got < expected:
            raise IncompleteFetchError(
                f"{partition.lo}..{partition.hi}: counted {expected} rows, fetched {got}")


class SalesFeedDataSource(DataSource):
    """``format("sales_feed")`` with options endpoint, start, end (ISO days,
    inclusive), slice_days and page_size."""

    @classmethod
    def name(cls) -> str:
        return "sales_feed"

    def schema(self) -> str:
        return TEXT_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SalesFeedReader(self.options)


def scan_remote_range(spark: SparkSession, endpoint: str, start: str, end: str,
                      slice_days: int = 1, page_size: int = 50_000) -> DataFrame:
    """All feed rows of ``[start, end]`` as text, fetched slice by slice."""
    spark.dataSource.register(SalesFeedDataSource)
    return (spark.read.format("sales_feed").option("endpoint", endpoint)
            .option("start", start).option("end", end)
            .option("slice_days", str(slice_days)).option("page_size", str(page_size)).load())


def type_feed_rows(rows: DataFrame) -> DataFrame:
    """Feed text to the feed's column types; the date stays text as sent."""
    cols = []
    for name, dtype in SALES_FIELDS:
        c = F.col(name)
        kind = dtype.simpleString()
        if name == "date" or kind == "string":
            cols.append(c.alias(name))
        elif kind in ("int", "bigint"):
            cols.append(parse_integer_text(c, kind).alias(name))
        elif kind.startswith("decimal"):
            cols.append(parse_decimal_text(c, dtype.precision, dtype.scale).alias(name))
        else:
            cols.append(parse_double_text(c).alias(name))
    return rows.select(*cols, "fetched_at")
