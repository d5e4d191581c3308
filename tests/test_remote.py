"""The sales feed data source: day slices, completeness check, file extracts.

Feed rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import parse_qs, urlparse

import pytest

from proofsheet.sources import remote
from proofsheet.sources.remote import IncompleteFetchError, SalesFeedReader, SliceTransport


class ShortTransport(SliceTransport):
    """Counts three rows per slice but delivers two."""

    def count(self, lo, hi):
        return 3

    def pages(self, lo, hi, page_size):
        yield [{"invoice_item_number": "I1"}, {"invoice_item_number": "I2"}]


def _reader(**extra):
    options = {"endpoint": "file:///nowhere", "start": "2020-01-01", "end": "2020-01-10"}
    options.update(extra)
    return SalesFeedReader(options)


def test_slices_cover_the_range_without_overlap():
    parts = _reader(slice_days="4").partitions()
    assert [(p.lo, p.hi) for p in parts] == [
        ("2020-01-01", "2020-01-04"), ("2020-01-05", "2020-01-08"), ("2020-01-09", "2020-01-10")]


def test_fewer_rows_than_counted_fails(monkeypatch):
    monkeypatch.setattr(remote, "make_transport", lambda endpoint: ShortTransport())
    reader = _reader()
    with pytest.raises(IncompleteFetchError):
        list(reader.read(reader.partitions()[0]))


def test_bad_range_is_rejected():
    with pytest.raises(ValueError):
        _reader(start="2020-02-01", end="2020-01-01")


def test_file_extract_scan(spark, tmp_path):
    day = tmp_path / "day=2020-01-06"
    day.mkdir()
    header = ",".join(remote.SALES_COLUMNS)
    row = ["I1", "2020-01-06"] + [""] * (len(remote.SALES_COLUMNS) - 2)
    row[5] = "ALDERTON"
    row[21] = "12.50"
    (day / "part-0.csv").write_text(header + "\n" + ",".join(row) + "\n")
    rows = remote.scan_remote_range(spark, f"file://{tmp_path}", "2020-01-01", "2020-01-31",
                                    slice_days=7)
    typed = remote.type_feed_rows(rows).collect()
    assert [(r.invoice_item_number, r.city, float(r.sale_dollars)) for r in typed] == [
        ("I1", "ALDERTON", 12.5)]


def test_api_pages_are_mapped_to_sales_columns(monkeypatch):
    rows = [[f"{name}-{i}" for name in remote.API_FIELDS.values()] for i in range(3)]

    def answer(self, url):
        query = parse_qs(urlparse(url).query)
        if "$select" in query:
            return b'[{"count": "3"}]'
        assert query["$order"] == ["invoice_line_no"]
        low = int(query["$offset"][0])
        page = rows[low:low + int(query["$limit"][0])]
        return "\n".join(",".join(r) for r in [list(remote.API_FIELDS.values()), *page]).encode()

    monkeypatch.setattr(remote.HttpTransport, "_get", answer)
    reader = _reader(endpoint="https://feed.invalid/sales", page_size="2")
    assert [list(row[:-1]) for row in reader.read(reader.partitions()[0])] == rows


def test_missing_api_column_fails(monkeypatch):
    monkeypatch.setattr(remote.HttpTransport, "_get", lambda self, url: b"invoice_line_no,date\nI1,2020-01-01\n")
    with pytest.raises(ValueError, match="sale_dollars"):
        next(remote.HttpTransport("https://feed.invalid/sales").pages(date(2020, 1, 1), date(2020, 1, 1), 10))
