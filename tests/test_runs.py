"""Production runs: run folders, raw-file inputs, range loads and merges.

Quote lines and feed rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from proofsheet import runs
from proofsheet.plans import sales
from proofsheet.session import scratch_path
from proofsheet.sinks.days import land_days, read_days
from proofsheet.sources.text_files import read_lines
from tests import fixtures as fx


def test_category_counts_runs_keep_earlier_folders(spark, sf001):
    base = scratch_path(spark, "test-counts")
    first = runs.category_counts(spark, sf001, base)
    second = runs.category_counts(spark, sf001, base)
    assert first != second
    lines = spark.read.text(first).collect()
    assert all("\t" in r.value for r in lines)
    assert len(lines) == spark.read.text(second).count()


def test_price_drawdown_from_raw_files(spark, tmp_path):
    src = tmp_path / "q.jsonl"
    src.write_text("\n".join(fx.QUOTE_LINES) + "\n")
    run = runs.price_drawdown(spark, [str(src)], str(tmp_path / "out"), n=3)
    lines = sorted(r.value for r in spark.read.text(f"{run}/drawdown").collect())
    assert lines[0] == "AAA:1578268800000\t-25.0"
    assert spark.read.parquet(f"{run}/quarantine").count() == 4


def test_read_lines_numbers_each_file_from_one(spark, tmp_path):
    for name, n in [("a.txt", 5), ("b.txt", 3)]:
        (tmp_path / name).write_text("".join(f"{name}-{i}\n" for i in range(1, n + 1)))
    got = read_lines(spark, str(tmp_path / "*.txt")).collect()
    assert all(r.line.endswith(f"-{r.line_no}") for r in got)
    assert len({r.line_id for r in got}) == 8


def test_range_load_twice_leaves_one_copy(spark, sf001):
    table = scratch_path(spark, "test-range")
    feed = spark.read.parquet(f"{sf001}/liquor_sales.parquet")
    runs.ingest_sales_range(spark, feed, "2015-01-01", "2015-01-31", table)
    once = read_days(spark, table).count()
    runs.ingest_sales_range(spark, feed, "2015-01-15", "2015-01-31", table)
    assert read_days(spark, table).count() == once
    assert once == sales.range_load(feed, "2015-01-01", "2015-01-31").count()


def test_range_load_empties_days(spark):
    table = scratch_path(spark, "test-moved")
    sale = lambda inv, day, fetched: fx.sale(inv, day, 1, "A", "ALDER", "VODKA", "1.00", 1.0, fetched=fx.T0.replace(day=fetched))
    first = [sale("INV-1", "2020-01-06", 1), sale("INV-2", "2020-01-07", 1), sale("INV-3", "2020-01-09", 1)]
    runs.ingest_sales_range(spark, fx.feed(spark, first), "2020-01-01", "2020-01-31", table)
    # The date of INV-1 is corrected at the source, so its first day has no rows any more.
    moved = [sale("INV-1", "2020-01-07", 2), *first[1:]]
    runs.ingest_sales_range(spark, fx.feed(spark, moved), "2020-01-06", "2020-01-08", table)
    rows = read_days(spark, table).collect()
    assert sorted((r.invoice_item_number, r.purchase_date.day) for r in rows) == [("INV-1", 7), ("INV-2", 7), ("INV-3", 9)]
    runs.ingest_sales_range(spark, fx.feed(spark, first).limit(0), "2020-01-01", "2020-01-31", table)
    assert read_days(spark, table).collect() == []


def test_short_range_load_leaves_the_table(spark, monkeypatch):
    table = scratch_path(spark, "test-short")
    feed = fx.feed(spark, [fx.sale(f"INV-{i}", "2020-01-06", 1, "A", "ALDER", "VODKA", "1.00", 1.0) for i in range(3)])
    runs.ingest_sales_range(spark, feed, "2020-01-01", "2020-01-31", table)
    before = sorted(read_days(spark, table).collect())
    fetch = sales.range_rows
    monkeypatch.setattr(sales, "range_rows", lambda *args: fetch(*args).limit(2))
    with pytest.raises(runs.IncompleteRangeError):
        runs.ingest_sales_range(spark, feed, "2020-01-01", "2020-01-31", table)
    assert sorted(read_days(spark, table).collect()) == before


def test_rows_outside_the_loaded_days_are_an_error(spark):
    rows = spark.sql("SELECT DATE'2020-02-01' AS day, 1 AS n")
    with pytest.raises(Exception, match="outside"):
        land_days(rows, scratch_path(spark, "test-outside"), "day", "2020-01-01", "2020-01-31")


def test_upsert_batches_in_any_order(spark):
    rows = [fx.sale("INV-1", "2020-01-06", 1, "A", "ALDER", "VODKA", "1.00", 1.0),
            fx.sale("INV-1", "2020-01-06", 1, "A", "ALDER", "VODKA", "2.00", 2.0,
                    fetched=fx.T0.replace(day=5)),
            fx.sale("INV-2", "2020-01-06", 1, "A", "ALDER", "VODKA", "3.00", 3.0)]
    a, b = fx.feed(spark, rows[1:]), fx.feed(spark, rows[:1])
    one, two = scratch_path(spark, "test-up1"), scratch_path(spark, "test-up2")
    runs.upsert_sales(spark, a, one, 0)
    runs.upsert_sales(spark, b, one, 1)
    runs.upsert_sales(spark, b, two, 0)
    runs.upsert_sales(spark, a, two, 1)
    assert runs.upsert_sales(spark, a, two, 1) is False

    def table(base):
        return sorted((r.invoice_item_number, float(r.sale_dollars))
                      for r in spark.read.parquet(f"{base}/current_sales").collect())
    assert table(one) == table(two) == [("INV-1", 2.0), ("INV-2", 3.0)]


def test_fail_fast_writes_nothing(spark, sf001, tmp_path):
    with pytest.raises(sales.BadSalesError):
        runs.enrich(spark, sf001, str(tmp_path / "out"), fail_fast=True)
    assert not os.path.exists(tmp_path / "out")


def _sheet_xml(rows: list[list[str]]) -> str:
    out = []
    for r, cells in enumerate(rows, start=1):
        cs = "".join(f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                     for i, v in enumerate(cells) if v is not None)
        out.append(f'<row r="{r}">{cs}</row>')
    return "".join(out)


def test_crime_import_rerun_replaces_a_year(spark, tmp_path):
    from tests.test_archives_workbooks import _xlsx
    reports_dir = tmp_path / "reports"
    reports_dir.mkdir()
    flat = [["Table 8"], ["City", "Population", "Violent crime"], ["Alder", "900.0", "9.0"]]
    sectioned = [["State", "City", "Population", "Violent crime"],
                 ["HEARTLAND", "Birch", "500.0", "5.0"], ["", "Cedarton", "700.0", "7.0"],
                 ["LAKELAND", "Aspen", "100.0", "1.0"]]
    (reports_dir / "offenses_2019.xlsx").write_bytes(_xlsx(_sheet_xml(flat)))
    (reports_dir / "offenses_2021.xlsx").write_bytes(_xlsx(_sheet_xml(sectioned)))
    table, text = str(tmp_path / "crime"), str(tmp_path / "crime_text")
    for _ in range(2):
        runs.ingest_crime_reports(spark, str(reports_dir / "*.xlsx"), table, text)
    got = sorted((r.year, r.city, r.population) for r in spark.read.parquet(table).collect())
    assert got == [(2019, "Alder", 900), (2019, "Table 8", None), (2021, "Birch", 500),
                   (2021, "Cedarton", 700)]
    lines = sorted(r.value for r in spark.read.text(text).collect())
    assert lines[0].startswith("2019,Alder,900,9,") and all(v.count(",") == 12 for v in lines)


def test_archive_landing_replaces_an_archive(spark, tmp_path):
    from proofsheet.schemas import SALES_COLUMNS
    from tests.test_archives_workbooks import make_zip
    from tests.test_csv_records import _sales_line
    body = "\n".join([",".join(SALES_COLUMNS), _sales_line(1, "A"), _sales_line(2, "B")]).encode()
    (tmp_path / "a.zip").write_bytes(make_zip({"export/liquor_sales.csv": body}))
    table = str(tmp_path / "sales")
    for _ in range(2):
        runs.ingest_sales_archives(spark, str(tmp_path / "a.zip"), table, str(tmp_path / "q"))
    assert spark.read.parquet(table).count() == 2


def test_enrich_run_writes_rows_and_quarantine(spark, sf001, tmp_path):
    from proofsheet import jobs
    run = runs.enrich(spark, sf001, str(tmp_path / "enriched"))
    lines = spark.read.text(f"{run}/enriched").count()
    assert lines == jobs.enrich_sales(spark, sf001).count()
    reasons = {r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()}
    assert reasons <= {"date_unparsable", "amount_missing", "volume_missing"} and reasons


def test_daily_run_csv_reads_back(spark, sf001, tmp_path):
    from proofsheet import jobs
    run = runs.daily_city_consumption(spark, sf001, str(tmp_path / "daily"))
    back = spark.read.schema("purchase_date date, city string, total double, ratio double") \
        .option("escape", '"').csv(f"{run}/daily")
    assert back.count() == jobs.daily_city_consumption(spark, sf001).count()
