"""Every job runs on the odd tables (nulls, repeated rows, repeated keys),
and the documented laws hold there."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from proofsheet import jobs
from proofsheet.plans.sales import BadSalesError
from proofsheet.sources.tables import Tables

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    try:
        getattr(jobs, name)(spark, odd_dir).count()
    except BadSalesError:
        assert name == "enrich_sales_fail_fast"


def test_current_sales_laws(spark, odd_dir):
    feed = Tables(spark, odd_dir).liquor_sales
    distinct = feed.select("invoice_item_number").distinct().count()
    assert jobs.upsert_sales_by_invoice(spark, odd_dir).count() == distinct
    total = jobs.category_counts(spark, odd_dir).agg(F.sum("row_count")).first()[0]
    assert total == distinct


def test_drawdown_row_count_law(spark, odd_dir):
    n = 25
    parsed = jobs.quote_lines_parsed(spark, odd_dir)
    expected = {r.symbol: max(0, r.c - n + 1)
                for r in parsed.groupBy("symbol").agg(F.count("*").alias("c")).collect()}
    got = {r.symbol: r.c for r in jobs.price_drawdown(spark, odd_dir, n)
           .groupBy("symbol").agg(F.count("*").alias("c")).collect()}
    assert got == {k: v for k, v in expected.items() if v > 0}


def test_quote_lines_split_exactly(spark, odd_dir):
    lines = Tables(spark, odd_dir).quote_lines.count()
    assert (jobs.quote_lines_parsed(spark, odd_dir).count()
            + jobs.quote_quarantine(spark, odd_dir).count()) == lines


def test_enrichment_never_adds_rows(spark, odd_dir):
    assert (jobs.enrich_sales(spark, odd_dir).count()
            <= jobs.upsert_sales_by_invoice(spark, odd_dir).count())


def test_validation_report_lists_every_check(spark, odd_dir):
    checks = {r.check for r in jobs.sales_validation_report(spark, odd_dir).collect()}
    assert len(checks) == 7
