"""Physical plan shape: broadcasts, shuffles, pushdown, no Python in hot paths."""

from __future__ import annotations

import pytest

from proofsheet import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["enrich_sales", "daily_city_consumption", "consumption_vs_crime",
                                  "category_counts", "price_drawdown", "vendor_year_sales",
                                  "load_sales_csv", "crime_rates"])
def test_core_jobs_run_without_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_enrichment_broadcasts_the_lookup(spark, sf001):
    text = plan_text(jobs.enrich_sales(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_no_series_is_one_task(spark, sf001):
    """Rows are windowed by symbol and day or bucket; only small summaries by symbol alone."""
    for name in ("price_drawdown", "rolling_high", "drawdown_recoveries"):
        text = plan_text(getattr(jobs, name)(spark, sf001))
        for window in text.split("Window [")[1:]:
            spec = window.split("windowspecdefinition(")[1].split("ASC")[0]
            by_symbol_alone = spec.count("#") == 2
            assert not by_symbol_alone or window.startswith(("sum(_rows", "max(_top")), (name, window[:200])


@pytest.mark.parametrize("name", ["price_drawdown", "drawdown_recoveries", "load_sales_csv", "repair_sales_csv"])
def test_lines_are_read_once(spark, sf001, name):
    assert final_plan(getattr(jobs, name)(spark, sf001)).count("FileScan") == 1


def test_sales_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.category_counts(spark, sf001))
    assert "category_name" in text
    assert "store_location" not in text


def test_no_unpartitioned_window(spark, sf001):
    for name in ["price_drawdown", "upsert_sales_by_invoice", "forward_fill_state", "csv_record_ids",
                 "top_items_per_category"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "SinglePartition" not in text, name


def test_no_job_plans_a_cross_product(spark, data_root):
    import inspect
    import os

    small = os.path.join(data_root, "sf0.001")
    names = [n for n, fn in inspect.getmembers(jobs, inspect.isfunction)
             if not n.startswith("_") and fn.__module__ == jobs.__name__
             and n != "enrich_sales_fail_fast"]
    for name in names:
        text = plan_text(getattr(jobs, name)(spark, small))
        assert "CartesianProduct" not in text, name
        assert "BroadcastNestedLoopJoin" not in text, name


def shuffled(df) -> list[str]:
    """The columns, with their types, that each shuffle of the first plan carries."""
    def walk(node):
        found = [node.schema().simpleString()] if node.nodeName() == "Exchange" else []
        children = node.children()
        return found + [x for i in range(children.size()) for x in walk(children.apply(i))]
    return walk(df._jdf.queryExecution().executedPlan().initialPlan())


def test_duplicate_report_shuffles_no_whole_rows(spark, sf001):
    found = shuffled(jobs.duplicate_invoice_report(spark, sf001))
    assert found and not [columns for columns in found if "address" in columns]


def test_revision_history_shuffles_sales_once(spark, sf001):
    assert len(shuffled(jobs.sales_revision_history(spark, sf001))) == 1
