"""Hand-made inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from proofsheet.plans import crime, reports, sales
from tests import fixtures as fx
from tests.compare import assert_same_rows

D = dt.date


def test_category_counts_keep_case_and_null(spark):
    current = sales.current_sales(fx.fixture_sales(spark))
    got = sales.count_categories(current).collect()
    assert_same_rows(got, [(None, 1), ("LIQUEUR", 1), ("VODKA", 3), ("Vodka", 1), ("WHISKY", 1)])


def test_enrichment_last_lookup_line_wins_and_drops_unknown(spark):
    current = sales.current_sales(fx.fixture_sales(spark))
    got = sales.enrich_sales(current, fx.fixture_strength(spark)).rows.collect()
    assert_same_rows(got, [
        ("I1", D(2020, 1, 6), "ALDER", 90.0, 360.0, "SHOP ONE, NORTH"),
        ("I2", D(2020, 1, 6), "ALDER", 30.0, 75.0, "THE TWO SHOP"),
        ("I5", D(2020, 1, 7), "Alder", 40.0, 80.0, "SHOP THREE"),
        ("I6", D(2020, 1, 7), "ALDER", 20.0, 40.0, "SHOP THREE"),
        ("I7", D(2021, 3, 1), "PINE HOLLOW", 0.0, 100.0, "SHOP FOUR"),
    ])


def test_daily_consumption_zero_dollars_gives_null_ratio(spark):
    current = sales.current_sales(fx.fixture_sales(spark))
    enriched = sales.enrich_sales(current, fx.fixture_strength(spark)).rows
    got = sales.daily_city_consumption(enriched).collect()
    assert_same_rows(got, [
        (D(2020, 1, 6), "ALDER", 435.0, 3.625),
        (D(2020, 1, 7), "ALDER", 40.0, 2.0),
        (D(2020, 1, 7), "Alder", 80.0, 2.0),
        (D(2021, 3, 1), "PINE HOLLOW", 100.0, None),
    ])


def test_consumption_vs_crime_rates_and_zero_population(spark):
    current = sales.current_sales(fx.fixture_sales(spark))
    enriched = sales.enrich_sales(current, fx.fixture_strength(spark)).rows
    typed = crime.parse_crime_lines(fx.fixture_crime_lines(spark))
    got = crime.consumption_vs_crime(sales.yearly_city_consumption(enriched),
                                     crime.crime_keyed(typed)).collect()
    assert_same_rows(got, [
        (2020, "ALDER", 0.475, 1.0, 0.0, 0.2, 0.3, 0.5, 5.0, 1.0, 3.5, 0.5, None),
        (2021, "PINE HOLLOW", None, None, None, None, None, None, None, None, None, None, None),
    ])


def test_latest_fetch_wins_and_repeats_collapse(spark):
    later = fx.T0 + dt.timedelta(days=3)
    rows = [fx.sale("I1", "2020-01-06", 1, "A", "ALDER", "VODKA", "1.00", 1.0),
            fx.sale("I1", "2020-01-06", 1, "A", "ALDER", "VODKA", "2.00", 2.0, fetched=later),
            fx.sale("I2", "2020-01-06", 1, "A", "ALDER", "VODKA", "1.00", 1.0),
            fx.sale("I2", "2020-01-06", 1, "A", "ALDER", "VODKA", "1.00", 1.0)]
    got = sales.current_sales(fx.feed(spark, rows)).select(
        "invoice_item_number", "sale_dollars").collect()
    assert_same_rows(got, [("I1", 2.0), ("I2", 1.0)])


def test_sectioned_report_keeps_one_state(spark):
    cells = fx.grid(spark, "reports/2020/national_2020.xlsx", [
        ["Table 8"], ["State", "City", "Population"], ["LAKELAND", "Aspen", "700.0"],
        ["", "Bramble", "300.0"], ["HEARTLAND", "Alder", "1000.0"], ["", "Birch", "500.0"],
        ["PLAINSVIEW", "Amberly", "600.0"]])
    got = reports.sectioned_report(cells, "Heartland").select("year", "city", "population").collect()
    assert_same_rows(got, [(2020, "Alder", 1000), (2020, "Birch", 500)])


def test_flat_report_keeps_titles_and_footnotes(spark):
    cells = fx.grid(spark, "reports/2019/state_2019.xlsx", [
        ["Table 8"], ["City", "Population"], ["Alder", "900.0"], ["", "5.0"], [],
        ["1 A footnote"]])
    got = reports.flat_report(cells).select("year", "city", "population").collect()
    assert_same_rows(got, [(2019, "Table 8", None), (2019, "Alder", 900),
                           (2019, "1 A footnote", None)])


@pytest.mark.parametrize("section", ["HEARTLAND", "heartland", "HeartLand"])
def test_section_filter_ignores_case_not_digits(spark, section):
    cells = fx.grid(spark, "reports/2021/national_2021.xlsx", [
        ["State", "City"], ["Heartland", "A"], ["", "B"], ["Heartland3", "C"], ["", "D"]])
    got = reports.filter_section(cells, section).select("row_idx", "cells").collect()
    assert_same_rows(got, [(1, ["A"]), (2, ["B"])])
