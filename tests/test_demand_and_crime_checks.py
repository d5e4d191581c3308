"""Forecasts, correlations and source checks on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from proofsheet import jobs
from proofsheet.plans.crime_checks import consumption_crime_correlation, reconcile_crime_sources
from proofsheet.plans.demand import fit_and_forecast, forecast_category_demand
from proofsheet.plans.sales import current_sales
from proofsheet.schemas import CRIME_SCHEMA, OFFENCES
from tests.fixtures import feed, sale


def test_forecast_follows_a_clear_pattern():
    calendar = np.array([1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 9.0])
    assert fit_and_forecast(np.tile(calendar, 6)) == pytest.approx(calendar, rel=.02)
    assert fit_and_forecast(np.concatenate([np.full(60, 5.0), np.full(36, 50.0)])) == pytest.approx(np.full(12, 48), rel=.15)
    assert fit_and_forecast(np.array([7.0])).tolist() == [7.0] * 12
    assert np.isfinite(fit_and_forecast(-np.tile(calendar, 3))).all()


def test_forecast_uses_only_the_past(spark):
    past = [sale(f"I{i}", f"{2019 + i // 12}-{i % 12 + 1:02}-03", 1, None, None, name, None, liters)
            for i, (name, liters) in enumerate([("Vodka ", 4.0), ('"VODKA"', 6.0), (None, 9.0), ("RUM", None)] * 6)]
    later = [sale("L1", "2021-01-01", 1, None, None, "VODKA", None, 9e9), sale("L2", "2021-05-01", 1, None, None, "GIN", None, 1.0)]
    rows = forecast_category_demand(feed(spark, past), "2021-01-01").collect()
    assert sorted(rows) == sorted(forecast_category_demand(feed(spark, past + later), "2021-01-01").collect())
    months = [dt.date(2021, m, 1) for m in range(1, 13)]
    assert sorted((r.category_name, r.month) for r in rows) == [(n, m) for n in ("RUM", "VODKA") for m in months]
    assert all(r.forecast_liters == 0 for r in rows if r.category_name == "RUM")
    with pytest.raises(ValueError):
        forecast_category_demand(feed(spark, past), "2021-01-02")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_year(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    forecast = jobs.forecast_category_demand(spark, path).toPandas()
    sold = jobs.upsert_sales_by_invoice(spark, path)
    from proofsheet.functions import normalize_key, parse_sale_date
    liters = (sold.groupBy(normalize_key(F.col("category_name")).alias("category_name"), F.trunc(parse_sale_date(F.col("date")), "month").alias("month"))
              .agg(F.sum("volume_sold_liters").alias("liters")).toPandas().dropna().set_index(["category_name", "month"]).liters.to_dict())
    actual = np.array([liters.get((n, m), 0) for n, m in zip(forecast.category_name, forecast.month, strict=True)])
    repeated = np.array([liters.get((n, m.replace(year=m.year - 1)), 0) for n, m in zip(forecast.category_name, forecast.month, strict=True)])
    assert ((forecast.forecast_liters - actual) ** 2).sum() < 0.7 * ((repeated - actual) ** 2).sum()


def test_correlations(spark):
    columns = "city string, avg_alcohol_consumption double, " + ", ".join(f"{o}_rate double" for o in OFFENCES)
    draw = np.random.default_rng(3)
    x = np.round(draw.normal(5, 2, 60), 2)
    city = np.arange(60) % 7
    together = 3 * city - x  # falls with consumption inside a city, though cities that differ hide it
    rates = [x * 2, -x, together, np.full(60, .1), city * .1, draw.normal(size=60)]
    rows = [(str(c), float(v), *[float(r[i]) for r in rates], *[None] * 4) for i, (c, v) in enumerate(zip(city, x, strict=True))]
    rows += [("9", None, *[1.0] * 10), (None, 1e6, *[None] * 10)]
    table = spark.createDataFrame(rows, columns)
    found = {r.offence: r for r in consumption_crime_correlation(table).collect()}
    assert set(found) == set(OFFENCES)
    result = [found[o] for o in OFFENCES]
    assert [r.correlation for r in result[:3]] == pytest.approx([1, -1, np.corrcoef(x, together)[0, 1]])
    assert [r.within_city_correlation for r in result[:3]] == pytest.approx([1, -1, -1])
    assert result[3].correlation is None and result[3].within_city_correlation is None
    assert result[4].correlation == pytest.approx(np.corrcoef(x, city)[0, 1]) and result[4].within_city_correlation is None
    assert [(r.city_years, r.cities) for r in result] == [(60, 7)] * 6 + [(0, 0)] * 4
    scaled = table.withColumn("avg_alcohol_consumption", F.col("avg_alcohol_consumption") * 1e-9)
    for row in consumption_crime_correlation(scaled).collect():
        assert row[3:] == pytest.approx(found[row.offence][3:])


def test_sources_are_compared_by_sets_of_values(spark):
    row = lambda year, city, population, *counts: (year, city, population, *counts, *[None] * (10 - len(counts)))
    landed = spark.createDataFrame([
        row(2020, "Alder ", 10, 1, 2), row(2020, "ALDER", 10, 1, 2), row(2020, "Birch", 10, 1), row(2020, "BIRCH", 11, 1),
        row(2021, "Cedar", 5, 1), row(2021, "", 5, 1), row(None, "Cedar", 5, 1), row(2021, "Title", None), row(2022, "Elm", None, 3)], CRIME_SCHEMA)
    reported = spark.createDataFrame([
        row(2020, "alder", 10, 1, 2), row(2020, "Birch", 10, None), row(2021, "Dogwood", 5, 1), row(2022, "Elm", 4, 3)], CRIME_SCHEMA)
    expected = {(2020, "ALDER"): ("same", []), (2020, "BIRCH"): ("different", ["population", "violent_crime_total"]),
                (2021, "CEDAR"): ("landed_only", []), (2021, "DOGWOOD"): ("reported_only", []), (2022, "ELM"): ("different", ["population"])}
    found = reconcile_crime_sources(landed, reported).collect()
    assert {(r.year, r.city): (r.status, r.differing_columns) for r in found} == expected
    swap = {"landed_only": "reported_only", "reported_only": "landed_only"}
    swapped = reconcile_crime_sources(reported, landed).collect()
    assert {(r.year, r.city): (swap.get(r.status, r.status), r.differing_columns) for r in swapped} == expected
