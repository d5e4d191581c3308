"""Demand forecasts from monthly sales.

Sales are summed to one short series of months per category, so the model sees
a few hundred numbers however many sales there are. A forecast is a level,
which trusts recent months more, times the calendar month's usual share. How
fast old months lose weight, and how far the calendar is trusted, are chosen
for each category by what would have forecast its own past years best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import normalize_key
from proofsheet.plans.sales import dated
from proofsheet.shipping import ship_by_value

ship_by_value(__name__)

YEAR = 12
# Months after which a month counts half, and how much of the calendar's swing is kept.
HALF_LIVES = (12.0, 36.0, 108.0)
CALENDAR_SHARES = (0.0, 0.5, 1.0)
# Past years that options are tried on.
TRIALS = 4


def next_year(series: np.ndarray, half_life: float, calendar_share: float) -> np.ndarray:
    """The twelve months that follow ``series``."""
    weights = 0.5 ** (np.arange(len(series))[::-1] / half_life)
    level = series @ weights / weights.sum()
    years = series[len(series) % YEAR:].reshape(-1, YEAR)
    usual = years.mean() if len(years) > 1 else 0.0
    if usual <= 0:
        return np.full(YEAR, level)
    return level * (1 + calendar_share * (years.mean(axis=0) / usual - 1))


def fit_and_forecast(series: np.ndarray) -> np.ndarray:
    """The next twelve months by the options with the least squared error on past years.

    A series without a full year to try them on gets its plain level.
    """
    options = [(h, c) for c in CALENDAR_SHARES for h in reversed(HALF_LIVES)]
    errors = np.zeros(len(options))
    for end in range(len(series) - YEAR, max(YEAR, len(series) - TRIALS * YEAR) - 1, -YEAR):
        errors += [((next_year(series[:end], *option) - series[end:end + YEAR]) ** 2).sum() for option in options]
    return next_year(series, *options[int(errors.argmin())])


def forecast_category_demand(current: DataFrame, start: str) -> DataFrame:
    """Liters of each category in the twelve months from ``start``, the first
    day of a month, learned from current sales dated before it.

    Category names are compared without quotes, outer blanks and case. Months
    without a sale count as 0 from a category's first sale on.
    """
    if not start.endswith("-01"):
        raise ValueError("start must be the first day of a month")
    first = F.to_date(F.lit(start))
    sold = dated(current).select(normalize_key(F.col("category_name")).alias("category_name"), "sale_date", "volume_sold_liters")
    sold = sold.filter(F.col("category_name").isNotNull() & (F.col("sale_date") < first))
    before = (F.year(first) - F.year("sale_date")) * YEAR + F.month(first) - F.month("sale_date")
    monthly = (sold.groupBy("category_name", before.alias("before"))
               .agg(F.coalesce(F.sum("volume_sold_liters"), F.lit(0.0)).alias("liters")))
    series = monthly.groupBy("category_name").agg(F.collect_list("before").alias("before"), F.collect_list("liters").alias("liters"))

    def forecast(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for name, months, liters in part.itertuples(index=False):
                months = np.asarray(months)
                values = np.zeros(months.max())
                values[len(values) - months] = liters
                rows.append((name, fit_and_forecast(values)))
            yield pd.DataFrame(rows, columns=["category_name", "liters"])

    forecasts = series.mapInPandas(forecast, "category_name string, liters array<double>")
    return (forecasts.select("category_name", F.posexplode("liters").alias("ahead", "forecast_liters"))
            .select("category_name", F.add_months(first, F.col("ahead")).alias("month"), "forecast_liters"))
