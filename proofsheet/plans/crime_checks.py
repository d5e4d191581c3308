"""Analyses across crime figures: how they move with consumption, and whether
two sources of them agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.schemas import CRIME_COLUMNS, OFFENCES


def _correlation(xy: Column, xx: Column, yy: Column) -> Column:
    """Null where a side doesn't vary; what rounding adds beyond -1 and 1 is cut."""
    value = F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))
    return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def consumption_crime_correlation(compared: DataFrame) -> DataFrame:
    """Pearson correlation of yearly alcohol per resident with each crime rate.

    ``correlation`` takes all city-years alike. ``within_city_correlation``
    takes each value's distance from its city's mean, so lasting differences
    between cities drop out. Both are null where a side doesn't vary.

    The products of distances are summed per city, then over cities, and both
    levels combine before their shuffle, so no city is ever gathered.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("offence"), F.col(f"{name}_rate").alias("y")) for name in OFFENCES]))
    rows = compared.select("city", F.col("avg_alcohol_consumption").alias("x"), pairs.alias("pair")).select("city", "x", "pair.*")
    rows = rows.filter(F.col("x").isNotNull() & F.col("y").isNotNull())

    n = F.count("*")
    cities = rows.groupBy("offence", "city").agg((n * F.covar_pop("x", "y")).alias("xy"), (n * F.var_pop("x")).alias("xx"),
                                                 (n * F.var_pop("y")).alias("yy"))
    within = cities.groupBy("offence").agg(
        F.count("*").alias("cities"),
        _correlation(F.sum("xy"), F.sum("xx"), F.sum("yy")).alias("within_city_correlation"))
    overall = rows.groupBy("offence").agg(
        n.alias("city_years"), _correlation(F.covar_pop("x", "y"), F.var_pop("x"), F.var_pop("y")).alias("correlation"))

    offences = compared.sparkSession.createDataFrame([(name,) for name in OFFENCES], "offence string")
    joined = offences.join(overall, "offence", "left").join(within, "offence", "left")
    return joined.select("offence", F.coalesce("city_years", F.lit(0)).alias("city_years"), F.coalesce("cities", F.lit(0)).alias("cities"),
                         "correlation", "within_city_correlation")


def _figures(crime: DataFrame, side: str) -> DataFrame:
    """One row per figure of every usable crime row, marked with its side."""
    numbers = CRIME_COLUMNS[2:]
    city = F.upper(F.trim("city"))
    rows = crime.withColumn("city", city).filter(F.col("year").isNotNull() & (F.col("city") != "") & F.coalesce(*numbers).isNotNull())
    figures = F.array(*[F.struct(F.lit(i).alias("place"), F.col(name).alias("value")) for i, name in enumerate(numbers)])
    return rows.select("year", "city", F.explode(figures).alias("figure"), F.lit(side).alias("side")).select("year", "city", "figure.*", "side")


def reconcile_crime_sources(landed: DataFrame, reported: DataFrame) -> DataFrame:
    """Per city-year of either source: ``landed_only``, ``reported_only``,
    ``different`` or ``same``, and the columns that differ.

    A column differs if the sources don't hold the same set of values for it,
    null being a value, so repeated rows don't matter. Rows without a year, a
    city or any number are left out; cities match trimmed and upper-cased.

    Both sources go through one aggregation by value: a value held by one side
    alone marks its column. No set of values is ever built.
    """
    figures = _figures(landed, "landed").unionByName(_figures(reported, "reported"))
    values = figures.groupBy("year", "city", "place", "value").agg(F.min("side").alias("low"), F.max("side").alias("high"))
    columns = values.groupBy("year", "city", "place").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.bool_or(F.col("low") == F.col("high")).alias("one_sided"))
    both = F.col("low") != F.col("high")
    pairs = columns.groupBy("year", "city").agg(F.min("low").alias("low"), F.max("high").alias("high"),
                                                F.sort_array(F.collect_list(F.when(F.col("one_sided"), F.col("place")))).alias("places"))
    names = F.array(*[F.lit(name) for name in CRIME_COLUMNS[2:]])
    differing = F.when(both, F.transform("places", lambda place: F.get(names, place))).otherwise(F.array().cast("array<string>"))
    status = F.when(~both, F.concat("low", F.lit("_only"))).when(F.size("places") > 0, "different").otherwise("same")
    return pairs.select("year", "city", status.alias("status"), differing.alias("differing_columns"))


def yearly_rate_changes(crime: DataFrame) -> DataFrame:
    """Violent and property crime rates per 100 residents of each city and year
    beside those of exactly one year earlier, and their change.

    Cities match upper-cased. Rows without a city or a positive population are
    left out. Repeated city-years pair each with each; a missing year is not
    bridged, so the year after it has no earlier rates.
    """
    kinds = ("violent_crime", "property_crime")
    rate = lambda kind: F.col(f"{kind}_total") / (F.col("population") / F.lit(100.0))
    rows = crime.filter((F.col("city") != "") & (F.col("population") > 0)).select(
        "year", F.upper("city").alias("city"), *[rate(kind).alias(f"{kind}_rate") for kind in kinds])
    earlier = rows.select((F.col("year") + 1).alias("year"), "city", *[F.col(f"{kind}_rate").alias(f"previous_{kind}_rate") for kind in kinds])
    columns = [c for kind in kinds for c in (
        F.col(f"{kind}_rate"), F.col(f"previous_{kind}_rate"),
        (F.col(f"{kind}_rate") - F.col(f"previous_{kind}_rate")).alias(f"{kind}_change"))]
    return rows.join(earlier, ["year", "city"], "left").select("year", "city", *columns)
