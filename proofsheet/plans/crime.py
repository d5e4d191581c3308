"""Crime figures: typed rows, rates per 100 residents, and the comparison
of yearly pure alcohol per resident with crime rates per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.functions import parse_sale_date, truncate_whole
from proofsheet.schemas import CRIME_COLUMNS, OFFENCES


def parse_crime_lines(lines: DataFrame, keep_line_id: bool = True) -> DataFrame:
    """Landed crime text to typed rows, the way the crime script reads it.

    Each line splits at commas into year, city, population and the ten
    counts; missing fields are null, extra ones ignored. Numbers are decimal
    text truncated to whole (``1234.0`` -> 1234); empty or unreadable ones
    are null. The city is kept as written, an empty city null. Titles,
    footnotes and repeated lines stay, one row per line.
    """
    parts = F.split(F.col("line"), ",", -1)
    typed = [truncate_whole(F.get(parts, 0)).alias("year"),
             F.nullif(F.get(parts, 1), F.lit("")).alias("city"),
             truncate_whole(F.get(parts, 2)).alias("population")]
    typed += [truncate_whole(F.get(parts, 3 + i)).alias(name) for i, name in enumerate(OFFENCES)]
    cols = ([F.col("line_id")] if keep_line_id else []) + typed
    return lines.select(*cols)


def rates(population: Column) -> list[Column]:
    """Each offence count per 100 residents: ``count / (population / 100.0)``;
    null when the count is null or the population is 0 or null."""
    per = population.cast("double") / F.lit(100.0)
    return [F.try_divide(F.col(name).cast("double"), per).alias(f"{name}_rate")
            for name in OFFENCES]


def crime_rates(crime: DataFrame) -> DataFrame:
    """Rates per 100 residents for every typed crime row with a year and a
    city; cities upper-cased with blanks kept, repeats kept."""
    rows = (crime.filter(F.col("year").isNotNull() & F.col("city").isNotNull())
            .withColumn("city", F.upper("city")))
    return rows.select("line_id", "year", "city", "population", *rates(F.col("population")))


def crime_keyed(crime: DataFrame, normalize: bool = False) -> DataFrame:
    """Crime rows with the join key of the comparison: the city upper-cased
    (and trimmed when ``normalize``)."""
    city = F.upper(F.trim("city")) if normalize else F.upper("city")
    return crime.select(*[city.alias("city") if c == "city" else F.col(c) for c in CRIME_COLUMNS])


def consumption_vs_crime(yearly: DataFrame, crime: DataFrame) -> DataFrame:
    """Yearly pure alcohol per resident and crime rates per 100 residents.

    ``yearly`` holds (year, city, total_pure_alcohol_volume), already summed,
    so the join sees one row per city-year on the sales side; ``crime`` holds
    typed rows with the key already normalised. Inner join on year and city:
    a city-year with two crime lines gives two rows.
    """
    sales = yearly.select("year", "city", "total_pure_alcohol_volume")
    joined = sales.join(crime, ["year", "city"], "inner")
    per_resident = F.try_divide(F.col("total_pure_alcohol_volume"),
                                F.col("population").cast("double"))
    return joined.select("year", "city", per_resident.alias("avg_alcohol_consumption"),
                         *rates(F.col("population")))


def sales_per_capita(current: DataFrame, crime: DataFrame) -> DataFrame:
    """Sales dollars and bottles per resident for each city-year with crime
    figures. Sales are summed per (year, city as given) before the join."""
    day = parse_sale_date(F.col("date"))
    sales = (current.withColumn("_day", day).filter(F.col("_day").isNotNull())
             .groupBy(F.year("_day").alias("year"), "city")
             .agg(F.sum("sale_dollars").alias("dollars"),
                  F.sum("bottles_sold").alias("bottles")))
    people = crime.select("year", F.upper("city").alias("city"), "population")
    pop = F.col("population").cast("double")
    return (sales.join(people, ["year", "city"], "inner")
            .select("year", "city", "population",
                    F.try_divide(F.col("dollars").cast("double"), pop).alias("dollars_per_resident"),
                    F.try_divide(F.col("bottles").cast("double"), pop).alias("bottles_per_resident")))


def city_coverage(current: DataFrame, crime: DataFrame) -> DataFrame:
    """City-years found on only one side: sales cities without crime figures
    (``sales_only``, with their current sales count) and crime cities without
    sales (``crime_only``, count 0)."""
    day = parse_sale_date(F.col("date"))
    sales = (current.withColumn("_day", day)
             .filter(F.col("_day").isNotNull() & F.col("city").isNotNull())
             .groupBy(F.year("_day").alias("year"), "city")
             .agg(F.count("*").alias("sales_rows")))
    crimes = (crime.filter(F.col("year").isNotNull() & F.col("city").isNotNull())
              .select("year", F.upper("city").alias("city")).distinct()
              .withColumn("_crime", F.lit(True)))
    both = sales.join(crimes, ["year", "city"], "full_outer")
    side = (F.when(F.col("_crime").isNull(), F.lit("sales_only"))
            .when(F.col("sales_rows").isNull(), F.lit("crime_only")))
    return (both.withColumn("side", side).filter(F.col("side").isNotNull())
            .select("year", "city", "side",
                    F.coalesce("sales_rows", F.lit(0).cast("long")).alias("sales_rows")))


def rate_trends(crime: DataFrame) -> DataFrame:
    """Year-over-year change of violent and property crime rates per city.

    Per (city upper-cased, year): the mean rate per 100 residents over that
    year's lines with a positive population, then the change from the city's
    previous year with figures. The window is per city, a group bounded by
    the number of report years.
    """
    pop = F.col("population").cast("double") / F.lit(100.0)
    per_year = (crime.filter(F.col("year").isNotNull() & F.col("city").isNotNull()
                             & (F.col("population") > 0))
                .groupBy(F.upper("city").alias("city"), "year")
                .agg(F.count("*").alias("lines"),
                     F.avg(F.col("violent_crime_total") / pop).alias("violent_rate"),
                     F.avg(F.col("property_crime_total") / pop).alias("property_rate")))
    w = Window.partitionBy("city").orderBy("year")
    return (per_year.withColumn("prev_year", F.lag("year").over(w))
            .withColumn("violent_change", F.col("violent_rate") - F.lag("violent_rate").over(w))
            .withColumn("property_change",
                        F.col("property_rate") - F.lag("property_rate").over(w)))
