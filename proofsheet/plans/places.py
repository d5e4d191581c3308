"""Stores on the map: who is near whom.

Places are points on a sphere. Space is cut into cubes as wide as the straight
line between two places at the largest distance asked for, so neighbours lie in
the same cube or in touching ones. Unlike a grid of degrees, this needs no rule
for the date line or the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofsheet.schemas import MONEY_TOTAL

EARTH_KM = 6371.0
_POINT = r"^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$"


def store_places(feed: DataFrame) -> DataFrame:
    """(store_number, longitude, latitude) by the latest fetched feed row that
    holds a valid point; ties take the greatest text. Stores without one are
    left out."""
    parts = [F.regexp_extract("store_location", _POINT, i).try_cast("double") for i in (1, 2)]
    valid = feed.withColumn("_lon", parts[0]).withColumn("_lat", parts[1]).filter((F.abs("_lon") <= 180) & (F.abs("_lat") <= 90))
    latest = F.max_by(F.struct("_lon", "_lat"), F.struct("fetched_at", "store_location"))
    return (valid.groupBy("store_number").agg(latest.alias("_at"))
            .select("store_number", F.col("_at._lon").alias("longitude"), F.col("_at._lat").alias("latitude")))


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance along the surface between two points in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(width: float) -> list[Column]:
    """The cube of a place on the unit sphere."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    spots = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(spot / width).alias(name) for spot, name in zip(spots, ("_x", "_y", "_z"), strict=True)]


def store_neighbourhood(current: DataFrame, places: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """For each placed store: the other stores at most ``radius_km`` away, the
    distance to the nearest of them, and the dollars of their current sales.

    Stores that share a point are combined first, so a shopping centre meets
    its surroundings once, not once per store.
    """
    if not radius_km > 0:
        raise ValueError("radius_km must be above 0")
    dollars = current.groupBy("store_number").agg(F.sum("sale_dollars").cast(MONEY_TOTAL).alias("_dollars"))
    stores = places.join(dollars, "store_number", "left").withColumn("_dollars", F.coalesce("_dollars", F.lit(0).cast(MONEY_TOTAL)))
    point = ["longitude", "latitude"]
    points = stores.groupBy(*point).agg(F.count("*").alias("_stores"), F.sum("_dollars").cast(MONEY_TOTAL).alias("_sum"))

    # A little wider than the straight line, so that rounding can't part two neighbours.
    width = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    placed = points.select("*", *_cube(width))
    around = placed.select(*point, *[F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])).alias(c) if c == "_x" else F.col(c)
                                     for c in ("_x", "_y", "_z")])
    for axis in ("_y", "_z"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    a, b = around.alias("a"), placed.alias("b")
    km = great_circle_km(*[F.col(c) for c in ("a.longitude", "a.latitude", "b.longitude", "b.latitude")])
    apart = (F.col("a.longitude") != F.col("b.longitude")) | (F.col("a.latitude") != F.col("b.latitude"))
    near = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("_x", "_y", "_z")]).filter(apart & (km <= radius_km))
    others = near.groupBy(*[F.col(f"a.{c}").alias(c) for c in point]).agg(
        F.sum("b._stores").alias("_near"), F.min(km).alias("_km"), F.sum("b._sum").alias("_near_sum"))

    joined = stores.join(points, point).join(others, point, "left")
    return joined.select(
        "store_number", *point,
        (F.col("_stores") - 1 + F.coalesce("_near", F.lit(0))).alias("neighbours"),
        F.when(F.col("_stores") > 1, F.lit(0.0)).otherwise(F.col("_km")).alias("nearest_km"),
        (F.col("_sum") - F.col("_dollars") + F.coalesce("_near_sum", F.lit(0))).cast(MONEY_TOTAL).alias("neighbour_dollars"))
