"""Small hand-made inputs with known answers. All rows are made up for the
tests; odd rows (quoted names, mixed case, nulls, zero prices) are on
purpose."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from proofsheet.schemas import FEED_COLUMNS

FEED_DDL = (
    "invoice_item_number string, date string, store_number bigint, store_name string, "
    "address string, city string, zip_code string, store_location string, county_number int, "
    "county string, category string, category_name string, vendor_number int, vendor_name string, "
    "item_number string, item_description string, pack int, bottle_volume_ml int, "
    "state_bottle_cost decimal(18,2), state_bottle_retail decimal(18,2), bottles_sold int, "
    "sale_dollars decimal(18,2), volume_sold_liters double, volume_sold_gallons double, "
    "fetched_at timestamp")

T0 = dt.datetime(2021, 6, 1, 12, 0, 0)


def sale(inv, date, store, name, city, category, dollars, liters, fetched=T0, county=None,
         vendor=None, item=None, bottles=None):
    row = dict.fromkeys(FEED_COLUMNS)
    row.update(invoice_item_number=inv, date=date, store_number=store, store_name=name, city=city,
               category_name=category, sale_dollars=None if dollars is None else Decimal(dollars),
               volume_sold_liters=liters, fetched_at=fetched, county_number=county,
               vendor_number=vendor, item_number=item, bottles_sold=bottles)
    return tuple(row[c] for c in FEED_COLUMNS)


def feed(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FEED_DDL)


def fixture_sales(spark: SparkSession) -> DataFrame:
    return feed(spark, [
        sale("I1", "2020-01-06T00:00:00.000", 1, "SHOP ONE, NORTH", "ALDER", "VODKA", "90.00", 9.0),
        sale("I2", "2020-01-06T00:00:00.000", 2, 'THE "TWO" SHOP', "ALDER", "WHISKY", "30.00", 1.5),
        sale("I3", "2020-01-06T00:00:00.000", 2, "SHOP TWO", "ALDER", "Vodka", "10.00", 1.0),
        sale("I4", "2020-01-06T00:00:00.000", 2, "SHOP TWO", "ALDER", None, "10.00", 1.0),
        sale("I5", "2020-01-07T00:00:00.000", 3, "SHOP THREE", "Alder", '"VODKA"', "40.00", 2.0),
        sale("I6", "2020-01-07T00:00:00.000", 3, "SHOP THREE", "ALDER", "VODKA", "20.00", 1.0),
        sale("I7", "2021-03-01T00:00:00.000", 4, "SHOP FOUR", "PINE HOLLOW", "LIQUEUR", "0.00", 4.0),
    ])


def fixture_strength(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "VODKA", 40), (2, "WHISKY", 40), (3, "LIQUEUR", 25), (4, "WHISKY", 50)],
        "line_no int, category_name string, percent int")


def fixture_crime_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([
        (1, "c.csv", "2020,Alder,1000.0,10.0,0.0,2.0,3.0,5.0,50.0,10.0,35.0,5.0,"),
        (2, "c.csv", "2020,Birch,500.0,1.0,0.0,0.0,0.0,1.0,4.0,1.0,2.0,1.0,0.0"),
        (3, "c.csv", "2021,Pine Hollow,0.0,1.0,0.0,0.0,0.0,1.0,4.0,1.0,2.0,1.0,0.0"),
    ], "line_id bigint, source_file string, line string")


QUOTE_LINES = [
    '{"symbol":"AAA","date":"01/06/2020","close":"$9.00","volume":"7"}',
    '{"symbol":"AAA","date":"01/02/2020","close":"$10.00"}',
    '{"symbol":"AAA","date":"1/3/2020","close":"$12.00"}',
    '{"symbol":"AAA","date":"01/07/2020","close":6}',
    '{"symbol":"AAA","date":"01/08/2020","close":"$15.00"}',
    '{"symbol":"BBB","date":"01/02/2020","close":"$5.00"}',
    '{"symbol":"ZZZ","date":"01/02/2020","close":"$0"}',
    '{"symbol":"ZZZ","date":"01/03/2020","close":"$0"}',
    '{"symbol":"ZZZ","date":"01/06/2020","close":"$0"}',
    '{"symbol":"BAD","date":"02/30/2020","close":"$1.00"}',
    '{"symbol":"BAD","date":"02/03/2020","close":"$1,234.50"}',
    '{"symbol":"BAD","date":"02/03/2020"}',
    '{"symbol":"BAD","date":"02/03/2020","clo',
]


def fixture_quotes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, "q.jsonl", line) for i, line in enumerate(QUOTE_LINES)],
                                 "line_id bigint, file_name string, line string")


def grid(spark: SparkSession, file_name: str, rows: list) -> DataFrame:
    return spark.createDataFrame([(file_name, i, r) for i, r in enumerate(rows)],
                                 "file_name string, row_idx int, cells array<string>")
