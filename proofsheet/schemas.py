"""Column lists and types shared by the jobs.

Every schema is applied explicitly, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 sales columns in feed and export-file order, with their typed form.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("invoice_item_number", T.StringType()),
    ("date", T.DateType()),
    ("store_number", T.LongType()),
    ("store_name", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("zip_code", T.StringType()),
    ("store_location", T.StringType()),
    ("county_number", T.IntegerType()),
    ("county", T.StringType()),
    ("category", T.StringType()),
    ("category_name", T.StringType()),
    ("vendor_number", T.IntegerType()),
    ("vendor_name", T.StringType()),
    ("item_number", T.StringType()),
    ("item_description", T.StringType()),
    ("pack", T.IntegerType()),
    ("bottle_volume_ml", T.IntegerType()),
    ("state_bottle_cost", T.DecimalType(18, 2)),
    ("state_bottle_retail", T.DecimalType(18, 2)),
    ("bottles_sold", T.IntegerType()),
    ("sale_dollars", T.DecimalType(18, 2)),
    ("volume_sold_liters", T.DoubleType()),
    ("volume_sold_gallons", T.DoubleType()),
]
SALES_COLUMNS = [name for name, _ in SALES_FIELDS]
N_SALES_FIELDS = len(SALES_FIELDS)

# The feed adds the time each row was fetched; its date stays text as sent.
FEED_COLUMNS = SALES_COLUMNS + ["fetched_at"]

# Offence counts of a crime row, in the order the landed text lists them.
OFFENCES = [
    "violent_crime_total",
    "murder_and_nonnegligent_manslaughter",
    "rape",
    "robbery",
    "aggravated_assault",
    "property_crime_total",
    "burglary",
    "larceny_theft",
    "motor_vehicle_theft",
    "arson",
]
CRIME_COLUMNS = ["year", "city", "population"] + OFFENCES

CRIME_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("city", T.StringType()),
     T.StructField("population", T.IntegerType())]
    + [T.StructField(name, T.IntegerType()) for name in OFFENCES])

ENRICHED_COLUMNS = ["invoice_item_number", "purchase_date", "city", "price",
                    "pure_alcohol_volume", "store_name"]

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)
