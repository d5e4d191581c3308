"""A table that grows by loads of whole days, each replacing the days it covers.

A load adds its rows under a name of its own and then one small file that says
which days it covers, also those without rows. A reader takes each day from the
latest load that covers it. So a day whose rows have all moved elsewhere becomes
empty, nothing is ever deleted or overwritten, a load that stops half way stays
unseen, and readers see a load as a whole or not at all.
"""

from __future__ import annotations

import copy
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def land_days(df: DataFrame, table_path: str, day_col: str, start: str, end: str) -> str:
    """Load ``df`` as everything known of the days ``start`` to ``end``, both
    included. Returns the load's name; later loads have greater names.

    Rows outside the range are an error, since no load would ever show them.
    """
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    inside = F.coalesce(F.col(day_col).between(first, last), F.lit(False))
    day = F.when(inside, F.col(day_col)).otherwise(F.raise_error(F.lit(f"a row lies outside {start}..{end}")).cast("date"))
    # Rows of a day go to few files, and a day with very many rows to several tasks.
    (df.withColumn(day_col, day).hint("rebalance", day_col)
     .write.mode("errorifexists").partitionBy(day_col).parquet(f"{table_path}/rows/load={load}"))
    columns = F.lit(copy.deepcopy(df.schema).add("load", "string").json())
    covered = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.sequence(first, last)).alias(day_col), F.lit(load).alias("load"), columns.alias("columns"))
    covered.write.mode("append").parquet(f"{table_path}/loads")
    return load


def read_days(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's current rows: of each day, those of the latest load that
    covers it. Columns are those of the latest load."""
    loads = spark.read.parquet(f"{table_path}/loads")
    day_col = loads.columns[0]
    latest = loads.groupBy(day_col).agg(F.max("load").alias("load"))
    columns = StructType.fromJson(json.loads(loads.agg(F.max_by("columns", "load")).first()[0]))
    rows = spark.read.schema(columns).parquet(f"{table_path}/rows")
    return rows.join(latest, [day_col, "load"]).select(*[name for name in columns.names if name != "load"])
