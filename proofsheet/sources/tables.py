"""Access to the landed input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs this library reads, each stored as ``<name>.parquet``.
INPUT_TABLES = (
    "liquor_sales", "sales_csv_lines", "sales_archives", "strength_lookup",
    "crime_lines", "report_cells", "quote_lines",
)


class Tables:
    """Lazy readers for the Parquet tables in one folder.

    Parquet carries its own schema, so nothing is inferred; projections and
    filters applied later are pushed into the scan by Catalyst.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def liquor_sales(self) -> DataFrame:
        return self.read("liquor_sales")

    @property
    def sales_csv_lines(self) -> DataFrame:
        return self.read("sales_csv_lines")

    @property
    def sales_archives(self) -> DataFrame:
        return self.read("sales_archives")

    @property
    def strength_lookup(self) -> DataFrame:
        return self.read("strength_lookup")

    @property
    def crime_lines(self) -> DataFrame:
        return self.read("crime_lines")

    @property
    def report_cells(self) -> DataFrame:
        return self.read("report_cells")

    @property
    def quote_lines(self) -> DataFrame:
        return self.read("quote_lines")
