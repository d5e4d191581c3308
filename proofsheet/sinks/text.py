"""Text outputs: run folders, key/value lines, CSV lines and landed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import join_plain_fields


def new_run_folder(base: str, run_id: str | None = None) -> str:
    """A fresh folder under ``base`` for one run; earlier runs stay."""
    return f"{base.rstrip('/')}/run={run_id or uuid.uuid4().hex}"


def key_value_lines(df: DataFrame, key: str, value: str, sep: str = "\t") -> DataFrame:
    """``key<TAB>value`` lines (a null key as empty text), with the key kept
    for ordering."""
    line = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(sep),
                    F.coalesce(F.col(value).cast("string"), F.lit("")))
    return df.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_key"),
                     line.alias("line"))


def plain_lines(df: DataFrame, cols: list[str], sep: str = ",") -> DataFrame:
    """Unquoted lines; null is an empty field, so the width never changes."""
    return df.select(join_plain_fields([F.col(c) for c in cols], sep).alias("line"))


def land_partitions(df: DataFrame, table_path: str, partition_cols: list[str]) -> None:
    """Write ``df`` into a Parquet table, replacing exactly the partitions it
    holds (dynamic partition overwrite); other partitions stay. Rerunning
    the same load leaves the table as after one load. Rows of a partition are
    brought together first, large ones over several tasks, so that files are few."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(table_path))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows as unquoted delimited text with no header; null is an
    empty field and blanks are kept as they are."""
    plain_lines(df, df.columns, sep).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, path: str, key: str, value: str,
                    sorted_by_key: bool = True) -> None:
    """Write ``key<TAB>value`` lines, in byte order of the key by default."""
    lines = key_value_lines(df, key, value)
    if sorted_by_key:
        lines = lines.orderBy("_key")
    lines.select("line").write.mode("errorifexists").text(path)


def land_text_partitions(lines: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``line`` text files into one folder per partition value,
    replacing exactly the partitions present (dynamic overwrite)."""
    (lines.select("line", *partition_cols).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .partitionBy(*partition_cols).text(path))
