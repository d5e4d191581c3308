"""Partitioned Parquet tables updated once per micro-batch, safely.

``foreachBatch`` may run a batch again after a failure. Every table update
here follows one protocol so a repeated or interrupted batch leaves the same
result as a single clean run:

1. If the batch's commit marker exists, the batch was applied: do nothing.
2. Otherwise compute each table's new partitions from the state *before*
   the batch and write them to a staging folder (skipped when a complete
   staging copy from an interrupted attempt exists).
3. Replace the touched partitions of each table from its staging copy
   (dynamic partition overwrite), write the marker, and drop the staging
   copies this attempt wrote.

All paths live on the shared storage named by the session, so any executor
or a restarted driver sees the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Fs:
    """Hadoop FileSystem calls through the session's JVM, so any storage
    Spark can write (HDFS, object stores, local disk) works the same."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self.jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def touch(self, path: str) -> None:
        self._fs(path).create(self._path(path), True).close()

    def delete(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)


class PartitionedTable:
    """A Parquet table whose partitions are replaced whole, per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col

    def exists(self) -> bool:
        return _Fs(self.spark).exists(self.path)

    def read(self) -> DataFrame:
        """The whole table (empty, with the schema, before the first write)."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_partitions(self, values: list) -> DataFrame:
        """Rows of the listed partitions only (pruned at the scan)."""
        if not values:
            return self.spark.createDataFrame([], self.schema)
        return self.read().filter(F.col(self.partition_col).isin(values))

    def staging_path(self, batch_id: int | str) -> str:
        return f"{self.path}/_staging/batch={batch_id}"

    def stage(self, rows: DataFrame, batch_id: int | str) -> bool:
        """Write the batch's new partitions to staging; False when a complete
        staging copy from an interrupted attempt is reused instead.

        Rows are first gathered by partition, large ones over several tasks, so
        that the number of files doesn't grow with tasks times partitions."""
        path = self.staging_path(batch_id)
        if _Fs(self.spark).exists(f"{path}/_SUCCESS"):
            return False
        (rows.select(*[f.name for f in self.schema.fields]).hint("rebalance", F.col(self.partition_col))
             .write.mode("overwrite").partitionBy(self.partition_col).parquet(path))
        return True

    def staged(self, batch_id: int | str) -> DataFrame:
        """The batch's new partitions, once they are in staging."""
        return self.spark.read.schema(self.schema).parquet(self.staging_path(batch_id))

    def commit(self, batch_id: int | str) -> None:
        (self.staged(batch_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition_col).parquet(self.path))

    def drop_staging(self, batch_id: int | str) -> None:
        _Fs(self.spark).delete(self.staging_path(batch_id))


def batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A batch's name among all streams: batch numbers start at 0 again with
    every new checkpoint, which Spark gives an id of its own."""
    about = spark.read.json(f"{checkpoint.rstrip('/')}/metadata", schema="id string").first()
    return f"{about.id}-{batch_id}"


def apply_batch(spark: SparkSession, marker_root: str, batch_id: int | str,
                plan: Callable[[], list[tuple[PartitionedTable, DataFrame | Callable[[], DataFrame]]]]) -> bool:
    """Run one batch under the protocol above; ``plan`` returns the new
    partitions of each table, computed from pre-batch state. Rows given as a
    function are asked for when the tables before them are in staging. Returns
    False when the batch had already been applied."""
    fs = _Fs(spark)
    marker = f"{marker_root.rstrip('/')}/_commits/batch={batch_id}"
    if fs.exists(marker):
        return False
    updates = plan()
    written = [table for table, rows in updates if table.stage(rows() if callable(rows) else rows, batch_id)]
    for table, _ in updates:
        table.commit(batch_id)
    fs.touch(marker)
    # Only staging written by this call is removed; a copy left by an
    # interrupted attempt was made by another run and stays in place.
    for table in written:
        table.drop_staging(batch_id)
    return True


def distinct_values(df: DataFrame, col: str) -> list:
    """The distinct values of a low-cardinality column (touched partitions)."""
    return [r[0] for r in df.select(col).distinct().collect()]
