"""Tables with one current row per key, kept as plain partitioned files.

A snapshot is the latest row of every key, written whole under a version of its
own. Where rows arrive in many small batches, each batch is stored under its
number instead and the latest rows are found on reading. Either way a write shows
only once it is complete, and repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.operators.upsert import latest_per_key
from rillet.sinks.files import overwrite_partitions, read_or_none


def merge_snapshot(
    spark: SparkSession, updates: DataFrame, path: str, schema: str, key: str, order: list[str]
) -> DataFrame:
    """Write the snapshot that follows the newest one under ``path``, and return it.

    Of each key, the row with the greatest ``order`` columns stays. One writer at a
    time may merge.
    """
    columns = StructType.fromDDL(schema).names
    rows, version = updates.select(*columns), 0
    stored = read_or_none(spark, path, f"{schema}, version long")
    if stored is not None:
        version = stored.agg(F.max("version")).first()[0] or 0
        rows = rows.unionByName(stored.where(F.col("version") == version).select(*columns))
    version += 1
    overwrite_partitions(latest_per_key(rows, key, order).withColumn("version", F.lit(version)), path, "version")
    written = read_or_none(spark, path, f"{schema}, version long")
    return spark.createDataFrame([], schema) if written is None else written.where(F.col("version") == version).select(*columns)


class KeyedBatches:
    """Rows stored by the micro-batch that brought them; the latest of each key counts."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, order: list[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.order = order

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's latest row per key, in place of what the same batch stored before."""
        latest = latest_per_key(rows.select(*StructType.fromDDL(self.schema).names), self.key, self.order)
        overwrite_partitions(latest.withColumn("batch", F.lit(batch_id)), self.path, "batch")

    def rows(self) -> DataFrame | None:
        """The latest row of every key, or ``None`` before the first batch."""
        stored = read_or_none(self.spark, self.path, f"{self.schema}, batch long")
        return None if stored is None else latest_per_key(stored.drop("batch"), self.key, self.order)
