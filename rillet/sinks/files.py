"""Idempotent file-table writes.

Every write replaces exactly the partitions it produces
(``partitionOverwriteMode=dynamic``), so re-running a batch, a day or a
destination rewrites the same files instead of adding copies, and partitions
the write does not touch are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace the partitions present in ``df``; leave the others as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def overwrite_days(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace partitions led by a day, gathering each day's rows first.

    Days then get few files each instead of one per task; Spark splits the
    rows of a large day over several tasks.
    """
    overwrite_partitions(df.hint("rebalance", F.col(partition_cols[0])), path, *partition_cols)


def read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a table written by these sinks, or ``None`` when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_batch_by_day(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch of device-day rows to a table partitioned by ``dt``.

    Files of a batch live under ``dt=<day>/batch_id=<id>``, so writing the
    same batch again replaces its own files and never duplicates rows. An
    empty batch touches no partition.
    """
    overwrite_days(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "dt", "batch_id")

