"""Running counts kept current while a topic streams in.

A streaming aggregation in update mode emits, per micro-batch, the groups
that batch changed, with their new absolute values. Each batch stores those rows
under its own number (:class:`~rillet.sinks.keyed.KeyedBatches`). A group has the
value of the newest batch that touched it, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.timefmt import MS_PER_HOUR
from rillet.sinks.keyed import KeyedBatches
from rillet.streaming.device_days import local_first_per_key


class RunningValues:
    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark = spark
        self.schema = schema
        self.table = KeyedBatches(spark, path, schema + ", batch_id long", key, ["batch_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.store(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def current(self) -> DataFrame:
        rows = self.table.rows()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.drop("batch_id")


def write_updates(updates: DataFrame, values: RunningValues, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Run an update-mode aggregation, merging each micro-batch's groups into ``values``."""
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(values.store)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def devices_per_day(events: DataFrame) -> DataFrame:
    """Distinct devices per event day as a streaming aggregation."""
    pairs = local_first_per_key(events.select("dt", "mid"), ["dt", "mid"], ["dt", "mid"])
    return pairs.dropDuplicates(["dt", "mid"]).groupBy("dt").agg(F.count(F.lit(1)).alias("devices"))


def devices_per_hour_window(events: DataFrame) -> DataFrame:
    """Distinct devices per one-hour event-time window (aligned to UTC hours)."""
    # Hours are numbers until the end: pandas timestamps stop in the year 2262.
    timed = events.select("mid", F.expr("ts div 3600000").alias("hour"))
    timed = local_first_per_key(timed, ["hour", "mid"], ["hour", "mid"])
    counts = timed.dropDuplicates(["hour", "mid"]).groupBy("hour").agg(F.count(F.lit(1)).alias("devices"))
    start = F.timestamp_millis(F.col("hour") * MS_PER_HOUR)
    end = F.timestamp_millis((F.col("hour") + 1) * MS_PER_HOUR)
    return counts.select(start.alias("window_start"), end.alias("window_end"), "devices")
