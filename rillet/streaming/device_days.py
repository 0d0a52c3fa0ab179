"""Device-day streams: first event per device and day, once, across restarts.

The seen ``(dt, mid)`` pairs live in Spark's state store, keyed and
shuffled by the pair, and are checkpointed together with the sink's commit
log, so a restart neither re-emits a pair nor misses one. Two variants:

* no watermark (:func:`first_seen_stream`): late records for old days still
  count, and the state holds every pair ever seen;
* expiring (:func:`first_seen_expiring`): a 26-hour event-time watermark
  bounds the state; a day is forgotten 26 hours after it, records that arrive
  later are dropped (and counted in the query's progress as dropped by the
  watermark). 26 hours covers a full day plus a daylight-saving shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.events import with_event_fields
from rillet.sinks.files import overwrite_partitions, read_or_none

DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]
DEFAULT_EXPIRY = "26 hours"


# Micro-batches of one run whose progress is kept; Spark's own limit is 100.
MOST_PROGRESS_UPDATES = 1_000_000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap, unless a store is chosen,
    and the progress of every micro-batch until the run ends.
    """
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(MOST_PROGRESS_UPDATES))
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# Events further ahead of their broker append time than this do not drive
# the event-time watermark of an expiring stream.
DEFAULT_MAX_AHEAD_MS = 86_400_000
REASON_AHEAD = "ts_ahead_of_arrival"


def tag_events(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parsed event fields and reject reasons of a record stream, keeping value and append time."""
    return with_event_fields(records, tz, keep=["partition", "offset", "value", "append_time"])


def guard_future(tagged: DataFrame, max_ahead_ms: int = DEFAULT_MAX_AHEAD_MS) -> DataFrame:
    """Reject valid events whose ``ts`` is more than ``max_ahead_ms`` after arrival.

    Only for watermarked streams: the watermark follows the largest event
    time seen, so one far-future timestamp would make every later record
    late. Records with no append time are left as they are.
    """
    ahead = F.col("reason").isNull() & (F.col("ts") > F.unix_millis("append_time") + F.lit(max_ahead_ms))
    return tagged.withColumn("reason", F.when(ahead, F.lit(REASON_AHEAD)).otherwise(F.col("reason")))


def local_first_per_key(events: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch of each task.

    A stateless map-side combine for streams: Spark's stateful
    de-duplication shuffles every row to the task owning its key, so a
    device sending a large share of a micro-batch would load one task. This
    narrow step, run before that shuffle, cuts a hot key to one row per
    batch of ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows.
    """
    schema = events.schema

    def combine(batches):
        for pdf in batches:
            if len(pdf) > 1:
                pdf = pdf.sort_values(order, kind="stable").drop_duplicates(subset=keys, keep="first")
            yield pdf

    return events.mapInPandas(combine, schema)


def first_seen_stream(events: DataFrame, local_combine: bool = True) -> DataFrame:
    """Pass each ``(dt, mid)`` once, across micro-batches and restarts."""
    if local_combine:
        events = local_first_per_key(events, ["dt", "mid"], ["ts", "partition", "offset"])
    return events.dropDuplicates(["dt", "mid"])


def first_seen_expiring(events: DataFrame, expiry: str = DEFAULT_EXPIRY, local_combine: bool = True) -> DataFrame:
    """Pass each ``(dt, mid)`` once while its day is within ``expiry`` of the
    watermark; drop records that arrive later than that."""
    if local_combine:
        events = local_first_per_key(events, ["dt", "mid"], ["ts", "partition", "offset"])
    timed = events.withColumn("event_time", F.timestamp_millis("ts"))
    return (
        timed.withWatermark("event_time", expiry)
        .dropDuplicatesWithinWatermark(["dt", "mid"])
        .drop("event_time")
    )


def as_dau_rows(events: DataFrame) -> DataFrame:
    """The nine-column device-day row of each passed event."""
    return events.select("mid", "uid", "ar", "ch", "vc", "dt", "hr", F.lit("00").alias("mi"), "ts")


def write_device_days(rows: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append rows to a ``dt``-partitioned Parquet table, exactly once.

    The file sink's own commit log (``_spark_metadata``) and the checkpoint
    together make each micro-batch land once; readers of the folder see only
    committed files.
    """
    return (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("dt")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def write_rejects(tagged: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append rejected records with their reasons to a Parquet table, exactly once."""
    rejects = tagged.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
    return (
        rejects.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


PROGRESS_SCHEMA = "run_id string, batch_id long, input_rows long, state_rows long, dropped_by_watermark long"


def record_progress(spark: SparkSession, query: StreamingQuery, path: str) -> None:
    """Append the finished run's micro-batch progress to a small table.

    One row per micro-batch: input rows, rows held in state afterwards and
    rows dropped as later than the watermark, summed over stateful operators.
    """
    rows = []
    for p in query.recentProgress:
        ops = p.get("stateOperators") or []
        rows.append((
            p["runId"], int(p["batchId"]), int(p.get("numInputRows") or 0),
            sum(int(o.get("numRowsTotal") or 0) for o in ops),
            sum(int(o.get("numRowsDroppedByWatermark") or 0) for o in ops),
        ))
    if rows:
        spark.createDataFrame(rows, PROGRESS_SCHEMA).write.mode("append").parquet(path)


LATE_SCHEMA = "dt string, records long, late_ms long, batch_id long"


class LateRecords:
    """Counts what an event-time watermark drops, per event day and micro-batch.

    The watermark trails the latest event so far by the expiry. What a batch holds
    moves it at the batch's end, and Spark then lets one more batch pass before it
    drops what is older. Each batch stores its own latest event and its late records
    under its number, so a repeated batch replaces what it stored.
    """

    def __init__(self, spark: SparkSession, path: str, expiry: str = DEFAULT_EXPIRY):
        self.spark = spark
        self.path = path
        self.expiry = expiry

    def count(self, events: DataFrame, batch_id: int) -> None:
        """Store the late records of a batch of valid events (``dt ts``)."""
        events = events.persist()
        seen = read_or_none(self.spark, f"{self.path}/latest", "ts long, batch_id long")
        latest = None if seen is None else seen.where(F.col("batch_id") < batch_id - 1).agg(F.max("ts")).first()[0]
        number = F.lit(batch_id).cast("long").alias("batch_id")
        if latest is not None:
            watermark = F.unix_millis(F.timestamp_millis(F.lit(latest)) - F.expr(f"interval {self.expiry}"))
            late = events.where(F.col("ts") <= watermark).groupBy("dt").agg(
                F.count("*").alias("records"), (F.lit(latest) - F.min("ts")).alias("late_ms")
            )
            overwrite_partitions(late.select("*", number), f"{self.path}/late", "batch_id")
        overwrite_partitions(events.agg(F.max("ts").alias("ts")).select("ts", number), f"{self.path}/latest", "batch_id")
        events.unpersist()

    def counts(self) -> DataFrame:
        stored = read_or_none(self.spark, f"{self.path}/late", LATE_SCHEMA)
        found = self.spark.createDataFrame([], LATE_SCHEMA) if stored is None else stored
        return found.select("batch_id", "dt", "records", "late_ms")
