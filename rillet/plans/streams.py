"""Streaming jobs over landed topics, run until caught up.

Each function starts Structured Streaming queries over the landed table
(``trigger(availableNow=True)`` by default: read everything there is, in as
many micro-batches as the rate options allow, then stop), waits for them and
returns what the sink stored. Re-running with the same ``out_dir`` resumes
from the checkpoints. Against a live topic, pass a processing-time trigger
such as ``{"processingTime": "5 seconds"}`` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.events import valid_events
from rillet.plans import jobs
from rillet.session import new_run_dir
from rillet.sources.topics import read_records, read_table, stream_files, stream_records, table_path
from rillet.streaming import counts, device_days, payments
from rillet.streaming.documents import DocumentIndex
from rillet.streaming.feeds import follow, start

DAU_SCHEMA = "mid string, uid string, ar string, ch string, vc string, dt string, hr string, mi string, ts long"
AVAILABLE_NOW = {"availableNow": True}


def _event_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_records(spark, table_path(tables_dir, "event_log"), max_files_per_trigger)


def run_device_day_stream(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    tz: str = "UTC",
    expiry: str | None = None,
    trigger: dict = AVAILABLE_NOW,
    max_ahead_ms: int = device_days.DEFAULT_MAX_AHEAD_MS,
) -> DataFrame:
    """Device-day rows and rejects from a record stream; returns stored rows.

    With ``expiry`` the stream runs on an event-time watermark; events more
    than ``max_ahead_ms`` ahead of their arrival are then quarantined, since
    one wild timestamp would otherwise push the watermark past all real data.
    """
    device_days.use_rocksdb_state(spark)
    tagged = device_days.tag_events(records, tz)
    if expiry is not None:
        tagged = device_days.guard_future(tagged, max_ahead_ms)
    # The raw JSON goes no further than the parse.
    valid = tagged.where(F.col("reason").isNull()).drop("value", "append_time", "reason")
    firsts = device_days.first_seen_stream(valid) if expiry is None else device_days.first_seen_expiring(valid, expiry)
    q_rows = device_days.write_device_days(
        device_days.as_dau_rows(firsts), f"{out_dir}/device_days", f"{out_dir}/_checkpoints/device_days", trigger
    )
    q_rej = device_days.write_rejects(tagged, f"{out_dir}/rejects", f"{out_dir}/_checkpoints/rejects", trigger)
    q_rows.awaitTermination()
    q_rej.awaitTermination()
    device_days.record_progress(spark, q_rows, f"{out_dir}/progress")
    return spark.read.schema(DAU_SCHEMA).parquet(f"{out_dir}/device_days").select(*device_days.DAU_COLUMNS)


def daily_active_devices_stream(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each device's first event of each day, emitted once, no watermark."""
    out = out_dir or new_run_dir(spark, "device-day-stream")
    return run_device_day_stream(spark, _event_stream(spark, tables_dir, max_files_per_trigger), out, tz)


def daily_active_devices_stream_expiring(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Device-day stream whose seen-set for a day expires 26 hours of event time later."""
    out = out_dir or new_run_dir(spark, "device-day-stream-expiring")
    records = _event_stream(spark, tables_dir, max_files_per_trigger)
    return run_device_day_stream(spark, records, out, tz, expiry=device_days.DEFAULT_EXPIRY)


def first_seen_expiring(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The events passed by the expiring first-seen filter: ``dt mid partition offset ts``."""
    out = out_dir or new_run_dir(spark, "first-seen-expiring")
    device_days.use_rocksdb_state(spark)
    records = _event_stream(spark, tables_dir, max_files_per_trigger)
    tagged = device_days.guard_future(device_days.tag_events(records, tz))
    valid = tagged.where(F.col("reason").isNull()).select("dt", "mid", "partition", "offset", "ts")
    passed = device_days.first_seen_expiring(valid).select("dt", "mid", "partition", "offset", "ts")
    q = (
        passed.writeStream.format("parquet")
        .option("path", f"{out}/passed")
        .option("checkpointLocation", f"{out}/_checkpoints/passed")
        .outputMode("append")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema("dt string, mid string, partition int, offset long, ts long").parquet(f"{out}/passed")


def dau_count_streaming(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of active devices per event day."""
    out = out_dir or new_run_dir(spark, "dau-count-stream")
    device_days.use_rocksdb_state(spark)
    valid = valid_events(_event_stream(spark, tables_dir, max_files_per_trigger), tz)
    values = counts.RunningValues(spark, f"{out}/counts", "dt string, devices long", "dt")
    q = counts.write_updates(counts.devices_per_day(valid), values, f"{out}/_checkpoints/counts", AVAILABLE_NOW)
    q.awaitTermination()
    return values.current().select("dt", "devices")


def hourly_active_devices_window(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct active devices per one-hour event-time window."""
    out = out_dir or new_run_dir(spark, "hourly-devices-stream")
    device_days.use_rocksdb_state(spark)
    valid = valid_events(_event_stream(spark, tables_dir, max_files_per_trigger))
    values = counts.RunningValues(
        spark, f"{out}/counts", "window_start timestamp, window_end timestamp, devices long", "window_start"
    )
    q = counts.write_updates(
        counts.devices_per_hour_window(valid), values, f"{out}/_checkpoints/counts", AVAILABLE_NOW
    )
    q.awaitTermination()
    return values.current().select("window_start", "window_end", "devices")


def canal_routing_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    trigger: dict = AVAILABLE_NOW, send: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Route inserted rows of the live Canal feed to ``ods_<table>``, each once; rejects are quarantined.

    With ``send`` each row also goes out as a message to that topic
    (:func:`rillet.sinks.messages.sender`).
    """
    records = read_records(spark, tables_dir, "change_log", for_parsing=False)
    router = jobs.CanalRouter(spark, records, out_dir or new_run_dir(spark, "canal-stream"), send=send)
    follow(router, stream_records(spark, table_path(tables_dir, "change_log"), max_files_per_trigger), trigger)
    return router.routed()


PROVINCE_TOPIC = "ods_base_province"


def province_ingest_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land province rows from the Canal router's output while the router goes on writing it, each once.

    Two streams run in a chain. The lander follows the router's destination
    ``ods_base_province`` and saves its own positions. When the router has read all
    there is, the lander catches up and stops. Both resume from ``out_dir``.

    The router writes a batch again if it stopped inside it, with the same rows in
    new files. The lander passes over files replaced in this way, and over rows that
    it has seen.
    """
    out = out_dir or new_run_dir(spark, "province-stream")
    destination = f"{out}/router/routed/topic={PROVINCE_TOPIC}"
    row = "partition int, offset long, pos int, value string"
    # A stream can only follow a folder that is there.
    spark.createDataFrame([], row).write.mode("ignore").parquet(f"{destination}/run_no=-1/batch_id=-1")
    reader = spark.readStream.schema(f"{row}, run_no long, batch_id long").option("ignoreMissingFiles", "true")
    rows = reader.parquet(destination).select(F.lit(PROVINCE_TOPIC).alias("topic"), "partition", "offset", "pos", "value")
    lander = jobs.RawLander(spark, rows, f"{out}/lander", "province_lander", rows.columns, jobs.PROVINCE_SCHEMA, topic=PROVINCE_TOPIC)
    landing = start(lander, rows, {"processingTime": "0 seconds"}, ("partition", "offset", "pos"))
    try:
        canal_routing_stream(spark, tables_dir, f"{out}/router", max_files_per_trigger)
        landing.processAllAvailable()
    finally:
        landing.stop()
    return lander.landed().select("partition", "offset", "pos", "value")


def order_payment_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Payments with their orders and the time each buyer took to pay, matched as both stream in."""
    out = out_dir or new_run_dir(spark, "payment-stream")
    device_days.use_rocksdb_state(spark)
    matches = payments.match_payments(stream_records(spark, table_path(tables_dir, "change_log"), max_files_per_trigger))
    query = (
        matches.writeStream.format("parquet")
        .option("path", f"{out}/matches")
        .option("checkpointLocation", f"{out}/_checkpoints/matches")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(payments.MATCH_SCHEMA).parquet(f"{out}/matches")


def stream_watermark_drops(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", expiry: str = device_days.DEFAULT_EXPIRY,
    out_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records per event day and micro-batch that the expiring device-day stream drops as too late.

    Returns ``batch_id dt records late_ms``. With an ``expiry`` longer than ``late_ms``
    the stream would have kept them all.
    """
    out = out_dir or new_run_dir(spark, "watermark-drops")
    late = device_days.LateRecords(spark, out, expiry)
    tagged = device_days.guard_future(device_days.tag_events(_event_stream(spark, tables_dir, max_files_per_trigger), tz))
    events = tagged.where(F.col("reason").isNull()).select("dt", "ts")
    query = (
        events.writeStream.foreachBatch(late.count)
        .option("checkpointLocation", f"{out}/_checkpoints/late")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    query.awaitTermination()
    return late.counts()


def maxwell_ingest_stream(
    spark: SparkSession, tables_dir: str, group_id: str = "maxwell_lander", out_dir: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict = AVAILABLE_NOW,
) -> DataFrame:
    """Land the live Maxwell feed's raw records, each once, from the group's saved positions on.

    A group that never saved a position for the topic starts at its latest record.
    """
    records = read_records(spark, tables_dir, "maxwell_log", for_parsing=False)
    lander = jobs.RawLander(
        spark, records, out_dir or new_run_dir(spark, "maxwell-stream"), group_id,
        ["topic", "partition", "offset", "key", "value"], jobs.LANDED_SCHEMA,
        read_table(spark, tables_dir, "offset_ledger"), start_unsaved_at="latest",
    )
    follow(lander, stream_records(spark, table_path(tables_dir, "maxwell_log"), max_files_per_trigger), trigger)
    return lander.landed()


DOC_WRITES_SCHEMA = (
    "doc_id string, seq long, index_name string, id string, movie_name string, name string, write_time timestamp"
)


def doc_index_stream_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply document writes to the keyed index one micro-batch at a time."""
    out = out_dir or new_run_dir(spark, "doc-index-stream")
    index = DocumentIndex(spark, f"{out}/index")
    index.initialize(read_table(spark, tables_dir, "doc_store"))
    writes = stream_files(spark, table_path(tables_dir, "doc_writes"), DOC_WRITES_SCHEMA, max_files_per_trigger)
    q = (
        writes.writeStream.foreachBatch(index.apply)
        .option("checkpointLocation", f"{out}/_checkpoints/writes")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    q.awaitTermination()
    return index.documents()
