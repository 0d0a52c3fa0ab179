"""Event parsing and device activity queries over the app event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.events import valid_events, with_event_fields
from rillet.functions.timefmt import compact_day
from rillet.operators import activity, dedup, events
from rillet.sources.topics import read_records, read_table

EVENT_TABLE = "event_log"
DEFAULT_INDEX_PREFIX = "device_daily_"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, EVENT_TABLE)


def _distinct_valid(spark: SparkSession, tables_dir: str, tz: str, cols: list[str]) -> DataFrame:
    """Valid events as one row per record, carrying only ``cols``."""
    keep = ["partition", "offset"] + [c for c in ("append_time",) if c in cols]
    v = valid_events(_records(spark, tables_dir), tz, keep=keep)
    return v.select("partition", "offset", *[c for c in cols if c not in ("partition", "offset")]).distinct()


def device_day_rows(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """One row per device and event day holding its first event (by event time)."""
    return dedup.device_day_rows(valid_events(_records(spark, tables_dir), tz))


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid event records, one row per (partition, offset), with the device fields as sent and ts as a long."""
    return events.parse_events(_records(spark, tables_dir))


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event records that cannot become device-day rows, with the first reject reason and the value unchanged."""
    return events.event_rejects(_records(spark, tables_dir))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of nested event fields (device block, page id, start entry) for every record that parses as an object."""
    return events.extract_fields(_records(spark, tables_dir))


def event_day_hour(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Event day and two-digit hour of each valid record's ts in the time zone ``tz``."""
    return events.event_day_hour(events.parse_events(_records(spark, tables_dir)), tz)


def project_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event flattened to the nine-column device-day row shape, before de-duplication by device."""
    return events.project_dau(_records(spark, tables_dir))


def first_seen_per_day(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", order: str = "event_time"
) -> DataFrame:
    """Which record is each device's first of each event day, under ``order`` (event time or arrival)."""
    return dedup.first_seen_per_day(valid_events(_records(spark, tables_dir), tz), order)


def row_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device-day row with its JSON document body (nulls kept)."""
    rows = device_day_rows(spark, tables_dir)
    return rows.select("dt", "mid", document_body().alias("body"))


def document_body() -> F.Column:
    """JSON text of the nine-column device-day row, null fields kept."""
    cols = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def index_name(dt: F.Column, prefix: str = DEFAULT_INDEX_PREFIX) -> F.Column:
    """Name of the day's collection: the prefix followed by ``yyyyMMdd``."""
    return F.concat(F.lit(prefix), compact_day(dt))


def daily_index_name(
    spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_INDEX_PREFIX, tz: str = "UTC"
) -> DataFrame:
    """Each event day's collection name (``prefix`` + yyyyMMdd) and its number of active devices."""
    v = valid_events(_records(spark, tables_dir), tz)
    return v.groupBy("dt").agg(F.count_distinct("mid").alias("devices")).select(
        "dt", index_name(F.col("dt"), prefix).alias("index_name"), "devices"
    )


def dau_index_documents(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Device-day rows as documents of per-day collections with stable ids."""
    rows = device_day_rows(spark, tables_dir, tz)
    return rows.select(
        index_name(F.col("dt")).alias("index_name"),
        F.concat_ws(":", "dt", "mid").alias("doc_id"),
        document_body().alias("body"),
    )


def dau_count_by_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Active devices per event day."""
    return activity.count_by(device_day_rows(spark, tables_dir, tz))


def dau_count_by_day_hour(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices per event day by the hour of their first event that day."""
    return activity.count_by(device_day_rows(spark, tables_dir, tz), "hr")


def dau_count_by_area_hour(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices per event day by the area code and hour of their first event that day, for regional traffic curves."""
    return activity.count_by(device_day_rows(spark, tables_dir, tz), "ar", "hr")


def dau_count_by_channel(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices per event day by the channel of their first event that day, as sent."""
    return activity.count_by(device_day_rows(spark, tables_dir, tz), "ch")


def dau_count_by_version(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices per event day by the app version of their first event that day."""
    return activity.count_by(device_day_rows(spark, tables_dir, tz), "vc")


def dau_by_province(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices per event day and province of their first event's area code; unmatched codes form one null group."""
    provinces = read_table(spark, tables_dir, "province_snapshot")
    return activity.dau_by_province(device_day_rows(spark, tables_dir, tz), provinces)


def daily_active_users(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Distinct logged-in users and distinct devices per event day, over all valid events."""
    return activity.daily_active_users(valid_events(_records(spark, tables_dir), tz))


def new_devices_per_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices whose first day in the whole log is each event day."""
    return activity.new_devices_per_day(valid_events(_records(spark, tables_dir), tz))


def next_day_device_retention(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Share of each day's devices active again the next day."""
    return activity.next_day_retention(valid_events(_records(spark, tables_dir), tz))


def rolling_seven_day_active_devices(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Distinct devices active in the seven event days ending on each day."""
    return activity.rolling_active_devices(valid_events(_records(spark, tables_dir), tz), 7)


def events_per_device_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Valid events per device and day with the first and last event time; repeated landings count once."""
    ev = _distinct_valid(spark, tables_dir, tz, ["dt", "mid", "ts"])
    return activity.events_per_device_day(ev)


def top_devices_by_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most valid events over the whole log, ranked."""
    ev = _distinct_valid(spark, tables_dir, "UTC", ["mid"])
    return activity.top_devices(ev, k)


def approx_daily_active_devices(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """HyperLogLog estimate of active devices per event day (fixed memory per day)."""
    return activity.approx_devices(valid_events(_records(spark, tables_dir), tz))


def approx_active_devices_by_channel(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """HyperLogLog estimate of active devices per event day and channel."""
    return activity.approx_devices(valid_events(_records(spark, tables_dir), tz), "ch")


def event_lateness_by_day(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", late_ms: int = 3_600_000
) -> DataFrame:
    """Valid events, late events (delay over ``late_ms``) and the worst arrival delay per event day."""
    ev = _distinct_valid(spark, tables_dir, tz, ["dt", "ts", "append_time"])
    return activity.lateness_by_day(activity.with_delay(ev), late_ms)


def event_lateness_quantiles(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Approximate p50, p90 and p99 arrival delay per event day."""
    ev = _distinct_valid(spark, tables_dir, tz, ["dt", "ts", "append_time"])
    return activity.lateness_quantiles(activity.with_delay(ev))


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, valid records and rejects per reason, per arrival day."""
    tagged = with_event_fields(_records(spark, tables_dir), keep=["partition", "offset", "append_time"])
    one_per_record = tagged.select("partition", "offset", "append_time", "reason").distinct()
    return activity.quality_by_arrival_day(one_per_record)


def resent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event values landed at two or more positions, with the first copy's position.

    Texts are compared by their SHA-256, so none is shuffled.
    """
    recs = _records(spark, tables_dir).withColumn("digest", F.unhex(F.sha2("value", 256)))
    tagged = with_event_fields(recs, keep=["partition", "offset", "append_time", "digest"])
    mid = F.when(F.col("reason").isNull(), F.col("mid")).alias("mid")
    return activity.resent_values(tagged.select("partition", "offset", "append_time", "digest", mid).distinct())


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows, distinct records and repeated landings per topic partition of all three feeds."""
    tables = ["event_log", "change_log", "maxwell_log"]
    recs = None
    for t in tables:
        r = read_records(spark, tables_dir, t, for_parsing=False).select("topic", "partition", "offset")
        recs = r if recs is None else recs.unionByName(r)
    return activity.landing_repeats(recs)
