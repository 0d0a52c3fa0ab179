"""Device and user activity metrics built on valid events and device-day rows.

Inputs are the outputs of :mod:`rillet.operators.events` and
:mod:`rillet.operators.dedup`. Aggregations run partial on the map side, so a
device that sends a large share of all events does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.events import REJECT_REASONS
from rillet.functions.timefmt import day_of
from rillet.operators.joins import join_dimension


def count_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Device-day rows counted per key, as ``devices``."""
    return rows.groupBy("dt", *keys).agg(F.count(F.lit(1)).alias("devices"))


def dau_by_province(rows: DataFrame, provinces: DataFrame) -> DataFrame:
    """Devices per day and province of their first event's area code.

    Rows are counted per ``(dt, ar)`` before the join, so the join sees at
    most days times area codes rows whatever the event volume. Unmatched or
    null area codes form one group per day with a null province.
    """
    per_area = rows.groupBy("dt", "ar").agg(F.count(F.lit(1)).alias("n"))
    dim = provinces.select(
        F.col("id").alias("province_id"),
        F.col("name").alias("province_name"),
        F.col("area_code"),
    )
    joined = join_dimension(per_area, dim, per_area["ar"] == dim["area_code"], "left")
    return joined.groupBy("dt", "province_id", "province_name").agg(
        F.sum("n").cast("long").alias("devices")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct logged-in users and distinct devices per event day."""
    return events.groupBy("dt").agg(
        F.count_distinct("uid").alias("users"),
        F.count_distinct("mid").alias("devices"),
    )


def new_devices_per_day(events: DataFrame) -> DataFrame:
    """Devices whose first day in the log is each day; 0 on days with none."""
    first = F.min("dt").over(Window.partitionBy("mid"))
    active = events.select("dt", "mid").distinct().withColumn("is_new", F.col("dt") == first)
    return active.groupBy("dt").agg(F.count_if("is_new").alias("new_devices"))


def _active_days(events: DataFrame) -> DataFrame:
    return events.select("mid", F.to_date("dt").alias("d")).distinct()


def next_day_retention(events: DataFrame) -> DataFrame:
    """Share of each day's devices that are active again the next day.

    One pass over device-days ordered per device: a device is retained on
    ``d`` when its next active day is ``d + 1``. Only days whose next day
    has activity are reported.
    """
    active = _active_days(events)
    nxt = F.lead("d").over(Window.partitionBy("mid").orderBy("d"))
    flagged = active.withColumn("kept", (nxt == F.date_add(F.col("d"), 1)).cast("int"))
    per_day = flagged.groupBy("d").agg(
        F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("retained"),
    )
    # One row per day, so a single task can order them.
    following = F.lead("d").over(Window.orderBy("d"))
    reported = per_day.withColumn("following", following).where(F.col("following") == F.date_add("d", 1))
    return reported.select(
        F.col("d").cast("string").alias("dt"),
        "devices",
        "retained",
        (F.col("retained") / F.col("devices")).cast("double").alias("rate"),
    )


def rolling_active_devices(events: DataFrame, days: int = 7) -> DataFrame:
    """Distinct devices active in the ``days`` event days ending on each day.

    Each device-day covers the window ends ``d .. d + days - 1``; the cover
    is cut short where the device's next active day takes over, so every
    ``(end day, device)`` pair is produced once and a plain count per end day
    is exact without a distinct over the expanded rows. End days without any
    activity of their own are left out.
    """
    active = _active_days(events)
    with_next = active.withColumn("nxt", F.lead("d").over(Window.partitionBy("mid").orderBy("d")))
    last = F.date_add(F.col("d"), days - 1)
    until = F.when(F.col("nxt").isNull(), last).otherwise(F.least(last, F.date_sub("nxt", 1)))
    covered = with_next.select("d", F.explode(F.sequence(F.col("d"), until)).alias("end"))
    counts = covered.groupBy("end").agg(
        F.count(F.lit(1)).alias("devices_7d"), F.bool_or(F.col("end") == F.col("d")).alias("active")
    )
    return counts.where("active").select(F.col("end").cast("string").alias("dt"), "devices_7d")


def events_per_device_day(events: DataFrame) -> DataFrame:
    """Valid events per device and day, with the first and last event time.

    ``events`` must already be one row per record.
    """
    return events.groupBy("dt", "mid").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_devices(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most valid events, ranked.

    Ties rank by ``mid`` in binary order. ``orderBy().limit()`` plans as a
    per-partition top-k merged on one task, so only ``k`` rows per task move.
    ``events`` must already be one row per record.
    """
    per_device = events.groupBy("mid").agg(F.count(F.lit(1)).alias("events"))
    top = per_device.orderBy(F.col("events").desc(), F.col("mid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("mid").asc()))
    return top.select(rank.cast("int").alias("rank"), "mid", "events")


def approx_devices(events: DataFrame, *keys: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (and keys).

    Each task keeps a fixed-size sketch per group and the sketches merge
    after the shuffle, so memory does not grow with the number of devices.
    """
    return events.groupBy("dt", *keys).agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices_approx")
    )


def with_delay(events: DataFrame) -> DataFrame:
    """Add ``delay_ms``: append time minus event time, in milliseconds."""
    return events.withColumn("delay_ms", F.unix_millis("append_time") - F.col("ts"))


def lateness_by_day(events: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Valid events, late events and worst delay per event day.

    ``events`` must be one row per record, with ``delay_ms``.
    """
    return events.groupBy("dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_ms") > F.lit(late_ms)).alias("late_events"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def lateness_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``delay_ms`` per event day.

    ``percentile_approx`` keeps a bounded summary per group; the rank error
    is at most ``1 / accuracy``.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return events.groupBy("dt").agg(q.alias("q")).select(
        "dt",
        F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p90_ms"),
        F.col("q")[2].cast("long").alias("p99_ms"),
    )


def quality_by_arrival_day(tagged: DataFrame) -> DataFrame:
    """Records, valid records and rejects per reason, per arrival day.

    ``tagged`` holds one row per record with ``append_time`` and ``reason``.
    """
    arrival_day = day_of(F.unix_millis("append_time"), "UTC").alias("arrival_day")
    return tagged.groupBy(arrival_day).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS],
    )


def resent_values(events: DataFrame) -> DataFrame:
    """Values landed at two or more distinct positions, told apart by their ``digest``.

    ``events`` must be one row per record. The first copy is the smallest
    ``(append_time, partition, offset)``.
    """
    first = F.min(F.struct("append_time", "partition", "offset", "mid")).alias("first")
    return (
        events.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), first)
        .where(F.col("copies") >= 2)
        .select(
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            "copies",
            "first.mid",
        )
    )


def landing_repeats(records: DataFrame) -> DataFrame:
    """Landed rows, distinct offsets and repeats per topic partition."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )
