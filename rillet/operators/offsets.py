"""Consumer positions: what a batch covers, what a group has saved, what is left.

The ledger holds one row per partition per saved batch:
``topic group_id partition until_offset run_no batch_id`` (and ``saved_at``).
``until_offset`` is the next offset to read. ``run_no`` rises whenever a
consumer restarts with a new checkpoint, and ``batch_id`` restarts at 0, so
the current position is the row with the greatest ``(run_no, batch_id)``
even when it is smaller than an earlier one (a rewind).

Record-sized inputs are never shuffled by topic partition (a topic may have
few, huge partitions); they meet positions through a broadcast of the
position table, whose size is checked first.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.joins import join_dimension

LEDGER_KEY = ["topic", "group_id", "partition", "run_no", "batch_id"]
LEDGER_COLUMNS = ["topic", "group_id", "partition", "until_offset", "run_no", "batch_id"]
# What topic sources take for a partition's earliest record.
EARLIEST = -2
# Start offsets of more partitions than this are joined instead of becoming a condition.
MOST_RANGES = 256


def offset_ranges(records: DataFrame) -> DataFrame:
    """Half-open offset range and distinct record count per topic partition."""
    per_offset = records.select("topic", "partition", "offset").distinct()
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def positions(ledger: DataFrame) -> DataFrame:
    """Current position per ``(topic, group_id, partition)``: the save with the
    greatest ``(run_no, batch_id)``, which may be a rewind."""
    last = F.max(F.struct("run_no", "batch_id", "until_offset")).alias("w")
    return ledger.groupBy("topic", "group_id", "partition").agg(last).select(
        "topic", "group_id", "partition", "w.until_offset", "w.run_no", "w.batch_id"
    )


def batch_saves(ranges: DataFrame, group_id: str, run_no: int, batch_id: int) -> DataFrame:
    """Ledger rows saving a batch's end offsets for a group."""
    return ranges.select(
        "topic",
        F.lit(group_id).alias("group_id"),
        "partition",
        "until_offset",
        F.lit(run_no).cast("long").alias("run_no"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def rewinds(ledger: DataFrame) -> DataFrame:
    """Saves that moved a group's position in a partition backwards."""
    rows = ledger.select(*LEDGER_COLUMNS).distinct()
    w = Window.partitionBy("topic", "group_id", "partition").orderBy("run_no", "batch_id")
    with_prev = rows.withColumn("prev_until_offset", F.lag("until_offset").over(w))
    return with_prev.where(F.col("until_offset") < F.col("prev_until_offset")).select(
        "topic", "group_id", "partition", "run_no", "batch_id", "prev_until_offset", "until_offset"
    )


def batch_summary(ledger: DataFrame) -> DataFrame:
    """Per saved batch: partitions saved, latest save time, and how far the
    positions moved since each partition's previous save."""
    rows = ledger.select(*LEDGER_COLUMNS, "saved_at").distinct()
    w = Window.partitionBy("topic", "group_id", "partition").orderBy("run_no", "batch_id")
    moved = F.coalesce(F.col("until_offset") - F.lag("until_offset").over(w), F.lit(0))
    return rows.withColumn("moved", moved).groupBy("topic", "group_id", "run_no", "batch_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.max("saved_at").alias("saved_at"),
        F.sum("moved").cast("long").alias("advanced"),
    )


def records_from(records: DataFrame, starts: DataFrame, unsaved: str = "skip") -> DataFrame:
    """Records at or after each partition's start offset.

    ``starts`` has ``partition start`` (and may have ``topic``). Partitions
    missing from ``starts`` give no rows with ``unsaved="skip"`` (start at the
    latest) and all their records with ``unsaved="earliest"``.

    The starts of up to ``MOST_RANGES`` partitions become a condition that the
    scan uses to skip what was read before. More of them meet the records in a join.
    """
    keys = ["topic", "partition"] if "topic" in starts.columns else ["partition"]
    some = starts.select(*keys, "start").limit(MOST_RANGES + 1).collect()
    if len(some) <= MOST_RANGES:
        same = [reduce(and_, [F.col(key) == row[key] for key in keys]) for row in some]
        ranges = [where & (F.col("offset") >= row["start"]) for where, row in zip(same, some)]
        if unsaved == "earliest":
            ranges.append(~reduce(or_, same, F.lit(False)))
        return records.where(reduce(or_, ranges, F.lit(False)))
    how = "inner" if unsaved == "skip" else "left"
    joined = join_dimension(records, starts.select(*keys, "start"), keys, how)
    keep = F.col("start").isNull() | (F.col("offset") >= F.col("start"))
    return joined.where(keep).drop("start")


def starts_from_json(spark: SparkSession, start_positions: str) -> DataFrame:
    """``topic partition start`` of start positions as :func:`start_positions` gives them.

    With them, :func:`records_from` reads a landed topic from where a group stands.
    A live topic takes the same text as its ``startingOffsets``.
    """
    rows = [
        (topic, int(partition), max(int(offset), 0))  # the earliest record is at 0 or later
        for topic, partitions in json.loads(start_positions).items()
        for partition, offset in partitions.items()
    ]
    return spark.createDataFrame(rows, "topic string, partition int, start long")


def starts_frame(spark: SparkSession, starts: dict[int, int], topic: str | None = None) -> DataFrame:
    """A ``partition start`` frame from a map of partition to start offset."""
    rows = [(int(p), int(o)) for p, o in sorted(starts.items())]
    df = spark.createDataFrame(rows, "partition int, start long")
    return df if topic is None else df.withColumn("topic", F.lit(topic))


def lag(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition of its topic.

    One row per group of the topic and partition present in ``records``:
    ``position`` (null if never saved), ``end_offset`` and ``unread``, the
    distinct records at or after the position.

    Records are counted once, between one saved position and the next. Each
    group then adds up the counts from its own position on.
    """
    groups = ledger.select("topic", "group_id").distinct()
    pos = positions(ledger).select("topic", "group_id", "partition", F.col("until_offset").alias("position"))
    saved = pos.groupBy("topic", "partition").agg(F.collect_set("position").alias("saved"))
    passed = F.array_max(F.filter("saved", lambda p: p <= F.col("offset")))
    counts = (
        join_dimension(records.select("topic", "partition", "offset").distinct(), saved, ["topic", "partition"], "left")
        .groupBy("topic", "partition", passed.alias("passed"))
        .agg(F.count(F.lit(1)).alias("records"), (F.max("offset") + 1).alias("end"))
    )
    ahead = F.col("position").isNull() | (F.col("passed") >= F.col("position"))
    return (
        counts.join(groups, "topic")
        .join(pos, ["topic", "group_id", "partition"], "left")
        .groupBy("topic", "group_id", "partition", "position")
        .agg(F.max("end").alias("end_offset"), F.sum(F.when(ahead, F.col("records")).otherwise(0)).alias("unread"))
    )


def start_positions(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Saved positions as a topic source takes them: ``topic group_id start_positions``.

    The JSON text maps the topic's partitions to the next offset to read, and
    partitions that the group never saved to -2, their earliest record.
    """
    pos = positions(ledger).select("topic", "group_id", "partition", "until_offset")
    groups = ledger.select("topic", "group_id").distinct()
    known = groups.join(records.select("topic", "partition").distinct(), "topic").select("topic", "group_id", "partition")
    all_parts = known.union(pos.select("topic", "group_id", "partition")).distinct()
    entry = F.struct(F.col("partition").cast("string"), F.coalesce("until_offset", F.lit(EARLIEST)))
    starts = F.map_from_entries(F.sort_array(F.collect_list(entry)))
    return (
        all_parts.join(pos, ["topic", "group_id", "partition"], "left")
        .groupBy("topic", "group_id")
        .agg(starts.alias("starts"))
        .select("topic", "group_id", F.to_json(F.create_map("topic", "starts")).alias("start_positions"))
    )
