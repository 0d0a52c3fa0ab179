"""Topic scans and consumer-position queries over landed topics and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import offsets
from rillet.session import new_run_dir
from rillet.sinks.ledger import LedgerStore
from rillet.sources.topics import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    distinct_records,
    read_records,
    read_table,
    stream_records,
    table_path,
)

TOPIC_TABLES = ["event_log", "change_log", "maxwell_log"]


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_ledger")


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for t in TOPIC_TABLES:
        r = read_records(spark, tables_dir, t, for_parsing=False)
        out = r if out is None else out.unionByName(r)
    return out


def topic_scan(
    spark: SparkSession, tables_dir: str, table: str = "event_log", streaming: bool = False,
    out_dir: str | None = None, dedup_delay: str | None = None,
) -> DataFrame:
    """One row per distinct record of a landed topic, with the record schema.

    With ``streaming`` the table is read as a stream and landed to Parquet,
    with the same result in whatever order files arrive. The stream then
    remembers the position of every record. ``dedup_delay`` bounds that state:
    repeats are dropped within an ``append_time`` watermark of this delay, and
    so are records that land later than it.
    """
    if not streaming:
        return distinct_records(read_records(spark, tables_dir, table, for_parsing=False))
    out = out_dir or new_run_dir(spark, f"scan-{table}")
    recs = stream_records(spark, table_path(tables_dir, table))
    if dedup_delay is None:
        once = recs.dropDuplicates(["partition", "offset"])
    else:
        once = recs.withWatermark("append_time", dedup_delay).dropDuplicatesWithinWatermark(["partition", "offset"])
    q = (
        once.select(*RECORD_COLUMNS).writeStream.format("parquet")
        .option("path", f"{out}/records").option("checkpointLocation", f"{out}/_checkpoints/records")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/records").select(*RECORD_COLUMNS)


def midpoint_starts(records: DataFrame) -> DataFrame:
    """Start offsets half way through each partition's offset range."""
    return records.groupBy("partition").agg(
        ((F.min("offset") + F.max("offset")) / 2).cast("long").alias("start")
    )


def topic_scan_from_offsets(
    spark: SparkSession,
    tables_dir: str,
    table: str = "change_log",
    starts: dict[int, int] | None = None,
) -> DataFrame:
    """Records at or after per-partition start offsets (inclusive).

    Partitions missing from ``starts`` start at the latest position and give
    no rows. Without ``starts``, each partition starts half way through its
    offset range.
    """
    recs = read_records(spark, tables_dir, table, for_parsing=False)
    start_df = offsets.starts_frame(spark, starts) if starts is not None else midpoint_starts(recs)
    return offsets.records_from(distinct_records(recs), start_df, unsaved="skip")


def _topic_name(records: DataFrame) -> str | None:
    row = records.select("topic").limit(1).first()
    return None if row is None else row["topic"]


def resume_ingest(
    spark: SparkSession, tables_dir: str, table: str = "change_log", group_id: str = "canal_router"
) -> DataFrame:
    """What a group has not yet consumed of a topic.

    From each saved position (inclusive), and from the earliest record of
    partitions the group never saved. A group with no save at all starts at
    the latest position, so it gets nothing.
    """
    recs = read_records(spark, tables_dir, table, for_parsing=False)
    topic = _topic_name(recs)
    led = _ledger(spark, tables_dir)
    pos = offsets.positions(led.where((F.col("topic") == topic) & (F.col("group_id") == group_id)))
    starts = pos.select("topic", "partition", F.col("until_offset").alias("start"))
    if starts.isEmpty():
        return spark.createDataFrame([], recs.select(*RECORD_COLUMNS).schema)
    return offsets.records_from(distinct_records(recs), starts, unsaved="earliest")


def read_from_positions(spark: SparkSession, tables_dir: str, table: str, start_positions: str) -> DataFrame:
    """A landed topic's records from a group's start positions on (see :func:`consumer_start_positions`).

    For a live topic, pass the same text as ``starting_offsets`` to
    :func:`rillet.sources.topics.kafka_stream_options`.
    """
    starts = offsets.starts_from_json(spark, start_positions)
    return offsets.records_from(distinct_records(read_records(spark, tables_dir, table, for_parsing=False)), starts)


def offset_ranges(spark: SparkSession, tables_dir: str, table: str = "event_log") -> DataFrame:
    """Half-open offset range and record count per partition of one landed topic."""
    return offsets.offset_ranges(read_records(spark, tables_dir, table, for_parsing=False))


def offset_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every (topic, group, partition): the latest save, even when it rewinds."""
    return offsets.positions(_ledger(spark, tables_dir))


def offset_commit(
    spark: SparkSession,
    tables_dir: str,
    table: str = "event_log",
    group_id: str = "dau_devices",
    run_no: int = 0,
    batch_id: int = 0,
) -> DataFrame:
    """Save the end offsets of a batch (all records of ``table``) for a group.

    The ledger is kept in a store under the checkpoint root that starts from
    the landed ledger table; saving the same batch twice gives the same
    ledger. Returns the ledger after the save.
    """
    store = LedgerStore(spark, new_run_dir(spark, "ledger") + "/saves", base=_ledger(spark, tables_dir))
    ranges = offsets.offset_ranges(read_records(spark, tables_dir, table, for_parsing=False))
    store.save(offsets.batch_saves(ranges, group_id, run_no, batch_id))
    return store.read().select(*offsets.LEDGER_COLUMNS)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, end offset and unread records for every group and partition of its topic."""
    return offsets.lag(_all_records(spark, tables_dir), _ledger(spark, tables_dir))


def consumer_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's saved positions as the JSON start offsets that a topic source takes."""
    return offsets.start_positions(_all_records(spark, tables_dir), _ledger(spark, tables_dir))


def offset_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves that moved a group's position in a partition backwards."""
    return offsets.rewinds(_ledger(spark, tables_dir))


def ledger_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved batch: partitions saved, latest save time and how far positions moved."""
    return offsets.batch_summary(_ledger(spark, tables_dir))
