"""Jobs that write: the device-day table, the Canal router, raw landers,
backfills and the keyed document index.

Each job keeps its tables under one run folder (a fresh folder below the
session's ``spark.checkpoint.dir`` unless ``out_dir`` is given) and returns
what it stored, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.functions.cdc import CANAL_INSERT, MAXWELL_INSERT_TYPES
from rillet.functions.events import with_event_fields
from rillet.operators import cdc, dedup, upsert
from rillet.plans.activity import DEFAULT_INDEX_PREFIX, device_day_rows, index_name
from rillet.plans.activity import dau_index_documents as index_documents
from rillet.session import new_run_dir
from rillet.sinks.files import append_batch_by_day, overwrite_days, overwrite_partitions, read_or_none
from rillet.sinks.ledger import LedgerStore
from rillet.sources.topics import read_records, read_table
from rillet.streaming.consumer import BatchKey, LedgerConsumer

DAU_SCHEMA = "mid string, uid string, ar string, ch string, vc string, dt string, hr string, mi string, ts long"
DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]
# Bounds of an open day range (event days are yyyy-MM-dd text).
FIRST_DAY = "0000-01-01"
LAST_DAY = "9999-12-31"
REJECTS_SCHEMA = "partition int, offset long, reason string, value string"
ROUTED_SCHEMA = "partition int, offset long, pos int, value string, topic string, run_no long, batch_id long"
ROUTED_COLUMNS = ["partition", "offset", "pos", "topic", "value"]


# --- device-day table -------------------------------------------------------


class DeviceDayJob:
    """Event records to one stored row per device per event day.

    1. Parse and validate every record once into a narrow staging table (the
       raw JSON is read a single time; rejects keep their value).
    2. Quarantine rejects with their reason.
    3. Pick each device's first event per day and replace the affected
       ``dt=`` partitions of the device-day table (a rerun rewrites the same
       rows, so the table is unchanged).
    4. Report rows written per day with the day's collection name.
    """

    def __init__(self, spark: SparkSession, out_dir: str, tz: str = "UTC", prefix: str = DEFAULT_INDEX_PREFIX):
        self.spark = spark
        self.out_dir = out_dir
        self.tz = tz
        self.prefix = prefix

    @property
    def table_path(self) -> str:
        return f"{self.out_dir}/device_days"

    def stage(self, records: DataFrame, name: str = "staging") -> DataFrame:
        tagged = with_event_fields(records, self.tz, keep=["partition", "offset", "value"])
        narrow = tagged.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
        path = f"{self.out_dir}/{name}"
        narrow.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(narrow.schema).parquet(path)

    def run(self, records: DataFrame, days: tuple[str, str] | None = None) -> DataFrame:
        staged = self.stage(records)
        rejects = staged.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
        rejects.distinct().write.mode("overwrite").parquet(f"{self.out_dir}/rejects")
        valid = staged.where(F.col("reason").isNull())
        if days is not None:
            valid = valid.where(F.col("dt").between(days[0], days[1]))
        rows = dedup.device_day_rows(valid)
        stored = read_or_none(self.spark, self.table_path, DAU_SCHEMA)
        if days is not None and stored is not None:
            # A stored day that gets no rows any more is replaced by a row without a device.
            old = stored.select("dt").where(F.col("dt").between(days[0], days[1])).distinct()
            gone = old.join(valid.select("dt").distinct(), "dt", "left_anti")
            rows = rows.unionByName(gone, allowMissingColumns=True)
        overwrite_days(rows, self.table_path, "dt")
        self.report()
        return self.table()

    def table(self) -> DataFrame:
        rows = self.spark.read.schema(DAU_SCHEMA).parquet(self.table_path)
        return rows.where(F.col("mid").isNotNull()).select(*DAU_COLUMNS)

    def report(self) -> DataFrame:
        """Rows stored per day, with the day's collection name."""
        counts = self.table().groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
        rep = counts.select("dt", index_name(F.col("dt"), self.prefix).alias("index_name"), "rows")
        rep.write.mode("overwrite").parquet(f"{self.out_dir}/collections")
        return self.spark.read.schema(rep.schema).parquet(f"{self.out_dir}/collections")

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(f"{self.out_dir}/rejects")


def daily_active_devices_job(
    spark: SparkSession,
    tables_dir: str,
    tz: str = "UTC",
    prefix: str = DEFAULT_INDEX_PREFIX,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the device-day job over the whole event topic; returns the stored rows."""
    job = DeviceDayJob(spark, out_dir or new_run_dir(spark, "device-days"), tz, prefix)
    return job.run(read_records(spark, tables_dir, "event_log"))


def daily_active_devices_backfill(
    spark: SparkSession,
    tables_dir: str,
    from_day: str | None = None,
    to_day: str | None = None,
    tz: str = "UTC",
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute device-day rows for ``[from_day, to_day]`` from the whole log.

    Replaces only the day partitions in range of the device-day table kept
    in ``out_dir`` (created when there is none), from every record whatever
    its arrival time; other days stay untouched and a rerun changes nothing.
    A missing end leaves the range open on that side. Returns the stored
    rows of the days in range.
    """
    job = DeviceDayJob(spark, out_dir or new_run_dir(spark, "device-days-backfill"), tz)
    days = (from_day or FIRST_DAY, to_day or LAST_DAY)
    job.run(read_records(spark, tables_dir, "event_log"), days)
    return job.table().where(F.col("dt").between(*days))


def daily_bulk_sink(spark: SparkSession, tables_dir: str, batch_id: int = 0, out_dir: str | None = None) -> DataFrame:
    """Append the device-day rows as one batch to a day-partitioned table.

    The batch is written under its id, so writing it again leaves the table
    unchanged. Returns the table read back with ``dt`` as text.
    """
    path = (out_dir or new_run_dir(spark, "bulk-sink")) + "/device_days"
    append_batch_by_day(device_day_rows(spark, tables_dir), path, batch_id)
    return spark.read.schema(DAU_SCHEMA + ", batch_id long").parquet(path).select(*DAU_COLUMNS)


# --- Canal router -------------------------------------------------------------


class Router:
    """Routes rows of change messages to ``ods_<table>`` destinations, resumably.

    Per batch, which holds every record once: parse and tag every message, and keep
    inserts and rejects in a staging table under the batch's key. Then write the
    routed rows under ``topic=<destination>/run_no=/batch_id=`` in one write and the
    rejects beside them, and only then save the batch's positions. With ``send`` (see :func:`rillet.sinks.messages.sender`) every
    routed row also goes out as a message to the topic that it names.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, out_dir: str, group_id: str,
                 tag, insert_types: list[str], routes_from, rejects_from, routed_schema: str, routed_columns: list[str],
                 base_ledger: DataFrame | None = None, send: Callable[[DataFrame], None] | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self.send = send
        self.tag = tag
        self.insert_types = insert_types
        self.routes_from = routes_from
        self.rejects_from = rejects_from
        self.routed_schema = routed_schema
        self.routed_columns = routed_columns
        self.store = LedgerStore(spark, f"{out_dir}/ledger", base_ledger)
        topic = records.select("topic").limit(1).first()
        self.topic = topic["topic"] if topic else ""
        self.consumer = LedgerConsumer(spark, records, self.store, self.topic, group_id)

    def stage(self, batch: DataFrame, key: BatchKey) -> DataFrame:
        """Parse the batch once and keep what is routed or rejected; only rejects keep their raw value."""
        recs = batch.select("partition", "offset", "value")
        rejected = F.col("reason").isNotNull()
        needed = self.tag(recs).where(F.col("type").isin(self.insert_types) | rejected)
        tagged = needed.withColumn("value", F.when(rejected, F.col("value")))
        path = f"{self.out_dir}/staging/run_no={key.run_no}/batch_id={key.batch_id}"
        tagged.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(tagged.schema).parquet(path)

    def handle(self, batch: DataFrame, key: BatchKey) -> None:
        staged = self.stage(batch, key)
        tag = {"run_no": F.lit(key.run_no).cast("long"), "batch_id": F.lit(key.batch_id).cast("long")}
        seen = Observation(f"routed-{key.name}")
        routed = self.routes_from(staged).withColumns(tag).observe(seen, F.count(F.lit(1)).alias("rows"))
        overwrite_partitions(routed, f"{self.out_dir}/routed", "topic", "run_no", "batch_id")
        if self.send is not None:
            self.send(self.routes_from(staged))
        rejects = self.rejects_from(staged).withColumns(tag)
        overwrite_partitions(rejects, f"{self.out_dir}/rejects", "run_no", "batch_id")
        report = self.spark.createDataFrame(
            [(key.run_no, key.batch_id, int(seen.get["rows"]))], "run_no long, batch_id long, rows long"
        )
        overwrite_partitions(report, f"{self.out_dir}/batch_rows", "run_no", "batch_id")

    def batch_rows(self) -> DataFrame | None:
        """Rows each batch's write held, as counted while it was written."""
        return read_or_none(self.spark, f"{self.out_dir}/batch_rows", "rows long, run_no long, batch_id long")

    def rejects(self) -> DataFrame:
        """Rejected messages of committed batches."""
        columns = ["partition", "offset", "reason", "value"]
        schema = REJECTS_SCHEMA + ", run_no long, batch_id long"
        data = read_or_none(self.spark, f"{self.out_dir}/rejects", schema)
        if data is None:
            return self.spark.createDataFrame([], schema).select(*columns)
        return self.consumer.committed(data).select(*columns)

    def run(self, max_records: int | None = None, stop: dict[int, int] | None = None) -> list[BatchKey]:
        """Route what is unread; records that landed more than once count once."""
        once = lambda batch, key: self.handle(batch.select("partition", "offset", "value").distinct(), key)
        return self.consumer.run(once, max_records, stop)

    def routed(self) -> DataFrame:
        """Routed rows of committed batches."""
        data = read_or_none(self.spark, f"{self.out_dir}/routed", self.routed_schema)
        if data is None:
            return self.spark.createDataFrame([], self.routed_schema).select(*self.routed_columns)
        return self.consumer.committed(data).select(*self.routed_columns)


class CanalRouter(Router):
    def __init__(self, spark: SparkSession, records: DataFrame, out_dir: str, group_id: str = "canal_router",
                 base_ledger: DataFrame | None = None, send: Callable[[DataFrame], None] | None = None):
        super().__init__(spark, records, out_dir, group_id, cdc.tag_canal, [CANAL_INSERT], cdc.canal_routes_from_tagged,
                         cdc.canal_rejects_from_tagged, ROUTED_SCHEMA, ROUTED_COLUMNS, base_ledger, send)


MAXWELL_ROUTED_SCHEMA = "partition int, offset long, value string, topic string, run_no long, batch_id long"


class MaxwellRouter(Router):
    def __init__(self, spark: SparkSession, records: DataFrame, out_dir: str, group_id: str = "maxwell_router",
                 base_ledger: DataFrame | None = None):
        super().__init__(spark, records, out_dir, group_id, cdc.tag_maxwell, MAXWELL_INSERT_TYPES,
                         cdc.maxwell_routes_from_tagged, cdc.maxwell_rejects_from_tagged, MAXWELL_ROUTED_SCHEMA,
                         ["partition", "offset", "topic", "value"], base_ledger)


def maxwell_parse_route(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route Maxwell inserts to ``ods_<table>`` as a resumable job; returns the stored rows."""
    router = MaxwellRouter(spark, read_records(spark, tables_dir, "maxwell_log", for_parsing=False),
                           out_dir or new_run_dir(spark, "maxwell-router"))
    router.run()
    return router.routed()


def dau_index_documents(spark: SparkSession, tables_dir: str, tz: str = "UTC", out_dir: str | None = None) -> DataFrame:
    """Device-day documents stored per daily collection, keyed by ``dt:mid``.

    Each run replaces the collections it writes (``index_name=`` partitions),
    so replaying a day never stores a device-day twice.
    """
    path = (out_dir or new_run_dir(spark, "dau-documents")) + "/documents"
    overwrite_days(index_documents(spark, tables_dir, tz), path, "index_name")
    return spark.read.schema("doc_id string, body string, index_name string").parquet(path).select(
        "index_name", "doc_id", "body"
    )


def canal_routing_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route the whole Canal feed in one batch, saving positions after the data."""
    records = read_records(spark, tables_dir, "change_log", for_parsing=False)
    router = CanalRouter(spark, records, out_dir or new_run_dir(spark, "canal-router"))
    router.run()
    return router.routed()


def route_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed rows as stored, one folder per destination."""
    return canal_routing_job(spark, tables_dir).select("topic", "partition", "offset", "pos", "value")


def write_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each destination received from the router."""
    return cdc.rows_per_destination(canal_routing_job(spark, tables_dir))


def midpoint_stop(records: DataFrame) -> dict[int, int]:
    """A stop point half way through each partition (one row per partition)."""
    rows = records.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).cast("long").alias("m")).collect()
    return {r["partition"]: int(r["m"]) for r in rows}


def canal_routing_resume(
    spark: SparkSession, tables_dir: str, stop: dict[int, int] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run the router up to a stop point, then restart it from its saved positions.

    The first run reads each partition up to ``stop`` (default: half way
    through its offsets) and saves positions after its data; the second run,
    a fresh router on the same folder, reads from those positions on. The
    routed rows of both runs equal one uninterrupted run.
    """
    records = read_records(spark, tables_dir, "change_log", for_parsing=False)
    out = out_dir or new_run_dir(spark, "canal-resume")
    CanalRouter(spark, records, out).run(stop=stop if stop is not None else midpoint_stop(records))
    second = CanalRouter(spark, records, out)
    second.run()
    return second.routed()


def canal_catch_up_batches(
    spark: SparkSession, tables_dir: str, max_records: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """From the router group's saved positions, route what is left in batches
    of at most ``max_records`` offsets per partition until caught up."""
    records = read_records(spark, tables_dir, "change_log", for_parsing=False)
    base = read_table(spark, tables_dir, "offset_ledger")
    router = CanalRouter(spark, records, out_dir or new_run_dir(spark, "canal-catch-up"), base_ledger=base)
    router.run(max_records=max_records)
    return router.routed()


# --- raw landers ---------------------------------------------------------------

LANDED_SCHEMA = "topic string, partition int, offset long, key string, value string, run_no long, batch_id long"


class RawLander:
    """Lands records unchanged, exactly once, saving positions per batch.

    ``handle`` takes batches without repeats.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, out_dir: str, group_id: str,
                 columns: list[str], schema: str, base_ledger: DataFrame | None = None,
                 start_unsaved_at: str = "earliest", topic: str | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self.columns = columns
        self.schema = schema
        store = LedgerStore(spark, f"{out_dir}/ledger", base_ledger)
        if topic is None:
            first = records.select("topic").limit(1).first()
            topic = first["topic"] if first else ""
        self.consumer = LedgerConsumer(spark, records, store, topic, group_id,
                                       start_unsaved_at)

    def handle(self, batch: DataFrame, key: BatchKey) -> None:
        rows = batch.select(*self.columns).withColumns(
            {"run_no": F.lit(key.run_no).cast("long"), "batch_id": F.lit(key.batch_id).cast("long")}
        )
        overwrite_partitions(rows, f"{self.out_dir}/landed", "run_no", "batch_id")

    def run(self, max_records: int | None = None, stop: dict[int, int] | None = None) -> list[BatchKey]:
        """Land what is unread; records that landed more than once count once."""
        once = lambda batch, key: self.handle(batch.select(*self.columns).distinct(), key)
        return self.consumer.run(once, max_records, stop)

    def landed(self) -> DataFrame:
        data = read_or_none(self.spark, f"{self.out_dir}/landed", self.schema)
        if data is None:
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        return self.consumer.committed(data).select(*self.columns)


def maxwell_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the Maxwell feed's raw records unchanged, with positions per batch."""
    records = read_records(spark, tables_dir, "maxwell_log", for_parsing=False)
    lander = RawLander(spark, records, out_dir or new_run_dir(spark, "maxwell-lander"), "maxwell_lander",
                       ["topic", "partition", "offset", "key", "value"], LANDED_SCHEMA)
    lander.run()
    return lander.landed()


PROVINCE_SCHEMA = "topic string, partition int, offset long, pos int, value string, run_no long, batch_id long"


def province_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route the Canal feed, then land its ``ods_base_province`` rows resumably."""
    out = out_dir or new_run_dir(spark, "province-lander")
    router = CanalRouter(spark, read_records(spark, tables_dir, "change_log", for_parsing=False), f"{out}/router")
    router.run()
    provinces = router.routed().where(F.col("topic") == "ods_base_province")
    lander = RawLander(spark, provinces, f"{out}/lander", "province_lander",
                       ["topic", "partition", "offset", "pos", "value"], PROVINCE_SCHEMA)
    lander.run()
    return lander.landed().select("partition", "offset", "pos", "value")


# --- keyed document index -------------------------------------------------------


def keyed_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every document write to the index and store a new snapshot.

    The snapshot goes to a new folder, never over the table being read.
    """
    store = read_table(spark, tables_dir, "doc_store")
    writes = read_table(spark, tables_dir, "doc_writes")
    merged = upsert.apply_writes(upsert.index_from_store(store), writes)
    path = (out_dir or new_run_dir(spark, "doc-index")) + "/snapshot"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*upsert.INDEX_COLUMNS)
