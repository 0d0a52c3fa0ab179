"""Routers and landers that follow a live topic.

A stream hands each micro-batch to the job under the batch's own key, and the
job saves its positions after its data. Spark repeats a batch that did not
finish with the same records and the same key, so the job writes it over itself.
Repeated landings are dropped by position, however far apart they arrive, so the
job gets every record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import offsets
from rillet.operators.joins import join_dimension
from rillet.streaming.consumer import BatchKey, LedgerConsumer
from rillet.streaming.device_days import use_rocksdb_state


def begin(consumer: LedgerConsumer) -> int:
    """The run number of the group's stream, the same after every restart.

    Where a group without any save starts at the latest record, the ends of the
    partitions are saved as its positions before the stream first begins. What
    arrives later is then unread, also after a restart.
    """
    store, topic, group_id = consumer.store, consumer.topic, consumer.group_id
    if consumer.start_unsaved_at != "earliest" and store.known_stream_run(topic, group_id) is None and consumer.saves().isEmpty():
        ends = offsets.starts_frame(consumer.spark, {p: start for p, (start, _) in consumer.bounds().items()}, topic)
        run_no = store.start_run(topic, group_id)
        store.save(offsets.batch_saves(ends.withColumnRenamed("start", "until_offset"), group_id, run_no, 0))
    return store.stream_run(topic, group_id)


def from_saved_positions(stream: DataFrame, consumer: LedgerConsumer, run_no: int) -> DataFrame:
    """The records that the group had not read when run ``run_no`` first started.

    Partitions never saved start at their earliest record.
    """
    earlier = consumer.saves().where(F.col("run_no") < run_no)
    starts = offsets.positions(earlier).select("partition", F.col("until_offset").alias("start"))
    if starts.isEmpty():
        return stream
    return join_dimension(stream, starts, ["partition"]).where("start is null or offset >= start").drop("start")


def follow(job, stream: DataFrame, trigger: dict) -> None:
    """Run ``job`` (a router or a lander) over a record stream until the stream stops."""
    start(job, stream, trigger).awaitTermination()


def start(job, stream: DataFrame, trigger: dict, record_key: tuple[str, ...] = ("partition", "offset")) -> StreamingQuery:
    """Start ``job`` (a router or a lander) on a stream whose records ``record_key`` tells apart.

    The stream's checkpoint lies in the job's folder. A restart there goes on
    where the last one ended.
    """
    use_rocksdb_state(job.spark)
    consumer = job.consumer
    run_no = begin(consumer)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The state behind the stream is read once, for the data and the positions.
        batch = batch.persist()
        job.handle(batch, BatchKey(run_no, batch_id))
        ends = offsets.offset_ranges(batch).select("topic", "partition", "until_offset", F.lit(True).alias("read"))
        own = consumer.saves().where((F.col("run_no") == run_no) & (F.col("batch_id") < batch_id) & F.col("partition").isNotNull())
        reached = own.select("topic", "partition", "until_offset", F.lit(False).alias("read"))
        furthest = [F.max(column).alias(column) for column in ("until_offset", "read")]
        latest = ends.union(reached).groupBy("topic", "partition").agg(*furthest).where("read")
        consumer.store.save(offsets.batch_saves(latest, consumer.group_id, run_no, batch_id))
        batch.unpersist()

    unread = from_saved_positions(stream, consumer, run_no).dropDuplicates(list(record_key))
    return (
        unread.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{job.out_dir}/_checkpoints/feed")
        .trigger(**trigger)
        .start()
    )
