"""A resumable micro-batch consumer driven by the position ledger.

Each batch reads, per topic partition, the half-open offset range
``[position, position + max_records)`` (never past the end seen at start),
hands it to a batch handler that writes its data under the batch's own key
``(run_no, batch_id)``, and only then saves the new positions. If the
process dies between the two writes, the batch has data but no ledger entry:
readers ignore it (see :meth:`LedgerConsumer.committed`) and the restart
re-reads the same range, so nothing is lost or repeated.

A batch is a pushed-down offset-range filter on the records (row groups
outside the range are skipped); the per-partition bounds are a handful of
rows, one per topic partition, so they are the only thing collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sinks.ledger import LedgerStore


# Above this many topic partitions a batch is selected by a join, not a predicate.
MAX_PREDICATE_PARTITIONS = 64


class BatchKey:
    def __init__(self, run_no: int, batch_id: int):
        self.run_no = run_no
        self.batch_id = batch_id

    @property
    def name(self) -> str:
        return f"{self.run_no}-{self.batch_id}"


class LedgerConsumer:
    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        store: LedgerStore,
        topic: str,
        group_id: str,
        start_unsaved_at: str = "earliest",
    ):
        self.spark = spark
        self.records = records
        self.store = store
        self.topic = topic
        self.group_id = group_id
        self.start_unsaved_at = start_unsaved_at

    def bounds(self, stop: dict[int, int] | None = None) -> dict[int, tuple[int, int]]:
        """``partition -> (start, end)`` for every partition with records."""
        ends = self.records.groupBy("partition").agg(
            F.min("offset").alias("first"), (F.max("offset") + 1).alias("end")
        )
        pos = self.store.positions(self.topic, self.group_id).select(
            "partition", F.col("until_offset").alias("pos")
        )
        rows = ends.join(pos, "partition", "left").collect()
        out = {}
        for r in rows:
            if r["pos"] is not None:
                start = r["pos"]
            elif self.start_unsaved_at == "earliest":
                start = r["first"]
            else:
                start = r["end"]
            end = r["end"] if stop is None or r["partition"] not in stop else min(r["end"], stop[r["partition"]])
            out[r["partition"]] = (int(start), int(end))
        return out

    def run(
        self,
        handle: Callable[[DataFrame, BatchKey], None],
        max_records: int | None = None,
        stop: dict[int, int] | None = None,
    ) -> list[BatchKey]:
        """Consume until caught up (or up to ``stop``); returns the batches run.

        Without ``max_records`` all that is unread makes one batch.
        """
        bounds = self.bounds(stop)
        run_no = self.store.start_run(self.topic, self.group_id)
        done: list[BatchKey] = []
        batch_id = 0
        while any(s < e for s, e in bounds.values()):
            ranges = {
                p: (s, e if max_records is None else min(e, s + max_records))
                for p, (s, e) in bounds.items()
                if s < e
            }
            key = BatchKey(run_no, batch_id)
            handle(self.batch(ranges), key)
            saves = self.spark.createDataFrame(
                [(self.topic, self.group_id, p, hi, run_no, batch_id) for p, (_, hi) in sorted(ranges.items())],
                "topic string, group_id string, partition int, until_offset long, run_no long, batch_id long",
            )
            self.store.save(saves)
            done.append(key)
            bounds = {p: (ranges[p][1] if p in ranges else s, e) for p, (s, e) in bounds.items()}
            batch_id += 1
        return done

    def batch(self, ranges: dict[int, tuple[int, int]]) -> DataFrame:
        """Records in the batch's offset ranges.

        A few partitions become one pushed-down predicate (row groups outside
        the ranges are skipped). Many partitions become a predicate on their
        common range and a join with the range table, one row per partition.
        """
        if len(ranges) > MAX_PREDICATE_PARTITIONS:
            bounds = self.spark.createDataFrame(
                [(p, lo, hi) for p, (lo, hi) in sorted(ranges.items())], "partition int, lo long, hi long"
            )
            low, high = min(lo for lo, _ in ranges.values()), max(hi for _, hi in ranges.values())
            tail = self.records.where((F.col("offset") >= low) & (F.col("offset") < high))
            joined = tail.join(F.broadcast(bounds), ["partition"])
            return joined.where((F.col("offset") >= F.col("lo")) & (F.col("offset") < F.col("hi"))).drop("lo", "hi")
        cond = None
        for p, (lo, hi) in sorted(ranges.items()):
            c = (F.col("partition") == p) & (F.col("offset") >= lo) & (F.col("offset") < hi)
            cond = c if cond is None else cond | c
        return self.records.where(cond)

    def saves(self) -> DataFrame:
        """Ledger rows of this group and topic."""
        return self.store.read().where((F.col("topic") == self.topic) & (F.col("group_id") == self.group_id))

    def committed(self, data: DataFrame) -> DataFrame:
        """Rows of ``data`` (with ``run_no batch_id``) whose batch has a ledger entry."""
        led = self.saves().select("run_no", "batch_id").distinct()
        return data.join(led, ["run_no", "batch_id"], "left_semi")
