"""A consumer position ledger kept as files.

The store starts from an existing ledger table (read only) and records new
saves under ``topic=/group_id=/run_no=/batch_id=`` partitions of its own folder. A
save replaces any earlier save of the same batch, so a replayed batch never
appends a second row. Reading merges both: saved batches override base rows
of the same ``(topic, group_id, run_no, batch_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import offsets
from rillet.sinks.files import overwrite_partitions, read_or_none

SAVES_SCHEMA = (
    "partition int, until_offset long, saved_at timestamp, "
    "topic string, group_id string, run_no long, batch_id long"
)
RUNS_SCHEMA = "topic string, group_id string, run_no long"


class LedgerStore:
    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    def save(self, saves: DataFrame) -> None:
        """Record ``saves`` (ledger rows of one or more batches)."""
        rows = saves.select(
            "topic", "partition", "until_offset", F.current_timestamp().alias("saved_at"),
            "group_id", "run_no", "batch_id",
        )
        overwrite_partitions(rows, self.path, "topic", "group_id", "run_no", "batch_id")

    def saved(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path, SAVES_SCHEMA)

    def read(self) -> DataFrame:
        """The whole ledger: base rows, with saved batches replacing theirs."""
        saved = self.saved()
        cols = [*offsets.LEDGER_COLUMNS, "saved_at"]
        if self.base is None and saved is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _LEDGER_TYPES))
        if saved is None:
            return self.base.select(*cols).distinct()
        if self.base is None:
            return saved.select(*cols)
        batches = saved.select("topic", "group_id", "run_no", "batch_id").distinct()
        kept = self.base.select(*cols).distinct().join(
            batches, ["topic", "group_id", "run_no", "batch_id"], "left_anti"
        )
        return kept.unionByName(saved.select(*cols))

    def positions(self, topic: str, group_id: str) -> DataFrame:
        led = self.read().where((F.col("topic") == topic) & (F.col("group_id") == group_id))
        return offsets.positions(led)

    def start_run(self, topic: str, group_id: str) -> int:
        """A run number that no earlier run has used, not even one that saved nothing.

        What a crashed run wrote under its own number thus never counts as
        saved by a later one.
        """
        runs = self.read().select("topic", "group_id", "run_no")
        begun = read_or_none(self.spark, f"{self.path}-runs", RUNS_SCHEMA)
        if begun is not None:
            runs = runs.unionByName(begun)
        row = runs.where((F.col("topic") == topic) & (F.col("group_id") == group_id)).agg(F.max("run_no").alias("m")).first()
        run_no = 0 if row["m"] is None else int(row["m"]) + 1
        started = self.spark.createDataFrame([(topic, group_id, run_no)], RUNS_SCHEMA)
        started.write.mode("append").parquet(f"{self.path}-runs")
        return run_no

    def known_stream_run(self, topic: str, group_id: str) -> int | None:
        """The run number of a group's stream, or None if it never began."""
        known = read_or_none(self.spark, f"{self.path}-streams", RUNS_SCHEMA)
        if known is None:
            return None
        row = known.where((F.col("topic") == topic) & (F.col("group_id") == group_id)).first()
        return None if row is None else row["run_no"]

    def stream_run(self, topic: str, group_id: str) -> int:
        """The run number of a group's stream, the same after every restart."""
        run_no = self.known_stream_run(topic, group_id)
        if run_no is not None:
            return run_no
        run_no = self.start_run(topic, group_id)
        begun = self.spark.createDataFrame([(topic, group_id, run_no)], RUNS_SCHEMA)
        begun.write.mode("append").parquet(f"{self.path}-streams")
        return run_no


_LEDGER_TYPES = [
    ("topic", "string"),
    ("group_id", "string"),
    ("partition", "int"),
    ("until_offset", "long"),
    ("run_no", "long"),
    ("batch_id", "long"),
    ("saved_at", "timestamp"),
]
